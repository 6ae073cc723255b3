"""Column expressions on holder and issuer names.

All of them compile to built-in Spark string functions (``replace`` and
``translate``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortbook.config import PREFIX_LENGTH

# Letters that fold to more than one ASCII character.
EXPANSIONS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "Th",
    "ĳ": "ij", "Ĳ": "IJ", "ŉ": "'n",
}
# Letters without a Unicode decomposition that fold to one ASCII letter.
SINGLE_LETTERS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D",
    "ı": "i", "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ĸ": "k", "ŀ": "l", "Ŀ": "L",
    "ŋ": "n", "Ŋ": "N", "ſ": "s",
}
# Typographic punctuation and the no-break space.
PUNCTUATION = {
    "\u2018": "'", "\u2019": "'", "\u201a": "'", "\u201b": "'",
    "\u201c": '"', "\u201d": '"', "\u201e": '"', "\u201f": '"',
    "\u2013": "-", "\u2014": "-", "\u00a0": " ",
}


def _decomposed_letters() -> dict[str, str]:
    """Latin-1 Supplement and Latin Extended-A letters whose canonical
    decomposition is an ASCII letter plus combining marks (é -> e, ñ -> n)."""
    table = {}
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        if not unicodedata.category(ch).startswith("L"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base != ch:
            table[ch] = base
    return table


ONE_TO_ONE = {**_decomposed_letters(), **SINGLE_LETTERS, **PUNCTUATION}
FOLD_FROM = "".join(ONE_TO_ONE)
FOLD_TO = "".join(ONE_TO_ONE.values())


def fold_ascii(col: Column) -> Column:
    """Transliterate Latin letters with diacritics to ASCII; other text is kept.

    Names that are already ASCII (most of them) skip the replacements.
    """
    out = col
    for src, dst in EXPANSIONS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.when(col.rlike("^[\\x00-\\x7F]*$"), col).otherwise(F.translate(out, FOLD_FROM, FOLD_TO))


def fold_ascii_python(text: str) -> str:
    """The same folding on a Python string, for tests and small lookups."""
    for src, dst in EXPANSIONS.items():
        text = text.replace(src, dst)
    return text.translate(str.maketrans(FOLD_FROM, FOLD_TO))


def clean_name(col: Column) -> Column:
    """Lower-cased name without commas, dots and spaces: the matching key of spellings."""
    return F.translate(F.lower(col), ",. ", "")


def cut_name(clean: Column, length: int = PREFIX_LENGTH) -> Column:
    """The first characters of a clean name: the block key of the prefix merge."""
    return F.substring(clean, 1, length)
