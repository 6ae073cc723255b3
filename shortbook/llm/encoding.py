"""Fast, exact encoding of text columns with a BPE tokenizer file.

A byte-level BPE tokenizer cuts texts before it merges bytes. It always cuts
before a space unless white space stands on both sides of that space, between a
letter and a following comma or full stop, and around a single line feed
between other characters. One that drops white space cuts at all of it. So texts
are cut there with Arrow, every distinct piece is encoded once with the
``tokenizers`` library, and the ids are put together again with numpy. Texts for
which this does not hold (white space on both sides of a space, special tokens or
NUL in the text) are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
CUTS = ((r"(\pL)([.,])", "\\1\x00\\2"), (rf"([^\x00{SPACES}])\n([^\x00{SPACES}])", "\\1\x00\n\x00\\2"))
# Bytes that a Python worker may use to remember distinct pieces, and what each takes besides its text and ids.
REMEMBERED_BYTES, PIECE_BYTES = 96 << 20, 200
# Pieces encoded at once: the library's results take far more memory than the ids.
AT_ONCE = 4096


def _drops_spaces(cut: dict) -> bool:
    """Whether a pre-tokenizer keeps only what a pattern of runs of letters, single digits and runs of other marks finds."""
    first = (cut.get("pretokenizers") or [{}])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class TextEncoder:
    """Encodes Arrow text columns with the tokenizer of one file.

    With ``special_as_text`` the names of special tokens in a text are encoded
    as ordinary characters, so no text can yield a special id.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        cut = parts.get("pre_tokenizer") or {}
        keeps_spaces = cut.get("type") == "ByteLevel" and cut.get("use_regex") and not (cut.get("add_prefix_space") or parts.get("normalizer"))
        self.drops_spaces = _drops_spaces(cut)
        self.lowers = any(x.get("type") == "Lowercase" for x in (parts.get("normalizer") or {}).get("normalizers", []))
        self.cuts = keeps_spaces or self.drops_spaces
        names = "|".join(re.escape(x["content"]) for x in parts["added_tokens"])
        # The one letter whose lower case ends in a mark, before which a comma is cut off otherwise.
        self.odd = "\x00|" + (rf"[{SPACES}] [{SPACES}]" if keeps_spaces else "\u0130") + (f"|{names}" if names else "")
        self.dtype = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text. Null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, self.odd) if self.cuts else pa.array([True] * len(texts), pa.bool_())
        cut = pc.if_else(odd, "", texts)
        if self.lowers:  # so that fewer pieces are distinct
            cut = pc.ascii_lower(cut)
        cut = pc.replace_substring(cut, " ", "\x00" if self.drops_spaces else "\x00 ")
        for pattern, marked in CUTS:
            cut = pc.replace_substring_regex(cut, pattern, marked)
        pieces = pc.split_pattern(cut, "\x00")
        bounds = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        ids, starts, sizes = self._pieces(coded.dictionary)
        at = coded.indices.to_numpy()
        each = sizes[at]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat((starts[at] - ends[:-1]).astype(np.int32), each)
        places += np.arange(ends[-1], dtype=np.int32)
        found = ids[places]
        counts = np.diff(ends[bounds - bounds[0]])
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(rows):
            return found, counts
        cuts = np.concatenate([[0], np.cumsum(counts)])
        parts, last = [], 0
        for row in rows.tolist():
            own = self.whole.encode(texts[row].as_py(), add_special_tokens=False).ids
            parts += [found[cuts[last]:cuts[row]], np.array(own, self.dtype)]
            counts[row], last = len(own), row
        return np.concatenate([*parts, found[cuts[last]:]]), counts

    def forget(self) -> None:
        """Drop the remembered pieces, for a worker that may lie idle next to others."""
        self.known, self.held = {}, 0

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct pieces, one after the other, with each one's start and size."""
        names = pieces.to_pylist()
        if self.held > REMEMBERED_BYTES:
            self.forget()
        known = self.known
        new = [x for x in names if x not in known]
        for first in range(0, len(new), AT_ONCE):
            some = new[first:first + AT_ONCE]
            for name, found in zip(some, self.whole.encode_batch_fast(some, add_special_tokens=False), strict=True):
                known[name] = array(self.code, found.ids).tobytes()
                self.held += len(name) + len(known[name]) + PIECE_BYTES
        found = [known[x] for x in names]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        return np.frombuffer(b"".join(found), self.dtype), np.cumsum(sizes) - sizes, sizes


@lru_cache(maxsize=2)
def text_encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path, special_as_text)
