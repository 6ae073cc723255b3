"""Typed parsing of the text columns of disclosure files.

Every parser returns NULL for text it cannot read instead of raising, so a
bad row can be set aside with its reason while the rest of a file loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortbook.config import REPAIR_THRESHOLD

# All patterns end in \z, the very end of the text; $ would let a final line break pass.
# An unsigned decimal once commas are read as dots: digits, at most one dot, one digit at least.
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A day written year-month-day with four, two and two digits.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Two country letters, nine alphanumerics and a check digit.
ISIN_FORMAT = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def position_text(col: Column) -> Column:
    """The published position with every decimal comma read as a dot."""
    return F.replace(col, F.lit(","), F.lit("."))


def parse_position(col: Column) -> Column:
    """Position text as a number, NULL when it is not an unsigned decimal."""
    text = position_text(col)
    return F.when(text.rlike(UNSIGNED_DECIMAL), text.try_cast("double"))


def repair_position(parsed: Column, threshold: float = REPAIR_THRESHOLD) -> Column:
    """Divide by 100, once, a position strictly above the threshold (it lost its percent scale)."""
    return F.when(parsed > F.lit(threshold), parsed / F.lit(100.0)).otherwise(parsed)


def parse_day(col: Column) -> Column:
    """A real calendar day written yyyy-MM-dd, else NULL. There is no year 0."""
    return F.when(col.rlike(ISO_DAY) & ~col.startswith("0000"), col.try_cast("date"))


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def isin_check_digit_ok(isin: Column) -> Column:
    """True when a well-formed ISIN carries the right check digit.

    Letters become two digits (A=10 ... Z=35); from the rightmost digit every
    other digit is doubled, the digits of all results are summed, and the
    twelfth character must equal (10 - sum mod 10) mod 10.
    """
    chars = F.split(F.substring(isin, 1, 11), "")
    digits = F.array_join(
        F.transform(
            chars,
            lambda c: F.when(c.rlike("^[A-Z]$"), (F.ascii(c) - F.lit(55)).cast("string")).otherwise(c),
        ),
        "",
    )
    rev = F.reverse(F.split(digits, ""))
    contributions = F.transform(
        rev,
        lambda d, i: F.when(
            i % 2 == 0,
            F.when(d.cast("int") * 2 > 9, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2),
        ).otherwise(d.cast("int")),
    )
    total = F.aggregate(contributions, F.lit(0), lambda acc, x: acc + x)
    expected = (F.lit(10) - total % 10) % 10
    return F.substring(isin, 12, 1).cast("int") == expected
