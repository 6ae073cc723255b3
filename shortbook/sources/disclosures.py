"""Landed disclosure files: reading, typing and quarantining rows.

A disclosure file is a CSV with the columns Positionsinhaber (holder),
Emittent (issuer), ISIN, Position (percent, decimal comma) and Datum
(position day). Landed files are kept as rows tagged with their file name
(``source_file``) and download time (``fetched_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortbook.functions.parse import non_empty, parse_day, parse_position

RAW_COLUMNS = ["Positionsinhaber", "Emittent", "ISIN", "Position", "Datum"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("fetched_at", T.TimestampType())]
)

TYPED_COLUMNS = ["Holder", "Issuer", "ISIN", "Position", "Date", "source_file", "fetched_at"]

# Name of a landed file: shortposition_<first day>_<last day>.csv, days as yyyyMMdd.
FILE_NAME_PATTERN = r"^shortposition_([0-9]{8})_([0-9]{8})\.csv\z"


def read_disclosures(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows stored as a Parquet table with the raw text columns."""
    return spark.read.parquet(path).select(*RAW_SCHEMA.fieldNames())


def outside_range(raw: DataFrame, start, end) -> DataFrame:
    """Valid rows dated before ``start`` or after ``end``, unchanged, with that as the reason."""
    day = parse_day(F.col("Datum"))
    reason = F.when(day < F.lit(start), "before_range").when(day > F.lit(end), "after_range")
    return with_check(raw).where(F.col("_reason").isNull()).withColumn("reason", reason).where("reason IS NOT NULL").drop("_reason")


def _reason() -> Column:
    pos = parse_position(F.col("Position"))
    day = parse_day(F.col("Datum"))
    return (
        F.when(~non_empty(F.col("Positionsinhaber")), F.lit("missing_holder"))
        .when(~non_empty(F.col("Emittent")), F.lit("missing_issuer"))
        .when(~non_empty(F.col("ISIN")), F.lit("missing_isin"))
        .when(pos.isNull(), F.lit("bad_position"))
        .when(day.isNull(), F.lit("bad_date"))
    )


def with_check(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``_reason``: the first failed check, NULL for a valid row."""
    return raw.withColumn("_reason", _reason())


def ingest(raw: DataFrame) -> DataFrame:
    """Valid rows, typed: Holder, Issuer, ISIN, Position (before repair), Date.

    Text is kept byte for byte and repeated rows stay repeated.
    """
    return with_check(raw).where(F.col("_reason").isNull()).select(*typed_columns())


def typed_columns() -> list[Column]:
    return [
        F.col("Positionsinhaber").alias("Holder"),
        F.col("Emittent").alias("Issuer"),
        F.col("ISIN"),
        parse_position(F.col("Position")).alias("Position"),
        parse_day(F.col("Datum")).alias("Date"),
        F.col("source_file"),
        F.col("fetched_at"),
    ]


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be typed, unchanged, with the reason they fail."""
    return (
        with_check(raw)
        .where(F.col("_reason").isNotNull())
        .select(*RAW_SCHEMA.fieldNames(), F.col("_reason").alias("reason"))
    )


def scan_range(typed: DataFrame, start, end) -> DataFrame:
    """Rows dated between two days, both inclusive, given in either order."""
    lo, hi = sorted([start, end])
    return typed.where(F.col("Date").between(F.lit(lo), F.lit(hi)))


def file_range(source_file: Column) -> tuple[Column, Column]:
    """First and last publication day encoded in a landed file's name."""
    start = F.try_to_date(F.regexp_extract(source_file, FILE_NAME_PATTERN, 1), "yyyyMMdd")
    end = F.try_to_date(F.regexp_extract(source_file, FILE_NAME_PATTERN, 2), "yyyyMMdd")
    ok = source_file.rlike(FILE_NAME_PATTERN)
    return F.when(ok, start), F.when(ok, end)
