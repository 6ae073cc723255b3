"""Data-quality reports on landed disclosure files and stored records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortbook.functions.parse import ISIN_FORMAT, isin_check_digit_ok, non_empty
from shortbook.sources.disclosures import file_range


def late_disclosures(typed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Rows dated more than ``grace_days`` before the first day of their file's range."""
    range_start, _ = file_range(F.col("source_file"))
    rows = typed.withColumn("range_start", range_start)
    late = rows.where(F.col("Date") < F.date_sub(F.col("range_start"), grace_days))
    return late.select(
        "Holder", "ISIN", "Date", "source_file", "range_start",
        F.datediff("range_start", "Date").cast("int").alias("days_late"),
    )


def repeated_disclosures(typed: DataFrame) -> DataFrame:
    """Disclosures delivered more than once, with copies, files and first and last download."""
    key = ["Holder", "Issuer", "ISIN", "Position", "Date"]
    agg = typed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("n_copies") > 1)


def isin_fault(isin: Column) -> Column:
    """Why an ISIN is wrong ('format' or 'check_digit'), NULL for a right one."""
    return F.when(~isin.rlike(ISIN_FORMAT), F.lit("format")).when(~isin_check_digit_ok(isin), F.lit("check_digit"))


def invalid_isins(raw: DataFrame) -> DataFrame:
    """Published ISINs that are malformed or fail the check digit, with their row counts."""
    counts = raw.where(non_empty(F.col("ISIN"))).groupBy("ISIN").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("ISIN", isin_fault(F.col("ISIN")).alias("reason"), "n_rows").where(F.col("reason").isNotNull())


def file_coverage(raw: DataFrame, typed: DataFrame, late: DataFrame) -> DataFrame:
    """Per landed file: its range, rows, valid and late rows, and overlap or gap with the previous file.

    Files are few (one per download), so ordering them with a global window
    is small work.
    """
    start, end = file_range(F.col("source_file"))
    files = (
        raw.withColumn("range_start", start)
        .withColumn("range_end", end)
        .where(F.col("range_start").isNotNull() & F.col("range_end").isNotNull())
        .groupBy("source_file", "range_start", "range_end")
        .agg(F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("n_rows"))
    )
    valid = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_valid"))
    n_late = late.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_late"))
    w = Window.orderBy("range_start", "source_file")
    prev_end = F.lag("range_end").over(w)
    gap = F.datediff(F.col("range_start"), prev_end) - 1
    return (
        files.join(valid, "source_file", "left")
        .join(n_late, "source_file", "left")
        .select(
            "source_file", "range_start", "range_end", "fetched_at", "n_rows",
            F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
            F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
            F.coalesce(F.col("range_start") <= prev_end, F.lit(False)).alias("overlaps_previous"),
            F.when(prev_end.isNull() | (gap < 0), 0).otherwise(gap).cast("int").alias("gap_days"),
        )
    )


def implausible_positions(records: DataFrame, limit: float = 10.0) -> DataFrame:
    """Stored records whose position is above ``limit`` percent even after the repair."""
    return records.where(F.col("Position") > F.lit(limit)).select("ID_record", "Holder", "ISIN", "Date", "Position")


def issuer_name_variants(typed: DataFrame) -> DataFrame:
    """Per ISIN: rows, the usual issuer name (most frequent, ties to the smallest) and all variants."""
    per_name = typed.groupBy("ISIN", "Issuer").agg(F.count(F.lit(1)).alias("_n"))
    return per_name.groupBy("ISIN").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.min(F.struct((-F.col("_n")).alias("k"), F.col("Issuer").alias("v")))["v"].alias("issuer_name"),
        F.sort_array(F.collect_list("Issuer")).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"),
    )
