"""Correcting disclosures that were published with a wrong ISIN or without their percent scale.

A mistyped ISIN starts a series of its own that never ends, and hides the position
from the right stock. A position of 0.49 published as 49 looks like a position
of 49 percent. Both are decided from the other disclosures: an ISIN by the valid
ones of the same issuer, a position by the level of its series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortbook.config import REPAIR_THRESHOLD, materialize
from shortbook.functions.parse import parse_position
from shortbook.operators import holders as H
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.operators.quality import isin_fault
from shortbook.sources import disclosures as D

ISIN_LENGTH = 12
# Day means are added up as decimals, so that a total that returns to its old value equals it.
EXACT = "decimal(28,15)"


def repair_isin_typos(typed: DataFrame) -> DataFrame:
    """The right ISIN of every wrong one: ISIN, right_isin, n_rows.

    Right is the only valid ISIN that an issuer of the wrong one also uses and
    that differs from it in one character; null if there is none or several.
    ISINs meet by what is left of them without their k-th character, so those of
    one issuer are never all compared with each other.
    """
    published = typed.groupBy("ISIN", "Issuer").agg(F.count(F.lit(1)).alias("n"))
    published = materialize(published.withColumn("wrong", isin_fault(F.col("ISIN")).isNotNull()), "published-isins")
    places = F.explode(F.sequence(F.lit(1), F.lit(ISIN_LENGTH)))
    rest = F.expr("concat(substring(ISIN, 1, place - 1), substring(ISIN, place + 1))")
    # Valid ISINs all have the same length, so longer and shorter ones have no candidate.
    listed = published.where(F.length("ISIN") == ISIN_LENGTH).select("*", places.alias("place")).withColumn("rest", rest)
    key = ["Issuer", "place", "rest"]
    right = listed.where("NOT wrong").select(*key, F.col("ISIN").alias("right_isin"))
    found = listed.where("wrong").join(right, key).groupBy("ISIN").agg(F.min("right_isin").alias("one"), F.max("right_isin").alias("other"))
    only = found.where("one = other").select("ISIN", F.col("one").alias("right_isin"))
    counts = published.where("wrong").groupBy("ISIN").agg(F.sum("n").alias("n_rows"))
    return counts.join(only, "ISIN", "left").select("ISIN", "right_isin", "n_rows")


def named_rows(raw: DataFrame, start, end) -> DataFrame:
    """Distinct rows of the load range with the holder names of a first load.

    Has the record columns, in_doubt (a whole number without a decimal mark that the
    standing repair leaves alone) and n_rows.
    """
    number = parse_position(F.col("Position"))
    in_doubt = ~F.col("Position").rlike("[,.]") & (number > 0) & (number <= REPAIR_THRESHOLD)
    typed = D.with_check(raw).where("_reason IS NULL").select(*D.typed_columns(), in_doubt.alias("in_doubt"))
    key = [*R.RECORD_KEY, "in_doubt"]
    rows = materialize(R.prepare_rows(typed, start, end, also=["in_doubt"]), "rows-in-doubt")
    names = H.canonical_holder_map(H.count_spellings(rows)).select(F.col("org_name").alias("Holder"), "canonical")
    named = rows.join(names, "Holder").drop("Holder").withColumnRenamed("canonical", "Holder")
    return R.by_day(named).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))


def repair_lost_scale(rows: DataFrame) -> DataFrame:
    """Holder, ISIN, Date, old_position, level, new_position of all :func:`named_rows` in doubt.

    ``level`` is the day mean of the series' other rows on the latest day up to the
    row's, else on the earliest day after it. A position is divided by 100 if that
    brings it strictly nearer to the level.
    """
    total, n = P.day_mean()
    means = rows.where("NOT in_doubt").groupBy(*P.SERIES, "Date").agg(F.struct(total.alias("total"), n.alias("n")).alias("mean"))
    doubts = rows.where("in_doubt").select(*P.SERIES, "Date", F.col("Position").alias("old_position")).distinct()
    series = Window.partitionBy(*P.SERIES)
    up_to_day = series.orderBy("Date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = F.min(F.when(F.col("mean").isNotNull(), F.struct("Date", "mean"))).over(series)["mean"]
    level = F.coalesce(F.last("mean", ignorenulls=True).over(up_to_day), earliest)
    judged = doubts.unionByName(means, allowMissingColumns=True).withColumn("at", level).where("old_position IS NOT NULL")
    # Whole numbers on both sides of: twice the level lies below the sum of the two readings.
    nearer = F.col("at.total") * 200 < F.col("old_position").cast("bigint") * F.col("at.n") * (101 * P.SCALE)
    return judged.select(
        *P.SERIES, "Date", "old_position", (F.col("at.total") / (F.col("at.n") * F.lit(float(P.SCALE)))).alias("level"),
        F.when(nearer, F.col("old_position") / 100).otherwise(F.col("old_position")).alias("new_position"))


def with_repairs(rows: DataFrame, isins: DataFrame, scales: DataFrame) -> DataFrame:
    """:func:`named_rows` with right_isin and new_position, each null where nothing is repaired."""
    isins = isins.where("right_isin IS NOT NULL").select("ISIN", "right_isin")
    scales = scales.where("new_position != old_position").select(
        *P.SERIES, "Date", F.col("old_position").alias("Position"), F.lit(True).alias("in_doubt"), "new_position")
    return rows.join(scales, [*P.SERIES, "Date", "Position", "in_doubt"], "left").join(isins, "ISIN", "left")


def corrected_records(repaired: DataFrame) -> DataFrame:
    """Distinct records after both repairs."""
    isin, position = F.coalesce("right_isin", "ISIN"), F.coalesce("new_position", "Position")
    return repaired.select("Holder", "Issuer", isin.alias("ISIN"), position.alias("Position"), "Date").distinct()


def repair_log(repaired: DataFrame) -> DataFrame:
    """Every repaired row as published, with its old and new value and the number of its copies."""
    changes = F.array(
        F.struct(F.lit("isin").alias("repair"), F.col("ISIN").alias("old"), F.col("right_isin").alias("new")),
        F.struct(F.lit("scale").alias("repair"), F.col("Position").cast("string").alias("old"), F.col("new_position").cast("string").alias("new")))
    return repaired.select(*R.RECORD_KEY, "n_rows", F.inline(changes)).where("new IS NOT NULL")


def changed_short_interest(repaired: DataFrame, corrected: DataFrame, end) -> DataFrame:
    """Days on which the repairs change a stock's short interest: ISIN, Date, old_total, new_total.

    Only stocks with a repaired row are added up again. Totals are running sums over
    the days on which a series changes; days in between are listed only where the
    totals differ.
    """
    touched = repaired.where("right_isin IS NOT NULL OR new_position IS NOT NULL")
    touched = touched.select(F.explode(F.array("ISIN", F.coalesce("right_isin", "ISIN"))).alias("ISIN")).distinct()

    def steps(records: DataFrame, column: str) -> DataFrame:
        days = P.mean_same_day(records.join(touched, "ISIN", "left_semi")).withColumn("mean", F.col("Position").cast(EXACT))
        before = F.lag("mean", 1, 0).over(Window.partitionBy(*P.SERIES).orderBy("Date"))
        return days.select("ISIN", "Date", (F.col("mean") - before).alias(column))

    published = repaired.select(*R.RECORD_KEY).distinct()
    both = steps(published, "old").unionByName(steps(corrected, "new"), allowMissingColumns=True)
    both = both.groupBy("ISIN", "Date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old", "new")))
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.date_sub(F.lead("Date").over(by_day), 1), F.lit(end).cast("date"))
    totals = both.select(
        "ISIN", "Date", last.alias("last"), *(F.round(F.sum(c).over(so_far), 6).cast("double").alias(f"{c}_total") for c in ("old", "new")))
    return totals.where("old_total != new_total").select("ISIN", F.explode(F.sequence("Date", "last")).alias("Date"), "old_total", "new_total")
