"""Short interest with two time axes: the day described, and when it was known.

A disclosure changes what is known about its series from its own day to the next
disclosed day known at that moment. Such changes are added up per stock. Days that
lie behind the moment had been stated before, and are revised one by one: a few
for a timely disclosure, more for a late one. Days still ahead are stated once, at
the first moment after them, so there the changes are only added at the first day and
taken off behind the last, and a running sum gives the value of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.operators import holders as H
from shortbook.operators import positions as P
from shortbook.operators import records as R

SERIES = ["Holder", "ISIN"]


def known_records(typed: DataFrame, start, end) -> DataFrame:
    """The records of a first load with ``known``, the earliest download of a row behind each."""
    rows = materialize(R.prepare_rows(typed, start, end, also=["fetched_at"]), "known-rows")
    names = H.canonical_holder_map(H.count_spellings(rows)).select(F.col("org_name").alias("Holder"), "canonical")
    named = rows.join(names, "Holder").drop("Holder").withColumnRenamed("canonical", "Holder")
    return R.by_day(named).groupBy(*R.RECORD_KEY).agg(F.min("fetched_at").alias("known"))


def known_versions(records: DataFrame) -> DataFrame:
    """Every version of a day's mean with its neighbours at that moment, where windows tell them.

    ``before`` is the mean that held on the day until then, ``next`` the first later day
    known by then. Most disclosures are the newest of their series, or both days beside
    theirs are known already; only for the others are the neighbours not ``settled``.
    ``place`` numbers the versions of a series by day and moment.
    """
    total, n = P.day_mean()
    by_day = P.by_series(records).groupBy(*SERIES, "Date", "known").agg(total.alias("s"), n.alias("n"))
    so_far = Window.partitionBy(*SERIES, "Date").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.sum("s").over(so_far) / (F.sum("n").over(so_far) * F.lit(float(P.SCALE)))
    versions = by_day.select(*SERIES, "Date", "known", mean.alias("mean"))

    series = Window.partitionBy(*SERIES)
    in_order = series.orderBy("Date", "known")
    version = F.struct("Date", "known", "mean")
    known_earlier = series.orderBy(F.unix_micros("known")).rangeBetween(Window.unboundedPreceding, -1)
    known_by_then = series.orderBy(F.unix_micros("known")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = series.orderBy(-F.unix_date("Date")).rangeBetween(Window.unboundedPreceding, -1)
    beside = versions.select(
        "*", F.row_number().over(in_order).alias("place"), F.lag(version).over(in_order).alias("nearest"),
        F.max(version).over(known_earlier).alias("newest"), F.min(F.struct("Date", "known")).over(later_days).alias("following"),
        (F.max("Date").over(known_by_then) <= F.col("Date")).alias("is_last"))
    is_newest = F.col("newest").isNull() | (F.col("newest.Date") <= F.col("Date"))
    nearest_known = F.col("nearest").isNull() | (F.col("nearest.known") < F.col("known"))
    settled = (is_newest | nearest_known) & (F.col("is_last") | (F.col("following.known") <= F.col("known")))
    return beside.select(
        *SERIES, "Date", "known", "mean", "place", settled.alias("settled"),
        F.when(is_newest, F.col("newest.mean")).otherwise(F.col("nearest.mean")).alias("before"), F.when(~F.col("is_last"), F.col("following.Date")).alias("next"))


def knowledge_changes(records: DataFrame, end) -> DataFrame:
    """By how much the position of a series changes, from which day to which, once a download is known.

    Only versions whose neighbours are not settled are held against all versions of
    their series.
    """
    versions = materialize(known_versions(records), "known-versions")
    columns = [*SERIES, "Date", "known", "mean"]
    others = versions.select(*SERIES, F.col("Date").alias("day"), F.col("known").alias("since"), F.col("mean").alias("value"), "place")
    earlier = (F.col("day") <= F.col("Date")) & (F.col("since") < F.col("known"))
    later = (F.col("day") > F.col("Date")) & (F.col("since") <= F.col("known"))
    # Aggregates of numbers and days are kept in a hash table, so the pairs are never sorted.
    searched = versions.where("NOT settled").select(*columns).join(others, SERIES).groupBy(*columns).agg(
        F.max_by("value", F.when(earlier, F.col("place"))).alias("before"), F.min(F.when(later, F.col("day"))).alias("next"))
    changes = versions.where("settled").select(*columns, "before", "next").unionByName(searched)
    last = F.coalesce(F.date_sub("next", 1), F.lit(end).cast("date"))
    change = F.col("mean") - F.coalesce("before", F.lit(0.0))
    return changes.select("ISIN", "known", F.col("Date").alias("first"), last.alias("last"), change.alias("change")).where("change != 0")


def short_interest_revisions(records: DataFrame, moments: DataFrame, start, end) -> DataFrame:
    """ISIN, Date, known_at, total_position: a row whenever what is known about a day changes.

    ``records`` have ``known``; ``moments`` (known) are all downloads. At a
    moment, days before it (UTC) and up to ``end`` are stated. The latest row up to a
    moment tells what was known then; no row means 0.
    """
    changes = materialize(knowledge_changes(records, end).groupBy("ISIN", "known", "first", "last").agg(F.sum("change").alias("change")), "known-changes")
    on = F.to_date("known")
    stated_until = F.least("last", F.date_sub(on, 1))
    revised = changes.where(F.col("first") <= stated_until).select(
        "ISIN", F.explode(F.sequence("first", stated_until)).alias("Date"), F.col("known").alias("known_at"), "change")

    ahead = changes.where(F.col("last") >= on).select("ISIN", F.greatest("first", on).alias("first"), "last", "change")
    steps = ahead.select("ISIN", F.col("first").alias("Date"), "change").unionByName(ahead.select("ISIN", F.date_add("last", 1).alias("Date"), (-F.col("change")).alias("change")))
    steps = steps.groupBy("ISIN", "Date").agg(F.sum("change").alias("step"))
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    levels = steps.select(
        "ISIN", "Date", F.coalesce(F.date_sub(F.lead("Date").over(by_day), 1), F.lit(end).cast("date")).alias("last"),
        F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("change")).where("Date <= last")
    # The first moment after each day: at most one row per calendar day.
    days = moments.groupBy(on.alias("on")).agg(F.min("known").alias("known_at"))
    days = days.withColumn("since", F.coalesce(F.lag("on").over(Window.orderBy("on")), F.least(F.lit(start), F.date_sub("on", 1))))
    days = days.select("known_at", F.explode(F.sequence("since", F.date_sub("on", 1))).alias("Date"))
    first = levels.select("ISIN", "change", F.explode(F.sequence("Date", "last")).alias("Date")).join(F.broadcast(days), "Date")

    known = revised.unionByName(first).groupBy("ISIN", "Date", "known_at").agg(F.sum("change").alias("change"))
    by_moment = Window.partitionBy("ISIN", "Date").orderBy("known_at")
    # Adding 0 turns a rounded -0 into 0.
    value = F.round(F.sum("change").over(by_moment.rowsBetween(Window.unboundedPreceding, 0)), 6) + F.lit(0.0)
    valued = known.select("ISIN", "Date", "known_at", value.alias("total_position"))
    changed = F.col("total_position") != F.coalesce(F.lag("total_position").over(by_moment), F.lit(0.0))
    return valued.withColumn("changed", changed).where("changed").drop("changed")
