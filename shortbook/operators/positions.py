"""The daily positions panel.

Per (Holder, ISIN) series, each day's disclosures are averaged, each day
mean is compared with the previous one (Covering when it fell, Increase
when it rose; the first day is an Increase), and the series gets a row for
every calendar day from its first disclosure to the end of the load,
carrying the latest day mean forward. Series never stop.

The dense panel is built without a calendar join or a window over dense
rows: the sparse events are windowed once per series (``lag`` for the
flags, ``lead`` for the next event day) and each event is exploded over the
days until the next event. The events are hash-partitioned by series with
an explicit partition count before the window, so the explode, which
multiplies rows, runs spread over that many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SERIES = ["Holder", "ISIN"]
PANEL_COLUMNS = ["Date", "Holder", "ISIN", "Position", "Covering", "Increase"]
SCALE = 1_000_000


def day_mean(position: Column | None = None) -> tuple[Column, Column]:
    """Exact day mean: integer sum of Position x 10^6 over count x 10^6."""
    position = F.col("Position") if position is None else position
    total = F.sum(F.round(position * F.lit(float(SCALE))).cast("bigint"))
    n = F.count(F.lit(1))
    return total, n


def by_series(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by series with an explicit partition count.

    The day means, the per-series windows and the explode of the dense
    panel all reuse this one shuffle, and its fixed count is not shrunk by
    adaptive coalescing, so the rows the explode multiplies stay spread.
    """
    return df.repartition(_partitions(df, partitions), *SERIES)


def mean_same_day(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (Holder, ISIN, Date): the day mean Position and n_records."""
    total, n = day_mean()
    agg = by_series(records, partitions).groupBy("Holder", "ISIN", "Date").agg(total.alias("_s"), n.alias("n_records"))
    return agg.select(
        "Holder", "ISIN", "Date",
        (F.col("_s") / (F.col("n_records") * F.lit(float(SCALE)))).alias("Position"),
        "n_records",
    )


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("Date")


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = SparkSession.getActiveSession() or df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def flag_changes(events: DataFrame, prev: Column | None = None) -> DataFrame:
    """Add prev_position, Covering and Increase to day-mean events of each series."""
    w = _series_window()
    prev_pos = F.lag("Position").over(w) if prev is None else prev
    out = events.withColumn("prev_position", prev_pos)
    first = F.col("prev_position").isNull()
    return out.withColumn(
        "Covering", F.when(~first & (F.col("Position") < F.col("prev_position")), 1).otherwise(0).cast("int")
    ).withColumn(
        "Increase", F.when(first | (F.col("Position") > F.col("prev_position")), 1).otherwise(0).cast("int")
    )


def flag_position_changes(records: DataFrame, end) -> DataFrame:
    """Flags of each record day: Holder, ISIN, Date, Position, prev_position, Covering, Increase."""
    events = mean_same_day(records.where(F.col("Date") <= F.lit(end)))
    return flag_changes(events).select(
        "Holder", "ISIN", "Date", "Position", "prev_position", "Covering", "Increase"
    )


def panel_spans(events: DataFrame, end) -> DataFrame:
    """Spans of days from each day-mean event (Holder, ISIN, Date, Position) to the day before the next one.

    A span has the columns of the panel, for its first day, and ``until``, its
    last day. ``events`` should already be partitioned by series (see :func:`by_series`).
    """
    w = _series_window()
    flagged = flag_changes(events.withColumn("_next", F.lead("Date").over(w)))
    return flagged.select(*PANEL_COLUMNS, F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(end).cast("date")).alias("until"))


def expand_spans(spans: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Dense panel rows: one for each day of each span, with flags on the first day only. Columns named in ``also`` are kept."""
    days = spans.withColumnRenamed("Date", "_first").withColumn("Date", F.explode(F.sequence("_first", "until")))
    on_first = F.col("Date") == F.col("_first")
    return days.select(
        "Date", "Holder", "ISIN", "Position",
        *[F.when(on_first, F.col(c)).otherwise(0).cast("int").alias(c) for c in ["Covering", "Increase"]],
        *(also or []),
    )


def spans_within(spans: DataFrame, first: dt.date | Column, last: dt.date | Column, also: list[str] | None = None) -> DataFrame:
    """What lies of each span between two days; flags stay with the span's own first day."""
    begin, until = F.greatest("Date", F.lit(first)), F.least("until", F.lit(last))
    own = F.col("Date") == begin
    return spans.where(begin <= until).select(
        begin.alias("Date"), "Holder", "ISIN", "Position",
        *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in ["Covering", "Increase"]], until.alias("until"), *(also or []))


def position_spans(records: DataFrame, end, partitions: int | None = None) -> DataFrame:
    """The spans (see :func:`panel_spans`) of all series from their first record day to ``end``."""
    return panel_spans(mean_same_day(records.where(F.col("Date") <= F.lit(end)), partitions).drop("n_records"), end)


def positions_panel(records: DataFrame, end, partitions: int | None = None) -> DataFrame:
    """The dense daily panel of all series from their first record day to ``end``."""
    return expand_spans(position_spans(records, end, partitions))


def position_spans_update(seed: DataFrame, batch_records: DataFrame, mark, end, partitions: int | None = None) -> DataFrame:
    """Spans after ``mark`` up to ``end``, continuing from the stored seed (see :func:`positions_panel_update`)."""
    fresh = batch_records.where((F.col("Date") > F.lit(mark)) & (F.col("Date") <= F.lit(end)))
    events = mean_same_day(fresh).drop("n_records").unionByName(seed.select("Holder", "ISIN", "Date", "Position"))
    spans = panel_spans(by_series(events, partitions), end).where(F.col("until") > F.lit(mark))
    # What is left of a span that began by the mark has no change on its first day.
    begun = F.col("Date") <= F.lit(mark)
    return spans.select(
        F.greatest("Date", F.date_add(F.lit(mark), 1)).alias("Date"), "Holder", "ISIN", "Position",
        *[F.when(begun, 0).otherwise(F.col(c)).alias(c) for c in ["Covering", "Increase"]], "until",
    )


def positions_panel_update(
    seed: DataFrame, batch_records: DataFrame, mark, end, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Panel rows after ``mark`` up to ``end``, continuing from the stored seed.

    ``seed`` is the stored panel on the mark; its Position counts as that
    day's mean as stored. Batch records dated on or before the mark cannot
    extend the stored panel; they are returned as the second frame
    (quarantine) and not used. An ``end`` not after the mark gives no rows.
    """
    late = batch_records.where(F.col("Date") <= F.lit(mark))
    return expand_spans(position_spans_update(seed, batch_records, mark, end, partitions)), late


def dealt_panel(records: DataFrame, end, *key: str, months: int = 3, partitions: int | None = None) -> DataFrame:
    """The panel of :func:`positions_panel`, dealt out by ``key`` and ``period``, a quarter or as many ``months``.

    Spans are cut at the ends of periods and shuffled before they become daily rows, so
    grouping these by ``key``, period and day needs no shuffle of the dense panel.
    """
    first = F.trunc("Date", "quarter" if months == 3 else "month").cast("date")
    periods = F.sequence(first, F.col("until"), F.make_ym_interval(F.lit(0), F.lit(months)))
    spans = position_spans(records, end).withColumn("period", F.explode(periods))
    parts = spans_within(spans, F.col("period"), F.date_sub(F.add_months("period", months), 1), also=["period"])
    columns = [*key, "period"]
    return expand_spans(parts.repartition(partitions, *columns) if partitions else parts.repartition(*columns), also=["period"])


def position_spells(records: DataFrame, end) -> DataFrame:
    """Maximal runs of consecutive days with Position above 0, per series.

    Computed on the sparse day means, not the dense panel: each day mean
    holds until the next record day, so a spell is a run of consecutive
    record days with a positive mean, ending the day before the next
    record day (or at ``end``).
    """
    events = mean_same_day(records.where(F.col("Date") <= F.lit(end))).drop("n_records")
    w = _series_window()
    is_open = F.col("Position") > 0
    prev_open = F.lag(is_open).over(w)
    keyed = (
        events.withColumn("_until", F.coalesce(F.date_sub(F.lead("Date").over(w), 1), F.lit(end).cast("date")))
        .withColumn("_starts", F.when(prev_open.isNull() | (prev_open != is_open), 1).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .where(is_open)
    )
    spells = keyed.groupBy("Holder", "ISIN", "_run").agg(
        F.min("Date").alias("spell_start"),
        F.max("_until").alias("spell_end"),
        F.max("Position").alias("max_position"),
    )
    return spells.select(
        "Holder", "ISIN", "spell_start", "spell_end",
        (F.datediff("spell_end", "spell_start") + 1).cast("bigint").alias("days"),
        "max_position",
        (F.col("spell_end") == F.lit(end).cast("date")).alias("still_open"),
    )


def panel_on_day(records: DataFrame, day) -> DataFrame:
    """The panel rows of one day, from the sparse events alone.

    Since series never stop, the panel on ``day`` holds every series begun by
    then, at its latest day mean; flags are set only when that day is a
    record day. Equal to filtering :func:`positions_panel` on ``day``
    without building the dense rows.
    """
    flags = flag_position_changes(records, day)
    latest = flags.groupBy(*SERIES).agg(F.max_by(F.struct("Date", "Position", "Covering", "Increase"), "Date").alias("e"))
    on_day = F.col("e.Date") == F.lit(day).cast("date")
    return latest.select(
        F.lit(day).cast("date").alias("Date"), "Holder", "ISIN", F.col("e.Position").alias("Position"),
        F.when(on_day, F.col("e.Covering")).otherwise(0).cast("int").alias("Covering"),
        F.when(on_day, F.col("e.Increase")).otherwise(0).cast("int").alias("Increase"),
    )
