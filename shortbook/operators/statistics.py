"""Summary statistics over the positions panel and the records.

The daily statistics are computed from the days on which a series changes
(its first day and every cover or increase), not from the dense panel:
a series is open between changes, a holder or stock is short while at
least one of its series is open, and the daily counts are running sums of
the day-to-day changes of those states. The work grows with the number of
disclosures, not with series times days. The dense-panel formulation is
kept as :func:`daily_statistics_dense` and both agree on every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAT_COLUMNS = ["Date", "num_Holder", "num_ISIN", "num_Coverring", "num_Increase"]


def _key_days(panel: DataFrame, key: str) -> list[str]:
    """Columns that group a panel by ``key`` and day; the period of a day tells no more, but a panel may be dealt out by it."""
    return [key, "Date", *(c for c in panel.columns if c == "period")]


def change_days(panel: DataFrame) -> DataFrame:
    """Panel rows on which a series changes: its first day and its flagged days."""
    return panel.where((F.col("Covering") == 1) | (F.col("Increase") == 1))


def daily_statistics_from_changes(changes: DataFrame, end) -> DataFrame:
    """Daily statistics from the change days of every series (see module doc).

    ``changes`` holds Holder, ISIN, Date, Position, Covering, Increase for
    the first day of each series and every day its Position changed. One
    pass: each series change becomes a change of the open-series count of
    its holder and of its ISIN (one exploded row each); per holder and per
    ISIN a running sum over its change days tells when it is short, and the
    day-to-day changes of those states are summed per day. Per-key windows
    hold at most one row per day, and the final running sum and gap fill
    run over one row per change day.
    """
    series = Window.partitionBy("Holder", "ISIN").orderBy("Date")
    is_open = (F.col("Position") > 0).cast("int")
    s = changes.where(F.col("Date") <= F.lit(end)).select(
        "Holder", "ISIN", "Date",
        (is_open - F.coalesce(F.lag(is_open).over(series), F.lit(0))).alias("_d"),
        F.when(F.col("Position") > 0, F.col("Covering")).otherwise(0).alias("_c"),
        F.when(F.col("Position") > 0, F.col("Increase")).otherwise(0).alias("_i"),
    )
    holder_side = F.struct(F.lit(0).alias("kind"), F.col("Holder").alias("key"))
    isin_side = F.struct(F.lit(1).alias("kind"), F.col("ISIN").alias("key"))
    tagged = s.select("Date", "_d", "_c", "_i", F.explode(F.array(holder_side, isin_side)).alias("_k"))
    is_holder = F.col("_k.kind") == 0
    per_key_day = tagged.groupBy(F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key"), "Date").agg(
        F.sum("_d").alias("_d"),
        F.sum(F.when(is_holder, F.col("_c")).otherwise(0)).alias("_c"),
        F.sum(F.when(is_holder, F.col("_i")).otherwise(0)).alias("_i"),
    )
    by_key = Window.partitionBy("kind", "key").orderBy("Date")
    open_now = (F.sum("_d").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int")
    keyed = per_key_day.withColumn("_open", open_now).withColumn(
        "_kd", F.col("_open") - F.coalesce(F.lag("_open").over(by_key), F.lit(0))
    )
    per_day = keyed.groupBy("Date").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("_kd")).otherwise(0)).alias("_dh"),
        F.sum(F.when(F.col("kind") == 1, F.col("_kd")).otherwise(0)).alias("_di"),
        F.sum("_c").alias("_c"),
        F.sum("_i").alias("_i"),
    )
    days = Window.orderBy("Date")
    running = per_day.select(
        "Date", "_c", "_i",
        F.sum("_dh").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("_h"),
        F.sum("_di").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
        F.lead("Date").over(days).alias("_next"),
    )
    spans = running.select(
        "*", F.explode(F.sequence(F.col("Date"), F.coalesce(F.date_sub("_next", 1), F.lit(end).cast("date")))).alias("_day")
    )
    on_change = F.col("_day") == F.col("Date")
    out = spans.select(
        F.col("_day").alias("Date"),
        F.col("_h").cast("bigint").alias("num_Holder"),
        F.col("_n").cast("bigint").alias("num_ISIN"),
        F.when(on_change, F.col("_c")).otherwise(0).cast("bigint").alias("num_Coverring"),
        F.when(on_change, F.col("_i")).otherwise(0).cast("bigint").alias("num_Increase"),
    )
    return out.where(F.col("num_Holder") > 0)


def continued_statistics(panel: DataFrame, since, end) -> DataFrame:
    """Daily statistics after ``since`` up to ``end``, from the panel rows of that day and what changes later.

    The rows of one day hold the whole state of all series, so no older row
    is needed; ``panel`` may hold some.
    """
    changes = change_days(panel.where(F.col("Date") > F.lit(since))).unionByName(panel.where(F.col("Date") == F.lit(since)))
    return daily_statistics_from_changes(changes, end).where(F.col("Date") > F.lit(since))


def daily_statistics_dense(panel: DataFrame) -> DataFrame:
    """Per day over open positions: distinct holders and ISINs, covers and increases."""
    return (
        panel.where(F.col("Position") > 0)
        .groupBy("Date")
        .agg(
            F.count_distinct("Holder").alias("num_Holder"),
            F.count_distinct("ISIN").alias("num_ISIN"),
            F.sum("Covering").cast("bigint").alias("num_Coverring"),
            F.sum("Increase").cast("bigint").alias("num_Increase"),
        )
    )


def approx_daily_statistics(panel: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Daily statistics with HLL sketch estimates of the distinct holders and ISINs.

    With ``lg_config_k`` 16 the relative standard error is about 0.4 %, and
    small daily sets are counted exactly by the sketch's list mode.
    """
    return (
        panel.where(F.col("Position") > 0)
        .groupBy("Date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("Holder", lg_config_k)).alias("num_Holder"),
            F.hll_sketch_estimate(F.hll_sketch_agg("ISIN", lg_config_k)).alias("num_ISIN"),
            F.sum("Covering").cast("bigint").alias("num_Coverring"),
            F.sum("Increase").cast("bigint").alias("num_Increase"),
        )
    )


def monthly_statistics(daily: DataFrame) -> DataFrame:
    """Per calendar month: days, mean and max holders, mean ISINs, covers, increases."""
    return daily.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("num_Holder").alias("avg_holders"),
        F.max("num_Holder").cast("bigint").alias("max_holders"),
        F.avg("num_ISIN").alias("avg_isins"),
        F.sum("num_Coverring").cast("bigint").alias("covers"),
        F.sum("num_Increase").cast("bigint").alias("increases"),
    )


def holder_activity_daily(panel: DataFrame) -> DataFrame:
    """Per holder and day: open series, covers and increases."""
    return panel.groupBy(*_key_days(panel, "Holder")).agg(
        F.count_if(F.col("Position") > 0).cast("bigint").alias("n_open"),
        F.sum("Covering").cast("bigint").alias("n_covers"),
        F.sum("Increase").cast("bigint").alias("n_increases"),
    ).drop("period")


def short_interest_daily(panel: DataFrame) -> DataFrame:
    """Per stock and day over open positions: total, holder count and largest position."""
    return (
        panel.where(F.col("Position") > 0)
        .groupBy(*_key_days(panel, "ISIN"))
        .agg(
            F.sum("Position").alias("total_position"),
            F.count(F.lit(1)).alias("n_holders"),
            F.max("Position").alias("max_position"),
        )
        .drop("period")
    )


def holder_concentration(panel: DataFrame) -> DataFrame:
    """Per stock and day: holder count, Herfindahl index and the top holder's share."""
    agg = (
        panel.where(F.col("Position") > 0)
        .groupBy(*_key_days(panel, "ISIN"))
        .agg(
            F.count(F.lit(1)).alias("n_holders"),
            F.sum("Position").alias("_t"),
            F.sum(F.col("Position") * F.col("Position")).alias("_sq"),
            F.max("Position").alias("_max"),
        )
    )
    return agg.select(
        "ISIN", "Date", "n_holders",
        (F.col("_sq") / (F.col("_t") * F.col("_t"))).alias("hhi"),
        (F.col("_max") / F.col("_t")).alias("top_share"),
    )


def short_interest_rollup(panel: DataFrame) -> DataFrame:
    """Open position-days by issuer country and year, with subtotals and a grand total."""
    open_rows = panel.where(F.col("Position") > 0).select(
        F.substring("ISIN", 1, 2).alias("country"), F.year("Date").alias("year"), "Holder", "ISIN"
    )
    rolled = open_rows.rollup("country", "year").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("position_days"),
        F.count_distinct("Holder").alias("n_holders"),
        F.count_distinct("ISIN").alias("n_isins"),
    )
    return rolled.select(
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        "country", F.col("year").cast("int").alias("year"), "position_days", "n_holders", "n_isins",
    )


def top_holders_by_stock(panel: DataFrame, end, k: int = 5) -> DataFrame:
    """Per stock, its k largest open positions on ``end``."""
    last = panel.where((F.col("Date") == F.lit(end).cast("date")) & (F.col("Position") > 0))
    rank = F.row_number().over(Window.partitionBy("ISIN").orderBy(F.desc("Position"), "Holder"))
    return last.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("ISIN", "rank", "Holder", "Position")


def most_shorted_latest(short_interest: DataFrame, issuers: DataFrame, end, k: int = 20) -> DataFrame:
    """The k stocks with the largest total short interest on ``end``, with issuer names.

    The day's rows (one per stock) are ranked with a global window; a top-k
    sort keeps only k rows per task before the final merge.
    """
    day = short_interest.where(F.col("Date") == F.lit(end).cast("date"))
    top = day.orderBy(F.desc("total_position"), "ISIN").limit(k)
    named = top.join(issuers.select("ISIN", "Name"), "ISIN", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("total_position"), "ISIN"))
    return named.select(rank.cast("int").alias("rank"), "ISIN", "Name", "total_position", "n_holders")


def new_short_series_monthly(records: DataFrame) -> DataFrame:
    """Per month: series, holders and ISINs whose first record falls in it."""
    series = records.groupBy("Holder", "ISIN").agg(F.trunc(F.min("Date"), "month").alias("month"))
    holders = records.groupBy("Holder").agg(F.trunc(F.min("Date"), "month").alias("month"))
    isins = records.groupBy("ISIN").agg(F.trunc(F.min("Date"), "month").alias("month"))
    s = series.groupBy("month").agg(F.count(F.lit(1)).alias("new_series"))
    h = holders.groupBy("month").agg(F.count(F.lit(1)).alias("new_holders"))
    i = isins.groupBy("month").agg(F.count(F.lit(1)).alias("new_isins"))
    return s.join(h, "month", "left").join(i, "month", "left").select(
        "month", "new_series",
        F.coalesce("new_holders", F.lit(0)).cast("bigint").alias("new_holders"),
        F.coalesce("new_isins", F.lit(0)).cast("bigint").alias("new_isins"),
    )


def holder_profiles(records: DataFrame, holders: DataFrame, holder_map: DataFrame) -> DataFrame:
    """One row per stored holder: span, breadth and size of its records, and its spellings."""
    stats = records.groupBy("Holder").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("ISIN").alias("n_isins"),
        F.max("Position").alias("max_position"),
    )
    spellings = holder_map.groupBy(F.col("canonical").alias("org_name")).agg(F.count(F.lit(1)).alias("n_spellings"))
    return (
        holders.select("ID_holder", "org_name")
        .join(stats.withColumnRenamed("Holder", "org_name"), "org_name")
        .join(spellings, "org_name", "left")
        .select(
            "ID_holder", "org_name", "first_date", "last_date", "n_records", "n_isins", "max_position",
            F.coalesce("n_spellings", F.lit(0)).cast("bigint").alias("n_spellings"),
        )
    )


def approx_position_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ISIN: record count and approximate median and 90th percentile of Position."""
    return records.groupBy("ISIN").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Position", [0.5, 0.9], accuracy).alias("_q"),
    ).select("ISIN", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_holders(records: DataFrame, k: int = 10) -> DataFrame:
    """The k holders with the most records: rank, Holder, est_count.

    Counting is a partial (map-side) aggregation over the few distinct
    holders, so the counts here are exact; only k rows leave the final sort.
    """
    counts = records.groupBy("Holder").agg(F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.desc("est_count"), "Holder").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_count"), "Holder"))
    return top.select(rank.cast("int").alias("rank"), "Holder", "est_count")
