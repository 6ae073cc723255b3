"""Studies of short interest against prices and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.operators.positions import mean_same_day


def month_ends(calendar: DataFrame) -> DataFrame:
    """The last trading day of every month: month, Date."""
    return calendar.groupBy(F.trunc("Date", "month").alias("month")).agg(F.max("Date").alias("Date"))


def short_interest_on(records: DataFrame, days: DataFrame, end) -> DataFrame:
    """Total open position per ISIN on given days (month, Date), at most one a month: ISIN, Date, total.

    Every record day lasts until the series' next one, so it is laid onto the
    months in between; the daily panel isn't built.
    """
    events = mean_same_day(records.where(F.col("Date") <= F.lit(end)))
    last = F.coalesce(F.date_sub(F.lead("Date").over(Window.partitionBy("Holder", "ISIN").orderBy("Date")), 1), F.lit(end).cast("date"))
    held = events.select("ISIN", "Position", F.col("Date").alias("since"), last.alias("last")).where("Position > 0")
    months = F.sequence(F.trunc("since", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
    on_days = held.select("*", F.explode(months).alias("month")).join(F.broadcast(days), "month").where("Date BETWEEN since AND last")
    return on_days.groupBy("ISIN", "Date").agg(F.sum("Position").alias("total"))


def short_interest_backtest(short_interest: DataFrame, issuers: DataFrame, stocks: DataFrame, days: DataFrame, buckets: int = 5) -> DataFrame:
    """Mean return until the next rebalancing day of stocks grouped by short interest.

    ``short_interest`` has the totals on the rebalancing days (month, Date).
    Stocks without short interest form bucket 0; the others are ranked by it, ties by
    ISIN, and cut into ``buckets`` of equal size. Stocks at a price of 0 are left out.
    """
    prices = stocks.select("Ticker", "Date", "Adj_close").join(F.broadcast(days.select("Date")), "Date")
    # A price series has no gaps, so its next row is the next rebalancing day.
    ahead = F.lead("Adj_close").over(Window.partitionBy("Ticker").orderBy("Date"))
    returns = prices.withColumn("ret", F.try_divide(ahead, "Adj_close") - 1).where("ret IS NOT NULL")
    listed = issuers.where("Ticker IS NOT NULL").select("ISIN", "Ticker").join(returns, "Ticker")
    signal = F.coalesce(F.round("total", 6), F.lit(0.0))
    signals = listed.join(short_interest, ["ISIN", "Date"], "left").select("Date", "ISIN", "ret", signal.alias("signal"))
    # All stocks of one day are ranked together: as many as the market lists.
    shorted = F.col("signal") > 0
    group = Window.partitionBy("Date", shorted)
    rank = F.row_number().over(group.orderBy("signal", "ISIN")) - 1
    bucket = F.when(shorted, 1 + F.floor(rank * buckets / F.count(F.lit(1)).over(group))).otherwise(0).cast("int")
    return signals.withColumn("bucket", bucket).groupBy("Date", "bucket").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.avg("signal").alias("avg_signal"), F.avg("ret").alias("avg_ret"))


def new_short_waves(records: DataFrame, end, gap: int = 7) -> DataFrame:
    """Waves of short positions opened in one stock, each at most ``gap`` days after the one before.

    A position opens on its first day above 0 and again after every day at 0.
    """
    events = mean_same_day(records.where(F.col("Date") <= F.lit(end)))
    before = F.lag("Position").over(Window.partitionBy("Holder", "ISIN").orderBy("Date"))
    opened = events.withColumn("before", before).where("Position > 0 AND coalesce(before, 0) = 0")
    # Half a day more than the gap, so that neither the edge of a session nor a change of clocks matters.
    session = F.session_window(F.col("Date").cast("timestamp"), f"{24 * gap + 12} hours")
    waves = opened.groupBy("ISIN", session.alias("wave")).agg(
        F.min("Date").alias("wave_start"), F.max("Date").alias("wave_end"), F.count(F.lit(1)).alias("n_openings"),
        F.size(F.collect_set("Holder")).cast("bigint").alias("n_holders"), F.sum("Position").alias("opened_position"))
    return waves.drop("wave")


def portfolio_classes(open_positions: DataFrame) -> DataFrame:
    """Holders that are short exactly the same stocks: Holder, like_holder, n_stocks, isins.

    ``open_positions`` has one row per Holder and ISIN. ``like_holder`` is the smallest
    name with the same stocks. A portfolio is at most as long as the list of stocks.
    """
    portfolios = open_positions.groupBy("Holder").agg(F.sort_array(F.collect_set("ISIN")).alias("isins"))
    classes = portfolios.groupBy("isins").agg(F.min("Holder").alias("like_holder"))
    return portfolios.join(classes, "isins").select("Holder", "like_holder", F.size("isins").alias("n_stocks"), "isins")


def similar_portfolios(classes: DataFrame, least_percent: int = 50) -> DataFrame:
    """Pairs of different portfolios that share at least ``least_percent`` of all stocks in either.

    Each portfolio stands for all holders that have it, named by ``like_holder``:
    holder_a, holder_b, n_common, similarity. With its stocks ordered from the least
    to the most shorted, a portfolio must share one of its first with every similar
    one, so only these meet in a join and popular stocks rarely bring portfolios
    together.
    """
    own = materialize(classes.where("Holder = like_holder").select("Holder", "n_stocks", "isins"), "portfolios")
    stocks = own.select("Holder", "n_stocks", F.explode("isins").alias("ISIN"))
    popular = stocks.groupBy("ISIN").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("Holder").orderBy("n", "ISIN"))
    least_common = F.expr(f"({least_percent} * n_stocks + 99) div 100")
    first = stocks.join(popular, "ISIN").withColumn("place", place).where(F.col("place") <= F.col("n_stocks") - least_common + 1)
    a = first.select("ISIN", F.col("Holder").alias("holder_a"), F.col("n_stocks").alias("n_a"))
    b = first.select("ISIN", F.col("Holder").alias("holder_b"), F.col("n_stocks").alias("n_b"))
    near_size = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * least_percent) & (F.col("holder_a") < F.col("holder_b"))
    pairs = a.join(b, "ISIN").where(near_size).select("holder_a", "holder_b", "n_a", "n_b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("Holder").alias(f"holder_{side}"), F.col("isins").alias(f"isins_{side}")), f"holder_{side}")
    common = pairs.withColumn("n_common", F.size(F.array_intersect("isins_a", "isins_b")))
    common = common.withColumn("n_all", F.col("n_a") + F.col("n_b") - F.col("n_common")).where(F.col("n_common") * 100 >= F.col("n_all") * least_percent)
    return common.select("holder_a", "holder_b", "n_common", (F.col("n_common") / F.col("n_all")).alias("similarity"))
