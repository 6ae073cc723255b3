"""Prices on the trading calendar.

Bars are laid onto the trading calendar (the index's trading days, a small
table of about 250 rows a year that every job may broadcast), bars on other
days are dropped, and every priced ticker gets a row for each calendar day
from its first usable bar to the end of the calendar. Only Adj_close is
carried forward; the other price columns stay NULL on filled days.

As with the positions panel, the dense rows come from one window over the
sparse bars of each ticker (``lead`` for the next bar, a running ``last``
for the latest Adj_close) and an explode over trading-day numbers; no
ticker x calendar grid is built to fill it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortbook.sources.mapping import distinct_lookups, listing_on_venue
from shortbook.sources.market import STOCK_COLUMNS

OHLCV = ["High", "Low", "Open", "Close", "Volume"]


def _calendar_with_last(calendar: DataFrame) -> DataFrame:
    return calendar.withColumn("_last", F.max("day_no").over(Window.partitionBy()))


def fill_on_calendar(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-filled daily prices of each ticker from its first usable bar.

    ``bars`` has Ticker, Date, the price columns; ``calendar`` has Date and
    day_no. Off-calendar bars are dropped before filling.
    """
    cal = F.broadcast(_calendar_with_last(calendar))
    on_cal = bars.join(cal, "Date")
    w = Window.partitionBy("Ticker").orderBy("day_no")
    filled = on_cal.withColumn(
        "_adj", F.last("Adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_next", F.lead("day_no").over(w))
    usable = filled.where(F.col("_adj").isNotNull())
    last_day = F.coalesce(F.col("_next") - 1, F.col("_last"))
    spans = usable.select(
        "Ticker", "_adj", *[F.col(c).alias(f"_{c}") for c in OHLCV],
        F.col("day_no").alias("_bar_day"),
        F.explode(F.sequence(F.col("day_no"), last_day)).alias("day_no"),
    )
    on_bar = F.col("day_no") == F.col("_bar_day")
    dense = spans.join(F.broadcast(calendar.select("Date", "day_no")), "day_no")
    return dense.select(
        "Date",
        *[F.when(on_bar, F.col(f"_{c}")).alias(c) for c in OHLCV],
        F.col("_adj").alias("Adj_close"),
        "Ticker",
    )


def stocks_panel(prices: DataFrame, tickers: DataFrame, calendar: DataFrame) -> DataFrame:
    """The stocks table for the given tickers (semi-join, so a ticker shared by two ISINs counts once)."""
    bars = prices.join(tickers.select("Ticker").distinct(), "Ticker", "left_semi")
    return fill_on_calendar(bars, calendar).select(*STOCK_COLUMNS)


def stocks_panel_update(seed: DataFrame, prices: DataFrame, tickers: DataFrame, calendar: DataFrame, mark) -> DataFrame:
    """Stocks rows after the stored ``mark``, continuing from the stored rows on the mark.

    The seed's Adj_close counts as a bar on the mark, so known tickers
    without new bars are carried forward. ``calendar`` must start on the mark.
    """
    bars = prices.where(F.col("Date") > F.lit(mark)).join(tickers.select("Ticker").distinct(), "Ticker", "left_semi")
    both = bars.select(*STOCK_COLUMNS).unionByName(seed.select(*STOCK_COLUMNS))
    return fill_on_calendar(both, calendar).where(F.col("Date") > F.lit(mark)).select(*STOCK_COLUMNS)


def calendar_size(calendar: DataFrame) -> int:
    """Number of trading days: a scalar read back to size day sequences."""
    return int(calendar.agg(F.max("day_no")).first()[0] or 0)


def align_trading_calendar(prices: DataFrame, tickers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every ticker on every trading day: has_bar and the bar's Adj_close."""
    n = calendar_size(calendar)
    grid = tickers.select("Ticker").distinct().select("Ticker", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("day_no"))
    dated = grid.join(F.broadcast(calendar), "day_no")
    bars = prices.select("Ticker", "Date", F.col("Adj_close").alias("_adj"), F.lit(True).alias("_bar"))
    return dated.join(bars, ["Ticker", "Date"], "left").select(
        "Ticker", "Date", F.coalesce("_bar", F.lit(False)).alias("has_bar"), F.col("_adj").alias("Adj_close")
    )


def off_calendar_bars(prices: DataFrame, tickers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Bars of priced tickers on days that are not trading days."""
    bars = prices.join(tickers.select("Ticker").distinct(), "Ticker", "left_semi")
    off = bars.join(F.broadcast(calendar.select("Date")), "Date", "left_anti")
    return off.select("Ticker", "Date", (F.weekday("Date") + 1).cast("int").alias("weekday"), "Adj_close")


def price_fill_share(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Per ticker: panel rows, rows without a bar, rows whose bar lacks Adj_close, and their share."""
    bars = prices.select("Ticker", "Date", F.lit(True).alias("_bar"), F.col("Adj_close").isNull().alias("_null"))
    joined = stocks.select("Ticker", "Date").join(bars, ["Ticker", "Date"], "left")
    agg = joined.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_bar").isNull()).cast("bigint").alias("n_no_bar"),
        F.count_if(F.col("_bar") & F.col("_null")).cast("bigint").alias("n_null_bar"),
    )
    return agg.withColumn("fill_share", (F.col("n_no_bar") + F.col("n_null_bar")) / F.col("n_rows"))


def stale_listings(stocks: DataFrame, calendar: DataFrame, max_gap: int = 10) -> DataFrame:
    """Tickers whose last real bar (non-NULL Close) is over ``max_gap`` trading days before the calendar's end."""
    cal = F.broadcast(_calendar_with_last(calendar))
    rows = stocks.join(cal, "Date").withColumn(
        "_last_bar", F.max(F.when(F.col("Close").isNotNull(), F.col("day_no"))).over(Window.partitionBy("Ticker"))
    )
    on_last = F.col("day_no") == F.col("_last_bar")
    per = rows.groupBy("Ticker").agg(
        F.max("_last_bar").alias("_last_bar"),
        F.max("_last").alias("_last"),
        F.max(F.when(on_last, F.col("Date"))).alias("last_bar_date"),
        F.max(F.when(on_last, F.col("Adj_close"))).alias("last_adj_close"),
        F.count_if(F.col("_last_bar").isNull() | (F.col("day_no") > F.col("_last_bar"))).cast("bigint").alias("carried_days"),
    )
    stale = per.where(F.col("_last_bar").isNull() | (F.col("_last") - F.col("_last_bar") > max_gap))
    return stale.select("Ticker", "last_bar_date", "carried_days", "last_adj_close")


def daily_returns(stocks: DataFrame) -> DataFrame:
    """Ticker, Date, Adj_close and the return against the ticker's previous row; null after a price of 0."""
    w = Window.partitionBy("Ticker").orderBy("Date")
    return stocks.select("Ticker", "Date", "Adj_close", (F.try_divide("Adj_close", F.lag("Adj_close").over(w)) - 1).alias("ret"))


def change_return_correlation(pairs: DataFrame, min_pairs: int) -> DataFrame:
    """Per stock, the correlation of ``change`` and ``ret``: null with fewer than ``min_pairs`` pairs or if one of them never varies."""
    agg = pairs.groupBy("ISIN", "Ticker").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("change", "ret").alias("_cov"),
        F.stddev_samp("change").alias("_sc"),
        F.stddev_samp("ret").alias("_sr"),
    )
    # The built-in corr raises an error where a deviation is 0.
    corr = F.try_divide("_cov", F.col("_sc") * F.col("_sr"))
    return agg.select("ISIN", "Ticker", "n_pairs", F.when(F.col("n_pairs") >= min_pairs, corr).alias("corr"))


def short_pnl(spans: DataFrame, returns: DataFrame, trading_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per holder, the estimated result of its shorts: n_isins, position_days, pnl_points, gain_points, loss_points.

    ``spans`` (Holder, ISIN, Ticker, Position, Date, until) hold one position each,
    ``trading_days`` the latest trading day (day_no) of every calendar day. A
    position held on a day with a return earns the ticker's next return. These are
    summed up along each ticker, so that a span takes the difference between two of
    its days instead of a row for each.
    """
    by_day = Window.partitionBy("Ticker").orderBy("day_no")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    earning = returns.where("ret IS NOT NULL").join(F.broadcast(_calendar_with_last(calendar)), "Date").withColumn("_ret", F.lead("ret").over(by_day))
    totals = earning.select(
        "Ticker", F.col("day_no").alias("_first"), F.coalesce(F.lead("day_no").over(by_day) - 1, "_last").alias("_until"),
        F.count("_ret").over(so_far).alias("days"),
        F.sum(F.greatest(-F.coalesce("_ret", F.lit(0.0)), F.lit(0.0))).over(so_far).alias("gain"),
        F.sum(F.least(-F.coalesce("_ret", F.lit(0.0)), F.lit(0.0))).over(so_far).alias("loss"),
    ).withColumn("day_no", F.explode(F.sequence("_first", "_until")))

    def with_totals(rows: DataFrame, day: Column, name: str) -> DataFrame:
        on = F.broadcast(trading_days.select(F.col("Date").alias("_day"), F.col("day_no").alias("_no")))
        ends = totals.select(F.col("Ticker").alias("_ticker"), F.col("day_no").alias("_on"), F.struct("days", "gain", "loss").alias(name))
        dated = rows.join(on, day == F.col("_day"), "left")
        return dated.join(ends, (F.col("Ticker") == F.col("_ticker")) & (F.col("_no") == F.col("_on")), "left").drop("_day", "_no", "_ticker", "_on")

    both = with_totals(with_totals(spans, F.date_sub("Date", 1), "before"), F.col("until"), "then")
    between = {c: F.coalesce(F.col(f"then.{c}"), F.lit(0)) - F.coalesce(F.col(f"before.{c}"), F.lit(0)) for c in ["days", "gain", "loss"]}
    held = both.select("Holder", "ISIN", "Position", *[value.alias(c) for c, value in between.items()]).where("days > 0")
    return held.groupBy("Holder").agg(
        F.count_distinct("ISIN").alias("n_isins"),
        F.sum("days").alias("position_days"),
        F.sum(F.col("Position") * (F.col("gain") + F.col("loss"))).alias("pnl_points"),
        F.sum(F.col("Position") * F.col("gain")).alias("gain_points"),
        F.sum(F.col("Position") * F.col("loss")).alias("loss_points"),
    )


def rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``window`` returns, NULL unless all are present."""
    w = Window.partitionBy("Ticker").orderBy("Date").rowsBetween(-(window - 1), 0)
    full = F.count("ret").over(w) == window
    return returns.select("Ticker", "Date", F.when(full, F.stddev_samp("ret").over(w)).alias("vol_20"))


def market_returns(markets: DataFrame) -> DataFrame:
    """Index return per trading day (one row per day, so a global window is small)."""
    w = Window.orderBy("Date")
    return markets.select("Date", (F.try_divide("Adj_close", F.lag("Adj_close").over(w)) - 1).alias("market_ret"))


def market_relative_returns(returns: DataFrame, markets: DataFrame) -> DataFrame:
    """Stock returns net of the index return of the same day."""
    m = F.broadcast(market_returns(markets))
    return returns.join(m, "Date", "left").select(
        "Ticker", "Date", "ret", "market_ret", (F.col("ret") - F.col("market_ret")).alias("excess")
    )


def stock_bar_violations(rows: DataFrame) -> DataFrame:
    """Rows that would break the stocks key or its non-NULL Adj_close: rule, Ticker, Date, n_rows."""
    per = rows.groupBy("Ticker", "Date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("Adj_close").isNull()).alias("_null")
    )
    dup = per.where(F.col("_n") > 1).select(F.lit("duplicate_key").alias("rule"), "Ticker", "Date", F.col("_n").cast("bigint").alias("n_rows"))
    nul = per.where(F.col("_null") > 0).select(F.lit("null_adj_close").alias("rule"), "Ticker", "Date", F.col("_null").cast("bigint").alias("n_rows"))
    return dup.unionByName(nul)


def ticker_changes(isins: DataFrame, responses: DataFrame, start) -> DataFrame:
    """From which day on which ticker holds for an ISIN: ISIN, Date, Ticker.

    Every lookup that finds a listing on the venue counts from its day (UTC),
    the latest one if there are several; the first holds from ``start`` on.
    """
    lookups = distinct_lookups(responses).join(isins.select(F.col("ISIN").alias("isin")).distinct(), "isin", "left_semi")
    found = lookups.select(F.col("isin").alias("ISIN"), "requested_at", listing_on_venue()["ticker"].alias("Ticker")).where("Ticker IS NOT NULL")
    by_day = found.groupBy("ISIN", F.to_date("requested_at").alias("Date")).agg(F.max_by("Ticker", "requested_at").alias("Ticker"))
    first = F.row_number().over(Window.partitionBy("ISIN").orderBy("Date")) == 1
    return by_day.select("ISIN", F.when(first, F.least(F.lit(start), "Date")).otherwise(F.col("Date")).alias("Date"), "Ticker")


def isin_price_history(changes: DataFrame, prices: DataFrame, calendar: DataFrame, end) -> DataFrame:
    """One price series per ISIN across its ticker changes: ISIN, Date, Ticker, Adj_close, carried.

    Each bar joins the ISINs for which its ticker holds that day. Bars and
    ticker changes are then events of one series, and every event lasts until
    the next one, so neither prices nor tickers are joined day by day.
    """
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    periods = changes.select("ISIN", "Ticker", F.col("Date").alias("since"), F.lead("Date").over(by_day).alias("until"))
    bars = prices.where("Adj_close IS NOT NULL").join(F.broadcast(calendar.select("Date")), "Date").select("Ticker", "Date", "Adj_close")
    priced = bars.join(periods, "Ticker").where("Date >= since AND (until IS NULL OR Date < until)").select("ISIN", "Date", "Adj_close")
    events = priced.unionByName(changes, allowMissingColumns=True)
    events = events.groupBy("ISIN", "Date").agg(F.max("Adj_close").alias("price"), F.max("Ticker").alias("ticker"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    events = events.select(
        "ISIN", "price", F.col("Date").alias("since"), F.coalesce(F.date_sub(F.lead("Date").over(by_day), 1), F.lit(end)).alias("last"),
        F.last("ticker", ignorenulls=True).over(so_far).alias("Ticker"), F.last("price", ignorenulls=True).over(so_far).alias("Adj_close"))
    days = events.where("Adj_close IS NOT NULL AND since <= last").select("*", F.explode(F.sequence("since", "last")).alias("Date"))
    carried = F.col("price").isNull() | (F.col("Date") > F.col("since"))
    return days.join(F.broadcast(calendar.select("Date")), "Date").select("ISIN", "Date", "Ticker", "Adj_close", carried.alias("carried"))
