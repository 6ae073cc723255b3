"""Jobs on issuers, prices and their link to short interest. Each takes (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import END, LOAD_TIME, START, materialize
from shortbook.jobs.cleaning import TYPED_ROWS_SQL, cleaned_records
from shortbook.jobs.inputs import Inputs
from shortbook.operators import issuers as I
from shortbook.operators import model as MD
from shortbook.operators import positions as P
from shortbook.operators import prices as PR
from shortbook.operators import records as R
from shortbook.operators import statistics as S
from shortbook.sources import mapping as MP
from shortbook.sources import market as M


def load_isins(inp: Inputs, start, end) -> DataFrame:
    """Distinct ISINs of a load's records (merging holders never changes an ISIN)."""
    return R.prepare_rows(inp.typed, start, end, fold=False).select("ISIN").distinct()


def read_price_bars(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Vendor bars of XETRA listings in range, one per ticker and day, NaN as NULL."""
    return M.read_price_bars(Inputs(spark, folder).bars, start, end)


def load_market_index(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """The markets table: index bars labelled DAX over the load range."""
    return M.load_market_index(Inputs(spark, folder).index, start, end)


def trading_calendar(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Trading days (days with an index bar), numbered in date order."""
    return M.trading_calendar(Inputs(spark, folder).index, start, end)


def flatten_mapping_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per returned listing of every distinct lookup; failed lookups stay visible."""
    return MP.flatten_mapping_responses(Inputs(spark, folder).responses)


def map_isin_to_ticker(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Each disclosed ISIN with its XETRA common-stock ticker and name."""
    inp = Inputs(spark, folder)
    return I.map_isin_to_ticker(load_isins(inp, start, end), inp.responses)


def count_unmapped_isins(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """How many disclosed ISINs the mapping leaves without a ticker."""
    return I.count_unmapped_isins(map_isin_to_ticker(spark, folder, start, end))


def find_failed_tickers(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Mapped tickers without any vendor bar in the load range."""
    inp = Inputs(spark, folder)
    return I.find_failed_tickers(map_isin_to_ticker(spark, folder, start, end), inp.bars, start, end)


def issuers(inp: Inputs, start, end, load_time) -> DataFrame:
    return I.build_issuers(load_isins(inp, start, end), inp.responses, inp.bars, start, end, load_time)


def build_issuers(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """The issuers dimension of a first load."""
    return issuers(Inputs(spark, folder), start, end, load_time)


def shared_tickers(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Tickers that the mapping gives to more than one ISIN."""
    return I.shared_tickers(map_isin_to_ticker(spark, folder, start, end))


def unmapped_isin_impact(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Why issuers lack a priced ticker and how many records each leaves unpriced."""
    inp = Inputs(spark, folder)
    mapped = I.map_isin_to_ticker(load_isins(inp, start, end), inp.responses)
    failed = I.find_failed_tickers(mapped, inp.bars, start, end)
    iss = I.number_issuers(I.null_failed_tickers(mapped, failed), load_time)
    return I.unmapped_isin_impact(iss, inp.responses, failed, cleaned_records(spark, folder, start, end))


class PriceContext:
    """Tickers, bars and calendar of a load, built once per job."""

    def __init__(self, spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME):
        self.inp = Inputs(spark, folder)
        self.start, self.end = start, end
        self.issuers = issuers(self.inp, start, end, load_time)
        self.tickers = I.priced_tickers(self.issuers)
        self.prices = M.read_price_bars(self.inp.bars, start, end)
        self.calendar = M.trading_calendar(self.inp.index, start, end)

    def stocks(self) -> DataFrame:
        return PR.stocks_panel(self.prices, self.tickers, self.calendar)

    def priced(self) -> DataFrame:
        """ISIN and Ticker of the issuers that have a priced ticker."""
        return self.issuers.where(F.col("Ticker").isNotNull()).select("ISIN", "Ticker")

    def markets(self) -> DataFrame:
        return M.load_market_index(self.inp.index, self.start, self.end)


def align_trading_calendar(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Every priced ticker on every trading day, with whether it has a bar."""
    c = PriceContext(spark, folder, start, end, load_time)
    return PR.align_trading_calendar(c.prices, c.tickers, c.calendar)


def stocks_panel(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """The stocks table: gap-filled prices of every priced ticker on the trading calendar."""
    return PriceContext(spark, folder, start, end, load_time).stocks()


def daily_returns(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Daily returns of every priced ticker."""
    return PR.daily_returns(stocks_panel(spark, folder, start, end, load_time))


def rolling_volatility(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Twenty-day rolling volatility of daily returns."""
    return PR.rolling_volatility(daily_returns(spark, folder, start, end, load_time))


def market_relative_returns(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Daily returns net of the index return."""
    c = PriceContext(spark, folder, start, end, load_time)
    return PR.market_relative_returns(PR.daily_returns(c.stocks()), c.markets())


def off_calendar_bars(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Bars of priced tickers on non-trading days."""
    c = PriceContext(spark, folder, start, end, load_time)
    return PR.off_calendar_bars(c.prices, c.tickers, c.calendar)


def stale_listings(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Priced tickers whose bars stopped, so their price is only carried."""
    c = PriceContext(spark, folder, start, end, load_time)
    return PR.stale_listings(c.stocks(), c.calendar)


def price_fill_share(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Per ticker, the share of price-panel rows that are filled rather than observed."""
    c = PriceContext(spark, folder, start, end, load_time)
    return PR.price_fill_share(c.stocks(), c.prices)


def validate_constraints(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Vendor bars that would break the stocks key or non-NULL Adj_close if written unchecked."""
    bars = Inputs(spark, folder).bars
    rows = bars.where(F.col("Symbol").endswith(".DE") & F.col("Date").between(F.lit(start), F.lit(end))).select(
        F.expr("substring(Symbol, 1, length(Symbol) - 3)").alias("Ticker"), "Date", M.nan_to_null("Adj_close")
    )
    return PR.stock_bar_violations(rows)


# Short interest next to prices.


def _short_interest(spark, folder, start, end, priced: DataFrame | None = None) -> DataFrame:
    """Short interest per stock and day; with ``priced``, only for those ISINs.

    Restricting the records to priced ISINs before the panel is built keeps
    the dense rows of stocks without prices from ever being generated.
    """
    records = cleaned_records(spark, folder, start, end)
    if priced is not None:
        records = records.join(priced.select("ISIN").distinct(), "ISIN", "left_semi")
    return S.short_interest_daily(P.dealt_panel(records, end, "ISIN"))


def with_prices(short_interest: DataFrame, issuers_df: DataFrame, stocks: DataFrame) -> DataFrame:
    priced = issuers_df.where(F.col("Ticker").isNotNull()).select("ISIN", "Ticker")
    return (
        short_interest.join(priced, "ISIN")
        .join(stocks.select("Ticker", "Date", "Adj_close"), ["Ticker", "Date"])
        .select("ISIN", "Ticker", "Date", "total_position", "n_holders", "Adj_close")
    )


def short_interest_with_prices(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Each stock's daily short interest next to its price on trading days."""
    c = PriceContext(spark, folder, start, end, load_time)
    return with_prices(_short_interest(spark, folder, start, end, c.priced()), c.issuers, c.stocks())


def _numbered_stocks(stocks: DataFrame, calendar: DataFrame) -> DataFrame:
    return stocks.join(F.broadcast(calendar), "Date")


def short_squeeze_screen(
    spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME,
    min_total: float = 3.0, min_rise: float = 0.25, lookback: int = 20,
) -> DataFrame:
    """Heavily shorted stocks whose price rose sharply over the last 20 trading days."""
    c = PriceContext(spark, folder, start, end, load_time)
    stocks = _numbered_stocks(c.stocks(), c.calendar)
    past = stocks.select("Ticker", (F.col("day_no") + lookback).alias("day_no"), F.col("Adj_close").alias("_past"))
    rise = stocks.join(past, ["Ticker", "day_no"], "left").select(
        "Ticker", "Date", (F.try_divide("Adj_close", "_past") - 1).alias("rise_20")
    )
    sip = with_prices(_short_interest(spark, folder, start, end, c.priced()).where(F.col("total_position") >= min_total), c.issuers, c.stocks())
    return sip.join(rise, ["Ticker", "Date"]).where(F.col("rise_20") >= min_rise).select(
        "ISIN", "Ticker", "Date", "total_position", "n_holders", "rise_20"
    )


def last_trading_day_map(calendar: DataFrame, start, end) -> DataFrame:
    """Every calendar day of the range with the day_no of the latest trading day on or before it.

    One row per calendar day, so it is broadcast to date-align events.
    """
    w = Window.orderBy("Date")
    spans = calendar.select(
        "day_no", "Date", F.coalesce(F.date_sub(F.lead("Date").over(w), 1), F.lit(end).cast("date")).alias("_until")
    )
    return spans.select("day_no", F.explode(F.sequence("Date", "_until")).alias("Date"))


def change_event_returns(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME, horizon: int = 20) -> DataFrame:
    """Price move over the 20 trading days after each cover or increase."""
    c = PriceContext(spark, folder, start, end, load_time)
    flags = P.flag_position_changes(cleaned_records(spark, folder, start, end), end)
    events = flags.where((F.col("Covering") == 1) | (F.col("Increase") == 1)).select(
        "Holder", "ISIN", "Date", F.when(F.col("Covering") == 1, "cover").otherwise("increase").alias("event")
    )
    priced = c.issuers.where(F.col("Ticker").isNotNull()).select("ISIN", "Ticker")
    aligned = events.join(priced, "ISIN").join(F.broadcast(last_trading_day_map(c.calendar, start, end)), "Date", "left")
    stocks = _numbered_stocks(c.stocks(), c.calendar).select("Ticker", "day_no", "Adj_close")
    base = stocks.select("Ticker", "day_no", F.col("Adj_close").alias("_base"))
    target = stocks.select("Ticker", (F.col("day_no") - horizon).alias("day_no"), F.col("Adj_close").alias("_target"))
    joined = aligned.join(base, ["Ticker", "day_no"], "left").join(target, ["Ticker", "day_no"], "left")
    return joined.select(
        "Holder", "ISIN", "Date", "event", "Ticker",
        (F.try_divide("_target", "_base") - 1).alias("ret_20"),
    )


def short_change_return_correlation(
    spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME, min_pairs: int = 30
) -> DataFrame:
    """Per stock, the correlation of day-to-day short-interest changes with daily returns."""
    c = PriceContext(spark, folder, start, end, load_time)
    returns = PR.daily_returns(c.stocks())
    priced = c.issuers.where(F.col("Ticker").isNotNull()).select("ISIN", "Ticker")
    si = _short_interest(spark, folder, start, end, priced).select("ISIN", "Date", "total_position")
    rows = returns.join(priced, "Ticker").join(si, ["ISIN", "Date"], "left").withColumn(
        "_total", F.coalesce("total_position", F.lit(0.0))
    )
    w = Window.partitionBy("ISIN").orderBy("Date")
    pairs = rows.withColumn("change", F.col("_total") - F.lag("_total").over(w)).where(
        F.col("change").isNotNull() & F.col("ret").isNotNull()
    )
    return PR.change_return_correlation(pairs, min_pairs)


def most_shorted_latest(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME, k: int = 20) -> DataFrame:
    """The 20 stocks with the largest disclosed short interest on the last day."""
    inp = Inputs(spark, folder)
    last_day = P.panel_on_day(cleaned_records(spark, folder, start, end), end)
    return S.most_shorted_latest(S.short_interest_daily(last_day), issuers(inp, start, end, load_time), end, k)


def holder_short_pnl(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Estimated profit or loss of each holder's disclosed short positions.

    On each trading day a short of p percent of an issuer's shares, held
    since the previous trading day, gains p x (-return) percentage points of
    the issuer's market value. Per holder: priced stocks, position-days and
    the summed estimate (``pnl_points``), split into gains and losses.
    """
    c = PriceContext(spark, folder, start, end, load_time)
    priced = c.priced()
    records = cleaned_records(spark, folder, start, end).join(priced.select("ISIN").distinct(), "ISIN", "left_semi")
    spans = P.position_spans(records, end).where(F.col("Position") > 0).join(priced, "ISIN")
    return PR.short_pnl(spans, PR.daily_returns(c.stocks()), last_trading_day_map(c.calendar, start, end), c.calendar)


# Reference SQL (DuckDB dialect) for the tests.

# Vendor bars of the venue in the load range, one per ticker and day, NaN as NULL.
PRICE_BARS_SQL = """
price_rows AS (
  SELECT DISTINCT Date,
    CASE WHEN isnan(High) THEN NULL ELSE High END AS High,
    CASE WHEN isnan(Low) THEN NULL ELSE Low END AS Low,
    CASE WHEN isnan(Open) THEN NULL ELSE Open END AS Open,
    CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close,
    CASE WHEN isnan(Volume) THEN NULL ELSE Volume END AS Volume,
    CASE WHEN isnan(Adj_close) THEN NULL ELSE Adj_close END AS Adj_close,
    left(Symbol, length(Symbol) - 3) AS Ticker
  FROM price_bars
  WHERE Symbol LIKE '%.DE' AND Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31')"""

READ_PRICE_BARS_SQL = "WITH " + PRICE_BARS_SQL + "\nSELECT * FROM price_rows"

LOAD_MARKET_INDEX_SQL = """
SELECT DISTINCT Date,
  CASE WHEN isnan(High) THEN NULL ELSE High END AS High,
  CASE WHEN isnan(Low) THEN NULL ELSE Low END AS Low,
  CASE WHEN isnan(Open) THEN NULL ELSE Open END AS Open,
  CASE WHEN isnan(Close) THEN NULL ELSE Close END AS Close,
  CASE WHEN isnan(Volume) THEN NULL ELSE Volume END AS Volume,
  CASE WHEN isnan(Adj_close) THEN NULL ELSE Adj_close END AS Adj_close,
  'DAX' AS Ticker
FROM index_bars
WHERE Symbol = '^GDAXI' AND Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'"""

CALENDAR_SQL = """
calendar AS (
  SELECT Date, CAST(row_number() OVER (ORDER BY Date) AS INT) AS day_no
  FROM (SELECT DISTINCT Date FROM index_bars
        WHERE Symbol = '^GDAXI' AND Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'))"""

TRADING_CALENDAR_SQL = "WITH " + CALENDAR_SQL + "\nSELECT * FROM calendar"

# ISINs of the load, their latest lookup and the first XETRA common-stock listing.
MAPPED_SQL = """
load_isins AS (
  SELECT DISTINCT ISIN FROM typed WHERE Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'),
latest AS (SELECT isin, arg_max(data, requested_at) AS data FROM mapping_responses GROUP BY isin),
hits AS (
  SELECT isin, list_filter(data, lambda x: x.exch_code = 'GY' AND x.security_type = 'Common Stock')[1] AS hit FROM latest),
mapped AS (
  SELECT i.ISIN, h.hit.ticker AS Ticker, h.hit.name AS Name FROM load_isins i LEFT JOIN hits h ON i.ISIN = h.isin),
failed AS (
  SELECT DISTINCT Ticker FROM mapped m WHERE Ticker IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM price_bars b WHERE b.Symbol = m.Ticker || '.DE'
      AND b.Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31')),
issuers AS (
  SELECT CAST(row_number() OVER (ORDER BY ISIN) AS BIGINT) AS ID_issuer, ISIN,
         CASE WHEN Ticker IN (SELECT Ticker FROM failed) THEN NULL ELSE Ticker END AS Ticker, Name,
         TIMESTAMP '2027-01-01 00:00:00' AS Update_time
  FROM mapped)"""

MAP_ISIN_TO_TICKER_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + "\nSELECT * FROM mapped"

BUILD_ISSUERS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + "\nSELECT * FROM issuers"

# Every priced ticker on every trading day, then the running Adj_close from its first usable bar.
STOCKS_SQL = (
    "typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + "," + PRICE_BARS_SQL + "," + CALENDAR_SQL + """,
grid AS (
  SELECT t.Ticker, c.Date, c.day_no
  FROM (SELECT DISTINCT Ticker FROM issuers WHERE Ticker IS NOT NULL) t,
       LATERAL (SELECT unnest(range(1, (SELECT max(day_no) FROM calendar) + 1)) AS day_no) n
       JOIN calendar c ON c.day_no = n.day_no),
laid AS (
  SELECT g.Ticker, g.Date, g.day_no, b.High, b.Low, b.Open, b.Close, b.Volume,
         last_value(b.Adj_close IGNORE NULLS) OVER (PARTITION BY g.Ticker ORDER BY g.day_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Adj_close
  FROM grid g LEFT JOIN price_rows b ON b.Ticker = g.Ticker AND b.Date = g.Date),
stocks AS (
  SELECT Date, High, Low, Open, Close, Volume, Adj_close, Ticker FROM laid WHERE Adj_close IS NOT NULL)"""
)

STOCKS_PANEL_SQL = "WITH " + STOCKS_SQL + "\nSELECT * FROM stocks"

DAILY_RETURNS_SQL = "WITH " + STOCKS_SQL + """
SELECT Ticker, Date, Adj_close, Adj_close / lag(Adj_close) OVER (PARTITION BY Ticker ORDER BY Date) - 1 AS ret
FROM stocks"""


def cover_likelihood_model(
    spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME,
    cutoff=dt.date(2022, 1, 1), horizon: int = 20,
) -> DataFrame:
    """Probability that an open short is covered within 20 trading days, for held-out events.

    A logistic regression is fitted on the open record days before
    ``cutoff`` and scored on those from ``cutoff`` on; the output holds each
    held-out event with its observed label and predicted probability.
    """
    c = PriceContext(spark, folder, start, end, load_time)
    flags = P.flag_position_changes(cleaned_records(spark, folder, start, end), end)
    priced = c.issuers.where(F.col("Ticker").isNotNull()).select("ISIN", "Ticker")
    samples = MD.cover_samples(flags, priced, c.stocks(), c.calendar, last_trading_day_map(c.calendar, start, end), horizon)
    # The optimiser passes over the samples many times: stage them once.
    return MD.fit_and_score(materialize(samples, "cover-samples"), cutoff).drop("rawPrediction")

FIND_FAILED_TICKERS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + "\nSELECT Ticker FROM failed"

COUNT_UNMAPPED_ISINS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + """
SELECT count(*) AS n_isins, count(*) FILTER (WHERE Ticker IS NULL) AS n_unmapped FROM mapped"""

SHARED_TICKERS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + ")," + MAPPED_SQL + """
SELECT Ticker, list_sort(list(DISTINCT ISIN)) AS isins, count(DISTINCT ISIN) AS n_isins
FROM mapped WHERE Ticker IS NOT NULL GROUP BY Ticker HAVING count(DISTINCT ISIN) >= 2"""

OFF_CALENDAR_BARS_SQL = "WITH " + STOCKS_SQL + """
SELECT b.Ticker, b.Date, CAST(isodow(b.Date) AS INT) AS weekday, b.Adj_close
FROM price_rows b
WHERE b.Ticker IN (SELECT Ticker FROM issuers WHERE Ticker IS NOT NULL)
  AND b.Date NOT IN (SELECT Date FROM calendar)"""

ROLLING_VOLATILITY_SQL = "WITH " + STOCKS_SQL + """,
r AS (SELECT Ticker, Date, Adj_close / lag(Adj_close) OVER (PARTITION BY Ticker ORDER BY Date) - 1 AS ret FROM stocks)
SELECT Ticker, Date,
       CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol_20
FROM r WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

ALIGN_TRADING_CALENDAR_SQL = "WITH " + STOCKS_SQL + """
SELECT g.Ticker, g.Date, b.Ticker IS NOT NULL AS has_bar, b.Adj_close
FROM grid g LEFT JOIN price_rows b ON b.Ticker = g.Ticker AND b.Date = g.Date"""
