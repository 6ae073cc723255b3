"""Studies of short interest over time and against prices. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import END, LOAD_TIME, START
from shortbook.jobs.cleaning import cleaned_records
from shortbook.jobs.inputs import Inputs
from shortbook.jobs.market import BUILD_ISSUERS_SQL, STOCKS_PANEL_SQL, TRADING_CALENDAR_SQL, PriceContext, load_isins
from shortbook.jobs.panels import POSITION_SPELLS_SQL, POSITIONS_PANEL_SQL, SHORT_INTEREST_DAILY_SQL
from shortbook.operators import positions as P
from shortbook.operators import prices as PR
from shortbook.operators import revisions as RV
from shortbook.operators import studies as ST
from shortbook.sources import market as M


def short_interest_backtest(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Whether heavily shorted stocks do worse: monthly returns of stocks grouped by disclosed short interest."""
    c = PriceContext(spark, folder, start, end, load_time)
    days = ST.month_ends(c.calendar)
    totals = ST.short_interest_on(cleaned_records(spark, folder, start, end), days, end)
    return ST.short_interest_backtest(totals, c.issuers, c.stocks(), days)


def new_short_waves(spark: SparkSession, folder: str, start=START, end=END, gap: int = 7) -> DataFrame:
    """Openings of short positions in one stock that follow each other within days."""
    return ST.new_short_waves(cleaned_records(spark, folder, start, end), end, gap)


def isin_price_history(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """One unbroken daily price series per disclosed ISIN, whatever its ticker was at the time."""
    inp = Inputs(spark, folder)
    changes = PR.ticker_changes(load_isins(inp, start, end), inp.responses, start)
    return PR.isin_price_history(changes, M.read_price_bars(inp.bars, start, end), M.trading_calendar(inp.index, start, end), end)


def short_interest_revisions(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """What was known about each stock's short interest at every past download, so that studies use no later knowledge."""
    inp = Inputs(spark, folder)
    moments = inp.raw.select(F.col("fetched_at").alias("known")).distinct()
    return RV.short_interest_revisions(RV.known_records(inp.typed, start, end), moments, start, end)


def portfolio_classes(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Every holder with open positions on the last day, and the first holder that is short the same stocks."""
    last_day = P.panel_on_day(cleaned_records(spark, folder, start, end), end)
    return ST.portfolio_classes(last_day.where("Position > 0"))


def similar_portfolios(spark: SparkSession, folder: str, start=START, end=END, least_percent: int = 50) -> DataFrame:
    """Portfolios that share at least half of their stocks on the last day, each named by its first holder."""
    return ST.similar_portfolios(portfolio_classes(spark, folder, start, end), least_percent)


SHORT_INTEREST_BACKTEST_SQL = f"""
WITH days AS (SELECT max(Date) AS Date FROM ({TRADING_CALENDAR_SQL}) GROUP BY date_trunc('month', Date)),
prices AS (
  SELECT Ticker, Date, Adj_close, lead(Adj_close) OVER (PARTITION BY Ticker ORDER BY Date) AS ahead
  FROM ({STOCKS_PANEL_SQL}) WHERE Date IN (SELECT Date FROM days)),
signals AS (
  SELECT p.Date, i.ISIN, ahead / Adj_close - 1 AS ret, coalesce(round(s.total_position, 6), 0) AS signal
  FROM prices p JOIN ({BUILD_ISSUERS_SQL}) i ON i.Ticker = p.Ticker
  LEFT JOIN ({SHORT_INTEREST_DAILY_SQL}) s ON s.ISIN = i.ISIN AND s.Date = p.Date
  WHERE Adj_close <> 0 AND ahead IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Date, signal > 0 ORDER BY signal, ISIN) - 1 AS r,
         count(*) OVER (PARTITION BY Date, signal > 0) AS n FROM signals)
SELECT Date, CASE WHEN signal > 0 THEN 1 + 5 * r // n ELSE 0 END AS bucket,
       count(*) AS n_stocks, avg(signal) AS avg_signal, avg(ret) AS avg_ret
FROM ranked GROUP BY ALL
"""

NEW_SHORT_WAVES_SQL = f"""
WITH openings AS (
  SELECT s.ISIN, s.Holder, s.spell_start AS day, p.Position
  FROM ({POSITION_SPELLS_SQL}) s JOIN ({POSITIONS_PANEL_SQL}) p ON p.Holder = s.Holder AND p.ISIN = s.ISIN AND p.Date = s.spell_start),
marked AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY ISIN ORDER BY day, Holder) > 7, true) AS starts FROM openings),
numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY ISIN ORDER BY day, Holder ROWS UNBOUNDED PRECEDING) AS wave FROM marked)
SELECT ISIN, min(day) AS wave_start, max(day) AS wave_end, count(*) AS n_openings,
       count(DISTINCT Holder) AS n_holders, sum(Position) AS opened_position
FROM numbered GROUP BY ISIN, wave
"""

PORTFOLIO_CLASSES_SQL = f"""
SELECT Holder, min(Holder) OVER (PARTITION BY isins) AS like_holder, len(isins) AS n_stocks, isins
FROM (SELECT Holder, list_sort(list(ISIN)) AS isins FROM ({POSITIONS_PANEL_SQL})
      WHERE Date = DATE '2026-12-31' AND Position > 0 GROUP BY Holder)
"""

SIMILAR_PORTFOLIOS_SQL = f"""
WITH own AS (SELECT * FROM ({PORTFOLIO_CLASSES_SQL}) WHERE Holder = like_holder),
pairs AS (
  SELECT a.Holder AS holder_a, b.Holder AS holder_b, len(list_intersect(a.isins, b.isins)) AS n_common, a.n_stocks + b.n_stocks AS n
  FROM own a JOIN own b ON a.Holder < b.Holder)
SELECT holder_a, holder_b, n_common, n_common / (n - n_common) AS similarity FROM pairs WHERE 2 * n_common >= n - n_common
"""
