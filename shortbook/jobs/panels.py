"""Jobs on the daily positions panel and its statistics. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortbook.config import END, LOAD_TIME, START
from shortbook.jobs.cleaning import RECORDS_SQL, clean_initial, cleaned_records
from shortbook.jobs.inputs import Inputs
from shortbook.operators import holders as H
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.operators import statistics as S
from shortbook.operators import quality as Q


def mean_same_day(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Day mean of each holder's disclosures for one ISIN on one day."""
    return P.mean_same_day(cleaned_records(spark, folder, start, end))


def flag_position_changes(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Cover and increase flags of every record day of every series."""
    return P.flag_position_changes(cleaned_records(spark, folder, start, end), end)


def positions_panel(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """The dense daily positions panel."""
    return P.positions_panel(cleaned_records(spark, folder, start, end), end)


def daily_statistics(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per day: holders short, stocks shorted, covers and increases (the sta_records table)."""
    changes = P.flag_position_changes(cleaned_records(spark, folder, start, end), end)
    return S.daily_statistics_from_changes(changes, end).select(*S.STAT_COLUMNS)


def daily_statistics_unmerged(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Daily statistics straight from the published holder names (no folding or merging)."""
    records, _ = R.clean_records(Inputs(spark, folder).typed, start, end, fold=False, merge=False)
    changes = P.flag_position_changes(records, end)
    return S.daily_statistics_from_changes(changes, end).select(*S.STAT_COLUMNS)


def approx_daily_statistics(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Daily statistics with sketch estimates of distinct holders and stocks."""
    # Spark sorts the rows of a task that makes sketches of more than 128 days, so few months may meet in one.
    months = (end.year - start.year + 1) * 12
    return S.approx_daily_statistics(P.dealt_panel(cleaned_records(spark, folder, start, end), end, months=1, partitions=2 * months)).select(*S.STAT_COLUMNS)


def monthly_statistics(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Monthly summary of the daily statistics."""
    return S.monthly_statistics(daily_statistics(spark, folder, start, end))


def holder_activity_daily(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per holder and day: open positions, covers and increases."""
    return S.holder_activity_daily(P.dealt_panel(cleaned_records(spark, folder, start, end), end, "Holder"))


def holder_concentration(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per stock and day: how concentrated short interest is among holders."""
    return S.holder_concentration(P.dealt_panel(cleaned_records(spark, folder, start, end), end, "ISIN"))


def short_interest_daily(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per stock and day: total disclosed short interest and holder count."""
    return S.short_interest_daily(P.dealt_panel(cleaned_records(spark, folder, start, end), end, "ISIN"))


def short_interest_rollup(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Open position-days by issuer country and year with subtotals."""
    return S.short_interest_rollup(positions_panel(spark, folder, start, end))


def top_holders_by_stock(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """The five largest short holders of each stock on the last day."""
    last_day = P.panel_on_day(cleaned_records(spark, folder, start, end), end)
    return S.top_holders_by_stock(last_day, end)


def position_spells(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Each holding spell of each series: start, end, length, peak, still open."""
    return P.position_spells(cleaned_records(spark, folder, start, end), end)


def new_short_series_monthly(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per month: new series, new holders and newly shorted ISINs."""
    return S.new_short_series_monthly(cleaned_records(spark, folder, start, end))


def holder_profiles(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """One profile per stored holder."""
    typed = Inputs(spark, folder).typed
    records, counts = R.clean_records(typed, start, end)
    holders = R.build_holders(records, load_time)
    return S.holder_profiles(records, holders, H.canonical_holder_map(counts))


def implausible_positions(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME, limit: float = 10.0) -> DataFrame:
    """Records whose position stays implausibly large after the repair."""
    return Q.implausible_positions(clean_initial(spark, folder, start, end, load_time), limit)


def approx_position_quantiles(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Per ISIN: approximate median and 90th percentile of record positions."""
    return S.approx_position_quantiles(cleaned_records(spark, folder, start, end))


def approx_heavy_holders(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """The ten holders with the most records."""
    return S.heavy_holders(cleaned_records(spark, folder, start, end))


# Reference SQL (DuckDB dialect) for the tests: the panel written the way its
# rules read, with a daily series per holder and ISIN and plain aggregates.

MEAN_SAME_DAY_SQL = "WITH " + RECORDS_SQL + """
SELECT Holder, ISIN, Date,
       sum(CAST(round(Position * 1000000) AS BIGINT)) / (count(*) * 1000000.0) AS Position,
       count(*) AS n_records
FROM records GROUP BY Holder, ISIN, Date"""

# Day means with their flags and the next record day of the series.
FLAGGED_DAYS_SQL = RECORDS_SQL + """,
day_means AS (
  SELECT Holder, ISIN, Date,
         sum(CAST(round(Position * 1000000) AS BIGINT)) / (count(*) * 1000000.0) AS Position
  FROM records WHERE Date <= DATE '2026-12-31' GROUP BY Holder, ISIN, Date),
flagged AS (
  SELECT Holder, ISIN, Date, Position,
         lag(Position) OVER w AS prev_position,
         lead(Date) OVER w AS next_date
  FROM day_means WINDOW w AS (PARTITION BY Holder, ISIN ORDER BY Date))"""

FLAG_POSITION_CHANGES_SQL = "WITH " + FLAGGED_DAYS_SQL + """
SELECT Holder, ISIN, Date, Position, prev_position,
       CAST(CASE WHEN prev_position IS NOT NULL AND Position < prev_position THEN 1 ELSE 0 END AS INT) AS Covering,
       CAST(CASE WHEN prev_position IS NULL OR Position > prev_position THEN 1 ELSE 0 END AS INT) AS Increase
FROM flagged"""

PANEL_SQL = FLAGGED_DAYS_SQL + """,
days AS (
  SELECT f.*, CAST(d.day AS DATE) AS day
  FROM flagged f, LATERAL (SELECT unnest(generate_series(f.Date,
       coalesce(f.next_date - 1, DATE '2026-12-31'), INTERVAL 1 DAY)) AS day) d),
panel AS (
  SELECT day AS Date, Holder, ISIN, Position,
         CAST(CASE WHEN day = Date AND prev_position IS NOT NULL AND Position < prev_position THEN 1 ELSE 0 END AS INT) AS Covering,
         CAST(CASE WHEN day = Date AND (prev_position IS NULL OR Position > prev_position) THEN 1 ELSE 0 END AS INT) AS Increase
  FROM days)"""

POSITIONS_PANEL_SQL = "WITH " + PANEL_SQL + "\nSELECT * FROM panel"

DAILY_STATISTICS_SQL = "WITH " + PANEL_SQL + """
SELECT Date, count(DISTINCT Holder) AS num_Holder, count(DISTINCT ISIN) AS num_ISIN,
       CAST(sum(Covering) AS BIGINT) AS num_Coverring, CAST(sum(Increase) AS BIGINT) AS num_Increase
FROM panel WHERE Position > 0 GROUP BY Date"""

SHORT_INTEREST_DAILY_SQL = "WITH " + PANEL_SQL + """
SELECT ISIN, Date, sum(Position) AS total_position, count(*) AS n_holders, max(Position) AS max_position
FROM panel WHERE Position > 0 GROUP BY ISIN, Date"""

TOP_HOLDERS_BY_STOCK_SQL = "WITH " + PANEL_SQL + """
SELECT * FROM (
  SELECT ISIN, CAST(row_number() OVER (PARTITION BY ISIN ORDER BY Position DESC, Holder) AS INT) AS rank, Holder, Position
  FROM panel WHERE Date = DATE '2026-12-31' AND Position > 0)
WHERE rank <= 5"""

POSITION_SPELLS_SQL = "WITH " + PANEL_SQL + """,
open_days AS (
  SELECT Holder, ISIN, Date, Position,
         Date - CAST(row_number() OVER (PARTITION BY Holder, ISIN ORDER BY Date) AS INT) AS island
  FROM panel WHERE Position > 0)
SELECT Holder, ISIN, min(Date) AS spell_start, max(Date) AS spell_end, count(*) AS days,
       max(Position) AS max_position, max(Date) = DATE '2026-12-31' AS still_open
FROM open_days GROUP BY Holder, ISIN, island"""

HOLDER_ACTIVITY_DAILY_SQL = "WITH " + PANEL_SQL + """
SELECT Holder, Date, count(*) FILTER (WHERE Position > 0) AS n_open,
       CAST(sum(Covering) AS BIGINT) AS n_covers, CAST(sum(Increase) AS BIGINT) AS n_increases
FROM panel GROUP BY Holder, Date"""

HOLDER_CONCENTRATION_SQL = "WITH " + PANEL_SQL + """
SELECT ISIN, Date, count(*) AS n_holders,
       sum(Position * Position) / (sum(Position) * sum(Position)) AS hhi,
       max(Position) / sum(Position) AS top_share
FROM panel WHERE Position > 0 GROUP BY ISIN, Date"""

SHORT_INTEREST_ROLLUP_SQL = "WITH " + PANEL_SQL + """
SELECT CAST(CASE grouping(country, year) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       country, CAST(year AS INT) AS year, count(*) AS position_days,
       count(DISTINCT Holder) AS n_holders, count(DISTINCT ISIN) AS n_isins
FROM (SELECT substr(ISIN, 1, 2) AS country, year(Date) AS year, Holder, ISIN FROM panel WHERE Position > 0)
GROUP BY ROLLUP (country, year)"""

MONTHLY_STATISTICS_SQL = "WITH " + PANEL_SQL + """,
daily AS (
  SELECT Date, count(DISTINCT Holder) AS num_Holder, count(DISTINCT ISIN) AS num_ISIN,
         sum(Covering) AS num_Coverring, sum(Increase) AS num_Increase
  FROM panel WHERE Position > 0 GROUP BY Date)
SELECT CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS days, avg(num_Holder) AS avg_holders,
       max(num_Holder) AS max_holders, avg(num_ISIN) AS avg_isins,
       CAST(sum(num_Coverring) AS BIGINT) AS covers, CAST(sum(num_Increase) AS BIGINT) AS increases
FROM daily GROUP BY 1"""

NEW_SHORT_SERIES_MONTHLY_SQL = "WITH " + RECORDS_SQL + """,
s AS (SELECT CAST(date_trunc('month', min(Date)) AS DATE) AS month FROM records GROUP BY Holder, ISIN),
h AS (SELECT CAST(date_trunc('month', min(Date)) AS DATE) AS month FROM records GROUP BY Holder),
i AS (SELECT CAST(date_trunc('month', min(Date)) AS DATE) AS month FROM records GROUP BY ISIN)
SELECT s.month, s.new_series, coalesce(h.n, 0) AS new_holders, coalesce(i.n, 0) AS new_isins
FROM (SELECT month, count(*) AS new_series FROM s GROUP BY month) s
LEFT JOIN (SELECT month, count(*) AS n FROM h GROUP BY month) h ON h.month = s.month
LEFT JOIN (SELECT month, count(*) AS n FROM i GROUP BY month) i ON i.month = s.month"""

IMPLAUSIBLE_POSITIONS_SQL = "WITH " + RECORDS_SQL + """,
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY Date, Holder, ISIN, Issuer, Position) AS BIGINT) AS ID_record, *
  FROM records)
SELECT ID_record, Holder, ISIN, Date, Position FROM numbered WHERE Position > 10"""
