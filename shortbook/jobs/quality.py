"""Data-quality jobs on landed files. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortbook.jobs.cleaning import TYPED_ROWS_SQL
from shortbook.jobs.inputs import Inputs
from shortbook.operators import quality as Q


def late_disclosures(spark: SparkSession, folder: str, grace_days: int = 7) -> DataFrame:
    """Disclosures published over a week after their position day."""
    return Q.late_disclosures(Inputs(spark, folder).typed, grace_days)


def repeated_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Disclosures delivered more than once."""
    return Q.repeated_disclosures(Inputs(spark, folder).typed)


def invalid_isins(spark: SparkSession, folder: str) -> DataFrame:
    """Published ISINs that are malformed or fail the check digit."""
    return Q.invalid_isins(Inputs(spark, folder).raw)


def file_coverage(spark: SparkSession, folder: str, grace_days: int = 7) -> DataFrame:
    """Per landed file: range, overlap or gap with the previous file, rows, valid and late rows."""
    inp = Inputs(spark, folder)
    typed = inp.typed
    return Q.file_coverage(inp.raw, typed, Q.late_disclosures(typed, grace_days))


def issuer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISIN, the issuer names it is published under and the usual one."""
    return Q.issuer_name_variants(Inputs(spark, folder).typed)


# Reference SQL (DuckDB dialect) for the tests.

LATE_DISCLOSURES_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + r"""),
ranged AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '^shortposition_([0-9]{8})_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)
         AS range_start
  FROM typed)
SELECT Holder, ISIN, Date, source_file, range_start, CAST(range_start - Date AS INT) AS days_late
FROM ranged WHERE range_start - Date > 7"""

REPEATED_DISCLOSURES_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + """)
SELECT Holder, Issuer, ISIN, Position, Date, count(*) AS n_copies, count(DISTINCT source_file) AS n_files,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM typed GROUP BY Holder, Issuer, ISIN, Position, Date HAVING count(*) > 1"""

ISSUER_NAME_VARIANTS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + """),
names AS (SELECT ISIN, Issuer, count(*) AS n FROM typed GROUP BY ISIN, Issuer)
SELECT ISIN, CAST(sum(n) AS BIGINT) AS n_rows, arg_min(Issuer, (-n, Issuer)) AS issuer_name,
       list_sort(list(Issuer)) AS variants, count(*) AS n_variants
FROM names GROUP BY ISIN"""

FILE_COVERAGE_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + r"""),
files AS (
  SELECT source_file,
         CAST(strptime(regexp_extract(source_file, '^shortposition_([0-9]{8})_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS range_start,
         CAST(strptime(regexp_extract(source_file, '^shortposition_([0-9]{8})_([0-9]{8})\.csv$', 2), '%Y%m%d') AS DATE) AS range_end,
         min(fetched_at) AS fetched_at, count(*) AS n_rows
  FROM disclosures WHERE regexp_full_match(source_file, 'shortposition_[0-9]{8}_[0-9]{8}\.csv')
  GROUP BY source_file),
valid AS (SELECT source_file, count(*) AS n FROM typed GROUP BY source_file),
late AS (
  SELECT t.source_file, count(*) AS n FROM typed t JOIN files f USING (source_file)
  WHERE f.range_start - t.Date > 7 GROUP BY t.source_file),
ordered AS (
  SELECT f.*, lag(range_end) OVER (ORDER BY range_start, source_file) AS prev_end FROM files f)
SELECT o.source_file, o.range_start, o.range_end, o.fetched_at, o.n_rows,
       coalesce(v.n, 0) AS n_valid, coalesce(l.n, 0) AS n_late,
       coalesce(o.range_start <= o.prev_end, false) AS overlaps_previous,
       CAST(CASE WHEN o.prev_end IS NULL OR o.range_start - o.prev_end - 1 < 0 THEN 0
                 ELSE o.range_start - o.prev_end - 1 END AS INT) AS gap_days
FROM ordered o LEFT JOIN valid v USING (source_file) LEFT JOIN late l USING (source_file)"""
