"""Jobs that read, type and clean disclosures. Each takes (spark, folder).

``folder`` holds the input tables (see :mod:`shortbook.jobs.inputs`); the
other parameters default to a full load of 2012-01-01 to 2026-12-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import END, LOAD_TIME, REPAIR_THRESHOLD, START
from shortbook.functions.parse import parse_position, repair_position
from shortbook.functions.text import fold_ascii
from shortbook.jobs.inputs import Inputs
from shortbook.operators import holders as H
from shortbook.operators import records as R
from shortbook.operators.typos import merge_holder_typos as merge_typos
from shortbook.sources import disclosures as D


def ingest_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid landed row, typed; repeated rows stay repeated."""
    return Inputs(spark, folder).typed


def quarantine_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row that cannot be typed, unchanged, with the first reason it fails."""
    return D.quarantine(Inputs(spark, folder).raw)


def scan_disclosures_range(spark: SparkSession, folder: str, start=dt.date(2020, 6, 30), end=dt.date(2020, 1, 1)) -> DataFrame:
    """Valid rows dated between two days given in either order, both inclusive."""
    return D.scan_range(Inputs(spark, folder).typed, start, end)


def fold_holder_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct published holder name and its ASCII folding."""
    raw = Inputs(spark, folder).raw
    names = raw.where(F.col("Positionsinhaber").isNotNull()).select(F.col("Positionsinhaber").alias("original")).distinct()
    return names.withColumn("folded", fold_ascii(F.col("original")))


def parse_positions(spark: SparkSession, folder: str, threshold: float = REPAIR_THRESHOLD) -> DataFrame:
    """Each distinct published position text, parsed and repaired."""
    raw = Inputs(spark, folder).raw
    texts = raw.where(F.col("Position").isNotNull()).select(F.col("Position").alias("raw_text")).distinct()
    parsed = texts.withColumn("parsed", parse_position(F.col("raw_text")))
    return parsed.select(
        "raw_text",
        "parsed",
        repair_position(F.col("parsed"), threshold).alias("repaired"),
        F.when(F.col("parsed").isNotNull(), F.col("parsed") > F.lit(threshold)).alias("was_repaired"),
    )


def spellings(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    typed = Inputs(spark, folder).typed
    return H.count_spellings(R.prepare_rows(typed, start, end))


def count_holder_spellings(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Rows per folded holder spelling in the load range, with its clean-name and prefix keys."""
    return spellings(spark, folder, start, end)


def canonicalize_by_clean_name(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Spellings that share a clean name, mapped to the most frequent of them."""
    return H.canonicalize_by_clean_name(spellings(spark, folder, start, end))


def canonicalize_by_prefix(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Spellings of prefix blocks that hold a one-off, mapped to the block's most frequent spelling."""
    return H.canonicalize_by_prefix(spellings(spark, folder, start, end))


def merge_holder_typos(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Groups of holder names that differ by single typing errors, named after the most frequent one."""
    return merge_typos(count_holder_spellings(spark, folder, start, end))


def canonical_holder_map(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Every spelling of the load with its canonical name and the rule that chose it."""
    return H.canonical_holder_map(spellings(spark, folder, start, end))


def audit_holder_renames(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Every spelling a first-load rule renamed: rule, old, new."""
    return H.audit_holder_renames(spellings(spark, folder, start, end))


def audit_position_repairs(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Every typed row in range whose position was divided by 100."""
    return R.audit_position_repairs(Inputs(spark, folder).typed, start, end)


def cleaned_records(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Records of a first load without ids (the input of the panel jobs)."""
    records, _ = R.clean_records(Inputs(spark, folder).typed, start, end)
    return records


def clean_initial(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """The records table of a first load."""
    return R.with_record_ids(cleaned_records(spark, folder, start, end), load_time)


def build_holders(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """The holders dimension of a first load."""
    return R.build_holders(cleaned_records(spark, folder, start, end), load_time)


# Reference SQL (DuckDB dialect) over the input tables, used by the tests to
# check the jobs above on the test tables. Each states, independently of the
# Spark plan, what its job returns with the default parameters.


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _fold_sql(expr: str) -> str:
    """The ASCII folding as a SQL expression, from the same letter tables."""
    from shortbook.functions.text import EXPANSIONS, FOLD_FROM, FOLD_TO

    for src, dst in EXPANSIONS.items():
        expr = f"replace({expr}, {_sql_text(src)}, {_sql_text(dst)})"
    return f"translate({expr}, {_sql_text(FOLD_FROM)}, {_sql_text(FOLD_TO)})"


# Valid landed rows, typed (the body of ingest_disclosures).
TYPED_ROWS_SQL = r"""
SELECT Positionsinhaber AS Holder, Emittent AS Issuer, ISIN,
       TRY_CAST(replace(Position, ',', '.') AS DOUBLE) AS Position,
       TRY_CAST(Datum AS DATE) AS Date, source_file, fetched_at
FROM disclosures
WHERE coalesce(Positionsinhaber, '') <> '' AND coalesce(Emittent, '') <> '' AND coalesce(ISIN, '') <> ''
  AND regexp_full_match(replace(Position, ',', '.'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(Datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(Datum, '%Y-%m-%d') IS NOT NULL
"""

INGEST_DISCLOSURES_SQL = TYPED_ROWS_SQL

QUARANTINE_DISCLOSURES_SQL = r"""
SELECT * FROM (
  SELECT Positionsinhaber, Emittent, ISIN, Position, Datum, source_file, fetched_at,
         CASE WHEN coalesce(Positionsinhaber, '') = '' THEN 'missing_holder'
              WHEN coalesce(Emittent, '') = '' THEN 'missing_issuer'
              WHEN coalesce(ISIN, '') = '' THEN 'missing_isin'
              WHEN NOT coalesce(regexp_full_match(replace(Position, ',', '.'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
                THEN 'bad_position'
              WHEN NOT coalesce(regexp_full_match(Datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR try_strptime(Datum, '%Y-%m-%d') IS NULL THEN 'bad_date'
         END AS reason
  FROM disclosures)
WHERE reason IS NOT NULL
"""

SCAN_DISCLOSURES_RANGE_SQL = (
    "SELECT * FROM (" + TYPED_ROWS_SQL + ") WHERE Date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'"
)

PARSE_POSITIONS_SQL = r"""
WITH t AS (
  SELECT DISTINCT Position AS raw_text FROM disclosures WHERE Position IS NOT NULL
), p AS (
  SELECT raw_text,
         CASE WHEN regexp_full_match(replace(raw_text, ',', '.'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(replace(raw_text, ',', '.') AS DOUBLE) END AS parsed
  FROM t)
SELECT raw_text, parsed,
       CASE WHEN parsed > 50 THEN parsed / 100 ELSE parsed END AS repaired,
       CASE WHEN parsed IS NULL THEN NULL ELSE parsed > 50 END AS was_repaired
FROM p
"""

FOLD_HOLDER_ASCII_SQL = (
    "SELECT original, " + _fold_sql("original") + " AS folded FROM "
    "(SELECT DISTINCT Positionsinhaber AS original FROM disclosures WHERE Positionsinhaber IS NOT NULL)"
)

# Folded, repaired rows of the full load range and their spellings.
LOAD_ROWS_SQL = (
    "typed AS (" + TYPED_ROWS_SQL + "),\n"
    "load_rows AS (SELECT " + _fold_sql("Holder") + " AS Holder, Issuer, ISIN, "
    "CASE WHEN Position > 50 THEN Position / 100 ELSE Position END AS Position, Date "
    "FROM typed WHERE Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'),\n"
    "spellings AS (SELECT Holder AS org_name, count(*) AS count, "
    "replace(replace(replace(lower(Holder), ',', ''), '.', ''), ' ', '') AS clr_name "
    "FROM load_rows GROUP BY Holder),\n"
    "keyed AS (SELECT org_name, count, clr_name, substr(clr_name, 1, 5) AS cut_name FROM spellings)"
)

COUNT_HOLDER_SPELLINGS_SQL = "WITH " + LOAD_ROWS_SQL + "\nSELECT org_name, count, clr_name, cut_name FROM keyed"

# Canonical name of every spelling, then the merged and deduplicated records.
RECORDS_SQL = LOAD_ROWS_SQL + r""",
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY clr_name) AS clr_size,
    first_value(org_name) OVER (PARTITION BY clr_name ORDER BY count DESC, org_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS clr_winner,
    count(*) OVER (PARTITION BY cut_name) AS blk_size,
    min(count) OVER (PARTITION BY cut_name) AS blk_min,
    first_value(org_name) OVER (PARTITION BY cut_name ORDER BY count DESC, org_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS blk_winner
  FROM keyed),
cmap AS (
  SELECT org_name, count,
    CASE WHEN blk_size >= 2 AND blk_min = 1 THEN blk_winner ELSE clr_winner END AS canonical,
    CASE WHEN blk_size >= 2 AND blk_min = 1 THEN 'prefix' WHEN clr_size > 1 THEN 'clean_name' ELSE 'none' END AS rule
  FROM ranked),
records AS (
  SELECT DISTINCT m.canonical AS Holder, r.Issuer, r.ISIN, r.Position, r.Date
  FROM load_rows r JOIN cmap m ON r.Holder = m.org_name)"""

CANONICAL_HOLDER_MAP_SQL = "WITH " + RECORDS_SQL + "\nSELECT org_name, count, canonical, rule FROM cmap"

CLEAN_INITIAL_SQL = "WITH " + RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Date, Holder, ISIN, Issuer, Position) AS BIGINT) AS ID_record,
       Holder, Issuer, ISIN, Position, Date, TIMESTAMP '2027-01-01 00:00:00' AS Update_time
FROM records"""

CANONICALIZE_BY_CLEAN_NAME_SQL = "WITH " + RECORDS_SQL + """
SELECT org_name, clr_name, clr_winner AS new_name FROM ranked WHERE clr_size > 1"""

CANONICALIZE_BY_PREFIX_SQL = "WITH " + RECORDS_SQL + """
SELECT org_name, cut_name, blk_winner AS new_name FROM ranked WHERE blk_size >= 2 AND blk_min = 1"""

AUDIT_HOLDER_RENAMES_SQL = "WITH " + RECORDS_SQL + """
SELECT 'clean_name' AS rule, org_name AS old, clr_winner AS new FROM ranked WHERE clr_size > 1 AND clr_winner <> org_name
UNION ALL
SELECT 'prefix', org_name, blk_winner FROM ranked WHERE blk_size >= 2 AND blk_min = 1 AND blk_winner <> org_name"""

AUDIT_POSITION_REPAIRS_SQL = "WITH typed AS (" + TYPED_ROWS_SQL + """)
SELECT ISIN, Date, Position AS old, Position / 100.0 AS new FROM typed
WHERE Date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31' AND Position > 50"""

BUILD_HOLDERS_SQL = "WITH " + RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Holder) AS BIGINT) AS ID_holder, Holder AS org_name,
       replace(replace(replace(lower(Holder), ',', ''), '.', ''), ' ', '') AS clr_name,
       substr(replace(replace(replace(lower(Holder), ',', ''), '.', ''), ' ', ''), 1, 5) AS cut_name,
       TIMESTAMP '2027-01-01 00:00:00' AS Update_time
FROM (SELECT DISTINCT Holder FROM records)"""
