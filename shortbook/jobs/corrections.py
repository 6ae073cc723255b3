"""Jobs that correct published ISINs and positions from other disclosures. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortbook.config import END, LOAD_TIME, START, materialize, new_work_dir
from shortbook.jobs.cleaning import FOLD_HOLDER_ASCII_SQL, PARSE_POSITIONS_SQL, RECORDS_SQL, TYPED_ROWS_SQL
from shortbook.jobs.inputs import Inputs
from shortbook.operators import corrections as C
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.plans.store import PANEL_FILES


def repair_isin_typos(spark: SparkSession, folder: str) -> DataFrame:
    """The right ISIN of every disclosed one that is wrong, where the issuer's other disclosures tell it."""
    return C.repair_isin_typos(Inputs(spark, folder).typed)


def repair_lost_scale(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Whole numbers up to 50, read as they are or as hundredths, whichever fits the holder's other disclosures."""
    return C.repair_lost_scale(materialize(C.named_rows(Inputs(spark, folder).raw, start, end), "named-rows"))


def correct_short_interest(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME, out: str | None = None) -> DataFrame:
    """Correct the whole history, and list every day on which a stock's short interest changes by it.

    Writes the tables ``records``, ``positions`` and ``repairs`` (every repaired row
    with its old and new value) under ``out``, or under a work folder that goes
    when the program ends.
    """
    inp = Inputs(spark, folder)
    out = (out or new_work_dir(spark, "corrected")).rstrip("/")
    rows = materialize(C.named_rows(inp.raw, start, end), "named-rows")
    repaired = materialize(C.with_repairs(rows, C.repair_isin_typos(inp.typed), C.repair_lost_scale(rows)), "repaired-rows")
    C.repair_log(repaired).write.mode("overwrite").parquet(f"{out}/repairs")
    R.with_record_ids(C.corrected_records(repaired), load_time).write.mode("overwrite").parquet(f"{out}/records")
    corrected = spark.read.parquet(f"{out}/records").select(*R.RECORD_KEY)
    P.positions_panel(corrected, end).write.mode("overwrite").options(**PANEL_FILES).parquet(f"{out}/positions")
    return C.changed_short_interest(repaired, corrected, end)


# Reference SQL (DuckDB dialect) for the tests: all pairs of ISINs, and daily series of both versions.

ISIN_TYPOS_SQL = "typed_any AS (" + TYPED_ROWS_SQL + r"""),
isins AS (SELECT ISIN, count(*) AS n_rows FROM typed_any GROUP BY ISIN),
digits AS (
  SELECT *, regexp_full_match(ISIN, '[A-Z]{2}[A-Z0-9]{9}[0-9]') AS formed,
    reverse(list_aggregate([CASE WHEN c BETWEEN 'A' AND 'Z' THEN CAST(ascii(c) - 55 AS VARCHAR) ELSE c END
                            FOR c IN string_split(substr(ISIN, 1, 11), '')], 'string_agg', '')) AS d
  FROM isins),
judged AS (
  SELECT ISIN, n_rows, NOT (formed AND (10 - list_sum(
      [CASE WHEN i % 2 = 0 THEN CAST(substr(d, i, 1) AS INT)
            ELSE CAST(substr(d, i, 1) AS INT) * 2 - CASE WHEN substr(d, i, 1) > '4' THEN 9 ELSE 0 END END
       FOR i IN range(1, length(d) + 1)]) % 10) % 10 = CAST(substr(ISIN, 12, 1) AS INT)) AS wrong
  FROM digits WHERE formed UNION ALL SELECT ISIN, n_rows, true FROM digits WHERE NOT formed),
candidates AS (
  SELECT DISTINCT w.ISIN, r.ISIN AS candidate
  FROM judged w JOIN judged r ON w.wrong AND NOT r.wrong AND length(w.ISIN) = length(r.ISIN)
  WHERE list_sum([CASE WHEN substr(w.ISIN, i, 1) <> substr(r.ISIN, i, 1) THEN 1 ELSE 0 END FOR i IN range(1, 13)]) = 1
    AND EXISTS (SELECT 1 FROM typed_any a JOIN typed_any b ON a.Issuer = b.Issuer WHERE a.ISIN = w.ISIN AND b.ISIN = r.ISIN)),
isin_typos AS (
  SELECT ISIN, CASE WHEN count(candidate) = 1 THEN min(candidate) END AS right_isin, any_value(n_rows) AS n_rows
  FROM judged LEFT JOIN candidates USING (ISIN) WHERE wrong GROUP BY ISIN)"""

REPAIR_ISIN_TYPOS_SQL = "WITH " + ISIN_TYPOS_SQL + " SELECT * FROM isin_typos"

# Published rows under their canonical holder, with whether their position is in doubt.
LOST_SCALE_SQL = RECORDS_SQL + """,
marked AS (
  SELECT DISTINCT m.canonical AS Holder, d.Emittent AS Issuer, d.ISIN, p.repaired AS Position, CAST(d.Datum AS DATE) AS Date,
         NOT regexp_matches(d.Position, '[,.]') AND p.parsed > 0 AND p.parsed <= 50 AS in_doubt
  FROM (SELECT * FROM disclosures WHERE regexp_full_match(Datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND Emittent <> '' AND ISIN <> '') d
  JOIN (""" + PARSE_POSITIONS_SQL + """) p ON p.raw_text = d.Position AND p.parsed IS NOT NULL
  JOIN (""" + FOLD_HOLDER_ASCII_SQL + """) f ON f.original = d.Positionsinhaber AND f.original <> ''
  JOIN cmap m ON m.org_name = f.folded
  WHERE TRY_CAST(d.Datum AS DATE) BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'),
levels AS (
  SELECT Holder, ISIN, Date, sum(CAST(round(Position * 1000000) AS HUGEINT)) AS total, count(*) AS n
  FROM marked WHERE NOT in_doubt GROUP BY ALL),
doubts AS (SELECT DISTINCT Holder, ISIN, Date, Position AS old_position FROM marked WHERE in_doubt),
nearest AS (
  SELECT d.*, arg_min(l, (l.Date > d.Date, abs(l.Date - d.Date))) AS l
  FROM doubts d LEFT JOIN levels l ON l.Holder = d.Holder AND l.ISIN = d.ISIN GROUP BY ALL),
lost_scale AS (
  SELECT Holder, ISIN, Date, old_position, l.total / (l.n * 1000000.0) AS level,
         CASE WHEN abs(CAST(old_position AS HUGEINT) * 10000 * l.n - l.total) < abs(CAST(old_position AS HUGEINT) * 1000000 * l.n - l.total)
              THEN old_position / 100 ELSE old_position END AS new_position
  FROM nearest)"""

REPAIR_LOST_SCALE_SQL = "WITH " + LOST_SCALE_SQL + " SELECT * FROM lost_scale"


def _totals_sql(name: str, records: str) -> str:
    return f"""
{name}_days AS (
  SELECT Holder, ISIN, Date, sum(CAST(round(Position * 1000000) AS BIGINT)) / (count(*) * 1000000.0) AS Position,
         lead(Date, 1, DATE '2027-01-01') OVER (PARTITION BY Holder, ISIN ORDER BY Date) AS next
  FROM {records} GROUP BY Holder, ISIN, Date),
{name} AS (
  SELECT ISIN, Date, round(sum(Position), 6) AS total
  FROM (SELECT ISIN, Position, CAST(unnest(range(Date, next, INTERVAL 1 DAY)) AS DATE) AS Date FROM {name}_days)
  GROUP BY ISIN, Date)"""


CORRECT_SHORT_INTEREST_SQL = "WITH " + LOST_SCALE_SQL + ", " + ISIN_TYPOS_SQL + """,
corrected AS (
  SELECT DISTINCT m.Holder, m.Issuer, coalesce(t.right_isin, m.ISIN) AS ISIN, coalesce(s.new_position, m.Position) AS Position, m.Date
  FROM marked m LEFT JOIN isin_typos t ON t.ISIN = m.ISIN
  LEFT JOIN lost_scale s ON m.in_doubt AND s.Holder = m.Holder AND s.ISIN = m.ISIN AND s.Date = m.Date AND s.old_position = m.Position),""" + \
    _totals_sql("before", "records") + "," + _totals_sql("after", "corrected") + """
SELECT ISIN, Date, coalesce(b.total, 0) AS old_total, coalesce(a.total, 0) AS new_total
FROM before b FULL JOIN after a USING (ISIN, Date) WHERE coalesce(b.total, 0) <> coalesce(a.total, 0)"""
