"""Repairs of ISINs and lost percent scales, on disclosures made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shortbook.jobs import corrections
from shortbook.sources.disclosures import RAW_SCHEMA

# A valid ISIN, and the same one with a wrong check digit.
RIGHT, WRONG = "DE0007100000", "DE0007100001"


def landed(spark, rows):
    """A folder with disclosures (holder, issuer, isin, position, day), all from one file."""
    folder = tempfile.mkdtemp(prefix="shortbook-corrections-")
    at = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    spark.createDataFrame([(*r, "f.csv", at) for r in rows], RAW_SCHEMA).write.parquet(f"{folder}/disclosures.parquet")
    return folder


def test_an_isin_is_repaired_only_if_one_of_the_issuer_is_near(spark):
    rows = [("A", "Car", RIGHT, "0,5", "2024-01-01"), ("A", "Car", WRONG, "0,6", "2024-01-02"), ("B", "Car", WRONG, "0,6", "2024-01-02"),
            ("A", "Other", "DE0007100002", "0,6", "2024-01-02"), ("A", "Car", "DE000710000", "0,6", "2024-01-02"), ("A", "Car", "X" * 5000, "0,6", "2024-01-02")]
    found = {r.ISIN: (r.right_isin, r.n_rows) for r in corrections.repair_isin_typos(spark, landed(spark, rows)).collect()}
    assert found == {WRONG: (RIGHT, 2), "DE0007100002": (None, 1), "DE000710000": (None, 1), "X" * 5000: (None, 1)}
    # DE0007100018 is valid too; one character away from both is DE0007100010.
    both = [("A", "Car", isin, "0,5", "2024-01-01") for isin in (RIGHT, "DE0007100018", "DE0007100010")]
    assert [tuple(r) for r in corrections.repair_isin_typos(spark, landed(spark, both)).collect()] == [("DE0007100010", None, 1)]


def test_a_whole_number_is_read_by_the_level_of_its_series(spark):
    rows = [("A", "Car", RIGHT, "0,55", "2024-01-01"), ("A", "Car", RIGHT, "49", "2024-01-05"), ("A", "Car", RIGHT, "6,8", "2024-02-01"),
            ("A", "Car", RIGHT, "7", "2024-02-01"), ("A", "Car", RIGHT, "8", "2023-12-01"), ("B", "Car", RIGHT, "7", "2024-01-01"),
            ("C", "Car", RIGHT, "5,05", "2024-01-01"), ("C", "Car", RIGHT, "10", "2024-01-02")]
    found = {(r.Holder, r.old_position): (r.level, r.new_position) for r in corrections.repair_lost_scale(spark, landed(spark, rows)).collect()}
    assert found == {("A", 49.0): (0.55, 0.49), ("A", 7.0): (6.8, 7.0), ("A", 8.0): (0.55, 0.08), ("B", 7.0): (None, 7.0), ("C", 10.0): (5.05, 10.0)}


def test_corrected_history(spark):
    rows = [("A", "Car", RIGHT, "0,5", "2026-12-28"), ("A", "Car", WRONG, "0,7", "2026-12-30"), ("A", "Car", WRONG, "0,7", "2026-12-30"), ("B", "Car", RIGHT, "1,1", "2026-12-29")]
    out = tempfile.mkdtemp(prefix="shortbook-corrected-")
    found = corrections.correct_short_interest(spark, landed(spark, rows), out=out).orderBy("ISIN", "Date").collect()
    day = lambda d: dt.date(2026, 12, d)
    assert [tuple(r) for r in found] == [(RIGHT, day(30), 1.6, 1.8), (RIGHT, day(31), 1.6, 1.8), (WRONG, day(30), 0.7, 0.0), (WRONG, day(31), 0.7, 0.0)]
    log = spark.read.parquet(f"{out}/repairs").select("Holder", "repair", "old", "new", "n_rows").collect()
    assert [tuple(r) for r in log] == [("A", "isin", WRONG, RIGHT, 2)]
    assert spark.read.parquet(f"{out}/records").where(F.col("ISIN") == WRONG).count() == 0
    assert spark.read.parquet(f"{out}/positions").count() == 4 + 3


def test_nothing_to_repair(spark):
    rows = [("A", "Car", RIGHT, "0,5", "2026-12-28"), (None, None, None, None, None)]
    for own in (rows, rows[1:]):
        folder = landed(spark, own)
        assert corrections.correct_short_interest(spark, folder).count() == 0
        assert corrections.repair_isin_typos(spark, folder).count() == corrections.repair_lost_scale(spark, folder).count() == 0
