"""Loads into a store: laws of the first and incremental loads and of restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shortbook.jobs.inputs import Inputs
from shortbook.operators import positions as P
from shortbook.operators import statistics as S
from shortbook.plans import loads as LD
from shortbook.plans.store import ConstraintViolation, Store
from shortbook.sources import disclosures as D

FIRST_END = dt.date(2025, 12, 31)
END = dt.date(2026, 12, 31)
T0 = dt.datetime(2027, 1, 1)
T1 = dt.datetime(2027, 1, 2)


def fresh(spark) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="shortbook-store-"))


@pytest.fixture(scope="module")
def updated(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    store = fresh(spark)
    LD.initial_load(store, inp, dt.date(2012, 1, 1), FIRST_END, T0)
    first_counts = {r["table_name"]: r["row_count"] for r in store.row_counts().collect()}
    added = {r["table_name"]: r["rows_added"] for r in LD.incremental_load(store, inp, END, T1).collect()}
    return store, inp, first_counts, added


def test_update_adds_exactly_the_new_rows(updated):
    store, _, first, added = updated
    after = {r["table_name"]: r["row_count"] for r in store.row_counts().collect()}
    for table in ["records", "holders", "positions", "issuers", "stocks", "markets"]:
        assert after[table] == first[table] + added[table], table
    assert after["sta_records"] == added["sta_records"]


def test_positions_equal_a_full_build_of_the_stored_records(updated):
    store, _, _, _ = updated
    positions = store.read("positions")
    rebuilt = P.positions_panel(store.read("records"), END)
    assert positions.exceptAll(rebuilt).count() == 0
    assert rebuilt.exceptAll(positions).count() == 0
    assert positions.groupBy("Holder", "ISIN", "Date").count().where("count > 1").count() == 0


def test_statistics_match_the_dense_definition(updated):
    store, _, _, _ = updated
    stats = store.read("sta_records")
    dense = S.daily_statistics_dense(store.read("positions"))
    assert stats.exceptAll(dense).count() == 0
    assert dense.exceptAll(stats).count() == 0


def test_ids_are_dense_and_continue(updated):
    store, _, _, _ = updated
    for table, column in [("records", "ID_record"), ("holders", "ID_holder"), ("issuers", "ID_issuer")]:
        ids = store.read(table).agg(F.min(column), F.max(column), F.count(F.lit(1)), F.count_distinct(column)).first()
        assert ids[0] == 1 and ids[1] == ids[2] == ids[3], table


def test_update_accounts_for_every_newly_fetched_row(spark, updated):
    store, inp, _, _ = updated
    fetched = inp.raw.where("fetched_at >= '2026-01-01'")
    kept = spark.read.parquet(store.path("quarantine")).where("load_start = '2026-01-01'")
    valid = D.scan_range(D.ingest(fetched), dt.date(2026, 1, 1), END)
    assert kept.where("reason = 'late'").count() > 0
    assert kept.count() + valid.count() == fetched.count()
    assert kept.select(*fetched.columns).exceptAll(fetched).count() == 0


def test_update_to_a_past_end_adds_nothing(updated):
    store, inp, _, _ = updated
    added = {r["table_name"]: r["rows_added"] for r in LD.incremental_load(store, inp, END, T1).collect()}
    assert all(added[t] == 0 for t in ["records", "holders", "positions", "issuers", "stocks", "markets"])


def test_interrupted_update_finishes_like_an_uninterrupted_one(spark, updated):
    store, inp, _, _ = updated
    expected = {r["table_name"]: r["row_count"] for r in store.row_counts().collect()}
    other = fresh(spark)
    LD.initial_load(other, inp, dt.date(2012, 1, 1), FIRST_END, T0)
    for stop in (2, 5):
        with pytest.raises(LD.LoadStopped):
            LD.incremental_load(other, inp, END, T1, stop_after=stop)
    LD.incremental_load(other, inp, END, T1)
    got = {r["table_name"]: r["row_count"] for r in other.row_counts().collect()}
    assert got == expected
    assert other.read("positions").exceptAll(store.read("positions")).count() == 0


def test_store_without_a_load_is_rejected(spark, smoke_dir):
    with pytest.raises(LD.StoreNotLoaded):
        LD.incremental_load(fresh(spark), Inputs(spark, smoke_dir), END, T1)


def test_bad_rows_are_refused_before_writing(spark):
    store = fresh(spark)
    store.create()
    # Made-up rows: a repeated key and a flag outside 0/1.
    bad = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "H", "DE0000000001", 0.5, 0, 1), (dt.date(2020, 1, 1), "H", "DE0000000001", 0.5, 2, 0)],
        "Date date, Holder string, ISIN string, Position double, Covering int, Increase int",
    )
    with pytest.raises(ConstraintViolation):
        store.write("positions", bad, dt.date(2020, 1, 1))
    assert store.read_through("positions", dt.date(2030, 1, 1)).count() == 0


def test_chained_monthly_updates_equal_one_build(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    store = fresh(spark)
    LD.initial_load(store, inp, dt.date(2012, 1, 1), dt.date(2026, 9, 30), T0)
    for end in (dt.date(2026, 10, 31), dt.date(2026, 11, 30), dt.date(2026, 12, 31)):
        LD.incremental_load(store, inp, end, dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    positions = store.read("positions")
    rebuilt = P.positions_panel(store.read("records"), END)
    assert positions.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(positions).count() == 0
    assert positions.groupBy("Holder", "ISIN", "Date").count().where("count > 1").count() == 0
    spans = positions.groupBy("Holder", "ISIN").agg(
        F.min("Date").alias("a"), F.max("Date").alias("b"), F.count(F.lit(1)).alias("n")
    )
    assert spans.where((F.datediff("b", "a") + 1 != F.col("n")) | (F.col("b") != F.lit(END))).count() == 0
