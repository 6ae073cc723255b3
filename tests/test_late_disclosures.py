"""Late disclosures correct the stored history, and every unused row is accounted for once."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shortbook.jobs.inputs import Inputs
from shortbook.operators import positions as P
from shortbook.operators import statistics as S
from shortbook.plans import loads as LD
from shortbook.plans.store import Store
from shortbook.sources import disclosures as D

END = dt.date(2026, 12, 31)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def fetched(inp, before):
    return Inputs(inp.spark, inp.folder, inp.raw.where(F.col("fetched_at") < F.lit(before)))


def assert_whole(store, end):
    positions = store.read("positions")
    assert same(positions, P.positions_panel(store.read("records"), end))
    assert same(store.read("sta_records"), S.daily_statistics_dense(positions))


def position_files(store):
    return {r[0] for r in store.spark.read.parquet(store.path("positions")).select("_metadata.file_path").distinct().collect()}


@pytest.fixture(scope="module")
def absorbed(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    store = Store(spark, tempfile.mkdtemp(prefix="shortbook-late-"))
    LD.initial_load(store, fetched(inp, dt.datetime(2025, 7, 1)), dt.date(2012, 1, 1), dt.date(2025, 6, 30), dt.datetime(2025, 7, 1))
    LD.incremental_load(store, fetched(inp, dt.datetime(2026, 1, 1)), dt.date(2025, 12, 31), dt.datetime(2026, 1, 1), absorb_late=True)
    before = position_files(store)
    added = {r[0]: r[1] for r in LD.incremental_load(store, inp, END, dt.datetime(2027, 1, 1), absorb_late=True).collect()}
    return store, inp, before, added


def test_absorbed_history_equals_a_full_build(absorbed):
    store, _, before, added = absorbed
    last = store.last_load()
    assert last["corrected"] and store.read("records").where("Update_time = '2027-01-01' AND Date < '2026-01-01'").count() > 0
    assert_whole(store, END)
    assert before <= position_files(store)
    assert added["positions"] > 0


def test_no_valid_row_is_lost(absorbed):
    store, inp, _, _ = absorbed
    valid = D.scan_range(inp.typed, dt.date(2012, 1, 1), END).select("ISIN", "Date").distinct()
    assert valid.join(store.read("records"), ["ISIN", "Date"], "left_anti").isEmpty()


def test_absorbing_again_changes_nothing(absorbed):
    store, inp, _, _ = absorbed
    loads = store.loads().count()
    added = {r[0]: r[1] for r in LD.incremental_load(store, inp, END, dt.datetime(2027, 2, 1), absorb_late=True).collect()}
    assert all(n == 0 for table, n in added.items() if table != "sta_records") and store.loads().count() == loads


def test_late_rows_alone_correct_only_their_series(absorbed):
    store, inp, _, _ = absorbed
    series = store.read("positions").groupBy("Holder", "ISIN").agg(F.min("Date").alias("first")).orderBy(F.desc("first")).first()
    stored = store.read("positions")
    old = {tuple(r) for r in stored.groupBy("Holder", "ISIN").agg(F.count("*"), F.round(F.sum("Position"), 6)).collect()}
    # A made-up disclosure of 2013 that starts the newest series earlier.
    row = [(series.Holder, "Issuer", series.ISIN, "0,77", "2013-05-06", "shortposition_20270201_20270228.csv", dt.datetime(2027, 3, 1))]
    LD.incremental_load(store, Inputs(inp.spark, inp.folder, inp.spark.createDataFrame(row, inp.raw.schema)), END, dt.datetime(2027, 3, 2), absorb_late=True)
    assert len(store.last_load()["corrected"]) == 1
    assert_whole(store, END)
    new = {tuple(r) for r in store.read("positions").groupBy("Holder", "ISIN").agg(F.count("*"), F.round(F.sum("Position"), 6)).collect()}
    assert {r[:2] for r in new - old} == {(series.Holder, series.ISIN)}


def test_a_chain_of_updates_keeps_each_unused_row_once(spark, smoke_dir):
    inp = Inputs(spark, smoke_dir)
    store = Store(spark, tempfile.mkdtemp(prefix="shortbook-chain-"))
    ends = [dt.date(2026, 3, 31), dt.date(2026, 4, 30), dt.date(2026, 5, 31), END]
    for end in ends:
        moment = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) if end < END else dt.datetime(2027, 6, 1)
        if end == ends[0]:
            LD.initial_load(store, fetched(inp, moment), dt.date(2012, 1, 1), end, moment)
        else:
            LD.incremental_load(store, fetched(inp, moment), end, moment)
    kept, raw = store.read("quarantine"), inp.raw
    later = raw.where("fetched_at >= '2026-04-01'")
    columns = later.columns
    assert kept.select(columns).exceptAll(raw).isEmpty()
    assert same(kept.where("reason NOT IN ('late', 'after_end')").select(columns), D.quarantine(raw).select(columns))
    # Each later valid row was either on time for the update of its day, or is kept.
    day = F.to_date("Datum")
    on_time = F.lit(False)
    for last, end in zip(ends[:-1], ends[1:], strict=True):
        moment = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) if end < END else dt.datetime(2027, 6, 1)
        on_time = on_time | ((day > F.lit(last)) & (day <= F.lit(end)) & (F.col("fetched_at") < F.lit(moment)))
    valid = later.exceptAll(D.quarantine(later).select(columns))
    assert same(kept.where("reason IN ('late', 'after_end')").select(columns), valid.where(~on_time))


def test_a_stopped_first_load_leaves_the_store_before_it(absorbed, monkeypatch):
    store, inp, _, _ = absorbed
    count = store.read("records").count()
    monkeypatch.setattr(LD.PR, "stocks_panel", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        LD.initial_load(store, inp, dt.date(2012, 1, 1), END, dt.datetime(2027, 4, 1))
    assert store.read("records").count() == count
