"""The stored positions table: written from spans of days, read as daily rows."""

import datetime as dt
import re

import pytest

from shortbook.plans.store import SCHEMAS, ConstraintViolation, Store, violations
from shortbook.config import new_work_dir

SPANS = "Date date, Holder string, ISIN string, Position double, Covering int, Increase int, until date"
START = dt.date(2012, 1, 1)


def d(day: int) -> dt.date:
    return dt.date(2012, 1, day)


def test_spans_are_stored_as_daily_rows_and_stay_spans_until_written(spark):
    store = Store(spark, new_work_dir(spark, "spans"))
    spans = spark.createDataFrame([(d(1), "A", "X", 0.5, 0, 1, d(3)), (d(4), "A", "X", 0.4, 1, 0, d(4)), (d(4), "B", "X", 0.7, 0, 1, d(4))], SPANS)
    with store.new_generation():
        assert store.write_positions(spans, START).count() == 3
        assert store.last_count == 5
        stored = sorted(tuple(r) for r in store.read_through("positions", START).collect())
    assert stored == [(d(1), "A", "X", 0.5, 0, 1), (d(2), "A", "X", 0.5, 0, 0), (d(3), "A", "X", 0.5, 0, 0), (d(4), "A", "X", 0.4, 1, 0), (d(4), "B", "X", 0.7, 0, 1)]


@pytest.mark.parametrize("second, rule", [
    ((d(3), "A", "X", 0.4, 1, 0, d(4)), "duplicate_key"),
    ((d(4), "A", "X", 0.4, 2, 0, d(4)), "flag_Covering"),
    ((d(4), "A", "X", None, 0, 0, d(4)), "null_Position"),
    ((d(5), "A", "X", 0.4, 1, 0, d(4)), "no_days"),
])
def test_spans_that_would_break_the_table_are_refused(spark, second, rule):
    store = Store(spark, new_work_dir(spark, "spans"))
    spans = spark.createDataFrame([(d(1), "A", "X", 0.5, 0, 1, d(3)), second], SPANS)
    with store.new_generation():
        with pytest.raises(ConstraintViolation, match=rule):
            store.write_positions(spans, START)
        assert store.read_through("positions", START).isEmpty()


def test_positions_on_the_mark_are_read_from_the_loads_that_hold_it(spark, capsys):
    store, moment = Store(spark, new_work_dir(spark, "spans")), dt.datetime(2012, 2, 1)
    with store.new_generation():
        store.write_positions(spark.createDataFrame([(d(1), "A", "X", 0.5, 0, 1, d(3))], SPANS), START)
        store.commit(START, START, d(3), moment)
    store.write_positions(spark.createDataFrame([(d(4), "A", "X", 0.5, 0, 0, d(5)), (d(5), "B", "X", 0.7, 0, 1, d(5))], SPANS), d(4))
    store.commit(d(4), START, d(5), moment)
    on_mark = store.positions_on_mark()
    assert sorted(tuple(r) for r in on_mark.collect()) == [(d(5), "A", "X", 0.5, 0, 0), (d(5), "B", "X", 0.7, 0, 1)]
    capsys.readouterr()
    on_mark.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*load_start#\d+ >= 2012-01-04", capsys.readouterr().out)


def test_each_broken_rule_of_a_table_is_counted(spark):
    rows = [(d(1), "A", "X", 0.5, 0, 1), (d(1), "A", "X", 0.5, 2, 1), (d(1), "A", "X", None, 0, 3), (d(2), None, "X", 0.5, 0, 1), (d(2), "B", "X", 0.5, 0, 1)]
    loose = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["positions"].fields)
    found = violations(spark.createDataFrame(rows, loose), "positions")
    assert found == ({"null_Holder": 1, "null_Position": 1, "flag_Covering": 1, "flag_Increase": 1, "duplicate_key": 1}, 5, d(2))
