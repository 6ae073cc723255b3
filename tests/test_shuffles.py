"""Rows must be shuffled before they multiply, and must not pile up in the tasks that read them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shortbook.config import TASK_ROWS, partitions_for
from shortbook.functions.ids import assign_dense_ids
from shortbook.jobs import loads
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.operators import statistics as S

END = dt.date(2021, 2, 10)


@pytest.fixture(scope="module")
def records(spark):
    rows = [("A", "DE1", 0.5, dt.date(2019, 12, 30)), ("A", "DE1", 0.7, dt.date(2020, 4, 1)), ("A", "DE1", 0.6, dt.date(2020, 4, 2)),
            ("B", "DE1", 1.5, dt.date(2020, 3, 31)), ("B", "DE2", 0.9, dt.date(2021, 1, 1)), ("B", "DE2", 0.0, dt.date(2021, 2, 10))]
    return spark.createDataFrame(rows, "Holder string, ISIN string, Position double, Date date").withColumn("Issuer", F.lit("X"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_dealt_panel_has_the_rows_of_the_panel(records):
    panel, dealt = P.positions_panel(records, END), P.dealt_panel(records, END, "ISIN")
    assert dealt.where("period != trunc(Date, 'quarter')").isEmpty()
    assert panel.exceptAll(dealt.drop("period")).isEmpty() and dealt.drop("period").exceptAll(panel).isEmpty()


@pytest.mark.parametrize("summary, key", [(S.holder_concentration, "ISIN"), (S.short_interest_daily, "ISIN"), (S.holder_activity_daily, "Holder")])
def test_daily_rows_of_a_dealt_panel_are_not_shuffled(records, summary, key):
    dealt, panel = summary(P.dealt_panel(records, END, key)), summary(P.positions_panel(records, END))
    assert dealt.columns == panel.columns and sorted(dealt.collect()) == sorted(panel.collect())
    text = plan(dealt)
    assert text.index("Generate explode(sequence(") < text.index("Exchange")


def test_rows_are_shuffled_before_copies_are_dropped(records):
    twice = R.distinct_rows(records.unionByName(records))
    assert twice.count() == records.count()
    assert "HashAggregate" not in plan(twice).split("Exchange")[1]


def test_rows_are_dealt_out_by_their_number(spark, records):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [partitions_for(spark, n * TASK_ROWS * usual) for n in (0, 1, 7)] == [usual, usual, 7 * usual]
    # With a fixed number of partitions, adaptive execution can't put them together by their compressed size.
    assert "REPARTITION_BY_NUM" in plan(R.clean_records(records, dt.date(2012, 1, 1), END)[0])


def test_numbering_rows_computes_them_once(spark, records):
    numbered = assign_dense_ids(R.distinct_rows(records), "id", [F.col("Date"), F.col("Holder")], F.col("Date"))
    assert [r.id for r in sorted(numbered.collect(), key=lambda r: (r.Date, r.Holder))] == [1, 2, 3, 4, 5, 6]
    assert "ReusedExchange" in plan(numbered)


def test_an_export_has_each_year_in_its_own_folder(spark, smoke_dir, tmp_path):
    out = f"file://{tmp_path}/export"
    spark.range(1).write.parquet(f"{out}/year=1999")
    summary = {r.year: r.n_rows for r in loads.export_positions_by_year(spark, smoke_dir, out=out).collect()}
    panel = {r.year: r["count"] for r in loads.P.positions_panel(loads.cleaned_records(spark, smoke_dir, loads.START, loads.END), loads.END).groupBy(F.year("Date").alias("year")).count().collect()}
    assert summary == panel
    for year in (min(panel), max(panel)):
        assert spark.read.parquet(f"{out}/year={year}").where(F.year("Date") != year).isEmpty()
