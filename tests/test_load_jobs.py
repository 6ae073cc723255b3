"""Jobs that report on loads, against the rules they state."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shortbook.jobs import cleaning, loads
from shortbook.jobs.inputs import Inputs
from shortbook.operators import holders as H
from shortbook.operators import records as R
from shortbook.sources import disclosures as D

FIRST_END, END = dt.date(2025, 12, 31), dt.date(2026, 12, 31)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_unused_rows_and_loaded_rows_are_all_that_was_fetched(spark, smoke_dir):
    fetched = Inputs(spark, smoke_dir).raw.where("fetched_at >= '2026-01-01'")
    kept = loads.quarantine_update_rows(spark, smoke_dir)
    day = D.parse_day(F.col("Datum"))
    outside = D.with_check(fetched).where("_reason IS NULL").withColumn("reason", F.when(day <= F.lit(FIRST_END), "late").when(day > F.lit(END), "after_end"))
    expected = D.quarantine(fetched).unionByName(outside.where("reason IS NOT NULL").drop("_reason"))
    assert rows(kept) == rows(expected) and kept.where("reason = 'late'").count() > 0


def test_audit_log_holds_what_each_load_changed(spark, smoke_dir):
    log = loads.load_audit_log(spark, smoke_dir)
    typed = Inputs(spark, smoke_dir).typed
    repairs = log.where("kind = 'position'").select("ISIN", "Date", F.col("old_position").alias("old"), F.col("new_position").alias("new"))
    assert rows(repairs) == rows(R.audit_position_repairs(typed, dt.date(2012, 1, 1), END))
    renames = log.where("load_time = '2027-01-01' AND kind != 'position'").select(F.col("kind").alias("rule"), F.col("old_name").alias("old"), F.col("new_name").alias("new"))
    assert rows(renames) == rows(H.audit_holder_renames(cleaning.count_holder_spellings(spark, smoke_dir, end=FIRST_END)))
    matched = log.where("kind = 'stored_name'").select(F.col("old_name").alias("org_name"), "new_name")
    assert rows(matched) == rows(loads.match_holders_to_reference(spark, smoke_dir))


def test_names_of_a_store_and_a_reload(spark, smoke_dir):
    maps = [{r.org_name: r.canonical for r in cleaning.canonical_holder_map(spark, smoke_dir, end=end).collect()} for end in (FIRST_END, END)]
    matched = {r.org_name: r.new_name for r in loads.match_holders_to_reference(spark, smoke_dir).collect()}
    expected = defaultdict(list)
    for r in R.prepare_rows(Inputs(spark, smoke_dir).typed, dt.date(2012, 1, 1), END).collect():
        stored = maps[0][r.Holder] if r.Date <= FIRST_END else matched.get(r.Holder, r.Holder)
        if stored != maps[1][r.Holder]:
            expected[stored, maps[1][r.Holder]].append(r.ISIN)
    found = {(r.stored_name, r.reload_name): (r.n_rows, r.n_isins) for r in loads.compare_store_with_reload(spark, smoke_dir).collect()}
    assert found == {k: (len(v), len(set(v))) for k, v in expected.items()}
    assert loads.compare_store_with_reload(spark, smoke_dir, first_end=END).count() == 0
