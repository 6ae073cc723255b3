"""What was known at a past moment must equal a build from the records known by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shortbook.jobs import studies
from shortbook.jobs.inputs import Inputs
from shortbook.operators import positions as P
from shortbook.operators import revisions as RV
from shortbook.operators import statistics as S
from shortbook.operators.records import RECORD_KEY, clean_records

START, END = dt.date(2012, 1, 1), dt.date(2026, 12, 31)


@pytest.mark.parametrize("folder_name", ["smoke", "odd"])
def test_revisions_equal_builds_at_past_moments(spark, smoke_dir, odd_dir, folder_name):
    folder = smoke_dir if folder_name == "smoke" else odd_dir
    inp = Inputs(spark, folder)
    records = RV.known_records(inp.typed, START, END)
    plain, _ = clean_records(inp.typed, START, END)
    assert records.select(RECORD_KEY).exceptAll(plain.select(RECORD_KEY)).isEmpty() and plain.count() == records.count()
    revisions = [tuple(r) for r in studies.short_interest_revisions(spark, folder).collect()]
    assert len({r[:3] for r in revisions}) == len(revisions)
    moments = sorted(r[0] for r in inp.raw.select("fetched_at").distinct().collect())
    for moment in {moments[0], moments[len(moments) // 3], moments[-40], moments[-1]}:
        known = records.where(F.col("known") <= F.lit(moment)).drop("known")
        panel = P.positions_panel(known, min(END, moment.date() - dt.timedelta(days=1)))
        expected = {(r.ISIN, r.Date): r.total for r in S.short_interest_daily(panel).select("ISIN", "Date", F.round("total_position", 6).alias("total")).collect()}
        latest = {}
        for isin, day, known_at, total in sorted(revisions, key=lambda r: r[2]):
            if known_at <= moment:
                latest[isin, day] = total
        assert {k: v for k, v in latest.items() if v} == pytest.approx({k: v for k, v in expected.items() if v}, abs=2e-6)
    by_day = {}
    for isin, day, _, total in sorted(revisions, key=lambda r: r[2]):
        assert total != by_day.get((isin, day), 0.0)  # rows tell only what changed
        by_day[isin, day] = total


def known_records(spark, rows):
    """Records of one series from (day, day of download, position)."""
    moment = lambda day: dt.datetime(2020, 1, 1, tzinfo=dt.UTC) + dt.timedelta(days=day)
    made = [("A", "X", "DE0000000001", float(value), moment(day).date(), moment(known)) for day, known, value in rows]
    return spark.createDataFrame(made, "Holder string, Issuer string, ISIN string, Position double, Date date, known timestamp")


def test_timely_disclosures_are_never_held_against_their_whole_series(spark):
    weekly = [(7 * week + day, 7 * week + 7, 1 + (week + day) % 3) for week in range(60) for day in (0, 2)]
    assert RV.known_versions(known_records(spark, weekly)).where("NOT settled").isEmpty()


def test_changes_of_late_disclosures_equal_those_found_by_trying_all(spark):
    # Made-up days in a scrambled order of download; some days are disclosed twice.
    rows = [(day * 37 % 50, 60 + day * 23 % 31, 1 + day * day % 7) for day in range(75)]
    versions = {(day, known) for day, known, _ in rows}
    published = {(d, t): [value for day, known, value in rows if day == d and known <= t] for d, t in versions}
    mean = {version: sum(values) / len(values) for version, values in published.items()}
    expected = []
    for day, known in versions:
        before = max([v for v in versions if v[0] <= day and v[1] < known], default=None)
        later = min([v[0] for v in versions if v[0] > day and v[1] <= known], default=None)
        change = mean[day, known] - (mean[before] if before else 0)
        if change:
            expected.append((known, day, 99 if later is None else later - 1, change))
    records, start = known_records(spark, rows), dt.date(2020, 1, 1)
    assert not RV.known_versions(records).where("NOT settled").isEmpty()
    got = [((r.known.date() - start).days, (r["first"] - start).days, (r["last"] - start).days, r.change) for r in RV.knowledge_changes(records, start + dt.timedelta(days=99)).collect()]
    assert [x[:3] for x in sorted(got)] == [x[:3] for x in sorted(expected)]
    assert [x[3] for x in sorted(got)] == pytest.approx([x[3] for x in sorted(expected)])
