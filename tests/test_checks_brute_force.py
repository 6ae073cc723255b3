"""Jobs without reference SQL, checked against plain-Python versions on the test tables."""

import os
import re

import pyarrow.parquet as pq
import pytest

from shortbook.jobs import market, quality

ISIN_FORMAT = re.compile(r"^[A-Z]{2}[A-Z0-9]{9}[0-9]$")


def isin_ok(isin: str) -> bool:
    digits = "".join(str(ord(c) - 55) if c.isalpha() else c for c in isin[:11])
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 0:
            d *= 2
            d = d - 9 if d > 9 else d
        total += d
    return int(isin[11]) == (10 - total % 10) % 10


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_invalid_isins(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    isins = pq.read_table(os.path.join(folder, "disclosures.parquet"), columns=["ISIN"]).column("ISIN").to_pylist()
    counts = {}
    for v in isins:
        if v:
            counts[v] = counts.get(v, 0) + 1
    want = {}
    for v, n in counts.items():
        if not ISIN_FORMAT.match(v):
            want[v] = ("format", n)
        elif not isin_ok(v):
            want[v] = ("check_digit", n)
    got = {r["ISIN"]: (r["reason"], r["n_rows"]) for r in quality.invalid_isins(spark, folder).collect()}
    assert got == want


def test_check_digit_examples():
    # Published ISINs of well-known listings, used only as check-digit examples.
    assert isin_ok("DE0007164600")
    assert isin_ok("US0378331005")
    assert not isin_ok("DE0007164601")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_flatten_mapping_responses(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    table = pq.read_table(os.path.join(folder, "mapping_responses.parquet")).to_pylist()
    seen, want = set(), []
    for row in table:
        key = (row["isin"], row["requested_at"])
        if key in seen:
            continue
        seen.add(key)
        if row["data"]:
            for rank, item in enumerate(row["data"], start=1):
                want.append((row["isin"], rank, item["ticker"] if item else None, None))
        else:
            want.append((row["isin"], None, None, row["error"]))
    got = [(r["isin"], r["match_rank"], r["ticker"], r["error"]) for r in market.flatten_mapping_responses(spark, folder).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approximate_statistics_within_tolerance(spark, folder_name):
    from pyspark.sql import functions as F

    from shortbook.jobs import panels

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    approx = panels.approx_daily_statistics(spark, folder).alias("a")
    exact = panels.daily_statistics(spark, folder).alias("e")
    joined = approx.join(exact, "Date", "full")

    def off(col):
        return F.abs(F.col(f"a.{col}") - F.col(f"e.{col}")) > F.greatest(F.lit(1.0), F.col(f"e.{col}") * 0.02)

    bad = joined.where(
        F.col("a.num_Holder").isNull() | F.col("e.num_Holder").isNull() | off("num_Holder") | off("num_ISIN")
        | (F.col("a.num_Coverring") != F.col("e.num_Coverring")) | (F.col("a.num_Increase") != F.col("e.num_Increase"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approximate_quantiles_and_heavy_holders(spark, folder_name):
    import math

    from shortbook.jobs import cleaning, panels

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    records = cleaning.cleaned_records(spark, folder).select("Holder", "ISIN", "Position").toPandas()
    for row in panels.approx_position_quantiles(spark, folder).collect():
        values = sorted(records.loc[records.ISIN == row["ISIN"], "Position"])
        n = len(values)
        assert row["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
    counts = records.groupby("Holder").size()
    top = panels.approx_heavy_holders(spark, folder).collect()
    assert len(top) == min(10, len(counts))
    for row in top:
        assert abs(row["est_count"] - counts[row["Holder"]]) <= 0.005 * len(records)
    tenth = sorted(counts.values, reverse=True)[min(9, len(counts) - 1)]
    must = {h for h, c in counts.items() if c > tenth + 0.01 * len(records)}
    assert must <= {row["Holder"] for row in top}
