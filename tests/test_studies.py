"""Typing errors, price histories and backtests against plain Python, on rows made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shortbook.jobs import cleaning, studies
from shortbook.jobs.inputs import Inputs
from shortbook.operators import prices as PR
from shortbook.operators import studies as ST
from shortbook.operators.typos import merge_holder_typos

D = dt.date


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    differ = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def groups_of_all_pairs(counts):
    names, group = sorted(counts), {x: x for x in counts}
    for k, a in enumerate(names):
        for b in names[:k]:
            if one_edit(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {x: low if g == high else g for x, g in group.items()}
    sizes = Counter(group.values())
    best = {g: min((x for x in names if group[x] == g), key=lambda x: (-counts[x], x)) for g in sizes}
    return {(x, counts[x], sizes[group[x]], best[group[x]]) for x in names if sizes[group[x]] > 1}


def test_typo_groups_equal_all_pairs(spark, smoke_dir, odd_dir):
    rng = random.Random(5)
    made_up = {"", "a", "é", "🙂b", "aa", "aab", "aba", "ab", "ba"} | {"".join(rng.choice("abé") for _ in range(rng.randint(3, 9))) for _ in range(60)}
    counts = {x: rng.randint(1, 3) for x in made_up | {f"capital{k}{'x' * k}" for k in range(0, 30, 2)}}
    rows = spark.createDataFrame([(x, n) for x, n in counts.items()], "clr_name string, count long")
    assert {tuple(r) for r in merge_holder_typos(rows).collect()} == groups_of_all_pairs(counts)
    assert merge_holder_typos(rows.limit(0)).count() == 0
    for folder in (smoke_dir, odd_dir):
        counts = Counter()
        for r in cleaning.count_holder_spellings(spark, folder).collect():
            counts[r.clr_name] += r["count"]
        found = [tuple(r) for r in cleaning.merge_holder_typos(spark, folder).collect()]
        assert len(found) == len(set(found)) and set(found) == groups_of_all_pairs(counts)


def plain_history(changes, bars, days):
    """Per ISIN and trading day, from dicts: changes {isin: [(day, ticker)]}, bars {(ticker, day): price}."""
    rows = set()
    for isin, own in changes.items():
        price = None
        for day in days:
            ticker = [t for since, t in own if since <= day or since == own[0][0]][-1]
            bar = bars.get((ticker, day))
            price = price if bar is None else bar
            if price is not None:
                rows.add((isin, day, ticker, price, bar is None))
    return rows


@pytest.mark.parametrize("folder_name", ["smoke", "odd"])
def test_price_history_follows_the_ticker_of_each_day(spark, smoke_dir, odd_dir, folder_name):
    folder = smoke_dir if folder_name == "smoke" else odd_dir
    inp = Inputs(spark, folder)
    isins = {r.ISIN for r in inp.typed.where("Date BETWEEN '2012-01-01' AND '2026-12-31'").select("ISIN").distinct().collect()}
    by_day = {}
    for r in sorted(inp.responses.collect(), key=lambda r: r.requested_at):
        found = [x.ticker for x in r.data or [] if x.exch_code == "GY" and x.security_type == "Common Stock"]
        if r.isin in isins and found and found[0]:
            by_day.setdefault(r.isin, {})[r.requested_at.date()] = found[0]
    days = sorted({r.Date for r in inp.index.where("Symbol = '^GDAXI' AND Date BETWEEN '2012-01-01' AND '2026-12-31'").collect()})
    bars = {(r.Symbol[:-3], r.Date): r.Adj_close for r in inp.bars.where("Adj_close IS NOT NULL AND NOT isnan(Adj_close)").collect() if r.Symbol.endswith(".DE")}
    found = [tuple(r) for r in studies.isin_price_history(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_history({k: sorted(v.items()) for k, v in by_day.items()}, bars, days)


def test_prices_carry_across_a_ticker_change(spark):
    changes = spark.createDataFrame([("X", D(2020, 1, 1), "OLD"), ("X", D(2020, 1, 4), "NEW"), ("Y", D(2020, 1, 1), "NEW")], "ISIN string, Date date, Ticker string")
    bars = [("OLD", D(2020, 1, 2), 1.0), ("OLD", D(2020, 1, 6), 9.0), ("NEW", D(2020, 1, 2), 5.0), ("NEW", D(2020, 1, 7), 2.0), ("NEW", D(2020, 1, 4), 8.0)]
    days = spark.createDataFrame([(D(2020, 1, k),) for k in (1, 2, 3, 6, 7)], "Date date")  # the 4th and 5th are no trading days
    prices = spark.createDataFrame(bars, "Ticker string, Date date, Adj_close double")
    found = {(r.ISIN, r.Date.day, r.Ticker, r.Adj_close, r.carried) for r in PR.isin_price_history(changes, prices, days, D(2020, 1, 7)).collect()}
    assert found == {("X", 2, "OLD", 1.0, False), ("X", 3, "OLD", 1.0, True), ("X", 6, "NEW", 1.0, True), ("X", 7, "NEW", 2.0, False),
                     ("Y", 2, "NEW", 5.0, False), ("Y", 3, "NEW", 5.0, True), ("Y", 6, "NEW", 5.0, True), ("Y", 7, "NEW", 2.0, False)}


def test_backtest_with_ties_and_prices_of_zero(spark):
    days = spark.createDataFrame([(D(2020, m, 1), D(2020, m, 28)) for m in (1, 2, 3)], "month date, Date date")
    issuers = spark.createDataFrame([(f"I{k}", f"T{k}" if k < 8 else None) for k in range(9)], "ISIN string, Ticker string")
    # T0 costs nothing in January and doubles from February; all others rise by a tenth of their number.
    stocks = [(f"T{k}", D(2020, m, 28), 0.0 if k == 0 and m == 1 else float(2 ** m if k == 0 else (1 + k / 10) ** m)) for k in range(8) for m in (1, 2, 3)]
    totals = [(f"I{k}", D(2020, 1, 28), 1.0 if k < 6 else 0.5) for k in range(2, 8)]
    found = ST.short_interest_backtest(
        spark.createDataFrame(totals, "ISIN string, Date date, total double"), issuers, spark.createDataFrame(stocks, "Ticker string, Date date, Adj_close double"), days)
    rows = {(r.Date.month, r.bucket): (r.n_stocks, round(r.avg_signal, 6), round(r.avg_ret, 6)) for r in found.collect()}
    assert rows == {(1, 0): (1, 0.0, 0.1), (1, 1): (2, 0.5, 0.65), (1, 2): (1, 1.0, 0.2), (1, 3): (1, 1.0, 0.3), (1, 4): (1, 1.0, 0.4), (1, 5): (1, 1.0, 0.5), (2, 0): (8, 0.0, round((1 + 2.8) / 8, 6))}


def test_returns_after_a_price_of_zero_are_unknown(spark):
    stocks = spark.createDataFrame([("T", D(2020, 1, k), p) for k, p in ((1, 2.0), (2, 0.0), (3, 1.0))], "Ticker string, Date date, Adj_close double")
    assert [r.ret for r in PR.daily_returns(stocks).orderBy("Date").collect()] == [None, -1.0, None]


def test_waves_end_after_the_gap(spark):
    row = lambda holder, day, position: (holder, "I", "X", position, day)
    records = spark.createDataFrame([
        row("A", D(2020, 3, 25), 0.5), row("B", D(2020, 4, 1), 0.7), row("A", D(2020, 4, 2), 0.0), row("A", D(2020, 4, 8), 0.6),  # seven days apart
        row("C", D(2020, 4, 16), 0.9), row("B", D(2020, 4, 17), 1.0),  # eight days later; B only grows
    ], "Holder string, Issuer string, ISIN string, Position double, Date date")
    found = {(r.wave_start.isoformat(), r.wave_end.isoformat(), r.n_openings, r.n_holders, round(r.opened_position, 6)) for r in ST.new_short_waves(records, D(2020, 12, 31)).collect()}
    assert found == {("2020-03-25", "2020-04-08", 3, 2, 1.8), ("2020-04-16", "2020-04-16", 1, 1, 0.9)}
    assert ST.new_short_waves(records.where(F.lit(False)), D(2020, 12, 31)).count() == 0


@pytest.mark.parametrize("least", [30, 50, 70, 100])
def test_similar_portfolios_equal_all_pairs(spark, least):
    rng = random.Random(least)
    held = {f"H{k:03}": {s for s in range(12) if rng.random() < rng.choice([0.1, 0.5, 0.9])} | {0} for k in range(80)}
    rows = spark.createDataFrame([(h, f"S{s:02}") for h, own in held.items() for s in own], "Holder string, ISIN string")
    classes = ST.portfolio_classes(rows)
    first = {h: min(x for x in held if held[x] == held[h]) for h in held}
    assert {r.Holder: r.like_holder for r in classes.collect()} == first
    names = sorted(set(first.values()))
    pairs = {(a, b, len(held[a] & held[b])) for a in names for b in names if a < b and 100 * len(held[a] & held[b]) >= least * len(held[a] | held[b])}
    found = [(r.holder_a, r.holder_b, r.n_common) for r in ST.similar_portfolios(classes, least).collect()]
    assert len(found) == len(pairs) and set(found) == pairs
    assert ST.similar_portfolios(classes.limit(0), least).count() == 0
