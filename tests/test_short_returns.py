"""Profits of shorts and their correlation with returns, on made-up rows."""

import datetime as dt

import pytest

from shortbook.jobs import market
from shortbook.operators import prices as PR


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_profit_of_spans_equals_that_of_every_day(spark):
    """The 4th is no trading day, the price of the 5th is 0, so the 8th has no return."""
    prices = {1: 10.0, 2: 11.0, 3: 9.0, 5: 0.0, 8: 8.0, 9: 6.0, 10: 9.0}
    calendar = spark.createDataFrame([(d(day), n) for n, day in enumerate(prices, 1)], "Date date, day_no int")
    returns = PR.daily_returns(spark.createDataFrame([("T", d(day), price) for day, price in prices.items()], "Ticker string, Date date, Adj_close double"))
    spans = [("A", "X", "T", 2.0, d(1), d(3)), ("A", "X", "T", 1.0, d(4), d(9)), ("B", "X", "T", 3.0, d(9), d(10)), ("C", "X", "T", 3.0, d(10), d(10))]
    days = market.last_trading_day_map(calendar, d(1), d(10))
    found = PR.short_pnl(spark.createDataFrame(spans, "Holder string, ISIN string, Ticker string, Position double, Date date, until date"), returns, days, calendar)

    with_return = [r for r in returns.orderBy("Date").collect() if r.ret is not None]
    expected = {}
    for holder, _, _, position, first, last in spans:
        for day, following in zip(with_return, with_return[1:]):
            if first <= day.Date <= last:
                expected.setdefault(holder, []).append(-position * following.ret)
    rows = {r.Holder: r for r in found.collect()}
    assert rows.keys() == expected.keys() == {"A", "B"}
    for holder, results in expected.items():
        r = rows[holder]
        assert (r.n_isins, r.position_days) == (1, len(results))
        assert r.pnl_points == pytest.approx(sum(results))
        assert r.gain_points == pytest.approx(sum(x for x in results if x > 0)) and r.loss_points == pytest.approx(sum(x for x in results if x < 0))


def test_correlation_is_null_where_short_interest_never_changes(spark):
    rows = [("X", "T", 0.0, 0.1), ("X", "T", 0.0, 0.2), ("Y", "U", 0.5, 0.1), ("Y", "U", 1.0, 0.2), ("Z", "V", 0.5, 0.1)]
    pairs = spark.createDataFrame(rows, "ISIN string, Ticker string, change double, ret double")
    found = {r.ISIN: (r.n_pairs, r.corr) for r in PR.change_return_correlation(pairs, 2).collect()}
    assert found == {"X": (2, None), "Y": (2, pytest.approx(1.0)), "Z": (1, None)}
