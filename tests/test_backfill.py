"""An update that meets new ISINs: issuers continue, new tickers get full price history.

The input tables are small and made up for the test: ISIN ...01 is shorted
throughout, ISIN ...02 first appears in the update and maps to a new ticker
with older bars, ISIN ...03 first appears in the update and maps to the
ticker of ...01.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shortbook.jobs.inputs import Inputs
from shortbook.plans import loads as LD
from shortbook.plans.store import Store

FETCHED = dt.datetime(2026, 2, 2, 8, 0)


def weekdays(first, last):
    day = first
    while day <= last:
        if day.weekday() < 5:
            yield day
        day += dt.timedelta(days=1)


def listing(ticker):
    return [{"listing_id": "L" + ticker, "ticker": ticker, "name": "N " + ticker, "exch_code": "GY",
             "security_type": "Common Stock", "market_sector": "Equity"}]


def write_inputs(spark, folder):
    days = list(weekdays(dt.date(2025, 12, 1), dt.date(2026, 1, 30)))
    index = [("^GDAXI", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for d in days]
    bars = [(s, d, 1.0, 1.0, 1.0, float(i + 1), float(i + 1), 10.0) for s in ["AAA.DE", "BBB.DE"] for i, d in enumerate(days)]
    schema = "Symbol string, Date date, Open double, High double, Low double, Close double, Adj_close double, Volume double"
    spark.createDataFrame(index, schema).write.parquet(f"{folder}/index_bars.parquet")
    spark.createDataFrame(bars, schema).write.parquet(f"{folder}/price_bars.parquet")
    responses = [(f"DE00000000{n}", dt.datetime(2026, 1, 5), listing(t), None) for n, t in [("01", "AAA"), ("02", "BBB"), ("03", "AAA")]]
    spark.createDataFrame(
        responses,
        "isin string, requested_at timestamp, data array<struct<listing_id:string, ticker:string, name:string, "
        "exch_code:string, security_type:string, market_sector:string>>, error string",
    ).write.parquet(f"{folder}/mapping_responses.parquet")
    rows = [
        ("Holder One", "Issuer 1", "DE0000000001", "0,60", "2025-12-10"),
        ("Holder One", "Issuer 1", "DE0000000001", "0,70", "2026-01-12"),
        ("Holder Two", "Issuer 2", "DE0000000002", "0,80", "2026-01-14"),
        ("Holder Two", "Issuer 3", "DE0000000003", "0,90", "2026-01-15"),
    ]
    spark.createDataFrame(
        [(*r, "shortposition_20260101_20260131.csv", FETCHED) for r in rows],
        "Positionsinhaber string, Emittent string, ISIN string, Position string, Datum string, source_file string, fetched_at timestamp",
    ).write.parquet(f"{folder}/disclosures.parquet")


def test_update_backfills_new_issuers(spark):
    folder = tempfile.mkdtemp(prefix="shortbook-inputs-")
    write_inputs(spark, folder)
    inp = Inputs(spark, folder)
    store = Store(spark, tempfile.mkdtemp(prefix="shortbook-store-"))
    LD.initial_load(store, inp, dt.date(2012, 1, 1), dt.date(2025, 12, 31), dt.datetime(2026, 1, 1))
    assert store.read("issuers").count() == 1
    assert store.read("stocks").select("Ticker").distinct().collect()[0][0] == "AAA"
    added = {r["table_name"]: r["rows_added"] for r in
             LD.incremental_load(store, inp, dt.date(2026, 1, 31), dt.datetime(2026, 2, 1)).collect()}
    issuers = {r["ISIN"]: (r["ID_issuer"], r["Ticker"]) for r in store.read("issuers").collect()}
    assert issuers == {"DE0000000001": (1, "AAA"), "DE0000000002": (2, "BBB"), "DE0000000003": (3, "AAA")}
    assert added["issuers"] == 2
    stocks = store.read("stocks")
    assert stocks.groupBy("Ticker", "Date").count().where("count > 1").count() == 0
    bbb = stocks.where(F.col("Ticker") == "BBB").agg(F.min("Date"), F.max("Date"), F.count(F.lit(1))).first()
    assert bbb[0] == dt.date(2025, 12, 1) and bbb[1] == dt.date(2026, 1, 30)
    trading_days = len(list(weekdays(dt.date(2025, 12, 1), dt.date(2026, 1, 30))))
    assert bbb[2] == trading_days
    assert stocks.where(F.col("Ticker") == "AAA").count() == trading_days
