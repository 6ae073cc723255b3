"""Hand-worked cases for the cleaning, panel and price rules on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shortbook.functions.parse import parse_position, repair_position
from shortbook.functions.text import fold_ascii_python
from shortbook.operators import holders as H
from shortbook.operators import positions as P
from shortbook.operators import prices as PR
from shortbook.operators import records as R
from shortbook.operators import statistics as S
from shortbook.sources import disclosures as D

RAW_COLUMNS = "Positionsinhaber string, Emittent string, ISIN string, Position string, Datum string, source_file string, fetched_at timestamp"
STAMP = dt.datetime(2020, 2, 1)


def raw_rows(spark, rows):
    data = [(h, i, isin, p, d, "shortposition_20200101_20200107.csv", STAMP) for h, i, isin, p, d in rows]
    return spark.createDataFrame(data, RAW_COLUMNS)


def d(day):
    return dt.date(2020, 1, day)


def test_position_parsing_and_repair(spark):
    texts = ["0,52", "52", "50,00", "50,01", "5100", "0,00", "49", "1.234,5", "0,5 %", "k. A.", "", "0,,5", "5.", ".5"]
    df = raw_rows(spark, [("A", "I", "DE0000000001", t, "2020-01-02") for t in texts])
    typed = D.ingest(df)
    repaired = {r[0]: r[1] for r in df.select("Position", repair_position(parse_position(F.col("Position")))).collect()}
    assert repaired["0,52"] == pytest.approx(0.52)
    assert repaired["52"] == pytest.approx(0.52)
    assert repaired["50,00"] == 50.0
    assert repaired["50,01"] == pytest.approx(0.5001)
    assert repaired["5100"] == 51.0
    assert repaired["0,00"] == 0.0
    assert repaired["49"] == 49.0
    assert repaired["5."] == 5.0 and repaired[".5"] == 0.5
    for bad in ["1.234,5", "0,5 %", "k. A.", "", "0,,5"]:
        assert repaired[bad] is None
    reasons = {r["Position"]: r["reason"] for r in D.quarantine(df).collect()}
    assert set(reasons) == {"1.234,5", "0,5 %", "k. A.", "", "0,,5"}
    assert set(reasons.values()) == {"bad_position"}
    assert typed.count() == len(texts) - 5


def test_quarantine_reasons_and_dates(spark):
    rows = [
        (None, "I", "DE1", "1", "2020-01-02"),
        ("A", "", "DE1", "1", "2020-01-02"),
        ("A", "I", None, "1", "2020-01-02"),
        ("A", "I", "DE1", None, "2020-01-02"),
        ("A", "I", "DE1", "1", "02.01.2020"),
        ("A", "I", "DE1", "1", "2020-1-2"),
        ("A", "I", "DE1", "1", "2021-02-29"),
        ("A", "I", "DE1", "1", "2046-01-02"),
    ]
    df = raw_rows(spark, rows)
    reasons = [r["reason"] for r in D.quarantine(df).collect()]
    assert reasons == ["missing_holder", "missing_issuer", "missing_isin", "bad_position", "bad_date", "bad_date", "bad_date"]
    assert D.ingest(df).count() == 1


def test_ascii_folding():
    assert fold_ascii_python("Müller") == "Muller"
    assert fold_ascii_python("Société Générale") == "Societe Generale"
    assert fold_ascii_python("Straße Ærø Œuvre ĳs Þór") == "Strasse AEro OEuvre ijs Thor"
    assert fold_ascii_python("“A” – ‘B’ C") == '"A" - \'B\' C'
    once = fold_ascii_python("Ñandú Łódź Đakovo")
    assert fold_ascii_python(once) == once == "Nandu Lodz Dakovo"


def spellings_of(spark, counts):
    rows = [(name, "I", "DE0000000001", "0,5", "2020-01-02") for name, n in counts for _ in range(n)]
    typed = D.ingest(raw_rows(spark, rows))
    return H.count_spellings(R.prepare_rows(typed, d(1), d(31)))


def test_holder_canonicalisation(spark):
    counts = [
        ("Alpha Capital LLP", 3), ("ALPHA CAPITAL, L.L.P.", 2), ("Alpha Partners", 2),
        ("Bravo Fund", 3), ("Bravo Fnud", 1), ("Bravo Global", 2),
        ("Delta AG", 2), ("DELTA AG", 2),
        ("Gamma One", 2), ("GAMMA ONE", 2), ("Gamma Two", 3), ("Gamma X", 1),
        ("Müller KG", 1), ("Muller KG", 1), ("Zeta", 1),
    ]
    sp = spellings_of(spark, counts)
    result = {r["org_name"]: r["canonical"] for r in H.canonical_holder_map(sp).collect()}
    assert result == {
        "Alpha Capital LLP": "Alpha Capital LLP",
        "ALPHA CAPITAL, L.L.P.": "Alpha Capital LLP",
        "Alpha Partners": "Alpha Partners",
        "Bravo Fund": "Bravo Fund",
        "Bravo Fnud": "Bravo Fund",
        "Bravo Global": "Bravo Fund",
        "Delta AG": "DELTA AG",
        "DELTA AG": "DELTA AG",
        "Gamma One": "Gamma Two",
        "GAMMA ONE": "Gamma Two",
        "Gamma Two": "Gamma Two",
        "Gamma X": "Gamma Two",
        "Muller KG": "Muller KG",
        "Zeta": "Zeta",
    }
    counted = {r["org_name"]: r["count"] for r in sp.collect()}
    assert counted["Muller KG"] == 2
    renames = {(r["rule"], r["old"]): r["new"] for r in H.audit_holder_renames(sp).collect()}
    assert renames[("prefix", "Bravo Global")] == "Bravo Fund"
    assert renames[("clean_name", "ALPHA CAPITAL, L.L.P.")] == "Alpha Capital LLP"
    assert ("clean_name", "Alpha Capital LLP") not in renames


def test_update_matching(spark):
    stored = spark.createDataFrame(
        [(1, "Alpha Capital LLP"), (2, "Bravo Fund"), (3, "DELTA AG")], "ID_holder long, org_name string"
    )
    stored = H.with_name_keys(stored)
    batch = spark.createDataFrame(
        [("Alpha Capital LLP",), ("alpha capital llp",), ("Bravo Global",), ("Omega SE",), ("OMEGA S.E.",)], "Holder string"
    )
    unknown = H.find_unknown_holders(batch, stored)
    matched = {r["org_name"]: r["new_name"] for r in H.match_holders_to_reference(unknown, stored).collect()}
    assert matched == {"alpha capital llp": "Alpha Capital LLP"}
    new = sorted(r["org_name"] for r in H.new_holder_names(unknown).collect())
    assert new == ["Bravo Global", "OMEGA S.E.", "Omega SE"]


def panel_records(spark):
    rows = [
        ("A", "X", d(1), 0.5), ("A", "X", d(3), 0.6), ("A", "X", d(3), 0.8), ("A", "X", d(4), 0.7),
        ("A", "X", d(5), 0.4), ("A", "X", d(6), 0.0), ("B", "X", d(3), 1.0), ("B", "X", d(9), 2.0),
        ("B", "Y", d(5), 0.0),
    ]
    return spark.createDataFrame(
        [(h, "Issuer " + i + str(k), i, p, day) for k, (h, i, day, p) in enumerate(rows)],
        "Holder string, Issuer string, ISIN string, Position double, Date date",
    )


def test_positions_panel_and_statistics(spark):
    records = panel_records(spark)
    panel = {(r["Holder"], r["ISIN"], r["Date"].day): (r["Position"], r["Covering"], r["Increase"])
             for r in P.positions_panel(records, d(7)).collect()}
    expected = {
        ("A", "X", 1): (0.5, 0, 1), ("A", "X", 2): (0.5, 0, 0), ("A", "X", 3): (0.7, 0, 1),
        ("A", "X", 4): (0.7, 0, 0), ("A", "X", 5): (0.4, 1, 0), ("A", "X", 6): (0.0, 1, 0),
        ("A", "X", 7): (0.0, 0, 0),
        ("B", "X", 3): (1.0, 0, 1), ("B", "X", 4): (1.0, 0, 0), ("B", "X", 5): (1.0, 0, 0),
        ("B", "X", 6): (1.0, 0, 0), ("B", "X", 7): (1.0, 0, 0),
        ("B", "Y", 5): (0.0, 0, 1), ("B", "Y", 6): (0.0, 0, 0), ("B", "Y", 7): (0.0, 0, 0),
    }
    assert panel.keys() == expected.keys()
    for key, (pos, cov, inc) in expected.items():
        assert panel[key][0] == pytest.approx(pos) and panel[key][1:] == (cov, inc), key
    flags = P.flag_position_changes(records, d(7))
    stats = {r["Date"].day: tuple(r[1:]) for r in S.daily_statistics_from_changes(flags, d(7)).orderBy("Date").collect()}
    assert stats == {1: (1, 1, 0, 1), 2: (1, 1, 0, 0), 3: (2, 1, 0, 2), 4: (2, 1, 0, 0), 5: (2, 1, 1, 0),
                     6: (1, 1, 0, 0), 7: (1, 1, 0, 0)}
    dense = {r["Date"].day: (r["num_Holder"], r["num_ISIN"], r["num_Coverring"], r["num_Increase"])
             for r in S.daily_statistics_dense(P.positions_panel(records, d(7))).collect()}
    assert dense == stats


def test_panel_update_continues_the_stored_panel(spark):
    records = panel_records(spark)
    first = P.positions_panel(records.where(F.col("Date") <= d(4)), d(4))
    seed = first.where(F.col("Date") == d(4))
    update, late = P.positions_panel_update(seed, records.where(F.col("Date") > d(4)), d(4), d(7))
    assert update.count() == 9
    assert late.count() == 0
    full = P.positions_panel(records, d(7))
    assert first.unionByName(update).exceptAll(full).count() == 0
    assert full.exceptAll(first.unionByName(update)).count() == 0
    nothing, _ = P.positions_panel_update(seed, records, d(4), d(4))
    assert nothing.count() == 0
    quarantined = P.positions_panel_update(seed, records, d(4), d(7))[1]
    assert quarantined.count() == records.where(F.col("Date") <= d(4)).count()


def test_trading_calendar_fill(spark):
    calendar = spark.createDataFrame([(d(2), 1), (d(3), 2), (d(6), 3), (d(7), 4)], "Date date, day_no int")
    bars = spark.createDataFrame(
        [("AAA", d(2), 10.0), ("AAA", d(4), 99.0), ("AAA", d(7), 12.0), ("BBB", d(6), 5.0), ("CCC", d(4), 7.0)],
        "Ticker string, Date date, Adj_close double",
    )
    for c in ["High", "Low", "Open", "Close", "Volume"]:
        bars = bars.withColumn(c, F.col("Adj_close"))
    tickers = bars.select("Ticker").distinct()
    stocks = PR.stocks_panel(bars, tickers, calendar)
    got = {(r["Ticker"], r["Date"].day): (r["Adj_close"], r["Close"]) for r in stocks.collect()}
    assert got == {
        ("AAA", 2): (10.0, 10.0), ("AAA", 3): (10.0, None), ("AAA", 6): (10.0, None), ("AAA", 7): (12.0, 12.0),
        ("BBB", 6): (5.0, 5.0), ("BBB", 7): (5.0, None),
    }
    aligned = PR.align_trading_calendar(bars, tickers, calendar)
    assert aligned.count() == 12
    assert aligned.where("has_bar").count() == 3


def test_spells_from_sparse_events(spark):
    records = panel_records(spark)
    spells = {(r["Holder"], r["ISIN"]): (r["spell_start"].day, r["spell_end"].day, r["days"], r["still_open"])
              for r in P.position_spells(records, d(7)).collect()}
    assert spells == {("A", "X"): (1, 5, 5, False), ("B", "X"): (3, 7, 5, True)}
