"""Reading downloaded disclosure CSV files, each by its own header (rows made up for the test)."""

import csv
import datetime as dt
import io
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shortbook.functions.parse import parse_day, parse_position
from shortbook.jobs.loads import stream_ingest_csv
from shortbook.sources import disclosures as D
from shortbook.sources.csv_files import csv_rows, read_csv_table, row_by_row, whole_files

CSV = (
    'Datum,Position,ISIN,Emittent,Positionsinhaber\n'
    '2020-01-02,"0,52",DE0000000001,Issuer One AG,"Holder, Ltd."\n'
    '2020-01-03,52,DE0000000001,Issuer One AG,Holder Two LLP\n'
    '02.01.2020,"0,10",DE0000000002,Issuer Two SE,Holder Two LLP\n'
    '2020-01-06,"k. A.",DE0000000002,Issuer Two SE,Holder Two LLP\n'
)


OTHER = '\ufeff"Positionsinhaber","Land","Emittent","ISIN","Position","Datum"\r\n\r\n"Said ""A""\nLtd.",DE,"One, AG",DE0000000001,"0,7",2020-02-03\r\nShort,DE\r\n'


def test_files_are_read_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="shortbook-csv-")
    for name, text in (("shortposition_20200101_20200107.csv", CSV), ("shortposition_20200201_20200207.csv", OTHER)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    raw = csv_rows(whole_files(spark.read, folder))
    assert raw.columns == D.RAW_SCHEMA.fieldNames()
    typed = sorted(D.ingest(raw).collect(), key=lambda r: r["Date"])
    assert [(r["Holder"], r["Issuer"], r["Position"], r["Date"]) for r in typed] == [
        ("Holder, Ltd.", "Issuer One AG", 0.52, dt.date(2020, 1, 2)),
        ("Holder Two LLP", "Issuer One AG", 52.0, dt.date(2020, 1, 3)),
        ('Said "A"\nLtd.', "One, AG", 0.7, dt.date(2020, 2, 3)),
    ]
    assert {r["source_file"] for r in typed} == {"shortposition_20200101_20200107.csv", "shortposition_20200201_20200207.csv"}
    assert sorted(r["reason"] for r in D.quarantine(raw).collect()) == ["bad_date", "bad_position", "missing_issuer"]


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("0,52\n", "2020-01-02\n")], "p string, d string")
    assert tuple(row.select(parse_position(F.col("p")), parse_day(F.col("d"))).first()) == (None, None)


def test_csv_stream_takes_every_line_once(spark, smoke_dir):
    """Against Python's own CSV reader."""
    files = {(r["file_name"], r["fetched_at"]): r["content"] for r in spark.read.parquet(f"{smoke_dir}/csv_files.parquet").collect()}
    expected = Counter()
    for (name, _), content in files.items():
        for row in csv.DictReader(io.StringIO(content.removeprefix("\ufeff"), newline="")):
            expected[name, row["Positionsinhaber"], row["Emittent"], row["ISIN"], row["Position"], row["Datum"]] += 1
    raw = csv_rows(spark.read.parquet(f"{smoke_dir}/csv_files.parquet").dropDuplicates(["file_name", "fetched_at"]))
    assert Counter((r["source_file"], r["Positionsinhaber"], r["Emittent"], r["ISIN"], r["Position"], r["Datum"]) for r in raw.collect()) == expected
    assert Counter(stream_ingest_csv(spark, smoke_dir).collect()) == Counter(D.ingest(raw).collect())


def test_lines_of_a_file_do_not_carry_each_other(spark, capsys):
    """A row per line that holds all lines of its file takes memory by the square of the file's size."""
    files = spark.createDataFrame([("a.csv", "ISIN\nX\nY")], "file_name string, content string").withColumn("fetched_at", F.current_timestamp())
    csv_rows(files).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Generate" in line]
    assert dealt and all("header" in line and "lines" not in line for line in dealt)


def test_whole_files_are_read_one_at_a_time_and_spread(spark, odd_dir):
    name = "spark.sql.parquet.enableVectorizedReader"
    usual = spark.conf.get(name)
    with row_by_row(spark):
        plan = read_csv_table(spark, f"{odd_dir}/csv_files.parquet")._jdf.queryExecution().executedPlan().toString()
    assert "Batched: false" in plan and "REPARTITION_BY_NUM" in plan
    assert spark.conf.get(name) == usual


def test_days_must_be_in_the_calendar(spark):
    days = ["2020-02-29", "2021-02-29", "2020-13-01", "0000-01-01", "0001-01-01", "2020-1-01", " 2020-01-01", "+020-01-01", None]
    read = spark.createDataFrame([(d,) for d in days], "d string").select(parse_day(F.col("d"))).collect()
    assert [r[0] for r in read] == [dt.date(2020, 2, 29), None, None, None, dt.date(1, 1, 1), None, None, None, None]
