"""A store of the seven tables as Parquet folders, safe to re-run.

Layout under the store root::

    _loads/                        one row per committed load, with the marks and highest ids it left
    <generation>/                  everything since one first load
        records/ issuers/ holders/ stocks/ markets/ positions/   base tables, partitioned by load_start
        quarantine/ audit/         rows set aside, and what cleaning changed, partitioned by load_start
        sta_records/               daily statistics, a whole version per load_start

Plain Parquet has no multi-table transactions, so every load writes its
rows into its own ``load_start`` folder (the day after the previous
load's end), replacing what was there, and commits by appending a
row to ``_loads`` only after all tables are written. State is read only
from committed loads. A load that stopped part-way therefore left nothing
visible, and running it again recomputes the same rows and overwrites the
same partitions: no row is duplicated or lost wherever it stopped. A first load
writes a generation of its own and switches to it at its commit, so the store
before it stays readable until then.

A load may also correct history: it writes whole buckets of series anew, and its
row in ``_loads`` names them; readers then take these buckets from it and later
loads. The files of earlier loads stay as they are.

Before each write the batch is staged once as Parquet in the store (which
cuts the lineage, so executor loss during a long load recomputes nothing
upstream) and validated from there: key uniqueness, NOT NULL columns and
0/1 flags. A violation raises before anything is written to the table.

The positions table has a row for every series and day, many times the records.
Its batches are staged and validated as spans of days, and only the write to the
table turns these into daily rows, which are thus neither shuffled nor sorted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortbook.config import partitions_for, shared_dir
from shortbook.functions.parse import parse_day
from shortbook.operators import positions as P
from shortbook.streaming.tables import path_exists

S, D, TS, DB, L, I = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS = {
    "records": _schema(("ID_record", L, False), ("Holder", S, False), ("Issuer", S, False), ("ISIN", S, False),
                       ("Position", DB, False), ("Date", D, False), ("Update_time", TS, False)),
    "positions": _schema(("Date", D, False), ("Holder", S, False), ("ISIN", S, False), ("Position", DB, False),
                         ("Covering", I, False), ("Increase", I, False)),
    "issuers": _schema(("ID_issuer", L, False), ("ISIN", S, False), ("Ticker", S, True), ("Name", S, True),
                       ("Update_time", TS, False)),
    "holders": _schema(("ID_holder", L, False), ("org_name", S, False), ("clr_name", S, False), ("cut_name", S, False),
                       ("Update_time", TS, False)),
    "stocks": _schema(("Date", D, False), ("High", DB, True), ("Low", DB, True), ("Open", DB, True), ("Close", DB, True),
                      ("Volume", DB, True), ("Adj_close", DB, False), ("Ticker", S, False)),
    "markets": _schema(("Date", D, False), ("High", DB, True), ("Low", DB, True), ("Open", DB, True), ("Close", DB, True),
                       ("Volume", DB, True), ("Adj_close", DB, True), ("Ticker", S, False)),
    "sta_records": _schema(("Date", D, False), ("num_Holder", L, False), ("num_ISIN", L, False),
                           ("num_Coverring", L, False), ("num_Increase", L, False)),
    "quarantine": _schema(("Positionsinhaber", S, True), ("Emittent", S, True), ("ISIN", S, True), ("Position", S, True),
                          ("Datum", S, True), ("source_file", S, True), ("fetched_at", TS, True), ("reason", S, False)),
    "audit": _schema(("load_time", TS, False), ("kind", S, False), ("ISIN", S, True), ("Date", D, True),
                     ("old_position", DB, True), ("new_position", DB, True), ("old_name", S, True), ("new_name", S, True)),
}
KEYS = {
    "records": ["ID_record"],
    "positions": ["Holder", "ISIN", "Date"],
    "issuers": ["ID_issuer"],
    "holders": ["ID_holder"],
    "stocks": ["Date", "Ticker"],
    "markets": ["Date", "Ticker"],
    "sta_records": ["Date"],
}
FLAGS = {"positions": ["Covering", "Increase"]}
BASE_TABLES = ["records", "holders", "issuers", "stocks", "markets", "positions"]
ALL_TABLES = BASE_TABLES + ["sta_records"]
SIDE_TABLES = ["quarantine", "audit"]
# What the load log keeps of a table: the highest value of a column, and under which name.
HIGHEST = {
    "records": ("ID_record", "last_record"), "holders": ("ID_holder", "last_holder"), "issuers": ("ID_issuer", "last_issuer"),
    "positions": ("Date", "positions_mark"), "stocks": ("Date", "stocks_mark"),
}
LOADS_SCHEMA = T.StructType(
    _schema(("load_start", D, False), ("start", D, False), ("end", D, False), ("load_time", TS, False), ("generation", S, False), ("fetched_before", TS, True)).fields
    + [T.StructField(name, D if column == "Date" else L) for column, name in HIGHEST.values()]
    + [T.StructField("corrected", T.ArrayType(I))]
)
# Buckets that the series of the positions table are dealt into; a correction rewrites whole ones.
SERIES_BUCKETS = 32
# Daily rows of a series differ in little but their day, so days are kept as differences. Long runs of equal values need no
# small pages, and no sizes or bounds of names, which cost more than the values themselves.
PANEL_FILES = {
    "parquet.writer.version": "v2", "parquet.enable.dictionary#Date": "false", "parquet.page.row.count.limit": "1000000", "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled#Holder": "false", "parquet.column.statistics.enabled#ISIN": "false",
}


def series_bucket() -> Column:
    """The bucket of a series, from the hash by which Spark deals rows to tasks, so that a file holds few buckets."""
    return F.pmod(F.hash("Holder", "ISIN"), F.lit(SERIES_BUCKETS))


class ConstraintViolation(ValueError):
    """A batch would break a table's key, NOT NULL or flag rules."""


def _row_checks(table: str) -> dict[str, Column]:
    """Conditions that no row of ``table`` may meet: NULL in a NOT NULL column, and flags other than 0 and 1."""
    checks = {f"null_{f.name}": F.col(f.name).isNull() for f in SCHEMAS[table].fields if not f.nullable}
    return checks | {f"flag_{c}": ~F.col(c).isin(0, 1) for c in FLAGS.get(table, [])}


def span_violations(spans: DataFrame) -> tuple[dict[str, int], int, object]:
    """As :func:`violations`, for positions given as spans of days (see :func:`shortbook.operators.positions.panel_spans`).

    A day of a series stands twice exactly if one of its spans starts before another has ended.
    """
    by_day = Window.partitionBy("Holder", "ISIN").orderBy("Date", "until")
    ended = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    checks = _row_checks("positions") | {"no_days": F.coalesce(F.col("until") < F.col("Date"), F.lit(True)), "duplicate_key": F.col("Date") <= F.col("_ended")}
    totals = spans.withColumn("_ended", ended).agg(
        F.sum(F.datediff("until", "Date") + 1).alias("_rows"), F.max("until").alias("_highest"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    ).first().asDict()
    rows, highest = int(totals.pop("_rows") or 0), totals.pop("_highest")
    return {k: v for k, v in totals.items() if v}, rows, highest


def violations(df: DataFrame, table: str) -> tuple[dict[str, int], int, object]:
    """Counts of rows breaking each rule of ``table``, the row count, and the highest value the log keeps.

    Rows are checked where they are read. Only their keys are shuffled, before they are
    grouped, as a task that reads rows would have to keep nearly every key.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(HIGHEST[table][0] if table in HIGHEST else F.lit(None)).alias("_highest"),
        *[F.count_if(cond).alias(name) for name, cond in _row_checks(table).items()],
    ).first().asDict()
    rows, highest = totals.pop("_rows"), totals.pop("_highest")
    if key := KEYS.get(table):
        keys = df.select(*key).repartition(partitions_for(df.sparkSession, rows), *key)
        totals["duplicate_key"] = keys.groupBy(*key).count().where("count > 1").count()
    return {k: v for k, v in totals.items() if v}, rows, highest


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's columns in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


@dataclass
class Store:
    spark: SparkSession
    root: str

    def __post_init__(self):
        shared_dir(self.spark)
        self._staged: list[str] = []
        self._last = False
        self._new: str | None = None  # the generation of a first load under way
        self._highest: dict[str, object] = {}

    def path(self, table: str) -> str:
        generation = self._new or (self.last_load() or {}).get("generation") or "new"
        return f"{self.root.rstrip('/')}/{generation}/{table}"

    # Reading.

    def loads(self) -> DataFrame:
        path = f"{self.root.rstrip('/')}/_loads"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self.spark.read.schema(LOADS_SCHEMA).parquet(path)

    def last_load(self) -> dict | None:
        """The latest committed load as a row of the log, or None for an empty store.

        ``since`` tells for each corrected bucket the load that last wrote it whole,
        ``marked`` the load that first reached the positions mark.
        Read once and remembered until this object commits.
        """
        if self._last is False:
            rows = [r.asDict() for r in self.loads().orderBy("generation", "load_start").collect()]
            rows = [r for r in rows if r["generation"] == rows[-1]["generation"]]
            since = {bucket: r["load_start"] for r in rows for bucket in r["corrected"] or []}
            marked = next((r["load_start"] for r in rows if r["positions_mark"] == rows[-1]["positions_mark"]), None)
            self._last = rows[-1] | {"since": since, "marked": marked} if rows else None
        return self._last

    def read(self, table: str) -> DataFrame:
        """Rows of committed loads only, without the partition columns."""
        last = self.last_load()
        if last is None:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.read_through(table, last["load_start"])

    def read_load(self, table: str, load_start: dt.date) -> DataFrame:
        """The rows that one load added to a table."""
        return self.read_through(table, load_start, first=load_start)

    def read_through(self, table: str, load_start: dt.date, corrected: list[int] | None = None, first: dt.date | None = None) -> DataFrame:
        """Rows of all loads (from ``first``) up to the one on ``load_start``, which may be under way and have ``corrected`` buckets."""
        buckets = [T.StructField("bucket", I)] if table == "positions" else []
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("load_start", D), *buckets])
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], SCHEMAS[table])
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if table == "sta_records":  # every load writes all of it anew
            return df.where(F.col("load_start") == F.lit(load_start)).drop("load_start")
        df = df.where(F.col("load_start") <= F.lit(load_start))
        if first:
            df = df.where(F.col("load_start") >= F.lit(first))
        since = {} if self._new else (self.last_load() or {}).get("since", {})
        since = since | dict.fromkeys(corrected or [], load_start)
        if buckets and since:
            for day in set(since.values()):
                own = [bucket for bucket, last in since.items() if last == day]
                df = df.where(~F.col("bucket").isin(own) | (F.col("load_start") >= F.lit(day)))
        if table == "quarantine":
            # Rows dated after a load's end are used by the load that reaches their day.
            df = df.where((F.col("reason") != "after_end") | (parse_day(F.col("Datum")) > F.lit((self.last_load() or {"end": load_start})["end"])))
        return df.drop("load_start", "bucket")

    def mark(self, table: str):
        """Latest Date of a panel table among committed loads (None when empty), from the load log."""
        return (self.last_load() or {}).get(HIGHEST[table][1])

    def positions_on_mark(self) -> DataFrame:
        """The positions on their latest Date, which no load before the one that reached it can hold."""
        last = self.last_load()
        rows = self.read_through("positions", last["load_start"], first=last["marked"]) if last else self.read("positions")
        return rows.where(F.col("Date") == F.lit(self.mark("positions")))

    def max_id(self, table: str) -> int:
        """Highest id of a table among committed loads, from the load log."""
        return (self.last_load() or {}).get(HIGHEST[table][1]) or 0

    # Writing.

    @contextmanager
    def new_generation(self) -> Iterator[None]:
        """Write to a generation of its own; it replaces the one before when :meth:`commit` is called."""
        number = int((self.last_load() or {"generation": "0"})["generation"].split("-")[0]) + 1
        self._new, self._highest = f"{number:06d}-{uuid.uuid4().hex[:12]}", {}
        try:
            self.create()
            yield
        finally:
            self._new = None

    def write(self, table: str, df: DataFrame, load_start: dt.date, validate: bool = True) -> int:
        """Stage, validate and write one load's rows of a table; returns the row count. Only the load's own partition is replaced."""
        self.write_batch(table, df, load_start, validate)
        return self.last_count

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a staging folder of this store and read it back.

        The batch is then validated and written from the staged files, so it
        is computed once, and its lineage is cut before the final write.
        """
        path = f"{self.root.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staging(self) -> None:
        """Remove the staging folders this store object wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._staged:
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(conf).delete(jpath, True)
        self._staged.clear()

    def write_batch(self, table: str, df: DataFrame, load_start: dt.date, validate: bool = True) -> DataFrame:
        """As :meth:`write`, returning the staged batch for further use."""
        batch = self.stage(conform(df, table), table)
        if validate:
            bad, self.last_count, self._highest[table] = violations(batch, table)
            if bad:
                raise ConstraintViolation(f"{table}: {bad}")
        else:
            self.last_count = batch.count()
        # An empty batch too replaces what a stopped load left there.
        rows = batch.withColumn("bucket", series_bucket()) if table == "positions" else batch
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/load_start={load_start}")
        return batch

    def write_positions(self, spans: DataFrame, load_start: dt.date) -> DataFrame:
        """As :meth:`write_batch` for the positions table, whose daily rows are given as spans of days; returns the staged spans."""
        batch = self.stage(spans, "positions")
        dealt = P.by_series(batch, partitions_for(self.spark, batch.count()))
        bad, self.last_count, self._highest["positions"] = span_violations(dealt)
        if bad:
            raise ConstraintViolation(f"positions: {bad}")
        # Spans are small files, which few tasks would read, and these would write unequal numbers of days.
        days = P.expand_spans(dealt.withColumn("bucket", series_bucket()), also=["bucket"])
        days.write.mode("overwrite").options(**PANEL_FILES).parquet(f"{self.path('positions')}/load_start={load_start}")
        return batch

    def commit(self, load_start: dt.date, start: dt.date, end: dt.date, load_time: dt.datetime, fetched_before=None, corrected: list[int] | None = None) -> None:
        """Make a load visible, and log the marks and highest ids that its tables now have."""
        before = {} if self._new else self.last_load() or {}
        highest = [max([x for x in (before.get(name), self._highest.get(table)) if x is not None], default=None) for table, (_, name) in HIGHEST.items()]
        generation = self._new or before["generation"]
        row = self.spark.createDataFrame([(load_start, start, end, load_time, generation, fetched_before, *highest, corrected)], LOADS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/_loads")
        self._last, self._highest = False, {}

    def create(self) -> None:
        """Create empty tables, so readers see the schemas before the first load."""
        for table in ALL_TABLES + SIDE_TABLES:
            full = T.StructType(SCHEMAS[table].fields + [T.StructField("load_start", D)])
            self.spark.createDataFrame([], full).write.mode("ignore").partitionBy("load_start").parquet(self.path(table))

    def row_counts(self) -> DataFrame:
        rows = [(t, self.read(t).count()) for t in ALL_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
