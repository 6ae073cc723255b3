"""Streaming jobs over landed disclosure files.

Each job reads a stream of raw disclosure rows (from any streaming source;
:func:`read_landed_parquet` and :func:`read_landed_csv` read a landing
folder) and maintains tables under an output folder with
``foreachBatch``. Micro-batches arrive in download order. Every sink write
is keyed by the batch id (see :mod:`shortbook.streaming.tables`), and the
query's checkpoint records committed batches, so a stopped job restarts
from its last committed batch without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shortbook.config import END, START, as_date
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.operators import statistics as S
from shortbook.sources import disclosures as D
from shortbook.sources.csv_files import csv_rows, distinct_files, whole_files
from shortbook.streaming.tables import BatchTable, VersionedTable, path_exists

KEY = ["Holder", "Issuer", "ISIN", "Position", "Date"]

INGESTED = T.StructType([
    T.StructField("Holder", T.StringType()), T.StructField("Issuer", T.StringType()),
    T.StructField("ISIN", T.StringType()), T.StructField("Position", T.DoubleType()),
    T.StructField("Date", T.DateType()), T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])
QUARANTINED = T.StructType(D.RAW_SCHEMA.fields + [T.StructField("reason", T.StringType())])
RECORD_ROWS = T.StructType([
    T.StructField("Holder", T.StringType()), T.StructField("Issuer", T.StringType()),
    T.StructField("ISIN", T.StringType()), T.StructField("Position", T.DoubleType()),
    T.StructField("Date", T.DateType()),
])
STATS = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("num_Holder", T.LongType()),
    T.StructField("num_ISIN", T.LongType()), T.StructField("num_Coverring", T.LongType()),
    T.StructField("num_Increase", T.LongType()),
])
WATERMARKED = T.StructType([
    T.StructField("Holder", T.StringType()), T.StructField("Issuer", T.StringType()),
    T.StructField("ISIN", T.StringType()), T.StructField("Position", T.DoubleType()),
    T.StructField("Date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])
DROP_COUNTS = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("n_rows", T.LongType()),
])
BATCH_MARK = T.StructType([T.StructField("max_accepted", T.DateType())])


def read_landed_parquet(spark: SparkSession, landing: str, files_per_batch: int = 50) -> DataFrame:
    """Stream landed Parquet files of raw rows, oldest file first."""
    return (
        spark.readStream.schema(D.RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def read_landed_csv(spark: SparkSession, landing: str, files_per_batch: int = 50) -> DataFrame:
    """Stream raw rows of downloaded CSV files, each read by its own header; the file name and modification time tag the rows."""
    return csv_rows(whole_files(spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing))


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


# Distinct disclosures, each written once.


def ingest_stream(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct valid disclosure once; quarantine invalid rows per batch."""
    spark = stream.sparkSession
    table = BatchTable(spark, _path(out, "disclosures"), INGESTED)
    quarantine = BatchTable(spark, _path(out, "quarantine"), QUARANTINED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(D.quarantine(batch), batch_id)
        typed = D.ingest(batch)
        firsts = typed.groupBy(*KEY).agg(F.min(F.struct("fetched_at", "source_file")).alias("_f")).select(
            *KEY, F.col("_f.fetched_at").alias("first_fetched_at"), F.col("_f.source_file").alias("source_file")
        )
        known = table.read(before=batch_id).select(*KEY)
        table.write(firsts.join(known, KEY, "left_anti"), batch_id)

    return _run(stream, handle, checkpoint)


def ingested(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, _path(out, "disclosures"), INGESTED).read()


# Latest position per holder and stock.


# Hash buckets of (Holder, ISIN); a batch rewrites only the buckets it touches.
STATE_BUCKETS = 16


def _state_bucket() -> F.Column:
    return F.pmod(F.hash("Holder", "ISIN"), F.lit(STATE_BUCKETS))


def latest_positions_stream(stream: DataFrame, out: str, checkpoint: str, end=END) -> StreamingQuery:
    """Keep, per (folded Holder, ISIN), the distinct rows of its latest Date.

    The state table is partitioned by a hash bucket of the key; a batch
    reads and rewrites only the buckets its rows fall in. Merging is a set
    union that keeps each key's latest Date, so rows older than a key's
    latest Date never change it, a row delivered again is not counted
    twice, and a replayed batch leaves the same state.
    """
    spark = stream.sparkSession
    end = as_date(end)
    path = _path(out, "latest_rows")
    full = T.StructType(RECORD_ROWS.fields + [T.StructField("bucket", T.IntegerType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = R.prepare_rows(D.ingest(batch), None, end).distinct().withColumn("bucket", _state_bucket())
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        old = spark.read.schema(full).parquet(path).where(F.col("bucket").isin(touched)) if path_exists(spark, path) \
            else spark.createDataFrame([], full)
        merged = old.unionByName(rows).distinct()
        latest = merged.withColumn("_last", F.max("Date").over(Window.partitionBy("Holder", "ISIN"))).where(
            F.col("Date") == F.col("_last")
        ).drop("_last")
        (
            latest.checkpoint(eager=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(path)
        )

    return _run(stream, handle, checkpoint)


def latest_positions(spark: SparkSession, out: str) -> DataFrame:
    path = _path(out, "latest_rows")
    rows = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RECORD_ROWS)
    total, n = P.day_mean()
    return rows.groupBy("Holder", "ISIN").agg(
        F.max("Date").alias("last_date"), total.alias("_s"), n.alias("n_rows")
    ).select("Holder", "ISIN", "last_date", (F.col("_s") / (F.col("n_rows") * F.lit(float(P.SCALE)))).alias("position"), "n_rows")


# Daily statistics, upserted from the first changed day.


def daily_statistics_stream(stream: DataFrame, out: str, checkpoint: str, start=START, end=END) -> StreamingQuery:
    """Maintain the daily statistics of the published (unmerged) holder names.

    New distinct records are appended; a series only changes from its new
    records' days onward, so only days from the earliest new record day are
    recomputed (from the sparse change days of all records) and upserted.
    """
    spark = stream.sparkSession
    start, end = as_date(start), as_date(end)
    records = BatchTable(spark, _path(out, "records"), RECORD_ROWS)
    stats = VersionedTable(spark, _path(out, "sta_records"), STATS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = R.prepare_rows(D.ingest(batch), start, end, fold=False).distinct()
        records.write(rows.join(records.read(before=batch_id), KEY, "left_anti"), batch_id)
        changed_from = records.read_batch(batch_id).agg(F.min("Date")).first()[0]
        if changed_from is None:
            return
        changes = P.flag_position_changes(records.read(before=batch_id + 1), end)
        fresh = S.daily_statistics_from_changes(changes, end).where(F.col("Date") >= F.lit(changed_from))
        kept = stats.read(before=batch_id).where(F.col("Date") < F.lit(changed_from))
        stats.write(kept.unionByName(fresh.select(*STATS.fieldNames())), batch_id)

    return _run(stream, handle, checkpoint)


def streamed_daily_statistics(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(spark, _path(out, "sta_records"), STATS).read()


# Event-time watermark over position days.


def watermarked_stream(stream: DataFrame, out: str, checkpoint: str, delay_days: int = 14) -> StreamingQuery:
    """Accept rows by an event-time watermark; set aside late and future-dated rows.

    A row is future when its Date is after the UTC day of its download. The
    watermark of a download is the latest accepted Date of all earlier
    downloads minus ``delay_days``; non-future rows before it are late.
    The latest accepted Date only grows, and is the running maximum of
    each download's latest non-future Date, so downloads sharing a
    micro-batch get their watermark from a running maximum over the batch's
    downloads (one row each) plus the maximum committed by earlier batches.
    """
    spark = stream.sparkSession
    accepted = BatchTable(spark, _path(out, "accepted"), WATERMARKED)
    dropped = BatchTable(spark, _path(out, "dropped"), WATERMARKED)
    counts = BatchTable(spark, _path(out, "drop_counts"), DROP_COUNTS)
    marks = BatchTable(spark, _path(out, "marks"), BATCH_MARK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = D.ingest(batch).checkpoint(eager=True)
        before = marks.read(before=batch_id).agg(F.max("max_accepted")).first()[0]
        future = F.col("Date") > F.to_date(F.col("fetched_at"))
        per_fetch = typed.groupBy("fetched_at").agg(F.max(F.when(~future, F.col("Date"))).alias("_d"))
        w = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.greatest(F.max("_d").over(w), F.lit(before).cast("date"))
        wm = per_fetch.select("fetched_at", F.date_sub(prior, delay_days).alias("_wm"), "_d")
        status = (
            F.when(future, F.lit("future"))
            .when(F.col("_wm").isNotNull() & (F.col("Date") < F.col("_wm")), F.lit("late"))
            .otherwise(F.lit("accepted"))
        )
        labelled = typed.join(F.broadcast(wm.drop("_d")), "fetched_at").withColumn("status", status)
        accepted.write(labelled.where(F.col("status") == "accepted"), batch_id)
        gone = labelled.where(F.col("status") != "accepted")
        dropped.write(gone, batch_id)
        counts.write(gone.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")), batch_id)
        top = wm.agg(F.greatest(F.max("_d"), F.lit(before).cast("date")).alias("max_accepted"))
        marks.write(top, batch_id)

    return _run(stream, handle, checkpoint)


def watermarked(spark: SparkSession, out: str) -> DataFrame:
    acc = BatchTable(spark, _path(out, "accepted"), WATERMARKED).read()
    gone = BatchTable(spark, _path(out, "dropped"), WATERMARKED).read()
    return acc.unionByName(gone)


def dropped_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows set aside per batch and status."""
    full = T.StructType(DROP_COUNTS.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(_path(out, "drop_counts"))


# Lines of whole CSV files, each file once.

LINES = T.StructType([T.StructField(c, T.DoubleType() if c == "Position" else T.DateType() if c == "Date" else T.TimestampType() if c == "fetched_at" else T.StringType()) for c in D.TYPED_COLUMNS])
FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("fetched_at", T.TimestampType())])


def csv_file_stream(files: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write every valid line of a stream of files (file_name, fetched_at, content); quarantine the others.

    A file that lands again, in this run or a later one, adds nothing.
    """
    spark = files.sparkSession
    lines, seen, quarantine = BatchTable(spark, _path(out, "lines"), LINES), BatchTable(spark, _path(out, "files"), FILES), BatchTable(spark, _path(out, "quarantine"), QUARANTINED)
    key = FILES.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = distinct_files(batch).join(seen.read(before=batch_id), key, "left_anti")
        raw = csv_rows(new)
        lines.write(D.ingest(raw), batch_id)
        quarantine.write(D.quarantine(raw), batch_id)
        seen.write(new, batch_id)

    return _run(files, handle, checkpoint)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(spark, _path(out, "lines"), LINES).read()
