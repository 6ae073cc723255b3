"""Rows of whole CSV files, read by each file's own header.

Downloads differ in column order, quoting, line ends and extra columns, so a
file is taken as one text and cut by built-in functions: a field may stand in
double quotes, where commas, line breaks and doubled quotes are text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.sources.disclosures import RAW_COLUMNS, RAW_SCHEMA

LINE = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'
FIELD = r'(?:^|(?<=,))("(?:[^"]++|"")*+"?+|[^,]*+)'


def _fields(line: Column) -> Column:
    unquoted = lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, r'^"|"\z', ""), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(F.regexp_extract_all(line, F.lit(FIELD), F.lit(1)), unquoted)


def csv_rows(files: DataFrame) -> DataFrame:
    """Raw disclosure rows of files (file_name, fetched_at, content); missing columns and fields are null.

    Empty lines and a leading byte-order mark don't count.
    """
    text = F.regexp_replace("content", "^﻿", "")
    lines = F.filter(F.transform(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), lambda x: F.regexp_replace(x, r"\r\z", "")), lambda x: x != "")
    whole = files.select("file_name", "fetched_at", lines.alias("lines")).where(F.size("lines") > 1)
    # The header is read before the lines are dealt out, else every line would carry all lines of its file.
    headed = whole.select("file_name", "fetched_at", _fields(F.col("lines")[0]).alias("header"), F.slice("lines", 2, F.size("lines")).alias("body"))
    rows = headed.select("file_name", "fetched_at", "header", F.explode("body").alias("line"))
    rows = rows.select("file_name", "fetched_at", "header", _fields(F.col("line")).alias("fields"))
    by_name = [F.get("fields", F.nullif(F.array_position("header", F.lit(c)), F.lit(0)).cast("int") - 1).alias(c) for c in RAW_COLUMNS]
    return rows.select(*by_name, F.col("file_name").alias("source_file"), F.col("fetched_at").cast("timestamp")).select(*RAW_SCHEMA.fieldNames())


def whole_files(reader, path: str) -> DataFrame:
    """Files of a folder as (file_name, fetched_at, content), by ``spark.read`` or ``spark.readStream``; the modification time counts as download time."""
    texts = reader.text(path, wholetext=True)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\z", 1)
    return texts.select(name.alias("file_name"), F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("content"))


@contextmanager
def row_by_row(spark: SparkSession) -> Iterator[None]:
    """Let jobs that run meanwhile read Parquet row by row: thousands at once, as usual, are too much where a row holds a whole file."""
    name = "spark.sql.parquet.enableVectorizedReader"
    usual = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def distinct_files(files: DataFrame) -> DataFrame:
    """Files (file_name, fetched_at, content) that landed twice, once.

    They are spread over all partitions, as adaptive execution would put most of them in few
    tasks: their texts compress well.
    """
    key = ["file_name", "fetched_at"]
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key).dropDuplicates(key)


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of a table that holds one downloaded file per row (see :func:`row_by_row`); files that landed twice count once."""
    return csv_rows(distinct_files(spark.read.parquet(path)))
