"""Maintaining the stocks table from vendor bars that arrive as a stream.

Bars may arrive in any order and any batch size. Each micro-batch appends
its bars, then recomputes the price panel of every priced ticker in the
hash buckets the batch touched and replaces those buckets of the stocks
table (dynamic partition overwrite). A bar that arrives late for an early
day therefore also refills the carried rows after it. Replaying a batch
rewrites the same buckets with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shortbook.config import END, START, SYMBOL_SUFFIX
from shortbook.operators import prices as PR
from shortbook.sources import market as M
from shortbook.streaming.tables import path_exists

BAR_SCHEMA = T.StructType([
    T.StructField("Symbol", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()), T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()), T.StructField("Close", T.DoubleType()),
    T.StructField("Adj_close", T.DoubleType()), T.StructField("Volume", T.DoubleType()),
])


def read_landed_bars(spark: SparkSession, landing: str, files_per_batch: int = 20) -> DataFrame:
    return spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


# Hash buckets of tickers; a batch rewrites only the buckets it touches.
BUCKETS = 64


def bucket_of(ticker) -> F.Column:
    return F.pmod(F.hash(ticker), F.lit(BUCKETS))


def price_upsert_stream(
    stream: DataFrame, tickers: DataFrame, calendar: DataFrame, out: str, checkpoint: str,
    start=START, end=END, suffix: str = SYMBOL_SUFFIX,
) -> StreamingQuery:
    """Upsert the stocks rows of the tickers each batch touches.

    ``tickers`` (priced tickers) and ``calendar`` (trading days) are static
    tables joined to the stream.
    """
    spark = stream.sparkSession
    bars_path = f"{out.rstrip('/')}/bars"
    stocks_path = f"{out.rstrip('/')}/stocks"
    priced = tickers.select("Ticker").distinct().withColumn("bucket", bucket_of(F.col("Ticker")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        bars = M.read_price_bars(batch, start, end, suffix).join(priced, "Ticker", "left_semi")
        bars = bars.withColumn("bucket", bucket_of(F.col("Ticker"))).checkpoint(eager=True)
        touched = [r[0] for r in bars.select("bucket").distinct().collect()]
        if not touched:
            return
        bars.write.mode("append").partitionBy("bucket").parquet(bars_path)
        stored = spark.read.parquet(bars_path).where(F.col("bucket").isin(touched))
        latest = stored.dropDuplicates(["Ticker", "Date"]).drop("bucket")
        tick = priced.where(F.col("bucket").isin(touched))
        panel = PR.stocks_panel(latest, tick, calendar)
        (
            panel.withColumn("bucket", bucket_of(F.col("Ticker")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(stocks_path)
        )

    query = (
        stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def upserted_stocks(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out.rstrip('/')}/stocks"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "Date date, High double, Low double, Open double, Close double, Volume double, Adj_close double, Ticker string")
    return spark.read.parquet(path).select(*M.STOCK_COLUMNS)
