"""Vendor price bars, the market index and the trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import INDEX_SYMBOL, INDEX_TICKER, SYMBOL_SUFFIX

PRICE_COLUMNS = ["High", "Low", "Open", "Close", "Volume", "Adj_close"]
STOCK_COLUMNS = ["Date", *PRICE_COLUMNS, "Ticker"]


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Vendor daily bars: Symbol, Date, Open, High, Low, Close, Adj_close, Volume."""
    return spark.read.parquet(path)


def nan_to_null(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c).alias(col)


def read_price_bars(bars: DataFrame, start, end, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Bars of one venue in a date range, one per (Ticker, Date), NaN read as NULL.

    ``Ticker`` is the vendor symbol without the venue suffix. Repeated bars of
    a symbol and day are identical copies and appear once.
    """
    in_range = bars.where(F.col("Symbol").endswith(suffix) & F.col("Date").between(F.lit(start), F.lit(end)))
    ticker = F.expr(f"substring(Symbol, 1, length(Symbol) - {len(suffix)})")
    return (
        in_range.dropDuplicates(["Symbol", "Date"])
        .select(F.col("Date"), *[nan_to_null(c) for c in PRICE_COLUMNS], ticker.alias("Ticker"))
    )


def load_market_index(bars: DataFrame, start, end, symbol: str = INDEX_SYMBOL, label: str = INDEX_TICKER) -> DataFrame:
    """The markets table: index bars in range, labelled with the index ticker."""
    in_range = bars.where((F.col("Symbol") == symbol) & F.col("Date").between(F.lit(start), F.lit(end)))
    return in_range.dropDuplicates(["Date"]).select(
        F.col("Date"), *[nan_to_null(c) for c in PRICE_COLUMNS], F.lit(label).alias("Ticker")
    )


def trading_calendar(bars: DataFrame, start, end, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """The days on which the index has a bar, numbered 1, 2, ... in date order.

    One row per trading day (about 250 a year), so the numbering window and
    every join against the calendar stay small whatever the size of the bars.
    """
    days = (
        bars.where((F.col("Symbol") == symbol) & F.col("Date").between(F.lit(start), F.lit(end)))
        .select("Date")
        .distinct()
    )
    return days.select("Date", F.row_number().over(Window.orderBy("Date")).cast("int").alias("day_no"))
