"""The issuers dimension: ISIN to XETRA ticker and name.

The mapping takes, for every ISIN, its latest lookup and the first listing
in the response that trades on the venue as a common stock. A ticker is
kept only when the price vendor has bars for it in the load range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortbook.config import EXCHANGE_CODE, SECURITY_TYPE, SYMBOL_SUFFIX, as_timestamp
from shortbook.functions.ids import assign_dense_ids
from shortbook.sources.mapping import latest_lookups, listing_on_venue

ISSUER_COLUMNS = ["ID_issuer", "ISIN", "Ticker", "Name", "Update_time"]


def venue_listings(responses: DataFrame, exchange: str = EXCHANGE_CODE, security_type: str = SECURITY_TYPE) -> DataFrame:
    """Per looked-up ISIN: the ticker and name of the first matching listing of its latest lookup."""
    latest, match = latest_lookups(responses), listing_on_venue(exchange, security_type)
    return latest.select(
        F.col("isin").alias("ISIN"), match["ticker"].alias("Ticker"), match["name"].alias("Name")
    )


def map_isin_to_ticker(isins: DataFrame, responses: DataFrame, **venue) -> DataFrame:
    """One row per ISIN of ``isins``: ISIN, Ticker, Name (NULL when there is no match)."""
    return isins.select("ISIN").distinct().join(venue_listings(responses, **venue), "ISIN", "left")


def count_unmapped_isins(mapped: DataFrame) -> DataFrame:
    """One row: the mapped ISINs and those without a ticker."""
    return mapped.agg(
        F.count(F.lit(1)).alias("n_isins"), F.count_if(F.col("Ticker").isNull()).cast("bigint").alias("n_unmapped")
    )


def vendor_symbols(bars: DataFrame, start, end) -> DataFrame:
    """Distinct vendor symbols with at least one bar in the range (NaN bars included)."""
    return bars.where(F.col("Date").between(F.lit(start), F.lit(end))).select("Symbol").distinct()


def find_failed_tickers(mapped: DataFrame, bars: DataFrame, start, end, suffix: str = SYMBOL_SUFFIX) -> DataFrame:
    """Mapped tickers for which the vendor has no bar in the range."""
    tickers = mapped.where(F.col("Ticker").isNotNull()).select("Ticker").distinct()
    symbols = vendor_symbols(bars, start, end)
    return tickers.join(symbols, F.concat(F.col("Ticker"), F.lit(suffix)) == F.col("Symbol"), "left_anti")


def null_failed_tickers(mapped: DataFrame, failed: DataFrame) -> DataFrame:
    """Set Ticker to NULL where it failed, keeping ISIN and Name."""
    marked = mapped.join(failed.select("Ticker").withColumn("_failed", F.lit(True)), "Ticker", "left")
    return marked.select("ISIN", F.when(F.col("_failed").isNull(), F.col("Ticker")).alias("Ticker"), "Name")


def number_issuers(issuers: DataFrame, load_time, first_id=1) -> DataFrame:
    """Add ID_issuer in ISIN order and the load's Update_time."""
    numbered = assign_dense_ids(issuers, "ID_issuer", [F.col("ISIN")], F.substring("ISIN", 1, 8), first_id=first_id)
    return numbered.withColumn("Update_time", F.lit(as_timestamp(load_time)).cast("timestamp")).select(*ISSUER_COLUMNS)


def build_issuers(isins: DataFrame, responses: DataFrame, bars: DataFrame, start, end, load_time, first_id=1) -> DataFrame:
    """The issuers rows for ``isins``; tickers without bars in the range become NULL."""
    mapped = map_isin_to_ticker(isins, responses)
    failed = find_failed_tickers(mapped, bars, start, end)
    return number_issuers(null_failed_tickers(mapped, failed), load_time, first_id)


def priced_tickers(issuers: DataFrame) -> DataFrame:
    """Distinct non-NULL tickers of the issuers dimension."""
    return issuers.where(F.col("Ticker").isNotNull()).select("Ticker").distinct()


def shared_tickers(mapped: DataFrame) -> DataFrame:
    """Tickers mapped to two or more ISINs, with those ISINs in code-point order."""
    return (
        mapped.where(F.col("Ticker").isNotNull())
        .groupBy("Ticker")
        .agg(F.sort_array(F.collect_set("ISIN")).alias("isins"))
        .withColumn("n_isins", F.size("isins").cast("bigint"))
        .where(F.col("n_isins") >= 2)
    )


def unmapped_isin_impact(
    issuers: DataFrame, responses: DataFrame, failed: DataFrame, records: DataFrame,
    exchange: str = EXCHANGE_CODE, security_type: str = SECURITY_TYPE,
) -> DataFrame:
    """Why each issuer has no ticker, and how many records and holders it affects."""
    latest = latest_lookups(responses)
    has_match = F.exists(
        F.coalesce(F.col("data"), F.array()),
        lambda x: (x["exch_code"] == F.lit(exchange)) & (x["security_type"] == F.lit(security_type)),
    )
    lookups = latest.select(
        F.col("isin").alias("ISIN"),
        F.lit(True).alias("_looked_up"),
        (F.col("data").isNull() | (F.size(F.coalesce("data", F.array())) == 0)).alias("_error"),
        has_match.alias("_match"),
    )
    venue = venue_listings(responses, exchange, security_type).select("ISIN", F.col("Ticker").alias("_mapped"))
    failed_marks = failed.select(F.col("Ticker").alias("_mapped"), F.lit(True).alias("_failed"))
    impact = records.groupBy("ISIN").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("Holder").alias("n_holders")
    )
    base = (
        issuers.where(F.col("Ticker").isNull())
        .select("ISIN")
        .join(lookups, "ISIN", "left")
        .join(venue, "ISIN", "left")
        .join(failed_marks, "_mapped", "left")
    )
    reason = (
        F.when(F.col("_looked_up").isNull(), F.lit("no_lookup"))
        .when(F.col("_error"), F.lit("error"))
        .when(~F.col("_match"), F.lit("no_xetra_common"))
        .when(F.col("_failed"), F.lit("no_prices"))
    )
    return base.select("ISIN", reason.alias("reason")).join(impact, "ISIN", "left").select(
        "ISIN", "reason",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_holders", F.lit(0)).cast("bigint").alias("n_holders"),
    )
