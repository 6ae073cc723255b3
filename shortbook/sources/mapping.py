"""Responses of the ticker-mapping service, one row per ISIN lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortbook.config import EXCHANGE_CODE, SECURITY_TYPE

LISTING_FIELDS = ["listing_id", "ticker", "name", "exch_code", "security_type", "market_sector"]


def distinct_lookups(responses: DataFrame) -> DataFrame:
    """Lookups equal in isin and requested_at are identical copies; keep one."""
    return responses.dropDuplicates(["isin", "requested_at"])


def flatten_mapping_responses(responses: DataFrame) -> DataFrame:
    """One row per returned listing with its 1-based rank in the response.

    A lookup with a NULL or empty list keeps one row with NULL listing fields
    and its error text, so failures stay visible.
    """
    lookups = distinct_lookups(responses)
    exploded = lookups.select(
        "isin", "requested_at", "error", F.posexplode_outer("data").alias("pos", "listing")
    )
    return exploded.select(
        "isin",
        "requested_at",
        F.when(F.col("listing").isNotNull() | F.col("pos").isNotNull(), (F.col("pos") + 1).cast("int")).alias("match_rank"),
        *[F.col(f"listing.{f}").alias(f) for f in LISTING_FIELDS],
        F.when(F.col("pos").isNull(), F.col("error")).alias("error"),
    )


def listing_on_venue(exchange: str = EXCHANGE_CODE, security_type: str = SECURITY_TYPE) -> Column:
    """The first listing of a lookup that trades on the venue as this type of security, else NULL."""
    return F.get(
        F.filter(
            F.coalesce(F.col("data"), F.array()),
            lambda x: (x["exch_code"] == F.lit(exchange)) & (x["security_type"] == F.lit(security_type)),
        ),
        0,
    )


def latest_lookups(responses: DataFrame) -> DataFrame:
    """The latest lookup of every ISIN: isin, data, error."""
    return (
        distinct_lookups(responses)
        .groupBy("isin")
        .agg(F.max_by(F.struct("data", "error"), "requested_at").alias("r"))
        .select("isin", F.col("r.data").alias("data"), F.col("r.error").alias("error"))
    )
