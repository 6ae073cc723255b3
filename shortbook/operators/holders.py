"""Holder-name canonicalisation.

Holders publish under many spellings. A first load counts every folded
spelling and merges them with two rules that read the same counts:

* clean-name rule: spellings with the same clean name (lower case, without
  commas, dots and spaces) map to the most frequent of them;
* prefix rule: when a block of spellings sharing the first five characters
  of their clean name holds at least two spellings and a one-off (count 1),
  the whole block maps to its most frequent spelling.

The prefix rule wins where it applies. Ties go to the smallest spelling in
code-point order. Later loads match new spellings against the stored
holders by clean name only.

All work here is on distinct spellings, which are few compared with the
rows, and windows are partitioned by the clean-name or prefix key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortbook.config import PREFIX_LENGTH
from shortbook.functions.text import clean_name, cut_name


def with_name_keys(df: DataFrame, name_col: str = "org_name", prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    clr = clean_name(F.col(name_col))
    return df.withColumn("clr_name", clr).withColumn("cut_name", cut_name(F.col("clr_name"), prefix_length))


def count_spellings(rows: DataFrame, weight: str | None = None, prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """One row per folded spelling: org_name, count, clr_name, cut_name.

    ``rows`` holds a ``Holder`` column; ``weight`` names a column of row
    multiplicities when the rows were pre-aggregated.
    """
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    counted = rows.groupBy(F.col("Holder").alias("org_name")).agg(n.alias("count"))
    return with_name_keys(counted, prefix_length=prefix_length).select("org_name", "count", "clr_name", "cut_name")


def _winner(partition: str) -> Column:
    """The most frequent spelling of a partition, ties to the smallest name."""
    best = F.min(F.struct((-F.col("count")).alias("k"), F.col("org_name").alias("o")))
    return best.over(Window.partitionBy(partition))["o"]


def resolve_spellings(spellings: DataFrame) -> DataFrame:
    """Spellings with both rule results and the resolved canonical name.

    Adds clr_size, clr_winner, blk_size, blk_min, blk_winner, prefix_applies,
    canonical and rule ('prefix', 'clean_name' or 'none').
    """
    by_clr = Window.partitionBy("clr_name")
    by_cut = Window.partitionBy("cut_name")
    out = (
        spellings.withColumn("clr_size", F.count(F.lit(1)).over(by_clr))
        .withColumn("clr_winner", _winner("clr_name"))
        .withColumn("blk_size", F.count(F.lit(1)).over(by_cut))
        .withColumn("blk_min", F.min("count").over(by_cut))
        .withColumn("blk_winner", _winner("cut_name"))
    )
    prefix = (F.col("blk_size") >= 2) & (F.col("blk_min") == 1)
    return (
        out.withColumn("prefix_applies", prefix)
        .withColumn("canonical", F.when(prefix, F.col("blk_winner")).otherwise(F.col("clr_winner")))
        .withColumn(
            "rule",
            F.when(prefix, F.lit("prefix")).when(F.col("clr_size") > 1, F.lit("clean_name")).otherwise(F.lit("none")),
        )
    )


def canonicalize_by_clean_name(spellings: DataFrame) -> DataFrame:
    """Spellings sharing their clean name with another: org_name, clr_name, new_name."""
    r = resolve_spellings(spellings)
    return r.where(F.col("clr_size") > 1).select("org_name", "clr_name", F.col("clr_winner").alias("new_name"))


def canonicalize_by_prefix(spellings: DataFrame) -> DataFrame:
    """Every spelling of a block that holds a one-off: org_name, cut_name, new_name."""
    r = resolve_spellings(spellings)
    return r.where(F.col("prefix_applies")).select("org_name", "cut_name", F.col("blk_winner").alias("new_name"))


def canonical_holder_map(spellings: DataFrame) -> DataFrame:
    """One row per spelling: org_name, count, canonical, rule."""
    return resolve_spellings(spellings).select("org_name", "count", "canonical", "rule")


def audit_holder_renames(spellings: DataFrame) -> DataFrame:
    """Renames made by each rule: rule, old, new (only where the name changes)."""
    r = resolve_spellings(spellings)
    clean = r.where((F.col("clr_size") > 1) & (F.col("clr_winner") != F.col("org_name"))).select(
        F.lit("clean_name").alias("rule"), F.col("org_name").alias("old"), F.col("clr_winner").alias("new")
    )
    prefix = r.where(F.col("prefix_applies") & (F.col("blk_winner") != F.col("org_name"))).select(
        F.lit("prefix").alias("rule"), F.col("org_name").alias("old"), F.col("blk_winner").alias("new")
    )
    return clean.unionByName(prefix)


# Matching of a later batch against the stored holders dimension.


def find_unknown_holders(batch_holders: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct batch spellings no stored org_name equals verbatim.

    ``batch_holders`` has a ``Holder`` column of folded names. Output:
    org_name, clr_name, cut_name, known_clean_name.
    """
    names = batch_holders.select(F.col("Holder").alias("org_name")).distinct()
    unknown = names.join(stored.select("org_name"), "org_name", "left_anti")
    keyed = with_name_keys(unknown)
    known = stored.select("clr_name").distinct().withColumn("known_clean_name", F.lit(True))
    return keyed.join(known, "clr_name", "left").select(
        "org_name", "clr_name", "cut_name", F.coalesce("known_clean_name", F.lit(False)).alias("known_clean_name")
    )


def stored_clean_name_owners(stored: DataFrame) -> DataFrame:
    """Per stored clean name, the org_name with the lowest ID_holder."""
    return stored.groupBy("clr_name").agg(F.min_by("org_name", "ID_holder").alias("new_name"))


def match_holders_to_reference(unknown: DataFrame, stored: DataFrame) -> DataFrame:
    """Unknown spellings with a known clean name, mapped: org_name, new_name."""
    return (
        unknown.where(F.col("known_clean_name"))
        .join(stored_clean_name_owners(stored), "clr_name")
        .select("org_name", "new_name")
    )


def new_holder_names(unknown: DataFrame) -> DataFrame:
    """Unknown spellings with an unknown clean name: org_name, clr_name, cut_name."""
    return unknown.where(~F.col("known_clean_name")).select("org_name", "clr_name", "cut_name")
