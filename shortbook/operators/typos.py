"""Grouping names that differ by single typing errors.

Comparing every name with every other one is avoided by leaving characters out:
each name is listed under what is left of it without its k-th character. Two names
that differ in one character share such an entry at the same place, two that
differ by a swap share one at neighbouring places, and a name with one character
more lists the other name itself. These cases are exact, so no candidate needs to
be compared again. Names listed at the same entry and place are all linked with
each other; linking each to the first of them is enough to group them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.operators.components import connected_components


def typo_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all names of the column ``name`` that are one edit apart.

    An edit inserts, deletes or replaces one character or swaps two neighbours.
    """
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name")))
    rest = F.expr("concat(substring(name, 1, place - 1), substring(name, place + 1))")
    short = names.select("name").distinct().select("name", F.explode(places).alias("place"))
    short = materialize(short.select("name", "place", rest.alias("rest"), F.expr("substring(name, place, 1)").alias("left_out")), "names-without-a-character")
    first = F.min("name").over(Window.partitionBy("rest", "place"))
    replaced = short.select("name", first.alias("other"))
    inserted = short.join(names.select(F.col("name").alias("other")).distinct(), F.col("rest") == F.col("other")).select("name", "other")
    before = short.select("rest", "left_out", (F.col("place") + 1).alias("place"), F.col("name").alias("other"))
    swapped = short.join(before, ["rest", "left_out", "place"]).select("name", "other")
    links = replaced.unionByName(inserted).unionByName(swapped)
    return links.where("name != other").select(F.col("name").alias("a"), F.col("other").alias("b"))


def merge_holder_typos(spellings: DataFrame) -> DataFrame:
    """Groups of clean names connected by single typing errors: clr_name, n_rows, group_size, group_name.

    ``spellings`` has clr_name and count. The group is named after its most
    frequent name, ties go to the smallest; names alone in their group are left out.
    """
    names = materialize(spellings.groupBy("clr_name").agg(F.sum("count").cast("bigint").alias("n_rows")), "clean-names")
    groups = connected_components(typo_links(names.select(F.col("clr_name").alias("name"))))
    grouped = names.join(groups, F.col("clr_name") == F.col("id"))
    named = grouped.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("n_rows")).alias("k"), "clr_name")).alias("best"))
    return grouped.join(named, "component_id").select("clr_name", "n_rows", "group_size", F.col("best.clr_name").alias("group_name"))
