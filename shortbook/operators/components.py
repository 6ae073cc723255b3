"""Connected components of links, as joins and aggregations over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortbook.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id of the links (a, b), numbers or text; a component's id is its smallest member.

    In turns, every node hangs its larger neighbours, then itself and its
    smaller ones, below its smallest neighbour, until all hang below the
    smallest of their component. The number of turns grows with the logarithm of
    the longest path. No list of neighbours is ever collected.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
        before = state
