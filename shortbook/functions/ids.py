"""Dense, reproducible row ids without a single-task global sort.

A global ``row_number()`` moves every row into one task. Instead, rows are
numbered inside groups of a coarse key that follows the sort order (a date,
or a short prefix of a name), and each group is shifted by the number of
rows in all earlier groups. Only the per-group counts, one row per group,
are ordered as a whole; they are few (one per day, or per name prefix) and
are joined back by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_dense_ids(
    df: DataFrame,
    id_col: str,
    order: list[Column],
    group: Column,
    first_id: int | Column = 1,
) -> DataFrame:
    """Number the rows first_id, first_id + 1, ... in the total order ``order``.

    ``group`` must be monotone in that order: rows of an earlier group sort
    before all rows of a later one (for example the first sort column, or a
    prefix of it when it is a string).
    """
    # Without this filter the join below would add it to one branch only, and both would compute ``df`` anew.
    keyed = df.withColumn("_grp", group).where(F.col("_grp").isNotNull())
    counts = keyed.groupBy("_grp").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_grp",
        (F.sum("_n").over(Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    base = first_id if isinstance(first_id, Column) else F.lit(first_id)
    local = F.row_number().over(Window.partitionBy("_grp").orderBy(*order))
    return (
        keyed.withColumn("_rn", local)
        .join(offsets, "_grp")
        .withColumn(id_col, (F.col("_off") + F.col("_rn") - 1 + base).cast("bigint"))
        .drop("_grp", "_rn", "_off")
    )
