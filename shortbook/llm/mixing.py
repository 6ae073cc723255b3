"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, up to three times
over. A document's virtual finish time is the number of its source's words up
to it, divided by the source's target; half of its own words count, so that a
source ends within half a document of its target. Taking documents in the order
of their finish times serves all sources in proportion to their targets at any
moment; the mix ends where the total budget is spent.

Running sums never pass through one task: a queue is cut into slots of about
``SLOT_ROWS`` documents by shuffle key, and virtual time into slots likewise,
so windows run within slots and over one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import materialize

WORD = r"[^\\x20\\x09-\\x0D]+"
MAX_REPEATS = 3
SLOT_ROWS = 5_000
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.expr(f"coalesce(regexp_count({text}, '{WORD}'), 0)").cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` words to sources of (source, source_size, n).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by weight. A target stops at MAX_REPEATS times its
    source's size; what is left over is shared by weight among the others until
    none is above. Sources are served in the order of size per weight: the
    share of those not yet stopped never falls, so one pass over that order
    finds who stops.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    by_weight = F.array(*[F.lit(float(w)) for w in weights])
    room = F.col("source_size") * MAX_REPEATS
    sources = sources.withColumn("weight", F.get(by_weight, (F.row_number().over(order) - 1) % len(weights)))
    fill = Window.orderBy(room / F.col("weight"), F.encode("source", "UTF-8"))
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(room).over(fill.rowsBetween(*_BEFORE)), F.lit(0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", left / weight_left).withColumn("stops", room <= F.col("level") * F.col("weight"))
    # Beyond the first source that does not stop, levels only fall.
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(whole)
    return sources.withColumn("target", F.when(F.col("stops"), room).otherwise(level * F.col("weight")).cast("double")).drop("level", "stops")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; one row is returned for
    each of its rows: doc_id, size (words; 0 for a null text), source,
    source_size, target, copies (0 to 3) and taken = copies * size. The order
    within a source depends on ids, sizes and ``seed`` alone, so reruns agree;
    equal rows may swap. Documents without words are taken once: they cost
    nothing.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size"), key.alias("key")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = materialize(source_targets(sources, weights), "mix-targets")

    slots = F.ceil(F.col("n") / SLOT_ROWS)
    slot = F.floor((F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))) * slots)
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    docs = sizes.alias("a").join(targets.alias("b"), same).select("doc_id", "a.source", "size", "key", "source_size", "target", slot.alias("slot"))
    in_order = Window.partitionBy("source", "slot").orderBy(F.shiftrightunsigned("key", 11), "key", "doc_id", "size")
    queued = docs.withColumn("within", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    by_slot = docs.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    earlier = by_slot.select("source", "slot", F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("slot").rowsBetween(*_BEFORE)), F.lit(0)).alias("earlier"))
    same = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.slot") == F.col("b.slot"))
    queued = queued.alias("a").join(earlier.alias("b"), same).select("doc_id", "a.source", "size", "source_size", "target", (F.col("within") + F.col("earlier")).alias("end"))
    queued = materialize(queued, "mix-queues")
    budget = _end_time(queued, targets)
    rounds = F.array(*[F.lit(k) for k in range(MAX_REPEATS)])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.size(F.filter(rounds, lambda k: _finish(k) < F.col("end_time"))))
    return (
        queued.crossJoin(F.broadcast(budget))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
    )


def _finish(k: Column) -> Column:
    """Virtual finish time of a document's k-th repeat, from 0."""
    return (k * F.col("source_size") + F.col("end") - F.col("size") / 2) / F.col("target")


def _end_time(queued: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: the first virtual finish time at which the words taken exceed the budget.

    All queues are laid into slots of virtual time. The budget runs out in one
    of them; only the documents of that slot are sorted.
    """
    slots = targets.agg(F.ceil(F.sum("n") * MAX_REPEATS / SLOT_ROWS).alias("slots"), F.sum("target").alias("budget"))
    repeats = F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))).alias("k")
    served = queued.where("size > 0").select("*", repeats).withColumn("finish", _finish(F.col("k"))).where("finish <= 2")
    served = served.crossJoin(F.broadcast(slots)).withColumn("slot", F.floor(F.col("finish") * F.col("slots")))
    by_slot = served.groupBy("slot", "budget").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("slot"))
    cut = by_slot.select("slot", "budget", (so_far - F.col("words")).alias("earlier"), so_far.alias("words")).where("words > budget").orderBy("slot").limit(1)
    at_cut = served.select("slot", "finish", "size").join(F.broadcast(cut), "slot")
    in_order = Window.partitionBy("slot").orderBy("finish")
    at_cut = at_cut.withColumn("total", F.col("earlier") + F.sum("size").over(in_order)).where("total > budget")
    return at_cut.agg(F.coalesce(F.min("finish"), F.lit(float("inf"))).alias("end_time"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    taken = mix_sources(docs, weights).where("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count("text").alias("size")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.size") == F.col("t.size"))
    repeated = rows.join(taken.alias("t"), same).select("doc", F.explode(F.sequence(F.lit(1), F.col("t.copies"))))
    return repeated.select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of ``folder``, with the sources weighing 1, 2, 3 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("copies")
