"""A Merkle manifest of a dataset: one digest that vouches for every document.

Every document is a leaf. The leaves of a group (a language), in id order, are
folded eight at a time until one digest is left; the digests of the groups are
folded the same way into the root. A document's proof is what stood beside it at
every level on the way up: with it, anyone can fold a document to the root and see
whether it was changed.

The tree is worked through by time-forward processing. Nodes are labelled in the
order of their level and place; a queue ordered by label delivers the digests of
children to their parents, and a sweep in reversed order delivers to every child
what its parent's proof ends with. The queue lies outside a task's memory: each
turn deals the nodes in blocks of consecutive ones to tasks, every task drains its
own part of the queue, and what is addressed to nodes above the blocks is written
as the input of the next turn. Turns grow with the logarithm of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import materialize

FAN, BLOCK_LEVELS = 8, 3
BLOCK = FAN**BLOCK_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
Label = tuple[int, int]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's columns, some of them replaced."""
    return F.sha2(F.concat(*[field(changed.get(c, F.col(c))) for c in LEAF_COLUMNS]), 256)


def fold_block(leaves: list[str], levels: int) -> dict[Label, str]:
    """Digests of all nodes above and including ``leaves``, in the order of their labels (level, place)."""
    found: dict[Label, str] = {}
    queue = [(0, k, k, leaf) for k, leaf in enumerate(leaves)]
    heapify(queue)
    while queue:
        level, place, _, value = heappop(queue)
        parts = [value]
        while queue and queue[0][:2] == (level, place):
            parts.append(heappop(queue)[3])
        found[level, place] = value = digest("".join(parts)) if level else value
        if level < levels:
            heappush(queue, (level + 1, place // FAN, place, value))
    return found


def block_proofs(found: dict[Label, str], levels: int, above: str) -> dict[int, str]:
    """The proof of every leaf of a block: per level the digests left of it, a dot, those right of it, and a slash."""
    proofs = {(levels, 0): above}
    for level, place in reversed(found):
        if level < levels:
            first = place - place % FAN
            beside = [found.get((level, k), "") if k != place else "." for k in range(first, first + FAN)]
            proofs[level, place] = "".join(beside) + "/" + proofs[level + 1, place // FAN]
    return {place: proof for (level, place), proof in proofs.items() if level == 0}


def fold_proof(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for level in proof.split("/")[:-1]:
        leaf = digest(level.replace(".", leaf))
    return leaf


def levels_in_block(size: int) -> int:
    """Levels folded inside the blocks of a group of ``size`` nodes: all there are, or BLOCK_LEVELS if more blocks follow."""
    levels = 0
    while levels < BLOCK_LEVELS and size > FAN**levels:
        levels += 1
    return levels


def with_places(nodes: DataFrame, order: list[str], label: str) -> DataFrame:
    """Add place (from 0, in order within each ``grp``), size (of the group) and block.

    Rows are dealt by range, so a large group is spread; only one row per group
    and task is summed up in order.
    """
    rows = nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), label)
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy(part, "grp").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("grp")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", "grp", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = rows.withColumn("part", part).join(parts, ["part", "grp"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("at", "part", "shift").withColumn("block", F.floor(F.col("place") / BLOCK))


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Deliver digests upwards inside every block: grp, place (the block's), digest."""

    def fold(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = levels_in_block(rows["size"][0].as_py())
        top = fold_block(rows["digest"].to_pylist(), levels)[levels, 0]
        return pa.table({"grp": [key[0].as_py()], "place": [key[1].as_py()], "digest": [top]})

    return nodes.groupBy("grp", "block").applyInArrow(fold, "grp string, place long, digest string")


def _delivered(nodes: DataFrame, above: DataFrame, columns: str, finish) -> DataFrame:
    """Deliver proofs downwards inside every block; ``above`` has the proof of each block's root.

    ``finish`` makes the resulting table from a block's rows and their proofs.
    """

    def deliver(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = levels_in_block(rows["size"][0].as_py())
        found = fold_block(rows["digest"].to_pylist(), levels)
        proofs = block_proofs(found, levels, rows["proof"][0].as_py())
        return finish(rows, [proofs[k] for k in range(len(rows))])

    with_above = nodes.join(above.select("grp", F.col("place").alias("block"), "proof"), ["grp", "block"])
    return with_above.groupBy("grp", "block").applyInArrow(deliver, columns)


def _pass_on(rows: pa.Table, proofs: list[str]) -> pa.Table:
    return rows.select(["grp", "place", "digest"]).append_column("proof", pa.array(proofs))


def _grown(nodes: DataFrame, label: str) -> tuple[list[DataFrame], DataFrame]:
    """Turn upon turn of block roots, until every group has one; returns the turns' nodes and (grp, digest)."""
    turns, tops = [nodes], []
    while True:
        roots = materialize(_block_roots(turns[-1]), label)
        sizes = roots.groupBy("grp").agg(F.count("*").alias("size"))
        roots = roots.join(sizes, "grp").withColumn("block", F.floor(F.col("place") / BLOCK))
        tops.append(roots.where("size = 1").select("grp", "digest"))
        more = roots.where("size > 1")
        if more.isEmpty():
            return turns, _union(tops)
        turns.append(more)


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def _descended(turns: list[DataFrame], above: DataFrame, label: str) -> DataFrame:
    """Proofs of the roots of the first turn's blocks, from those of the groups' digests (grp, proof).

    A group joins the reversed sweep at the turn in which it was down to one block.
    """
    roots = above.select("grp", F.lit(0).cast("long").alias("place"), "proof")
    proofs = roots
    for nodes in reversed(turns[1:]):
        passed = _delivered(nodes, proofs, "grp string, place long, digest string, proof string", _pass_on).drop("digest")
        proofs = materialize(passed.unionByName(roots.join(nodes.select("grp").distinct(), "grp", "left_anti")), label)
    return proofs


def merkle_manifest(docs: DataFrame, shown: Column | None = None) -> DataFrame:
    """The manifest of all documents, and whether what is ``shown`` of each one agrees with it.

    ``docs`` needs the columns of documents; others are ignored. ``shown`` is
    the digest of a document as someone presents it (see :func:`leaf_digest`), by
    default as it is. Returns doc_id, leaf, subroot (of its language), root,
    proof_sha256, folded_root (where the shown digest and the proof lead) and
    verified. Rows with equal ids stand in the order of their digests, those
    without an id come first; texts of any length count whole. Without documents
    the manifest is empty.
    """
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("grp")  # null before all others, as "-" < "="
    leaves = docs.select(lang, "doc_id", leaf_digest().alias("digest"), (leaf_digest() if shown is None else shown).alias("shown"))
    # Written once, as dealing rows by range reads them twice.
    leaves = with_places(materialize(leaves, "manifest-digests"), ["doc_id", "digest"], "manifest-leaves")
    turns, subroots = _grown(leaves, "manifest-nodes")

    groups = with_places(subroots.select(F.lit("all").alias("grp"), F.col("grp").alias("name"), "digest"), ["name"], "manifest-groups")
    group_turns, root = _grown(groups, "manifest-top")
    above = _descended(group_turns, root.select("grp", F.lit("").alias("proof")), "manifest-top-proofs")
    top_columns = "grp string, digest string, proof string"
    tops = materialize(_delivered(groups, above, top_columns, lambda rows, proofs: pa.table({"grp": rows["name"], "digest": rows["digest"], "proof": proofs})), "manifest-subroots")

    def verify(rows: pa.Table, proofs: list[str]) -> pa.Table:
        folded = [fold_proof(leaf, proof) for leaf, proof in zip(rows["shown"].to_pylist(), proofs, strict=True)]
        hashed = [digest(proof.replace(".", "").replace("/", "")) for proof in proofs]
        return pa.table({"grp": rows["grp"], "doc_id": rows["doc_id"], "leaf": rows["digest"], "proof_sha256": hashed, "folded_root": folded})

    found = _delivered(leaves, _descended(turns, tops, "manifest-proofs"), "grp string, doc_id long, leaf string, proof_sha256 string, folded_root string", verify)
    known = tops.select("grp", F.col("digest").alias("subroot")).crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))
    return found.join(known, "grp").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def tampered_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents of ``folder``, held against copies of which a third have lost their capitals.

    Which documents are changed depends on a checksum of their ids; a changed
    document that had capitals must not be verified.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle_manifest(docs, leaf_digest(text=F.when(chosen, lowered).otherwise(F.col("text"))))
