"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its word shingles. Documents whose sets have equal
MinHash values in a whole band of their signatures are candidates. Their
signatures are compared batch by batch; a pair is dropped as soon as the
matches so far leave less than MISS probability that the sets are similar
enough. The full sets of the remaining pairs decide.

Equal sets are one candidate from the start. Pairs within a group of near
copies are not all listed: first every document is compared with one hub of each
of its buckets. Only where a bucket still holds more than one component are
pairs across components compared as well, so no link that would join two
components is missed. Small buckets list these pairs; large ones are cut into
blocks, and a task that compares two blocks returns only links that join
components, so a group of copies never yields rows for all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import byte_slices, mix, shingle_sets
from shortbook.operators.components import connected_components

WIDTH = 5
HASHES = 128
BATCH = 16
# Chance that all bands miss a pair just similar enough, and that a pair is dropped wrongly at one comparison.
BAND_MISS, MISS = 1e-4, 1e-5
# Buckets of up to this many documents list their pairs; larger ones are compared in blocks of about BLOCK shingles.
LISTED, BLOCK = 8, 1 << 18

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def band_rows(threshold: float) -> int:
    """Signature values per band: as many as let a pair at the threshold slip through all bands with at most BAND_MISS."""
    fits = [rows for rows in range(1, 17) if (1 - threshold**rows) ** (HASHES // rows) <= BAND_MISS]
    return max(fits, default=1)


def least_matches(threshold: float) -> np.ndarray:
    """For 0 to HASHES compared values: matches without which similarity of ``threshold`` has a posterior below MISS.

    The prior of the similarity is uniform.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    needed = np.zeros(HASHES + 1, np.int64)
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        likelihood = m * np.log(grid) + (n - m) * np.log1p(-grid)
        likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        needed[n] = np.argmax(likelihood[:, grid >= threshold].sum(axis=1) / likelihood.sum(axis=1) >= MISS)
    return needed


def plausible(one: np.ndarray, other: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Indexes of the signature pairs that stay likely enough to be similar, compared batch by batch."""
    alive, matches = np.arange(len(other)), np.zeros(len(other), np.int64)
    for first in range(0, HASHES, BATCH):
        matches[alive] += (one[alive, first:first + BATCH] == other[alive, first:first + BATCH]).sum(axis=1)
        alive = alive[matches[alive] >= needed[first + BATCH]]
    return alive


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two full shingle sets share at least ``percent`` of all their shingles."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def signatures(docs: DataFrame, threshold: float, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, its MinHash signature and its band keys, per row of ``docs``."""
    rows = band_rows(threshold)
    bands = HASHES // rows
    mixers = mix(np.arange(100, 100 + rows, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1000, 1000 + bands, dtype=np.uint64))

    @giving_back
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signed, keys = [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    signed.append(None)
                    keys.append([])
                    continue
                least = np.full((HASHES, 1), np.iinfo(np.uint64).max)
                for first in range(0, len(shingles), 4096):
                    least = np.minimum(least, (_FACTORS * shingles[None, first:first + 4096]).min(axis=1, keepdims=True))
                least = least.ravel()
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signed.append((least >> np.uint64(32)).astype("<u4").tobytes())
                keys.append(mix((least[:bands * rows].reshape(bands, rows) * mixers).sum(axis=1) + salts).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"])

    schema = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(sign, schema)


def confirmed_links(pairs: DataFrame, signed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets have the similarity ``threshold``."""
    needed = least_matches(threshold)
    percent = round(100 * threshold)

    @giving_back
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u4").reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).take(pa.array(plausible(one, other, needed)))

    @giving_back
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch["set_a"], batch["set_b"], strict=True)
            linked = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent) for a, b in sets]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def with_both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
        one, other = (facts.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")) for side in "ab")
        return pairs.join(one, "a").join(other, "b")

    likely = with_both(pairs, signed, "signature").mapInArrow(prune, "a long, b long")
    return with_both(likely, sets, "set").mapInArrow(verify, "a long, b long").distinct()


def block_links(placed: DataFrame, signed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join different components within large buckets.

    ``placed`` has a row per bucket and document, with the number of its band,
    its component, the bucket's main component, and into how many blocks the
    bucket's documents (``blocks``) and those outside the main component
    (``other_blocks``) are cut. Every block of the latter meets every block of
    all. A pair is compared only in the first bucket that it shares.
    """
    needed, percent, rows = least_matches(threshold), round(100 * threshold), band_rows(threshold)
    bands = HASHES // rows

    def compare(table: pa.Table) -> pa.Table:
        ids, label, asks = (table[c].to_numpy() for c in ("doc_id", "component", "asks"))
        label, band = label.copy(), table["band"][0].as_py()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(-1, HASHES)
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["set"]]
        members, found = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            apart = members[label[members] != label[i]]
            apart = apart[plausible(np.broadcast_to(signature[i], (len(apart), HASHES)), signature[apart], needed)]
            equal = (signature[apart, :bands * rows] == signature[i, :bands * rows]).reshape(-1, bands, rows).all(axis=2)
            for j in apart[equal.argmax(axis=1) == band]:
                if label[i] != label[j] and similar(shingles[i], shingles[j], percent):
                    found.append(sorted((ids[i], ids[j])))
                    label[label == label[j]] = label[i]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    parts = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    columns = ["bucket", "band", "doc_id", "component"]
    asking = placed.where("component != main").select(*columns, F.lit(True).alias("asks"), place("other_blocks").alias("p"), parts("blocks").alias("q"))
    asked = placed.select(*columns, F.lit(False).alias("asks"), parts("other_blocks").alias("p"), place("blocks").alias("q"))
    facts = signed.select("doc_id", "signature").join(sets, "doc_id")
    return asking.unionByName(asked).join(facts, "doc_id").groupBy("bucket", "p", "q").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_links(docs: DataFrame, signed: DataFrame, threshold: float, width: int = WIDTH) -> DataFrame:
    """Links (a, b) between documents with different sets, enough to connect every component of similar ones."""
    buckets = signed.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = materialize(buckets.join(hubs, "bucket"), "near-buckets")

    @giving_back
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = [x.tobytes() for x in shingle_sets(part["text"], width)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "set"])

    # The ids grow with the corpus, so they are never broadcast; hashing them spares sorting the texts.
    candidates = buckets.select("doc_id").distinct().hint("shuffle_hash")
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id", "left_semi")
    sets = materialize(wanted.mapInArrow(shingles, "doc_id long, set binary"), "near-sets")

    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    to_hubs = materialize(buckets.where("doc_id != hub").select(*ordered("doc_id", "hub")).distinct(), "near-pairs")
    links = materialize(confirmed_links(to_hubs, signed, sets, threshold), "near-links")

    known = connected_components(links).withColumnRenamed("id", "doc_id")
    placed = buckets.drop("hub").join(known, "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id")).drop("component_id")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"))
    largest = F.max_by(F.struct("component", "size"), F.struct("members", "component"))
    opened = parts.groupBy("bucket").agg(largest.alias("main"), F.sum("members").alias("members"), F.sum("size").alias("size"), F.count("*").alias("n")).where("n > 1")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    opened = opened.select("bucket", "members", F.col("main.component").alias("main"), blocks(F.col("size")).alias("blocks"), blocks(F.col("size") - F.col("main.size")).alias("other_blocks"))
    placed = materialize(placed.join(opened, "bucket"), "near-open-buckets")

    listed = placed.where(F.col("members") <= LISTED)
    others = listed.where("component != main").select("bucket", F.col("doc_id").alias("other"), F.col("component").alias("other_component"))
    across = others.join(listed, "bucket").where("component != other_component").select(*ordered("doc_id", "other")).distinct()
    rest = across.join(to_hubs, ["a", "b"], "left_anti")
    in_blocks = block_links(placed.where(F.col("members") > LISTED), signed, sets, threshold)
    return links.unionByName(materialize(confirmed_links(rest, signed, sets, threshold).unionByName(in_blocks), "near-links"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = WIDTH) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``threshold`` (in whole percent) of all their shingles. Returns per
    row of ``docs`` doc_id, n_shingles, component_id (the smallest doc_id of its
    group) and kept (whether it is that document). Texts without words are
    linked with nothing. Rows that share a doc_id count as one document; rows
    without one are left out.
    """
    every = materialize(signatures(docs, threshold, width), "near-signatures")
    first = F.struct("doc_id", "n_shingles", "signature", "bands")
    sets = every.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min_by(first, "doc_id").alias("first"))
    sets = materialize(sets.select("digest", "doc_id", "first.n_shingles", "first.signature", "first.bands"), "near-distinct")
    links = near_duplicate_links(docs, sets, threshold, width)
    groups = sets.select("digest", "doc_id").join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    groups = groups.select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return every.join(groups, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of ``folder``, at 85 percent of shared shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 0.85)
