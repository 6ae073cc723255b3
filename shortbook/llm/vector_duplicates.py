"""Near-duplicate embeddings by spherical filters.

A filter is a cap of the sphere around a random direction. A vector passes every
filter whose cap it lies in, and its nearest ones if these are few. Similar vectors share filters with high probability,
others rarely. Directions are a product code: each joins one codeword for the
first half of the dimensions with one for the second. So all filters that a vector
passes are found among a square number of directions by scoring the two halves
alone and joining the codewords that can still reach the edge of a cap.

Two similar vectors may share no filter of one code. Further codes, each rotated
at random, miss the pair independently. There are as many as it takes to miss a
pair at the least cosine with a probability of MISSED, for the rows at hand.

Vectors that share a filter are compared exactly, block by block, by matrix
products. A pair that shares several filters counts in the first one only. A
filter with many vectors is cut into blocks, and a block yields one row per
vector and component, never one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.operators.components import connected_components

# Filters of a code in whose caps a vector lies on average, and filters that it passes at least, its nearest ones.
FILTERS_EACH, LEAST_FILTERS = 4, 8
# Vectors that pass a filter on average: comparing them takes about as long as taking up a group.
VECTORS_EACH = 128
# The probability that a pair at the least cosine shares no filter of any code.
MISSED = 1e-4
MOST_CODES = 40
BLOCK = 1000
# Vectors of fewer dimensions are turned into a space of this many, where codewords differ enough.
LEAST_DIMENSIONS = 8


@lru_cache(maxsize=64)
def code(dimension: int, size: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Two sets of ``size`` random codewords, for the halves of vectors rotated at random for this ``number``."""
    rng = np.random.default_rng((dimension, number))
    space = max(dimension, LEAST_DIMENSIONS)
    rotation = np.linalg.qr(rng.standard_normal((space, space)))[0][:dimension]
    half = (space + 1) // 2
    words = [rng.standard_normal((size, n)) for n in (half, space - half)]
    words = [w / np.linalg.norm(w, axis=1, keepdims=True) * math.sqrt(w.shape[1] / space) for w in words]
    return rotation[:, :half] @ words[0].T, rotation[:, half:] @ words[1].T


@lru_cache(maxsize=64)
def cap_edge(dimension: int, size: int) -> float:
    """The cosine at the edge of caps so large that a random vector lies in FILTERS_EACH of a code on average."""
    angles = np.linspace(0, math.pi, 200_001)
    area = np.cumsum(np.sin(angles) ** (max(dimension, LEAST_DIMENSIONS) - 2))
    return math.cos(np.interp(min(1.0, FILTERS_EACH / size**2), area / area[-1], angles))


def passed_filters(unit: np.ndarray, size: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The filters of a code that unit vectors pass: the rows of the vectors, ascending, and the filters' numbers.

    These are all whose cap a vector lies in. One in too few caps also passes the nearest others.
    """
    one, other = (unit @ words for words in code(unit.shape[1], size, number))
    few = min(LEAST_FILTERS, size)
    best = [-np.partition(-score, few - 1, axis=1)[:, :few] for score in (one, other)]
    sums = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(unit), -1)
    few_nearest = -np.partition(-sums, few - 1, axis=1)[:, few - 1]
    # A hair lower, so that rounding can't leave the last of the nearest ones out.
    edge = np.minimum(cap_edge(unit.shape[1], size), few_nearest - 1e-12)[:, None]
    # Codewords that reach the edge with the best one of the other half.
    row, i = np.nonzero(one >= edge - other.max(axis=1, keepdims=True))
    partner_row, j = np.nonzero(other >= edge - one.max(axis=1, keepdims=True))
    partners = np.bincount(partner_row, minlength=len(unit))
    first, times = (np.cumsum(partners) - partners)[row], partners[row]
    left = np.repeat(np.arange(len(row)), times)
    right = np.arange(len(left)) + np.repeat(first - (np.cumsum(times) - times), times)
    row, i, j = row[left], i[left], j[right]
    inside = one[row, i] + other[row, j] >= edge[row, 0]
    return row[inside], (number * size + i[inside]) * size + j[inside]


@lru_cache(maxsize=64)
def codes_needed(dimension: int, size: int, least_cosine: float) -> tuple[int, int]:
    """The size and number of codes that miss a pair at ``least_cosine`` with a probability of MISSED.

    Judged by what one code misses of random pairs. Where that takes more than
    MOST_CODES codes of ``size``, as in few dimensions, they are smaller.
    """
    dimension = max(dimension, LEAST_DIMENSIONS)
    rng, pairs, missed = np.random.default_rng(dimension), 4000, 0
    for _ in range(0, pairs, 500):
        one, other = rng.standard_normal((2, 500, dimension))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
        other = least_cosine * one + math.sqrt(max(0.0, 1 - least_cosine**2)) * other
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        first, second = (row * size**2 + passed for row, passed in (passed_filters(one, size, 0), passed_filters(other, size, 0)))
        missed += 500 - len(np.unique(np.intersect1d(first, second) // size**2))
    # Two standard deviations more than counted, so that chance does not leave too few codes.
    share = min((missed + 2 * math.sqrt(missed + 1)) / pairs, 1 - 1 / pairs)
    number = math.ceil(math.log(MISSED) / math.log(share))
    return (size, number) if number <= MOST_CODES or size <= 4 else codes_needed(dimension, size // 2, least_cosine)


def compare(filter_id: int, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, passed: pa.Array, blocks: np.ndarray, pair: tuple[int, int], least_cosine: float):
    """Links between two blocks (or within one) of the vectors of a filter.

    Returns the ids of linked vectors; for each the number of vectors linked with it
    that it has not met in an earlier filter; and the smallest id it is connected to here.
    """
    linked = unit @ unit.T >= least_cosine
    np.fill_diagonal(linked, False)
    if pair[0] != pair[1]:
        linked &= blocks[:, None] != blocks[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return ids[:0], copies[:0], ids[:0]
    ids, copies, passed, linked = ids[some], copies[some], passed.take(pa.array(some)), linked[np.ix_(some, some)]
    row, filters = np.repeat(np.arange(len(some)), passed.value_lengths().to_numpy()), passed.flatten().to_numpy()
    row, filters = row[filters < filter_id], filters[filters < filter_id]
    _, place, times = np.unique(filters, return_inverse=True, return_counts=True)
    # Only earlier filters that several of the vectors passed can have met a pair.
    row, place = row[times[place] > 1], (np.cumsum(times > 1) - 1)[place[times[place] > 1]]
    new = linked.copy()
    for first in range(0, int((times > 1).sum()), BLOCK):
        own = (place >= first) & (place < first + BLOCK)
        marks = np.zeros((len(some), BLOCK), np.float32)
        marks[row[own], place[own] - first] = 1
        new &= marks @ marks.T == 0
    label = ids.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            return ids, new @ copies, label
        label = least


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Link vectors of (vec_id, embedding) whose cosine is at least ``least_cosine``.

    Returns per row vec_id, n_links (other rows linked with it), component_id
    (the smallest vec_id reachable over links) and kept (whether it is that
    one). Vectors that are null, empty, zero or hold null or non-finite values
    are linked with nothing; so are vectors of different length. Rows without a
    vec_id are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(v, x -> x != 0)"
    rows = materialize(rows.withColumn("v", F.expr(f"CASE WHEN {finite} THEN v END")), "vectors")
    distinct = materialize(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors-distinct")
    largest = max(4, math.ceil(math.sqrt(LEAST_FILTERS * distinct.count() / VECTORS_EACH)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["v"].offsets.to_numpy())
            for n in np.unique(lengths):
                same = batch.filter(pa.array(lengths == n))
                size, codes = codes_needed(int(n), largest, least_cosine)
                for first in range(0, len(same), 500):
                    part = same.slice(first, 500)
                    raw = part["v"].flatten().to_numpy().reshape(-1, n)
                    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
                    unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                    row, passed = (np.concatenate(x) for x in zip(*(passed_filters(unit, size, k) for k in range(codes)), strict=True))
                    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(passed[np.argsort(row, kind="stable")]))
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], part["copies"], pa.array([x.tobytes() for x in unit], pa.binary()), pa.array([int(n)] * len(part), pa.int32()), lists],
                        names=["id", "copies", "unit", "length", "passed"])

    schema = "id long, copies long, unit binary, length int, passed array<long>"
    decoded = materialize(distinct.select("id", "copies", "v").mapInArrow(decode, schema), "vectors-decoded")
    members = decoded.select("length", "id", F.explode("passed").alias("filter"))
    shared = members.groupBy("length", "filter").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("id", "filter"), "blocks")
    members = members.join(shared, ["length", "filter"]).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.join(decoded.drop("length"), "id").select("length", "filter", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "unit", "passed")
    keys = ["length", "filter", "i", "j"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, keys):
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            unit = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
            first = {k: group[k][0].as_py() for k in keys}
            passed, blocks = group["passed"].combine_chunks(), group["block"].to_numpy()
            ids, new, label = compare(first["filter"], ids, copies, unit, passed, blocks, (first["i"], first["j"]), least_cosine)
            some = (new > 0) | (label != ids)
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(label[some]), pa.array(new[some])], names=["a", "b", "n"])

    ordered = members.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
    links = materialize(ordered.mapInArrow(link, "a long, b long, n long"), "vectors-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(links.select("a", "b"))
    facts = distinct.join(counts, "id", "left").join(components, "id", "left")
    facts = facts.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(facts, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut rows that are sorted by ``keys`` into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch[k].to_numpy().astype(np.int64) for k in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            if a == b:
                continue
            key = tuple(values[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of ``folder``, at a cosine of 0.9."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.9)
