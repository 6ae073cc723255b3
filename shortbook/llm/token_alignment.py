"""Which tokens of two tokenizers stand for each other, over a whole corpus.

Both tokenizers cut the same bytes of a text. Tokens whose byte ranges overlap are
linked, and how many documents link a pair of token ids tells how well they match.
Pairs are counted by external spilling: every task writes sorted runs of
pair-document records, cut by the first id into parts and compressed. A k-way
merge of a part's runs counts its pairs in the order of their first id, so each
id's best count is known as soon as the merge has passed it. Then the runs are read
again, part by part beside the counts, and every document gets its contributions.

A pair stands once in a run however many of its documents hold it, so merging costs
the same for frequent pairs as for rare ones. What the merge keeps is bounded by
the two vocabularies, not by the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize, new_work_dir
from shortbook.llm.encoding import SPACES
from shortbook.llm.shared_files import open_file, open_new
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import byte_slices

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Parts that pairs are cut into by their first id, links in a run, and runs merged at once.
PARTS, RUN_LINKS, FAN_IN = 64, 2_000_000, 64
# Memory for remembered pieces of text, and what a piece takes besides its tokens.
REMEMBERED_BYTES, PIECE_BYTES = 64 << 20, 500
AT_ONCE = 4096

RUN_SCHEMA = "doc_ids array<long>, tokens binary, digests array<string>, parts array<struct<part: int, pairs: binary, records: binary>>"
TOTALS = np.dtype([("pair", "<u4"), ("count", "<u8"), ("best", "?")])


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of each entry of a byte-level vocabulary, whose letters each stand for one byte.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    return {i: bytes(letters[c] for c in entry) for entry, i in vocabulary.items() if all(c in letters for c in entry)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: U+2581 is a space, and <0x41> the byte 41."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("\u2581", " ").encode()


class PairEncoder:
    """Aligned tokens of texts for a byte-level BPE file and a SentencePiece model.

    Both tokenizers cut at a space between two characters that are no white
    space, so texts are cut there and every distinct piece is aligned once.
    """

    def __init__(self, first: str, second: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(first)
        self.a.encode_special_tokens = True
        entries = byte_level_tokens(self.a.get_vocab())
        self.a_bytes = [entries.get(i, b"") for i in range(self.a.get_vocab_size())]
        self.b = SentencePieceProcessor(model_file=second)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        if max(len(pieces), self.a.get_vocab_size()) > 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        if any("\u2581" in p.lstrip("\u2581") for p in pieces):
            raise ValueError("the second vocabulary has tokens that go on behind a space")
        self.b_bytes = [piece_bytes(p) for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        self.names = pa.array([str(i) for i in range(1 << 16)])
        self.known: dict[str, tuple[str, tuple[int, int, int], bytes]] = {}
        self.held = 0

    def encode(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text its groups, its numbers of a-tokens, b-tokens, groups and links, and all links in order.

        A text that is null, empty or can't be rebuilt from both kinds of tokens has none.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.replace_substring_regex(texts, rf"([^{SPACES}]) ([^{SPACES}])", "\\1\x00\\2")
        # A character between two spaces is taken by the first of two matches.
        spaced = pc.replace_substring_regex(spaced, rf"([^{SPACES}]) ([^{SPACES}])", "\\1\x00\\2")
        odd = pc.match_substring(texts, "\x00")
        pieces = pc.split_pattern(pc.if_else(odd, "", spaced), "\x00")
        bounds = pieces.offsets.to_numpy()
        bounds = bounds - bounds[0]
        coded = pieces.flatten().dictionary_encode()
        names, at = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        at[bounds[rows]] = np.arange(len(names), len(names) + len(rows))  # these texts are pieces as a whole
        found = self._pieces(names + [texts[k].as_py() for k in rows.tolist()])

        strings, links = [x[0] for x in found], [x[2] for x in found]
        sizes = np.fromiter(map(len, links), np.int64, len(links)) // 4
        numbers = np.column_stack([np.array([x[1] for x in found], np.int64).reshape(-1, 3), sizes])
        wrong = np.concatenate([[0], np.cumsum(numbers[at, 0] < 0)])
        lost = np.diff(wrong[bounds]) > 0
        each = numbers[at]
        each[np.repeat(lost, np.diff(bounds))] = 0
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(each, axis=0)])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - totals[:-1, 3], each[:, 3]) + np.arange(totals[-1, 3])
        at = at.tolist()
        groups = ["" if gone else ";".join([strings[p] for p in at[i:j]]) for gone, i, j in zip(lost.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return groups, np.diff(totals[bounds], axis=0), np.frombuffer(b"".join(links), "<u4")[places]

    def _pieces(self, names: list[str]) -> list[tuple[str, tuple[int, int, int], bytes]]:
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        new = [x for x in names if x not in self.known]
        for first in range(0, len(new), AT_ONCE):
            some = new[first:first + AT_ONCE]
            for name, found in zip(some, self._aligned(some), strict=True):
                self.known[name] = found
                self.held += len(name) + len(found[0]) + len(found[2]) + PIECE_BYTES
        return [self.known[x] for x in names]

    def _aligned(self, texts: list[str]) -> list[tuple[str, tuple[int, int, int], bytes]]:
        """Groups, the numbers of a-tokens, b-tokens and groups, and links; numbers of -1 if the bytes differ."""
        # Neighbours don't change how a piece is cut, unless white space or its sign stands at their common border.
        alone = {x for x in texts if not x or x[0].isspace() or x[-1].isspace() or "\u2581" in x}
        joined = [x for x in texts if x not in alone]
        together = self._together(joined)
        if together is None:
            alone, together = set(texts), []
        found = dict(zip(joined, together, strict=False)) | {x: (self._together([x]) or [("", (-1, -1, -1), b"")])[0] if x else ("", (0, 0, 0), b"") for x in alone}
        return [found[x] for x in texts]

    def _together(self, texts: list[str]) -> list[tuple[str, tuple[int, int, int], bytes]] | None:
        """Align texts joined by spaces; None if their bytes can't be rebuilt from both kinds of tokens."""
        if not texts:
            return []
        joined = " ".join(texts)
        wanted = f" {joined}".encode()
        a, b = self.a.encode_batch_fast([f" {joined}"], add_special_tokens=False)[0].ids, self.b.encode(joined)
        if any(b"".join([names[i] for i in ids]) != wanted for names, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return None
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        borders = np.cumsum([len(x.encode()) + 1 for x in texts])
        # Between neighbouring ends of either kind overlaps one pair of tokens.
        ends, common = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = (a[np.searchsorted(a_ends, ends)] << 16 | b[np.searchsorted(b_ends, ends)]).astype("<u4")

        # All tokens by group, those of a before those of b, each with the mark that follows it.
        places = np.concatenate([2 * np.searchsorted(common, a_ends), 2 * np.searchsorted(common, b_ends) + 1])
        order = np.argsort(places, kind="stable")
        after = np.where(np.diff(places[order], append=-1) == 0, 0, 2 - places[order] % 2)
        bounds = [np.concatenate([[0], np.searchsorted(x, borders, "right")]) for x in (a_ends, b_ends, common, ends)]
        tokens = bounds[0] + bounds[1]
        after[tokens[1:] - 1] = 3
        marked = pc.binary_join_element_wise(self.names.take(pa.array(np.concatenate([a, b])[order])), pa.array([",", ";", "|", ""]).take(pa.array(after)), "")
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), marked), "").to_pylist()
        numbers = zip(*(np.diff(x).tolist() for x in bounds[:3]), strict=True)
        cuts = bounds[3].tolist()
        return [(text, own, links[i:j].tobytes()) for text, own, i, j in zip(groups, numbers, cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def pair_encoder(first: str, second: str) -> PairEncoder:
    """The encoder of two tokenizer files, loaded once in each Python worker."""
    return PairEncoder(first, second)


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as a compressed block; integers are kept as steps, which are small in sorted runs."""
    steps = [np.diff(x.astype("<u4"), prepend=np.uint32(0)) for x in arrays]
    return zstandard.compress(b"".join(x.tobytes() for x in steps), 3)


def _unpacked(block: bytes, n: int) -> list[np.ndarray]:
    steps = np.frombuffer(zstandard.decompress(block), "<u4").reshape(n, -1)
    return [np.cumsum(x, dtype=np.uint32) for x in steps]


def _run(doc_ids: list, tokens: list[np.ndarray], digests: list[str], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row: a sorted run of the links (pair << 32 | document in the run), cut into parts."""
    records = np.concatenate(links) if links else np.zeros(0, np.uint64)
    records.sort()
    firsts = np.flatnonzero(np.diff(records, prepend=~records[:1]))
    times = np.diff(firsts, append=len(records))
    records = records[firsts]
    pairs, docs = (records >> np.uint64(32)).astype(np.uint32), records.astype(np.uint32)
    parts = []
    part_of = (pairs >> np.uint32(16)) % np.uint32(PARTS)
    for part in range(PARTS):
        own = np.flatnonzero(part_of == part)
        if len(own):
            found, counts = np.unique(pairs[own], return_counts=True)
            parts.append({"part": part, "pairs": _packed(found, counts), "records": _packed(docs[own], times[own])})
    row = {"doc_ids": doc_ids, "tokens": np.concatenate(tokens).astype("<i8").tobytes(), "digests": digests, "parts": parts}
    part = pa.struct([("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])
    return pa.RecordBatch.from_pylist([row], pa.schema([("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary()), ("digests", pa.list_(pa.string())), ("parts", pa.list_(part))]))


def write_runs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the texts of all documents and write runs of their pair-document records."""

    @giving_back
    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(first, second)
        doc_ids, tokens, digests, links, n = [], [], [], [], 0
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 20):
                groups, counts, pairs = encoder.encode(part["text"])
                places = np.repeat(np.arange(len(doc_ids), len(doc_ids) + len(part), dtype=np.uint64), counts[:, 3])
                links.append(pairs.astype(np.uint64) << np.uint64(32) | places)
                doc_ids += part["doc_id"].to_pylist()
                tokens.append(counts)
                digests += [sha256(x.encode()).hexdigest() if x else "" for x in groups]
                n += len(pairs)
                if n >= RUN_LINKS:
                    yield _run(doc_ids, tokens, digests, links)
                    doc_ids, tokens, digests, links, n = [], [], [], [], 0
        if doc_ids:
            yield _run(doc_ids, tokens, digests, links)

    return materialize(docs.select("doc_id", "text").mapInArrow(spill, RUN_SCHEMA), "alignment-runs")


def _merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs in order with their counts, summed over sorted runs by a k-way heap merge."""
    streams = [zip(*map(memoryview, _unpacked(block, 2)), strict=True) for block in runs]
    for pair, same in groupby(merge(*streams), itemgetter(0)):
        yield pair, sum(count for _, count in same)


def count_pairs(runs: DataFrame) -> dict[int, str]:
    """Merge all runs; returns for every part the file with its TOTALS, sorted by pair.

    Parts with many runs are merged in several turns. The files hold a row for
    each pair of ids that occurs, so their size is bounded by the vocabularies.
    """
    spark, folder = runs.sparkSession, new_work_dir(runs.sparkSession, "alignment-totals")
    some = runs.select(F.explode("parts").alias("p"), F.monotonically_increasing_id().alias("run")).select("p.part", "p.pairs", "run")
    n, turn = runs.count(), 0
    while True:
        last, groups = n <= FAN_IN, -(-n // FAN_IN)

        def total(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            part, merged = key[0].as_py(), _merged(rows["pairs"].to_pylist())
            if not last:
                both = np.fromiter(merged, np.dtype("u4,u8"))
                if both["f1"].max() >= 1 << 32:
                    raise OverflowError("a pair is linked in more than 2**32 documents")
                return pa.table({"part": pa.array([part], pa.int32()), "pairs": [_packed(both["f0"], both["f1"])], "run": [key[1].as_py()]})
            uri, file = open_new(folder, "part")
            with file:
                for _, own in groupby(merged, lambda x: x[0] >> 16):
                    own = list(own)
                    most = max(count for _, count in own)
                    file.write(np.array([(pair, count, count == most) for pair, count in own], TOTALS).tobytes())
            return pa.table({"part": pa.array([part], pa.int32()), "file": [uri]})

        some = some.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(groups))).groupBy("part", "run")
        if last:
            return {r.part: r.file for r in some.applyInArrow(total, "part int, file string").collect()}
        n, turn = groups, turn + 1
        some = materialize(some.applyInArrow(total, "part int, pairs binary, run long"), f"alignment-merge-{turn}")


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, weighed by the whole corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each
    row is a document of its own, also if ids repeat or are null. Returns doc_id,
    n_a and n_b (tokens), n_groups (stretches between common ends), n_links
    (overlapping tokens), n_best (links whose pair no other pair of the same
    first id beats in documents, ties included), count_sum (documents of the pair,
    summed over links) and groups_sha256. A text that is null, empty or can't be
    rebuilt from its tokens has zeros and an empty digest.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    runs = write_runs(docs, first or os.path.join(folder, FIRST_FILE), second or os.path.join(folder, SECOND_FILE))
    files = count_pairs(runs)

    @giving_back
    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                doc_ids, digests = batch["doc_ids"][k].values, batch["digests"][k].values
                n = len(doc_ids)
                best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for part in batch["parts"][k].as_py():
                    with open_file(files[part["part"]]) as file:
                        totals = np.frombuffer(file.read(), TOTALS)
                    pairs, in_docs = _unpacked(part["pairs"], 2)
                    places, times = _unpacked(part["records"], 2)
                    own = np.repeat(totals[np.searchsorted(totals["pair"], pairs)], in_docs)
                    np.add.at(best, places, times * own["best"])
                    np.add.at(total, places, times.astype(np.int64) * own["count"].astype(np.int64))
                numbers = np.frombuffer(batch["tokens"][k].as_py(), "<i8").reshape(n, 4).T
                columns = [doc_ids, *map(pa.array, (*numbers, best, total)), digests]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return runs.mapInArrow(contribute, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two public tokenizers over all documents of ``folder``."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
