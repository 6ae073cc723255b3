"""Packing tokenized documents into sequences of equal length with little padding.

Every task keeps a fixed number of open windows. A document's tokens go into the
window that they fill best; if none has room, the fullest one is topped up and
emitted. What stays open at the end of a task is poured together, so that one
window at most is left, and these leftovers are merged across tasks in the same
way. Texts are never shuffled, and only the last sequence of all needs padding to
speak of.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.llm.encoding import text_encoder
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import byte_slices

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH, OPEN_WINDOWS = 2048, 64
# A window with less room than this is emitted as it is, so that no document is cut into crumbs.
LEAST_PIECE = 8
# Leftovers that one task merges.
MERGED_AT_ONCE = 1024
ROWS_AT_ONCE = 512

PIECE = "struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>"
PACKED_SCHEMA = f"sequence_id long, n_tokens int, ids binary, pieces array<{PIECE}>, is_open boolean"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class Packer:
    """Open windows, least room first, and the rule by which pieces enter them."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.most = length, open_windows
        self.windows: list[tuple[int, int, list[Piece]]] = []
        self.numbers = count()

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece into a window; yields the windows that are done."""
        while len(piece.ids) >= self.length:
            head, piece = _cut(piece, self.length)
            yield [head]
        while size := len(piece.ids):
            best = bisect_left(self.windows, (size,))
            if best < len(self.windows):
                room, number, pieces = self.windows.pop(best)
            elif len(self.windows) < self.most:
                room, number, pieces = self.length, next(self.numbers), []
            else:
                room, _, pieces = self.windows.pop(0)
                if room >= LEAST_PIECE:
                    head, piece = _cut(piece, room)
                    pieces.append(head)
                yield pieces
                continue
            pieces.append(piece)
            if room == size:
                yield pieces
            else:
                insort(self.windows, (room - size, number, pieces))
            return

    def pour(self) -> Iterator[list[Piece]]:
        """Empty all open windows into one another; only the last one yielded may have room."""
        rest, self.windows = [piece for _, _, pieces in self.windows for piece in pieces], []
        pieces, room = [], self.length
        for piece in rest:
            while len(piece.ids) >= room:
                head, piece = _cut(piece, room)
                yield [*pieces, head]
                pieces, room = [], self.length
            if len(piece.ids):
                pieces.append(piece)
                room -= len(piece.ids)
        if pieces:
            yield pieces


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    return piece._replace(ids=piece.ids[:at]), piece._replace(start=piece.start + at, ids=piece.ids[at:])


def _padded(n: int, length: int) -> int:
    return n if n & (n - 1) == 0 else length


def _rows(windows: list[list[Piece]], first_id: int, length: int, last_open: bool = False) -> pa.RecordBatch:
    """Rows of PACKED_SCHEMA; ids are 32-bit integers, zeros behind the last piece are padding."""
    sizes = [sum(len(p.ids) for p in window) for window in windows]
    ids = [np.concatenate([*(p.ids for p in window), np.zeros(_padded(n, length) - n, "<u4")]).astype("<u4").tobytes() for window, n in zip(windows, sizes, strict=True)]
    pieces = [p for window in windows for p in window]
    lengths = np.array([len(p.ids) for p in pieces], np.int64)
    ends = np.cumsum([0, *map(len, windows)])
    offsets = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(sizes) - sizes, np.diff(ends))
    columns = [pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.start for p in pieces], pa.int64()), pa.array(lengths), pa.array(offsets, pa.int64()), pa.array([p.doc_tokens for p in pieces], pa.int64())]
    structs = pa.StructArray.from_arrays(columns, names=["doc_id", "start", "length", "offset", "doc_tokens"])
    n = len(windows)
    is_open = [False] * (n - 1) + [last_open and sizes[-1] < length]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(first_id, first_id + n), pa.int64()), pa.array(sizes, pa.int32()), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs), pa.array(is_open)],
        names=["sequence_id", "n_tokens", "ids", "pieces", "is_open"])


def _packed(pieces: Iterator[Piece], turn: int, length: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one task. Ids of sequences hold the turn, the task and a running number."""
    packer, done = Packer(length, open_windows), []
    next_id = (turn << 56) + (TaskContext.get().partitionId() << 32)
    for piece in pieces:
        done += packer.place(piece)
        while len(done) >= ROWS_AT_ONCE:
            yield _rows(done[:ROWS_AT_ONCE], next_id, length)
            done, next_id = done[ROWS_AT_ONCE:], next_id + ROWS_AT_ONCE
    if done := [*done, *packer.pour()]:
        yield _rows(done, next_id, length, last_open=True)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Sequences of at most ``length`` tokens that hold every token of every document once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    row is a document of its own, also if ids repeat or are null. A null text
    is an empty one, so it has the end id alone; very long texts fill whole
    sequences. Returns sequence_id, n_tokens (without padding), ids (32-bit
    integers; zeros pad them to ``length`` unless n_tokens is a power of two) and
    pieces, which tell whose tokens stand where. Without documents there are no
    sequences.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, counts = encoder.encode(part["text"])
                ends = np.cumsum(counts)
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                    yield Piece(doc_id, 0, b - a + 1, np.concatenate([ids[a:b], end]))

    def leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u4")
                for p in row["pieces"]:
                    yield Piece(p["doc_id"], p["start"], p["doc_tokens"], ids[p["offset"]:p["offset"] + p["length"]])

    @giving_back
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(documents(batches), 0, length, open_windows)

    packed = materialize(docs.select("doc_id", "text").mapInArrow(pack, PACKED_SCHEMA), "packed")
    left, turn = packed.where("is_open"), 0
    packed = packed.where("NOT is_open")
    n = left.count()
    while n > 1:
        turn, n = turn + 1, -(-n // MERGED_AT_ONCE)

        def merge(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            return _packed(leftovers(batches), turn, length, open_windows)

        merged = materialize(left.repartition(n, "sequence_id").mapInArrow(merge, PACKED_SCHEMA), "merged")
        packed, left = packed.unionByName(merged.where("NOT is_open")), merged.where("is_open")
    return packed.unionByName(left).drop("is_open")


def document_pieces(packed: DataFrame) -> DataFrame:
    """Where each document's tokens stand, with the CRC-32 of the stored ids of every piece."""
    piece = packed.select("sequence_id", "ids", F.explode("pieces").alias("p")).select("sequence_id", "ids", "p.*")
    crc = F.crc32(F.expr("substring(ids, cast(offset * 4 + 1 AS int), cast(length * 4 AS int))"))
    return piece.select("doc_id", "start", "length", crc.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of 2048 tokens and return their pieces."""
    return document_pieces(pack_documents(spark.read.parquet(f"{folder}/documents.parquet")))
