"""Finding and removing passages of benchmark items in a corpus.

The items' words form a generalised suffix automaton: a state stands for word
sequences that occur at the same places of the items. Streaming a document
through it gives, at every word, the longest sequence ending there that is
part of an item. Where it reaches WINDOW words, those words are hit; an item of
fewer words is hit where it occurs whole.

Documents are streamed side by side: numpy moves all passages of a slice of
documents by one word at a time. Only passages whose neighbouring words also
stand next to each other in an item are streamed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import text_slices, word_bounds, word_hashes

WINDOW = 10
# Words of items in one automaton, which every task holds in memory; more items make more automata.
AUTOMATON_WORDS = 200_000
# Passages are cut into overlapping pieces of so many words.
PIECE = 256


class PassageAutomaton:
    """Suffix automaton of benchmark items, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        words = [hashes[a:b] for _, data, offsets in text_slices(texts) for hashes, firsts in [word_hashes(data, offsets, plain=True)] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        self.vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        self.size = len(self.vocabulary) + 1
        sequences = [np.searchsorted(self.vocabulary, w).tolist() for w in words]
        pairs = [np.array(s[:-1], np.int64) * self.size + np.array(s[1:], np.int64) for s in sequences if s]
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]))
        self.shortest = min([WINDOW, *(len(s) for s in sequences if s)])

        self._next: list[dict[int, int]] = [{}]
        link, length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word, link, length)
        self.link, self.length = np.array(link), np.array(length)
        keys = np.array([state * self.size + word for state, moves in enumerate(self._next) for word in moves], np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], np.array([to for moves in self._next for to in moves.values()], np.int64)[order]

        # The state of the last WINDOW words, for every state that knows as many.
        self.window_state = np.arange(len(link))
        while len(up := np.flatnonzero(self.length[np.maximum(self.link[self.window_state], 0)] >= WINDOW)):
            self.window_state[up] = self.link[self.window_state[up]]
        self.items: dict[int, set[int]] = defaultdict(set)  # by state of a full window
        self.short: dict[int, dict[int, set[int]]] = {}  # by state and length
        for (item, _), sequence in zip(items, sequences, strict=True):
            state = 0
            for at, word in enumerate(sequence, 1):
                state = self._next[state][word]
                if at >= WINDOW:
                    self.items[int(self.window_state[state])].add(item)
            if 0 < len(sequence) < WINDOW:
                self.short.setdefault(state, {}).setdefault(len(sequence), set()).add(item)
        del self._next

    def _extend(self, last: int, word: int, link: list[int], length: list[int]) -> int:
        """Add ``word`` after the sequence of state ``last``; returns the state of the longer sequence."""
        moves = self._next

        def split(parent: int, child: int) -> int:
            """The state of the shorter sequences of ``child`` that end in ``parent``'s and ``word``."""
            if length[child] == length[parent] + 1:
                return child
            moves.append(dict(moves[child]))
            link.append(link[child])
            length.append(length[parent] + 1)
            link[child] = new = len(moves) - 1
            while parent >= 0 and moves[parent].get(word) == child:
                moves[parent][word] = new
                parent = link[parent]
            return new

        if word in moves[last]:
            return split(last, moves[last][word])
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = len(moves) - 1
        while last >= 0 and word not in moves[last]:
            moves[last][word] = state
            last = link[last]
        if last >= 0:
            link[state] = split(last, moves[last][word])
        return state

    def longest_matches(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stream the passages words[start:end] side by side: the state and matching length after every word."""
        states, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        order = np.argsort(starts - ends)
        at, left = starts[order], (ends - starts)[order]
        state, matched = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for step in range(int(left.max(initial=0))):
            n = int(np.searchsorted(-left, -step, "left"))
            at, state, matched = at[:n], state[:n], matched[:n]
            word, open_ = words[at + step], np.arange(n)
            while len(open_):
                key = state[open_] * self.size + word[open_]
                found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[found] == key
                state[open_[hit]] = self.targets[found[hit]]
                matched[open_[hit]] += 1
                open_ = open_[~hit]
                at_root = state[open_] == 0
                matched[open_[at_root]] = 0
                open_ = open_[~at_root]
                state[open_] = self.link[state[open_]]
                matched[open_] = self.length[state[open_]]
            states[at + step], lengths[at + step] = state, matched
        return states, lengths

    def short_items(self, state: int, matched: int) -> list[tuple[int, set[int]]]:
        """Lengths and ids of the short items that end at a word with this state and matching length."""
        found = []
        while state > 0 and self.short:
            found += [(n, ids) for n, ids in self.short.get(state, {}).items() if n <= matched]
            state = int(self.link[state])
            matched = int(self.length[state])
        return found

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
        """For texts given as bytes: which words are hit, the index of each text's first word, and its items."""
        hashes, firsts = word_hashes(data, offsets, plain=True)
        items: list[set[int]] = [set() for _ in offsets[1:]]
        hit = np.zeros(len(hashes), bool)
        if not len(hashes) or not len(self.vocabulary):
            return hit, firsts, items
        words = np.minimum(np.searchsorted(self.vocabulary, hashes), self.size - 2)
        known = self.vocabulary[words] == hashes
        joined = np.zeros(len(words) + 1, bool)  # to the word before
        pair = np.flatnonzero(known[1:] & known[:-1])
        keys = words[pair] * self.size + words[pair + 1]
        if len(self.pairs):
            joined[pair + 1] = self.pairs[np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)] == keys
        joined[firsts] = False
        starts = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        step = PIECE - WINDOW + 1
        pieces = np.maximum(1, -(-(ends - starts - WINDOW + 1) // step))
        each = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + each * step
        ends = np.minimum(np.repeat(ends, pieces), starts + PIECE)
        # Where pieces overlap, the first words of the later one know less; they are taken from the earlier one.
        states, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for odd in (1, 0):
            some = each % 2 == odd
            s, n = self.longest_matches(words, starts[some], ends[some])
            longer = n > lengths
            states[longer], lengths[longer] = s[longer], n[longer]

        marks = np.zeros(len(words) + 1, np.int64)
        full = np.flatnonzero(lengths >= WINDOW)
        np.add.at(marks, full - WINDOW + 1, 1)
        np.add.at(marks, full + 1, -1)
        texts = np.searchsorted(firsts, full, "right") - 1
        for text, state in np.unique(np.stack([texts, self.window_state[states[full]]]), axis=1).T.tolist():
            items[text] |= self.items[state]
        if self.short:
            some = np.flatnonzero(lengths)
            texts = np.searchsorted(firsts, some, "right") - 1
            kinds, which = np.unique(np.stack([states[some], lengths[some]]), axis=1, return_inverse=True)
            for k, (state, matched) in enumerate(kinds.T.tolist()):
                if found := self.short_items(state, matched):
                    here = which.ravel() == k
                    np.add.at(marks, some[here] - max(n for n, _ in found) + 1, 1)
                    np.add.at(marks, some[here] + 1, -1)
                    for text in set(texts[here].tolist()):
                        items[text] |= set().union(*(ids for _, ids in found))
        return np.cumsum(marks[:-1]) > 0, firsts, items


def automata(benchmark: DataFrame) -> Iterator[PassageAutomaton]:
    """Automata over all items of (item_id, text), each of about AUTOMATON_WORDS words at most.

    Items without an id or a text are left out.
    """
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    n_chars = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + n_chars // (4 * AUTOMATON_WORDS)
    for part in range(parts):
        items = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        yield PassageAutomaton([(row.item_id, row.text) for row in items])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to every row of ``docs``, by its ``text``: n_words, hit_words and items.

    hit_words are the places (from 0, in order) of the words inside a passage
    of an item; items are the ids of those items, in order. A null text has no
    words. Columns of ``docs`` with these names are replaced.
    """
    none = F.expr("cast(array() as array<bigint>)")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": none, "items": none})
    schema, columns = found.schema, found.columns
    shared = None
    for automaton in automata(benchmark):
        if shared is not None:
            # A worker holds one automaton at a time, however large the benchmark is.
            found = materialize(found, "contamination")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        @giving_back
        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, hit_words, items, row = [], [], [], 0
                earlier = list(zip(batch["hit_words"].to_pylist(), batch["items"].to_pylist(), strict=True))
                for _, data, offsets in text_slices(batch["text"]):
                    hit, firsts, own = shared.value.hits(data, offsets)
                    n_words += np.diff(firsts).tolist()
                    for a, b, ids in zip(firsts[:-1], firsts[1:], own, strict=True):
                        hit_words.append(sorted({*np.flatnonzero(hit[a:b]).tolist(), *earlier[row][0]}))
                        items.append(sorted({*ids, *earlier[row][1]}))
                        row += 1
                longs = pa.list_(pa.int64())
                new = {"n_words": pa.array(n_words, pa.int64()), "hit_words": pa.array(hit_words, longs), "items": pa.array(items, longs)}
                yield pa.RecordBatch.from_arrays([new.get(c, batch[k]) for k, c in enumerate(columns)], names=columns)

        found = found.mapInArrow(scan, schema)
    return found


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """Cut all passages of benchmark items out of the documents' texts.

    Items without an id count as well. A document of whose words more than ``max_coverage`` are hit is dropped.
    Others keep their columns; ``n_chars``, if there is one, follows the text.
    """
    named = benchmark.select(F.coalesce("item_id", F.xxhash64("text")).alias("item_id"), "text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    found = find_contamination(rows, named).where(F.size("hit_words") <= max_coverage * F.col("n_words")).select("doc", "text", "hit_words")

    @giving_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for row, hits in enumerate(batch["hit_words"].to_pylist()):
                if hits:
                    data = texts[row].encode()
                    starts, ends, _ = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]), plain=True)
                    kept, at = [], 0
                    for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                        kept.append(data[at:starts[run[0]]])
                        at = ends[run[-1]]
                    texts[row] = b"".join([*kept, data[at:]]).decode()
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], names=["doc", "text"])

    cleaned = found.mapInArrow(cut, found.drop("hit_words").schema)
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*[(new[c] if c in new else F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``folder`` stand in passages of its benchmark, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
