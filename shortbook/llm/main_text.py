"""Extracting the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks. A bidirectional LSTM reads for each block its
tag path and its words, hashed into slots, and decides from the whole sequence
whether it belongs to the main text. The model is small, written in numpy, and
trained in seconds on made-up pages whose main text is known.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shortbook.llm.html_blocks import Block, made_up_page, page_blocks
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import byte_slices

PATH_SLOTS, WORD_SLOTS, SHARE_SLOTS = 1024, 128, 32
# Words at both ends of a block have slots of their own; all words together share further ones by their frequency.
EDGE_WORDS = 6
HIDDEN = 16
TRAINING_PAGES, EPOCHS, BATCH, RATE, HIDDEN_NAMES = 2000, 7, 30, 0.01, 0.03
# Blocks, padding included, that are labelled at once, and characters of pages that are cut into blocks at once.
BLOCKS_AT_ONCE, CHARS_AT_ONCE = 1 << 14, 1 << 22


@lru_cache(maxsize=100_000)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode()) % slots


@lru_cache(maxsize=100_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple(_slot(name, PATH_SLOTS) for name in path)


def features(block: Block) -> list[tuple[int, float]]:
    """Slots and their values for a block: path, words, and steps of its length and share of links."""
    words, at = [_slot(word, WORD_SLOTS) for word in block.text.lower().split(" ")], PATH_SLOTS
    found = {at + slot: 1.0 for slot in (*words[:EDGE_WORDS], *words[-EDGE_WORDS:])}
    at += WORD_SLOTS
    shares = {at + slot: n / len(words) for slot, n in Counter([slot % SHARE_SLOTS for slot in words]).items()}
    at += SHARE_SLOTS
    found |= dict.fromkeys(_path_slots(block.path), 1.0)
    return [*found.items(), *shares.items(), (at + min(11, len(block.text).bit_length()), 1.0), (at + 12 + int(3 * block.linked), 1.0)]


SLOTS = PATH_SLOTS + WORD_SLOTS + SHARE_SLOTS + 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """A bidirectional LSTM over the blocks of pages, batched as [step, page]."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.2: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            start = np.zeros(4 * HIDDEN, np.float32)
            start[HIDDEN:2 * HIDDEN] = 1  # forget gates start open
            self.weights |= {f"in_{side}": normal(SLOTS, 4 * HIDDEN, scale=0.1), f"back_{side}": normal(HIDDEN, 4 * HIDDEN), f"start_{side}": start}

    def _run(self, side: str, inputs: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states in one direction; steps beyond a page's end leave the state at zero. Only learning needs to ``keep`` a trace."""
        n, pages, _ = inputs.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, trace = np.zeros((n, pages, HIDDEN), np.float32), [None] * n
        for t in range(n) if side == "f" else range(n - 1, -1, -1):
            gates = inputs[t] + h @ self.weights[f"back_{side}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            c_before, h_before = c, h
            c = (f * c + i * g) * mask[t, :, None]
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep:
                trace[t] = (i, f, o, g, c_before, h_before, squashed)
        return states, trace

    def _forward(self, pages: list[list[list[tuple[int, float]]]], keep: bool = False):
        n = max(map(len, pages))
        mask = np.zeros((n, len(pages)), np.float32)
        where = np.array([(t, p) for p, page in enumerate(pages) for t in range(len(page))]).T
        mask[*where] = 1
        slots, values = (np.array(x) for x in zip(*(s for page in pages for block in page for s in block), strict=True))
        values = values.astype(np.float32)[:, None]
        sizes = np.fromiter((len(block) for page in pages for block in page), np.int64)
        starts = np.cumsum(sizes) - sizes
        states, traces = [], []
        for side in "fb":
            inputs = np.zeros((n, len(pages), 4 * HIDDEN), np.float32)
            inputs[*where] = np.add.reduceat(self.weights[f"in_{side}"][slots] * values, starts, axis=0) + self.weights[f"start_{side}"]
            state, trace = self._run(side, inputs, mask, keep)
            states.append(state)
            traces.append(trace)
        both = np.concatenate(states, axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"]), both, traces, mask, where, slots, values, sizes

    def predict(self, pages: list[list[list[tuple[int, float]]]]) -> list[np.ndarray]:
        """The probability of every block to be main text, for pages of block features."""
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: -len(pages[k]))
        while order:
            # The first page is the longest, so all others are padded to it; a very long one runs alone.
            some = order[:max(1, BLOCKS_AT_ONCE // len(pages[order[0]]))]
            order = order[len(some):]
            chance = self._forward([pages[k] for k in some])[0]
            for column, k in enumerate(some):
                found[k] = chance[:len(pages[k]), column].copy()
        return found

    def gradients(self, pages: list[list[list[tuple[int, float]]]], labels: list[list[bool]]) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by going back through all steps."""
        chance, both, traces, mask, where, slots, values, sizes = self._forward(pages, keep=True)
        truth = np.zeros_like(mask)
        truth[*where] = [x for page in labels for x in page]
        error = (chance - truth) * mask / mask.sum()
        grads = {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True).ravel()}
        for k, side in enumerate("fb"):
            n = len(mask)
            from_out = error[:, :, None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            d_gates = np.zeros((n, mask.shape[1], 4 * HIDDEN), np.float32)
            d_h = d_c = np.zeros((mask.shape[1], HIDDEN), np.float32)
            back = np.zeros_like(self.weights[f"back_{side}"])
            for t in range(n - 1, -1, -1) if side == "f" else range(n):
                i, f, o, g, c_before, h_before, squashed = traces[k][t]
                d_h = d_h + from_out[t]
                d_c = (d_c + d_h * o * (1 - squashed**2)) * mask[t, :, None]
                d_gates[t] = np.concatenate([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
                back += h_before.T @ d_gates[t]
                d_h, d_c = d_gates[t] @ self.weights[f"back_{side}"].T, d_c * f
            each = d_gates[*where]
            into = np.zeros_like(self.weights[f"in_{side}"])
            order = np.argsort(slots, kind="stable")
            found, starts = np.unique(slots[order], return_index=True)
            into[found] = np.add.reduceat((np.repeat(each, sizes, axis=0) * values)[order], starts, axis=0)
            grads |= {f"in_{side}": into, f"back_{side}": back, f"start_{side}": each.sum(axis=0)}
        return grads


@lru_cache(maxsize=1)
def trained_labeller(seed: int = 5, n_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller fitted with Adam on ``n_pages`` made-up pages; the same seed gives the same model.

    Some path names are hidden at random, so that no single name decides.
    """
    rng = random.Random(seed)
    pages = [[(features(b), b.is_main) for b in page_blocks(made_up_page(rng))] for _ in range(n_pages)]
    model, step = BlockLabeller(seed), 0
    means = {k: np.zeros_like(w) for k, w in model.weights.items()}
    squares = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for epoch in range(EPOCHS):
        rng.shuffle(pages)
        for first in range(0, n_pages, BATCH):
            some = pages[first:first + BATCH]
            shown = [[[s for s in slots if s[0] >= PATH_SLOTS or rng.random() > HIDDEN_NAMES] for slots, _ in page] for page in some]
            step += 1
            for k, grad in model.gradients(shown, [[is_main for _, is_main in page] for page in some]).items():
                means[k] += 0.1 * (grad - means[k])
                squares[k] += 0.01 * (grad**2 - squares[k])
                rate = RATE * (1 - epoch / EPOCHS)
                model.weights[k] -= rate * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-7)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """page_id, url, the main ``text`` of ``html`` and its length ``n_chars``, per row of ``pages``.

    Blocks of main text are joined by line feeds. A null or empty page, or one
    without main text, gives an empty text.
    """
    model = model or trained_labeller()

    @giving_back
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "html", CHARS_AT_ONCE):
                blocks = [page_blocks(html.as_py()) for html in part["html"]]
                chances = model.predict([[features(block) for block in page] for page in blocks])
                texts = ["\n".join(block.text for block, chance in zip(page, own, strict=True) if chance >= 0.5) for page, own in zip(blocks, chances, strict=True)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.drop("html").schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
