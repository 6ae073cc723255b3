"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each place of the codewords a
binary classifier on hashed byte n-grams tells the languages with +1 from those
with -1 by the log odds of the n-grams. A text gets the language whose codeword
fits the classifiers' margins with the least logistic loss; how far it is ahead
of the others is its score, and a low score marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import text_slices

# The sizes of the n-grams in bytes, and the slots that each size is hashed into.
SIZES, SLOTS = (2, 3, 4), 1 << 15
# Labelled texts per language that the classifiers are fitted on, whole.
SAMPLE = 400
# A text's margins count as if it had at most so many n-grams.
EVIDENCE = 60
AMBIGUOUS = 0.6
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, the slot of the n-gram at every byte; one past the last slot where a text ends before."""
    data = _LETTERS[data]
    for k, size in enumerate(SIZES):
        code = np.zeros(len(data), np.uint32)
        for at in range(size):
            code[:len(data) - at] += data[at:] << np.uint32(8 * at)
        slots = (((code * np.uint32(0x9E3779B1)) >> np.uint32(17)) + np.uint32(k * SLOTS)).astype(np.int64)
        for back in range(1, size):
            ends = offsets[1:] - back
            slots[ends[ends >= 0]] = len(SIZES) * SLOTS
        yield slots


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 per language: all distinct splits of up to 5 languages, else the best of random codes."""
    if n <= 5:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest], np.float32).reshape(-1, n).T
    rng = np.random.default_rng(11)
    codes = [rng.choice(np.array([-1, 1], np.float32), (n, 8 * int(np.ceil(np.log2(n))))) for _ in range(200)]
    return min(codes, key=lambda c: (c @ c.T - 1000 * np.eye(n)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x place
    weights: np.ndarray  # n-gram slot x place: log odds

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text; ``und`` and 0 for null and for texts without a letter."""
        names, scores = [], []
        texts = pc.utf8_lower(texts.cast(pa.large_string()))
        for first, data, offsets in text_slices(texts):
            totals = np.zeros((len(offsets) - 1, self.codes.shape[1]), np.float64)
            starts = np.minimum(offsets[:-1], max(len(data) - 1, 0))
            for slots in gram_slots(data, offsets) if len(data) else ():
                totals += np.add.reduceat(self.weights[slots], starts, axis=0, dtype=np.float64)
            grams = np.maximum(np.diff(offsets), 1)[:, None]
            margins = totals / grams * np.minimum(grams, EVIDENCE)
            losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
            fit = np.exp(losses.min(axis=1, initial=np.inf, keepdims=True) - losses)
            for k, text in enumerate(texts.slice(first, len(offsets) - 1).to_pylist()):
                if not self.languages or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    names.append(self.languages[int(fit[k].argmax())])
                    scores.append(float(fit[k].max() / fit[k].sum()))
        return names, np.array(scores, np.float64)


def picked_texts(labelled: DataFrame, sample: int) -> DataFrame:
    """For each language of (text, lang), the ``sample`` different texts with the least hashes."""
    hashed = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("pick"))
    order = Window.partitionBy("lang").orderBy("pick")
    # Copies are dropped by their hashes, so that only the picked texts are moved.
    picks = hashed.select("lang", "pick").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).drop("n")
    return hashed.join(F.broadcast(picks), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min("text").alias("text")).drop("pick")


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on (text, lang): for each language, on ``sample`` different texts picked by a hash of the text.

    Rows with a null text or language are ignored.
    """
    picked = picked_texts(labelled, sample)

    def count(table: pa.Table) -> pa.Table:
        counts = np.zeros(len(SIZES) * SLOTS + 1, np.int64)
        for _, data, offsets in text_slices(pc.utf8_lower(table["text"])):
            for slots in gram_slots(data, offsets) if len(data) else ():
                counts += np.bincount(slots, minlength=len(counts))
        return pa.table({"lang": table["lang"][:1].cast(pa.string()), "counts": pa.array([counts[:-1].astype("<f4").tobytes()], pa.binary())})

    rows = sorted(picked.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    codes = codewords(len(rows)) if rows else np.zeros((0, 0), np.float32)
    shares = np.array([np.frombuffer(row.counts, "<f4") for row in rows], np.float64).reshape(len(rows), len(SIZES) * SLOTS) + 0.5
    shares /= shares.sum(axis=1, keepdims=True)
    weights = np.zeros((len(SIZES) * SLOTS + 1, codes.shape[1]), np.float32)
    for place in range(codes.shape[1]):
        weights[:-1, place] = np.log(shares[codes[:, place] > 0].mean(axis=0)) - np.log(shares[codes[:, place] < 0].mean(axis=0))
    return LanguageModel([row.lang for row in rows], codes, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and ambiguous (a score under AMBIGUOUS) to documents with a ``text``."""
    schema = docs.drop("lang_pred", "score", "ambiguous").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    kept = [f.name for f in schema][:-3]

    @giving_back
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS)], names=[*kept, "lang_pred", "score", "ambiguous"])

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(predict, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, never learned from: CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out()).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text", is_held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
