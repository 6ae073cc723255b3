"""Packed sequences must hold every token of every document once, in order, with little padding."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortbook.llm.encoding import TextEncoder
from shortbook.llm.packing import TOKENIZER_FILE, document_pieces, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
ODD = [None, "", " ", "<|endoftext|> x", "\x00 a", "it's 12,\n\nWe'LL. İ.", "é é 漢字 🙂", "a b " * 9000, "word", "word"]


@pytest.fixture(scope="module")
def library():
    return TextEncoder(TOKENIZER).whole


def test_encoder_gives_the_ids_of_the_library(library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\t.,'ab1Sé́İß-") for _ in range(40)) for _ in range(500)]
    ids, counts = TextEncoder(TOKENIZER).encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("length", [16, 2048])
def test_every_token_stands_in_one_piece(spark, library, length):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["one", "Two", "tre"]) for _ in range(rng.randint(0, 60))) for _ in range(600)]
    rows = [(k if k else None, text, "clashing name") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7)
    packed = pack_documents(docs, length=length)
    expected = {(k if k else None): [*library.encode(text or "", add_special_tokens=False).ids, 1] for k, text in enumerate(texts)}
    found, used, stored = {}, 0, 0
    for row in packed.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else length) and not any(ids[row.n_tokens:])
        assert [p.offset for p in row.pieces] == [sum(p.length for p in row.pieces[:k]) for k in range(len(row.pieces))]
        for p in row.pieces:
            found.setdefault(p.doc_id, []).append((p.start, ids[p.offset:p.offset + p.length]))
            assert p.doc_tokens == len(expected[p.doc_id])
        used, stored = used + row.n_tokens, stored + len(ids)
    assert {k: [x for _, ids in sorted(v) for x in ids] for k, v in found.items()} == expected
    assert used == sum(map(len, expected.values()))
    if length == 2048:
        assert stored - used <= length + 8 * packed.count()
    for row in document_pieces(packed).where("doc_id < 9").collect():
        own = expected[row.doc_id][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("pieces", F.lit(1))
    assert pack_documents(docs).count() == 0
