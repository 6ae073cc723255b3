"""Aligned tokens against all overlaps of all token pairs, with the tokenizers' own results for whole texts."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shortbook.llm import token_alignment
from shortbook.llm.token_alignment import FIRST_FILE, SECOND_FILE, align_tokens, byte_level_tokens, piece_bytes

ODD = [None, "", " ", "  two  spaces ", "<|endoftext|> <s> x", "\x00 a b", "it's 12,\n\nWe'll.\tGo", "é 漢字 🙂 a b", "a▁b c", "▁", "of the " * 3000, "twice", "twice", "a b c d e", "x  y"]


def spans(tokens):
    found, at = [], 0
    for token, data in tokens:
        found.append((token, at, at + len(data)))
        at += len(data)
    return found


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, FIRST_FILE)), SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))
    a.encode_special_tokens = True
    a_bytes = byte_level_tokens(a.get_vocab())

    def both(text):
        wanted = f" {text}".encode()
        first = [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = [(i, piece_bytes(b.id_to_piece(i))) for i in b.encode(text)]
        same = text and b"".join(x for _, x in first) == wanted == b"".join(x for _, x in second)
        return (spans(first), spans(second)) if same else ([], [])

    return both


@pytest.mark.parametrize(("run_links", "fan_in"), [(2_000_000, 64), (500, 3)])
def test_alignment_equals_all_overlaps(spark, tokens, monkeypatch, run_links, fan_in):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["of", "the", "Ångström", "x1,", "unhappily", "  ", "it's", "a"]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    links, holders = {}, defaultdict(set)
    for k, text in enumerate(texts):
        a, b = tokens(text or "")
        links[k] = [(x, y) for x, i, j in a for y, m, n in b if i < n and m < j] if len(a) < 1000 else [(x, y) for (x, i, j) in a for (y, m, n) in b[max(0, a.index((x, i, j)) - 3):a.index((x, i, j)) + 4] if i < n and m < j]
        for pair in links[k]:
            holders[pair].add(k)
    most = defaultdict(int)
    for (x, _), docs in holders.items():
        most[x] = max(most[x], len(docs))
    rows = [(k if k else None, text, "clashing name") for k, text in enumerate(texts)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, parts string").repartition(6)).collect()
    assert len(found) == len(texts)
    for row in found:
        a, b = tokens(texts[row.doc_id or 0] or "")
        ends = [0, *sorted({j for _, _, j in a} & {j for _, _, j in b})]
        groups = ";".join("|".join(",".join(str(x) for x, i, _ in side if m <= i < n) for side in (a, b)) for m, n in zip(ends[:-1], ends[1:], strict=True)) if len(a) < 1000 else None
        own = links[row.doc_id or 0]
        counts = [len(holders[pair]) for pair in own]
        best = sum(count == most[x] for (x, _), count in zip(own, counts, strict=True))
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum) == (len(a), len(b), len(ends) - 1, len(own), best, sum(counts))
        if groups is not None:
            assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents_have_no_tokens(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
