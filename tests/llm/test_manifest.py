"""The manifest against a tree built plainly in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from shortbook.llm.manifest import leaf_digest, merkle_manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The last digest, and per node its siblings level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = nodes[place - place % 8:place - place % 8 + 8]
            beside[k].append((run[:place % 8], run[place % 8 + 1:]))
        at = [place // 8 for place in at]
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_manifest(rows, shown):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subtrees = [tree([leaf(r) for r in sorted(groups[name])]) for name in names]
    root, tops = tree([top for top, _ in subtrees])
    found = {}
    for name, (subroot, beside), above in zip(names, subtrees, tops, strict=True):
        for row, own in zip(sorted(groups[name]), beside, strict=True):
            folded, proof = leaf(shown(row)), ""
            for left, right in own + above:
                folded, proof = sha("".join([*left, folded, *right])), proof + "".join(left + right)
            found[row[0]] = (leaf(row), subroot, root, sha(proof), folded, folded == root)
    return found


# One language has more documents than one block holds, another one a single document.
@pytest.mark.parametrize("sizes", [{"en": 5000, "de": 513, None: 9, "": 8, "é": 1}, {"en": 1}, {None: 65}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    texts = [None, "", "É 漢字", "plain", "With Capitals " * 50]
    rows = [(k * 7 % 100_003 + 3, texts[k % 5], lang, None if k % 11 == 0 else "s", k) for k, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit("clashing name")).repartition(5)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    shown = leaf_digest(text=F.when(chosen, F.lower("text")).otherwise(F.col("text")))
    lowered = lambda r: (r[0], r[1] and r[1].lower(), *r[2:]) if zlib.crc32(str(r[0]).encode()) % 3 == 0 else r
    found = {r[0]: tuple(r)[1:] for r in merkle_manifest(docs, shown).collect()}
    # Lower-casing É is more than the tampering in production does; here both sides do it.
    assert found == plain_manifest(rows, lowered)


def test_odd_rows_have_their_place(spark):
    rows = [(None, "no id", "en", None, None), (1, "twice", "en", "s", 1), (1, "twice", "en", "s", 1), (1, "other", "en", "s", 1)]
    found = merkle_manifest(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert merkle_manifest(spark.createDataFrame([], DOCS)).count() == 0
