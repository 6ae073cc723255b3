"""Text operators against brute force, on rows made up for the test."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shortbook.config import new_work_dir
from shortbook.llm import near_duplicates as near_duplicates_module
from shortbook.llm import personal_data, separator_counts, token_files
from shortbook.llm.decontamination import find_contamination, remove_passages
from shortbook.llm.encoding import TextEncoder, text_encoder
from shortbook.llm.language_id import fit_language_model, identify_languages, is_held_out, picked_texts
from shortbook.llm.mixing import mix_sources, mixed_documents
from shortbook.llm.near_duplicates import near_duplicates
from shortbook.llm.personal_data import find_personal_data, redact

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "  a  b \n c\n\n d", "<|endoftext|> x", "\x00 a", "it's 12, we'll.\nGo\non", "é 漢字 🙂 x", "a " * 3000, "word"]


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(k, text, "en", source, len(text or "")) for k, text in enumerate(texts)], DOCS)


def words(rng, n, of=("alpha", "beta", "Gamma", "d", "É", "x1")):
    return " ".join(rng.choice(of) for _ in range(n))


def test_encoder_gives_the_ids_of_the_library():
    encoder = TextEncoder(token_files.default_tokenizer())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\t.,'ab1é-") for _ in range(60)) for _ in range(300)]
    ids, counts = encoder.encode(pa.array(texts))
    ends = np.cumsum(counts)
    for text, a, b in zip(texts, ends - counts, ends, strict=True):
        assert ids[a:b].tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    docs = documents(spark, ODD).withColumn("file", F.lit("clashing name"))
    index = token_files.write_token_files(docs, new_work_dir(spark, "test-tokens"))
    whole = TextEncoder(token_files.default_tokenizer()).whole
    start, expected = 0, []
    for k, text in enumerate(ODD):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.read_token_files(index).collect()) == expected
    one = token_files.read_documents(index.where("doc_id = 7")).first()
    assert one.ids == [*whole.encode(ODD[7]).ids, 0]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), new_work_dir(spark, "test-tokens"))).count() == 0


def test_separators_count_tokens_across_blocks(spark):
    work = new_work_dir(spark, "test-flat")
    files = separator_counts.write_flat_files(documents(spark, ODD).coalesce(1), work)
    counts = [r.n_tokens for r in separator_counts.count_tokens(files, work, block_bytes=64).orderBy("document").collect()]
    whole = TextEncoder(token_files.default_tokenizer(), special_as_text=True).whole
    assert counts == [len(whole.encode(text or "").ids) for text in ODD]


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, words(rng, rng.randint(0, 60)), None, rng.choice(["a", "a", "a", "b", None]), 0) for k in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None, "b", 0), (None, "no id", None, "b", 0)], DOCS)
    mix = mix_sources(docs).collect()
    assert len(mix) == 902
    total = sum(r["size"] for r in mix)
    for source in ("a", "b", None):
        own = [r for r in mix if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert abs(sum(r.taken for r in mix) - total) <= 180
    assert all(r.taken <= 3 * r["size"] for r in mix)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_personal_data_against_plain_patterns(spark):
    # Invented persons and numbers; the card number is a well-known test number.
    texts = [None, "", "a@b.c_d@e.f x@y a@b@c.d.e-", "0255.1.1.1 256.1.1.1 1.2.3.4.5.6.7.8", "9" * 3000, "4111 1111-1111 1111 or 4111 1111 1111 1112", "🙂 +49 (30) 1234567. +1 23", "a" * 3000 + "@"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def confirmed(kind, span):
        digits = [int(c) for c in span if c.isdigit()]
        doubled = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in span.split(".")), "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    for row in find_personal_data(documents(spark, texts)).collect():
        expected = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, row.text or "") if confirmed(kind, m.group())]
        assert [(s.kind, s.start, s.end) for s in row.personal_data] == expected
    more = documents(spark, ["IBAN DE89 3704 0044 0532 0130 00.", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"])
    assert [r.text for r in redact(more).orderBy("doc_id").collect()] == ["IBAN [iban].", "DE88 3704 0044 0532 0130 00", "ssn [ssn]", "part 123-45-6789"]


def test_long_texts_are_searched_like_short_ones_in_linear_time(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    rng = random.Random(6)
    parts = ["a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+49 30 1234567", "ssn 123-45-6789", "Ümlaut", "word", "12 34", "X9"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", ", ", "\n", "; "]) for _ in range(n)) for n in (900, 1500, 3000)]
    long = find_personal_data(documents(spark, texts)).collect()
    patterns = {k.name: k.pattern for k in personal_data.KINDS if k.name in ("email", "ip", "ssn")}
    for row in long:
        for kind, pattern in patterns.items():
            expected = [(m.start(), m.end()) for m in re.finditer(pattern.replace("(?:(?<![A-Za-z0-9._%+-])|\\G)", "").replace("(?:(?<![0-9])|\\G)", ""), row.text)]
            found = [(s.start, s.end) for s in row.personal_data if s.kind == kind]
            assert found == [x for x in expected if kind != "ssn" or "ssn" in row.text[max(0, x[0] - 40):x[0]]]
    assert [len(r.text) for r in redact(documents(spark, ["a@b.cd " * 3000, None])).orderBy("doc_id").collect() if r.text] == [3000 * 8]
    seconds = []
    for n in (32_000, 64_000):
        start = time.monotonic()
        assert find_personal_data(documents(spark, ["ab@c.de " * n])).select(F.size("personal_data")).first()[0] == n
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 3 * seconds[0] + 2


def test_ibans_end_where_their_country_says(spark):
    # Example numbers of the standard, in made-up sentences.
    texts = ["DE89 3704 0044 0532 0130 00 Bitte", "DE89370400440532013000 BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32 12", "AT12 DE89 3704 0044 0532 0130 00 BE68 5390 0754 7034 X", "DE89370400440532013000X"]
    expected = ["[iban] Bitte", "[iban] BIC COBADEFFXXX", "[iban] 12", "AT12 [iban] [iban] X", texts[-1]]
    assert [r.text for r in redact(documents(spark, texts)).orderBy("doc_id").collect()] == expected


def test_copies_take_one_place_among_picked_texts(spark):
    texts = documents(spark, [f"text {k}" for k in range(60)])
    first = texts.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(100)).drop("id")
    picked = [r.text for r in picked_texts(texts.unionByName(first), 50).collect()]
    assert len(picked) == len(set(picked)) == 50


def test_languages_of_held_out_texts(spark, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out()))
    found = identify_languages(docs.where(is_held_out()), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = identify_languages(documents(spark, [None, "", "12 !?"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    untaught = fit_language_model(docs.limit(0))
    assert identify_languages(documents(spark, ["text"]), untaught).first().lang_pred == "und"


def test_contamination_against_all_windows(spark):
    rng = random.Random(3)
    items = [(k, words(rng, rng.choice([0, 3, 5, 9, 10, 11, 15, 40]))) for k in range(30)] + [(99, None)]
    texts = [None, "", *(words(rng, rng.choice([1, 5, 12, 30, 600])).replace(" ", "-") for _ in range(80))]
    windows: dict[tuple, set] = {}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for item, text in items:
        found = split(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k:k + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumn("items", F.lit("clashing name"))
    for row in find_contamination(docs, benchmark).collect():
        found, hit, ids = split(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if own := windows.get(tuple(found[k:k + size])):
                    hit |= set(range(k, k + size))
                    ids |= own
        assert (row.n_words, row.hit_words, row["items"]) == (len(found), sorted(hit), sorted(ids))
    passage = "one two three four five six seven eight nine ten"
    cut = remove_passages(documents(spark, [f"{words(rng, 30)} - {passage.upper()}! End.", passage, "clean"]), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    kept = cut.orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [0, 2] and kept[0].text.endswith(" - ! End.") and kept[0].n_chars == len(kept[0].text)


@pytest.mark.parametrize("groups", [12, 1])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, groups):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4000)
    rng = random.Random(4)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(80)] for _ in range(groups)]
    texts = [None, "", "one two", "ONE  two", "two one"]
    for _ in range(150):
        copy = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            copy[rng.randrange(80)] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({hashlib.md5(repr(w[k:k + 5]).encode()).digest() for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(documents(spark, texts), 0.85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_workers_remember_no_pieces_once_token_files_are_written(spark):
    """A worker lives on between tasks, so what it remembers would add up with what other workers hold."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("words of text"), F.col("id")).alias("text"))
    token_files.write_token_files(docs, new_work_dir(spark, "tokens"))

    def held(batches):
        yield from (pa.RecordBatch.from_pydict({"held": [text_encoder(token_files.default_tokenizer()).held]}) for _ in batches)

    assert {row.held for row in spark.range(8, numPartitions=8).mapInArrow(held, "held long").collect()} == {0}
