"""What every stage of the corpus pipeline keeps, on documents made up for the test."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string, words_here string, `a.b` string"
ENGLISH, GERMAN = "the cat and the dog were in the house with all of them", "der Hund und die Katze waren mit allen anderen in dem Haus"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, lang, source, len(text or ""), f"s{k}", f"i{k}", f"w{k}", f"b{k}") for k, text, lang, source in rows], DOCS)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def by_id(df):
    assert df.columns == [c.strip("`") for c in ("doc_id", "text", "lang", "source", "n_chars", "score", "items", "words_here", "a.b")]
    rows = df.collect()
    assert all((r["score"], r["items"], r["words_here"], r["a.b"]) == tuple(f"{c}{r.doc_id}" for c in "siwb") for r in rows)
    return {r.doc_id: r for r in rows}


def test_languages(spark):
    rows = [(k, f"{(ENGLISH, GERMAN)[k % 2]} {k}", ("en", "de")[k % 2], "s") for k in range(40)]
    rows += [(40, ENGLISH, None, "s"), (41, GERMAN, None, None), (42, None, "en", "s"), (43, "12 !", "en", "s"), (44, "", None, "s"), (45, "qx", "de", "s")]
    kept = by_id(stage("language")(spark, documents(spark, rows), ""))
    assert set(kept) == {*range(42), 45} and (kept[40].lang, kept[41].lang, kept[45].lang) == ("en", "de", "de")
    unlabelled = documents(spark, [(1, ENGLISH, None, "s"), (2, None, None, "s"), (3, GERMAN, None, "s")])
    assert set(by_id(stage("language")(spark, unlabelled, ""))) == {1, 3}


def test_near_duplicates(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(5, text, "en", "s"), (3, text + " more", "en", "s"), (9, "something else", "en", "s"), (10, None, None, None), (11, "", "en", "s")]
    assert set(by_id(stage("near_duplicates")(spark, documents(spark, rows), ""))) == {3, 9, 10, 11}


@pytest.fixture
def benchmark(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(None, passage), (7, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), passage


def test_benchmark_passages(spark, benchmark):
    folder, passage = benchmark
    rows = [(1, f"{ENGLISH}. {passage}! {GERMAN}", "en", "s"), (2, passage, "en", "s"), (3, ENGLISH, "en", "s"), (4, None, None, None)]
    kept = by_id(stage("decontamination")(spark, documents(spark, rows), folder))
    assert set(kept) == {1, 3, 4} and kept[1].text == f"{ENGLISH}. ! {GERMAN}" and kept[1].n_chars == len(kept[1].text) and kept[3].text == ENGLISH


def test_mixing(spark):
    rows = [(k, ENGLISH, "en", ("a", "b", None)[k % 3]) for k in range(300)] + [(300, None, None, "a")]
    mixed = stage("mixing")(spark, documents(spark, rows), "")
    by_id(mixed)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 51) <= 1 and abs(counts["b"] - 100) <= 1 and abs(counts[None] - 150) <= 1


def test_all_stages_take_empty_tables(spark, benchmark):
    for _, run in corpus_pipeline.STAGES:
        assert run(spark, documents(spark, []), benchmark[0]).count() == 0
    tokens = stage("tokens")(spark, documents(spark, [(1, None, None, None), (2, "word", "en", "s")]), "")
    assert {r.doc_id: r.n_tokens for r in tokens.collect()} == {1: 1, 2: 2}
    assert stage("tokens")(spark, documents(spark, []).withColumn("file", F.lit("x")), "").count() == 0
