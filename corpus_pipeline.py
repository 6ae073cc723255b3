"""Turning raw documents into training files, stage by stage.

Every stage works on all documents that the one before it kept, written as
Parquet in between. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import materialize, new_work_dir
from shortbook.llm.decontamination import remove_passages
from shortbook.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from shortbook.llm.mixing import mixed_documents
from shortbook.llm.near_duplicates import near_duplicates
from shortbook.llm.token_files import read_token_files, write_token_files


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those of no known language whose text leaves it open; fill in the others' languages.

    A language that a document already has is kept, whatever its text looks
    like. If no document has one, there is nothing to learn from, and none is
    dropped for being ambiguous.
    """
    model = fit_language_model(docs.select("text", "lang"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = identify_languages(docs.select(others.alias("doc"), "text"), model)
    known = F.col("doc.lang").isNotNull() | ~F.col("ambiguous") | F.lit(not model.languages)
    lang = F.coalesce("doc.lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    kept = found.where(F.col("text").rlike(r"\p{L}") & known)
    new = {"lang": lang.alias("lang"), "text": F.col("text")}
    return kept.select(*[new[c] if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Texts without words are alike with nothing. Rows that share an id are one
    document and stay or go together; rows without an id go.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; drop documents that are mostly such passages.

    Null and empty texts have no passages and stay.
    """
    return remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources come near their target weights.

    Documents without words cost nothing and are taken once; a null source is a source of its own.
    """
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return what their records hold; a null text is an empty one."""
    return read_token_files(write_token_files(docs, new_work_dir(spark, "training-tokens")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
