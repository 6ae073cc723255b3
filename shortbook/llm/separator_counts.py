"""Token counts of documents in flat token files that have no index.

A flat file holds nothing but token ids, two or four bytes each, little-endian;
an end-of-document id closes every document. To count tokens, files are cut
into blocks that tasks search for the end id with numpy. A document that crosses
block borders is put together by a prefix scan over one row per block: the last
end id before the block, and the number of end ids before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import new_work_dir
from shortbook.llm.encoding import text_encoder
from shortbook.llm.shared_files import open_file, open_new
from shortbook.llm.token_files import default_tokenizer
from shortbook.llm.words import byte_slices

BLOCK_BYTES = 16 << 20
END_TOKEN = "<|endoftext|>"


def write_flat_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_token: str = END_TOKEN) -> DataFrame:
    """Encode the ``text`` of all documents into flat files; returns (file, n_bytes, id_bytes, end_id) per file.

    A null text is an empty one. The end token's name inside a text is encoded
    as ordinary characters, so the end id stands only between documents.
    """
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, uri, file, size = text_encoder(tokenizer, special_as_text=True), "", None, 0
        end_id = encoder.whole.token_to_id(end_token)
        try:
            for batch in batches:
                for part in byte_slices(batch, "text"):
                    if file is None:
                        uri, file = open_new(folder, "flat")
                    ids, counts = encoder.encode(part["text"])
                    closed = np.insert(ids, np.cumsum(counts), end_id)
                    file.write(closed.tobytes())
                    size += closed.nbytes
        finally:
            if file is not None:
                file.close()
        if file is not None:
            yield pa.RecordBatch.from_pydict({"file": [uri], "n_bytes": [size], "id_bytes": [encoder.dtype.itemsize], "end_id": [end_id]})

    path = f"{folder.rstrip('/')}/files"
    schema = "file string, n_bytes long, id_bytes long, end_id long"
    docs.select("text").mapInArrow(write, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def count_tokens(files: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Position and size of every document in flat files of (file, n_bytes, id_bytes, end_id).

    Returns file, document (its place in the file, from 0), start (ids before
    it in the file) and n_tokens (without the end id). Ids after a file's last
    end id form no document.
    """
    spark = files.sparkSession
    blocks = files.select("file", "n_bytes", "id_bytes", "end_id", F.explode(F.expr(f"sequence(0L, greatest(n_bytes - 1, 0L), {block_bytes}L)")).alias("at"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    file.seek(row["at"])
                    ids = np.frombuffer(file.read(min(block_bytes, row["n_bytes"] - row["at"])), f"<u{row['id_bytes']}")
                ends = np.flatnonzero(ids == row["end_id"]) + row["at"] // row["id_bytes"]
                if n := len(ends):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["file"]] * n), pa.array(np.full(n, row["at"])), pa.array(np.arange(n)), pa.array(np.r_[-1, ends[:-1]]), pa.array(ends)],
                        names=["file", "at", "k", "previous", "end"])

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder.rstrip('/')}/ends"
    blocks.repartition(spread, "file", "at").mapInArrow(scan, "file string, at long, k long, previous long, end long").write.parquet(path)
    ends = spark.read.parquet(path)
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("file", "at").agg(F.max("end").alias("last"), F.count("*").alias("n")).select(
        "file", "at", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"))
    start = F.when(F.col("k") == 0, F.col("last_before")).otherwise(F.col("previous")) + 1
    return ends.join(carried, ["file", "at"]).select("file", (F.col("documents_before") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents of ``folder`` as flat token files and count each one's tokens by its end id."""
    work = new_work_dir(spark, "flat-tokens")
    return count_tokens(write_flat_files(spark.read.parquet(f"{folder}/documents.parquet"), work, tokenizer), work)
