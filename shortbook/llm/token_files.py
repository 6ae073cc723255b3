"""Token ids of documents as length-delimited binary records, with an offset index.

A file is a sequence of records, one per document::

    uint64  length of the data in bytes
    uint32  masked CRC-32 of the length field
    data    int64 document id, then its token ids
    uint32  masked CRC-32 of the data

All numbers are little-endian; token ids take two bytes if the vocabulary has
at most 65,536 ids, else four. A checksum is masked by rotating it right by 15
bits and adding a constant, so that a checksum of data that itself holds
checksums stays useful. Files are written in ascending id order. The index, a
Parquet table, names file, offset and size of each record, so that documents
can be read in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortbook.config import new_work_dir
from shortbook.llm.encoding import text_encoder
from shortbook.llm.shared_files import open_file, open_new
from shortbook.llm.task_memory import giving_back
from shortbook.llm.words import SLICE_BYTES, byte_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
INDEX_SCHEMA = "doc_id long, shard int, file string, id_bytes int, offset long, n_bytes long, start_in_shard long, n_tokens long"
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
READ_BYTES = 1 << 20
_HEAD = struct.Struct("<QI")
_MASK = 0xA282EAD8


def masked_crc(data) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """The record of one document."""
    data = struct.pack("<q", doc_id) + ids.tobytes()
    size = struct.pack("<Q", len(data))
    return size + struct.pack("<I", masked_crc(size)) + data + struct.pack("<I", masked_crc(data))


def read_frame(file, dtype: np.dtype) -> tuple[int, np.ndarray]:
    """The document at the file's position; fails if a checksum does not match."""
    head = file.read(_HEAD.size)
    size, crc = _HEAD.unpack(head)
    if crc != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    data = file.read(size + 4)
    if len(data) != size + 4 or struct.unpack("<I", data[-4:])[0] != masked_crc(data[:-4]):
        raise ValueError("damaged record data")
    return struct.unpack("<q", data[:8])[0], np.frombuffer(data, dtype, (size - 8) // dtype.itemsize, 8)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, at_once: int = SLICE_BYTES) -> DataFrame:
    """Encode the ``text`` of every document into files in ``folder``; returns the offset index.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one, so it has the end id alone. Each row is a record:
    repeated ids follow each other, ordered by their text. Rows without an id
    can't be addressed and are left out. About ``at_once`` bytes of text are encoded
    together: more take less time, as words repeat, and more memory.
    """
    tokenizer = tokenizer or default_tokenizer()

    @giving_back
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        uri, file, offset, start = "", None, 0, 0
        try:
            for batch in batches:
                for part in byte_slices(batch, "text", at_once):
                    if file is None:
                        uri, file = open_new(folder, "tokens")
                    ids, counts = encoder.encode(part["text"])
                    ends, rows = np.cumsum(counts), []
                    end = np.array([end_id], encoder.dtype)
                    for doc_id, a, b in zip(part["doc_id"].to_pylist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                        record = frame(doc_id, np.concatenate([ids[a:b], end]))
                        file.write(record)
                        rows.append((doc_id, offset, len(record), start, b - a + 1))
                        offset, start = offset + len(record), start + b - a + 1
                    doc_ids, offsets, sizes, starts, lengths = zip(*rows, strict=True)
                    n = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([uri] * n), pa.array([encoder.dtype.itemsize] * n, pa.int32()),
                         pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                        names=["doc_id", "shard", "file", "id_bytes", "offset", "n_bytes", "start_in_shard", "n_tokens"])
        finally:
            encoder.forget()
            if file is not None:
                file.close()

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = f"{folder.rstrip('/')}/index"
    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every record of the indexed files, checking lengths and checksums.

    Returns doc_id, start (ids of all documents before it, in id order),
    n_tokens and ids_crc32, the CRC-32 of the ids as 32-bit integers.
    """
    files = index.groupBy("shard", "file", "id_bytes").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("n_records"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", "id_bytes", "n_records", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found, dtype = row["start"], [], np.dtype(f"<u{row['id_bytes']}")
                with open_file(row["file"]) as raw:
                    file = pa.BufferedInputStream(raw, READ_BYTES)
                    for k in range(row["n_records"]):
                        doc_id, ids = read_frame(file, dtype)
                        found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(found) == 10_000 or k + 1 == row["n_records"]:
                            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                            found = []

    spread = max(1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(spread, "file").mapInArrow(read, RECORD_SCHEMA)


def read_documents(index: DataFrame) -> DataFrame:
    """The token ids of the indexed documents, each read at its own offset, in the order of ``index``'s rows.

    For reading a shuffled or filtered index: only the named records are touched.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, files = [], {}
            for row in batch.to_pylist():
                if row["file"] not in files:
                    files[row["file"]] = open_file(row["file"])
                files[row["file"]].seek(row["offset"])
                found.append(read_frame(files[row["file"]], np.dtype(f"<u{row['id_bytes']}")))
            for file in files.values():
                file.close()
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1].tolist() for x in found], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    return index.select("file", "id_bytes", "offset").mapInArrow(read, "doc_id long, ids array<long>")


def document_token_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents of ``folder`` as token files and return what their records hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer, at_once=4 * SLICE_BYTES))
