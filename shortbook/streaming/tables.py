"""Sink tables for micro-batch jobs that survive restarts.

Structured Streaming replays a micro-batch that did not finish (same batch
id, same input). Every sink write here is keyed by the batch id and
replaces what an earlier attempt of that batch wrote, so a replay never
duplicates rows:

* :class:`BatchTable` keeps rows appended per batch (one partition per batch id);
* :class:`VersionedTable` keeps whole versions of a small table and a commit
  log; readers see the latest committed version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


@dataclass
class BatchTable:
    spark: SparkSession
    path: str
    schema: T.StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of one batch; the input is checkpointed first, as it may read this table."""
        (
            df.select(*self.schema.fieldNames())
            .checkpoint(eager=True)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches, or only of those before ``before``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        df = self.spark.read.schema(full).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows written by one batch."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path).where(F.col("batch_id") == batch_id).drop("batch_id")


@dataclass
class VersionedTable:
    """Whole versions of a small table. Versions this object wrote are pruned
    once two newer ones are committed, so a replayed batch still finds the
    version before it."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def __post_init__(self):
        self._written: list[int] = []

    @property
    def _log(self) -> str:
        return self.path.rstrip("/") + "/_commits"

    @property
    def _data(self) -> str:
        return self.path.rstrip("/") + "/data"

    def latest_version(self, before: int | None = None) -> int | None:
        if not path_exists(self.spark, self._log):
            return None
        log = self.spark.read.parquet(self._log)
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.agg(F.max("version")).first()[0]

    def read(self, before: int | None = None) -> DataFrame:
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("version", T.LongType())])
        df = self.spark.read.schema(full).parquet(self._data)
        return df.where(F.col("version") == version).drop("version")

    def write(self, df: DataFrame, version: int) -> None:
        """Write a whole new version, then commit it; the input is checkpointed first."""
        (
            df.select(*self.schema.fieldNames())
            .checkpoint(eager=True)
            .withColumn("version", F.lit(version).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self._data)
        )
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(self._log)
        self._written.append(version)
        self._prune()

    def _prune(self) -> None:
        keep = sorted(set(self._written))[-2:]
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for old in [v for v in self._written if v not in keep]:
            jpath = jvm.org.apache.hadoop.fs.Path(f"{self._data}/version={old}")
            jpath.getFileSystem(conf).delete(jpath, True)
        self._written = keep
