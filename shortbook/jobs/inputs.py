"""The four input tables of a deployment, read from one folder.

``disclosures`` (landed disclosure rows), ``mapping_responses`` (ticker
lookups), ``price_bars`` (vendor daily bars) and ``index_bars`` (market
index bars), each a Parquet table named ``<name>.parquet`` in the folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortbook.sources import disclosures as D
from shortbook.sources import market as M


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    landed: DataFrame | None = None  # raw disclosure rows to use instead of the table

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def raw(self) -> DataFrame:
        return self.landed if self.landed is not None else D.read_disclosures(self.spark, self.path("disclosures"))

    @property
    def typed(self) -> DataFrame:
        return D.ingest(self.raw)

    @property
    def responses(self) -> DataFrame:
        return self.spark.read.parquet(self.path("mapping_responses"))

    @property
    def bars(self) -> DataFrame:
        return M.read_bars(self.spark, self.path("price_bars"))

    @property
    def index(self) -> DataFrame:
        return M.read_bars(self.spark, self.path("index_bars"))
