"""Default parameters and the Spark session used by the jobs.

Every job takes these as keyword arguments; the defaults describe a full
load of the disclosure history up to the end of 2026.
"""

from __future__ import annotations

import atexit
import datetime as dt
import uuid

from pyspark.sql import SparkSession

# First day of the disclosure history and end of a full load.
START = dt.date(2012, 1, 1)
END = dt.date(2026, 12, 31)
# Load timestamps (UTC) stamped on rows of an initial load and of an update.
LOAD_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.UTC)
UPDATE_LOAD_TIME = dt.datetime(2027, 1, 2, tzinfo=dt.UTC)
# End of the initial load when a job works on a stored load plus one update.
INITIAL_END = dt.date(2025, 12, 31)

# Venue, security type and vendor conventions of the ticker mapping and prices.
EXCHANGE_CODE = "GY"
SECURITY_TYPE = "Common Stock"
SYMBOL_SUFFIX = ".DE"
INDEX_SYMBOL = "^GDAXI"
INDEX_TICKER = "DAX"

# Positions above this many percent lost their percent scale and are divided by 100.
REPAIR_THRESHOLD = 50.0
# Rows that a task of a large shuffle should hold on average, as sorting or grouping them takes memory for each.
TASK_ROWS = 250_000
# Holder names sharing this many leading characters of their clean name form a block.
PREFIX_LENGTH = 5


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """A moment in UTC, whatever the time zone of the machine; one without a time zone is in UTC."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value).replace(" UTC", ""))
    return value.replace(tzinfo=dt.UTC) if value.tzinfo is None else value.astimezone(dt.UTC)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shortbook", shared: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI SQL, adaptive execution.

    ``shared`` names the folder for checkpoints and work tables, which driver
    and executors must share; a cluster's own ``spark.checkpoint.dir`` goes first.
    """
    session = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    if shared and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(shared)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables, with its file system.

    It is read from ``spark.checkpoint.dir``; the session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    store, where = _file_system(spark, path)
    full = store.makeQualified(where).toString().rstrip("/")
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


_work_dirs: list[tuple[SparkSession, str]] = []


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The name of a fresh folder under the shared folder, for one run of one job.

    It is removed, if something was written there, when the program ends or by
    :func:`remove_work_dirs`.
    """
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _work_dirs.append((spark, path))
    return path


@atexit.register
def remove_work_dirs() -> None:
    """Remove the work folders of this program; results that still read them must be written before."""
    while _work_dirs:
        spark, path = _work_dirs.pop()
        if spark.sparkContext._jsc is not None:
            store, where = _file_system(spark, path)
            store.delete(where, True)


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Into how many partitions to deal out ``rows`` rows: the session's number, or a multiple of it if tasks would hold too many.

    Adaptive execution goes by compressed bytes, and names and days that repeat compress so
    well that it would put millions of rows in a task.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return usual * max(1, -(-rows // (TASK_ROWS * usual)))


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where a plan would otherwise scan and clean its input twice (one
    branch counting, one branch joining); the written table also cuts the
    lineage, so a lost executor recomputes nothing upstream of it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
