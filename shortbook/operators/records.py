"""Cleaning disclosures into the records table.

Cleaning order: select the rows of the load range, fold holder names to
ASCII, repair positions that lost their percent scale, count spellings,
replace each spelling by its canonical name, drop rows that became equal,
number the rows.

Typed rows are staged as they are and spellings counted from them, which
shuffles names only. The rows themselves are dealt out by day once, when they
have their final holder names: there equal rows meet, and ids are numbered. As
few rows repeat, they are not collapsed before that; a task would have to keep
every distinct row that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortbook.config import PREFIX_LENGTH, REPAIR_THRESHOLD, as_timestamp, materialize, partitions_for
from shortbook.functions.ids import assign_dense_ids
from shortbook.functions.parse import repair_position
from shortbook.functions.text import fold_ascii
from shortbook.operators import holders as H

RECORD_KEY = ["Holder", "Issuer", "ISIN", "Position", "Date"]
RECORD_ORDER = ["Date", "Holder", "ISIN", "Issuer", "Position"]
RECORD_COLUMNS = ["ID_record", "Holder", "Issuer", "ISIN", "Position", "Date", "Update_time"]
HOLDER_COLUMNS = ["ID_holder", "org_name", "clr_name", "cut_name", "Update_time"]


def prepare_rows(typed: DataFrame, start, end, fold: bool = True, threshold: float = REPAIR_THRESHOLD, also: list[str] | None = None) -> DataFrame:
    """Typed rows of the load range (no lower bound when ``start`` is None), holder folded and position repaired.

    Columns named in ``also`` are kept as they are.
    """
    holder = fold_ascii(F.col("Holder")) if fold else F.col("Holder")
    in_range = F.col("Date") <= F.lit(end) if start is None else F.col("Date").between(F.lit(start), F.lit(end))
    return typed.where(in_range).select(
        holder.alias("Holder"),
        "Issuer",
        "ISIN",
        repair_position(F.col("Position"), threshold).alias("Position"),
        "Date",
        *(also or []),
    )


def by_day(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows dealt out by day, so that grouping equal rows and numbering records need no further shuffle."""
    return rows.repartition(partitions, "Date") if partitions else rows.repartition("Date")


def distinct_rows(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows equal in the five record columns, once."""
    return by_day(rows.select(*RECORD_KEY), partitions).distinct()


def rename_holders(rows: DataFrame, renames: DataFrame, how: str = "inner", partitions: int | None = None) -> DataFrame:
    """Rewrite Holder through a (Holder -> new_name) map, then drop equal rows."""
    joined = rows.join(renames, "Holder", how)
    return distinct_rows(joined.withColumn("Holder", F.coalesce("new_name", "Holder")), partitions)


def clean_records(
    typed: DataFrame, start, end, fold: bool = True, merge: bool = True, prefix_length: int = PREFIX_LENGTH,
    stage: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Cleaned records without ids, and the spelling counts they were merged with.

    The typed rows feed two branches (spelling counts, and the rows to
    rename); with ``stage`` they are written once to the shared folder so
    the landed files are scanned and typed only once. So are the spellings, whose
    size then tells whether rows must be shuffled to find their new names.
    """
    rows, partitions = prepare_rows(typed, start, end, fold=fold), None
    if stage and merge:
        rows = materialize(rows, "typed-rows")
        partitions = partitions_for(rows.sparkSession, rows.count())
    spellings = H.count_spellings(rows, prefix_length=prefix_length)
    if stage and merge:
        spellings = materialize(spellings, "spellings")
    if not merge:
        return distinct_rows(rows), spellings
    renames = H.canonical_holder_map(spellings).select(
        F.col("org_name").alias("Holder"), F.col("canonical").alias("new_name")
    )
    return rename_holders(rows, renames, partitions=partitions), spellings


def with_record_ids(records: DataFrame, load_time, first_id=1) -> DataFrame:
    """Number records in (Date, Holder, ISIN, Issuer, Position) order and stamp the load time."""
    numbered = assign_dense_ids(
        records, "ID_record", [F.col(c) for c in RECORD_ORDER], F.col("Date"), first_id=first_id
    )
    return numbered.withColumn("Update_time", F.lit(as_timestamp(load_time)).cast("timestamp")).select(*RECORD_COLUMNS)


def clean_initial(typed: DataFrame, start, end, load_time) -> DataFrame:
    """The records table of a first load."""
    records, _ = clean_records(typed, start, end)
    return with_record_ids(records, load_time)


def holders_from_names(names: DataFrame, load_time, first_id=1) -> DataFrame:
    """Holder rows for distinct ``org_name`` values, numbered in code-point order."""
    keyed = H.with_name_keys(names.select("org_name").distinct())
    numbered = assign_dense_ids(
        keyed, "ID_holder", [F.col("org_name")], F.substring("org_name", 1, 2), first_id=first_id
    )
    return numbered.withColumn("Update_time", F.lit(as_timestamp(load_time)).cast("timestamp")).select(*HOLDER_COLUMNS)


def build_holders(records: DataFrame, load_time) -> DataFrame:
    """The holders dimension of a first load: the canonical names that survive cleaning."""
    return holders_from_names(records.select(F.col("Holder").alias("org_name")), load_time)


def audit_position_repairs(typed: DataFrame, start, end, threshold: float = REPAIR_THRESHOLD) -> DataFrame:
    """One row per typed row in range whose position was divided by 100."""
    rows = typed.where(F.col("Date").between(F.lit(start), F.lit(end)) & (F.col("Position") > F.lit(threshold)))
    return rows.select("ISIN", "Date", F.col("Position").alias("old"), (F.col("Position") / 100.0).alias("new"))


# Later loads.


def batch_rows(typed: DataFrame, start, end) -> DataFrame:
    """Distinct batch rows of a later load."""
    return distinct_rows(prepare_rows(typed, start, end))


def clean_update_records(batch: DataFrame, stored_holders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of a later batch (without ids) and the batch's unknown spellings.

    ``batch`` is the output of :func:`batch_rows`. Spellings known verbatim
    stay; unknown spellings whose clean name is stored take the stored name
    with the lowest ID_holder; the rest are new holders.
    """
    unknown = H.find_unknown_holders(batch.select("Holder"), stored_holders)
    renames = H.match_holders_to_reference(unknown, stored_holders).select(
        F.col("org_name").alias("Holder"), "new_name"
    )
    return rename_holders(batch, renames, how="left"), unknown
