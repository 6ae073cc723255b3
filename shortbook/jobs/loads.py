"""Jobs that load and update a store. Each takes (spark, folder).

Stores are written under the shared folder named by ``spark.checkpoint.dir``
(a fresh sub-folder per store). Jobs that inspect "the store after a first
load to 2025-12-31, updated to 2026-12-31" share one such store per input
folder and session, since it is fully determined by its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortbook.config import END, INITIAL_END, LOAD_TIME, START, UPDATE_LOAD_TIME, as_date, as_timestamp, materialize, new_work_dir
from shortbook.jobs.cleaning import cleaned_records
from shortbook.jobs.inputs import Inputs
from shortbook.operators import holders as H
from shortbook.operators import positions as P
from shortbook.operators import records as R
from shortbook.plans import loads as LD
from shortbook.plans.store import PANEL_FILES, Store
from shortbook.sources import disclosures as DS
from shortbook.sources.csv_files import read_csv_table, row_by_row
from shortbook.streaming import disclosures as SD

_STORES: dict[tuple, Store] = {}


def fresh_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_work_dir(spark, label))


def initial_store(spark: SparkSession, folder: str, end=INITIAL_END, start=START, load_time=LOAD_TIME) -> Store:
    """A store holding one committed first load; built once per session, folder and parameters."""
    key = (id(spark), folder, str(start), str(end), str(load_time))
    store = _STORES.get(key)
    if store is None or store.last_load() is None:
        store = fresh_store(spark, "store")
        LD.initial_load(store, Inputs(spark, folder), start, end, load_time)
        _STORES[key] = store
    return store


def update_of(spark: SparkSession, folder: str, end=END, load_time=UPDATE_LOAD_TIME) -> LD.Update:
    """The update of the first-load store to ``end``, computed but not written."""
    return LD.Update(initial_store(spark, folder), Inputs(spark, folder), end, load_time)


def initial_load(spark: SparkSession, folder: str, start=START, end=END, load_time=LOAD_TIME) -> DataFrame:
    """Run a first load into a new store and return the row count of each table."""
    store = fresh_store(spark, "initial-load")
    return LD.initial_load(store, Inputs(spark, folder), start, end, load_time)


def incremental_load(spark: SparkSession, folder: str, end=END, load_time=UPDATE_LOAD_TIME) -> DataFrame:
    """Load to 2025-12-31, then advance to ``end``; returns rows added per table."""
    inp = Inputs(spark, folder)
    store = fresh_store(spark, "incremental-load")
    LD.initial_load(store, inp, START, INITIAL_END, LOAD_TIME)
    return LD.incremental_load(store, inp, end, load_time)


def resume_interrupted_load(spark: SparkSession, folder: str, stops=(3, 0, 7), end=END, load_time=UPDATE_LOAD_TIME) -> DataFrame:
    """Stop an update after some table writes, re-run it until it completes, run it once more.

    Returns the row count of each table after the final run.
    """
    inp = Inputs(spark, folder)
    store = fresh_store(spark, "resume-load")
    LD.initial_load(store, inp, START, INITIAL_END, LOAD_TIME)
    for stop in stops:
        try:
            LD.incremental_load(store, inp, end, load_time, stop_after=stop)
        except LD.LoadStopped:
            pass
    LD.incremental_load(store, inp, end, load_time)
    LD.incremental_load(store, inp, end, load_time)
    return store.row_counts()


def monthly_update_chain(spark: SparkSession, folder: str, year: int = 2026) -> DataFrame:
    """Advance a first load month by month through a year; returns the final positions table."""
    inp = Inputs(spark, folder)
    store = fresh_store(spark, "monthly-chain")
    LD.initial_load(store, inp, START, dt.date(year - 1, 12, 31), LOAD_TIME)
    for month in range(1, 13):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        moment = dt.datetime(nxt.year, nxt.month, nxt.day)
        LD.incremental_load(store, inp, end, moment, fetched_before=moment if month < 12 else None)
    return store.read("positions")


def updated_store(spark: SparkSession, folder: str) -> Store:
    """A store after a first load to 2025-12-31 and an update to 2026-12-31; built once per session and folder."""
    key = (id(spark), folder, "updated")
    if key not in _STORES:
        store, inp = fresh_store(spark, "updated-store"), Inputs(spark, folder)
        LD.initial_load(store, inp, START, INITIAL_END, LOAD_TIME)
        LD.incremental_load(store, inp, END, UPDATE_LOAD_TIME)
        _STORES[key] = store
    return _STORES[key]


def quarantine_update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row downloaded since the first load that the update could not load, with the reason."""
    store = updated_store(spark, folder)
    return store.read_load("quarantine", store.last_load()["load_start"])


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the cleaning of a first load and of an update changed: repaired positions and renamed holders."""
    return updated_store(spark, folder).read("audit")


def absorb_late_disclosures(spark: SparkSession, folder: str, fetched_before=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Load what was downloaded by 2026, then absorb all later downloads, however old their days; returns the positions."""
    inp, moment = Inputs(spark, folder), as_timestamp(fetched_before)
    early = Inputs(spark, folder, inp.raw.where(F.col("fetched_at") < F.lit(moment)))
    store = fresh_store(spark, "absorbing-store")
    LD.initial_load(store, early, START, INITIAL_END, LOAD_TIME, fetched_before=moment)
    LD.incremental_load(store, inp, END, UPDATE_LOAD_TIME, absorb_late=True)
    return store.read("positions")


def compare_store_with_reload(spark: SparkSession, folder: str, start=START, first_end=INITIAL_END, end=END) -> DataFrame:
    """Holders that a store grown by an update names differently from a full reload, to decide when to reload."""
    typed = Inputs(spark, folder).typed
    early = (F.col("Date") <= F.lit(first_end)).alias("early")
    rows = materialize(R.prepare_rows(typed, start, end).groupBy("Holder", "ISIN", early).agg(F.count(F.lit(1)).alias("n")), "named-rows")
    records, spellings = R.clean_records(typed, start, first_end)
    holders = materialize(R.build_holders(records, LOAD_TIME), "first-holders")
    unknown = H.find_unknown_holders(rows.where("NOT early"), holders)
    names = H.canonical_holder_map(spellings).select(F.col("org_name").alias("Holder"), F.col("canonical").alias("stored"), F.lit(True).alias("early"))
    names = names.unionByName(H.match_holders_to_reference(unknown, holders).select(F.col("org_name").alias("Holder"), F.col("new_name").alias("stored"), F.lit(False).alias("early")))
    reload = H.canonical_holder_map(H.count_spellings(rows, weight="n")).select(F.col("org_name").alias("Holder"), F.col("canonical").alias("reload_name"))
    named = rows.join(names, ["Holder", "early"], "left").join(reload, "Holder").withColumn("stored_name", F.coalesce("stored", "Holder"))
    return named.where("stored_name != reload_name").groupBy("stored_name", "reload_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("ISIN").alias("n_isins"))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Where the first-load store ends, per panel table, and the day an update starts."""
    return LD.high_water_marks(initial_store(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored positions rows on the positions mark."""
    return LD.latest_snapshot(initial_store(spark, folder))


def find_unknown_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Batch spellings the stored holders do not know verbatim."""
    return update_of(spark, folder).unknown_holders()


def match_holders_to_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown batch spellings mapped onto stored holders with the same clean name."""
    return update_of(spark, folder).matched_holders()


def new_holders_update(spark: SparkSession, folder: str) -> DataFrame:
    """Holders rows an update appends for new spellings."""
    return update_of(spark, folder).new_holders()


def clean_update(spark: SparkSession, folder: str) -> DataFrame:
    """Records an update appends."""
    return update_of(spark, folder).records()


def positions_panel_update(spark: SparkSession, folder: str) -> DataFrame:
    """Positions rows an update appends."""
    return update_of(spark, folder).positions()[0]


def stocks_panel_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks rows an update appends for already known tickers."""
    return update_of(spark, folder).stocks_update()


def find_new_isins(spark: SparkSession, folder: str) -> DataFrame:
    """ISINs of the update batch that the stored issuers lack."""
    return update_of(spark, folder).new_isins()


def backfill_new_issuers(spark: SparkSession, folder: str) -> DataFrame:
    """Issuers rows of newly seen ISINs (their new tickers also get full price history)."""
    return update_of(spark, folder).new_issuers()


def export_positions_by_year(spark: SparkSession, folder: str, start=START, end=END, out: str | None = None) -> DataFrame:
    """Write the positions panel partitioned by year, replacing earlier exports; summarise what was written."""
    target = out or new_work_dir(spark, "positions-by-year")
    spans = materialize(P.position_spans(cleaned_records(spark, folder, start, end), end), "year-spans")
    none = P.expand_spans(spans).withColumn("year", F.year("Date")).limit(0)
    none.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(target)
    first = spans.agg(F.min("Date")).first()[0]
    # Year by year, as one write for all would sort the daily rows.
    for year in range(first.year, as_date(end).year + 1) if first else []:
        P.expand_spans(P.spans_within(spans, dt.date(year, 1, 1), dt.date(year, 12, 31))).write.options(**PANEL_FILES).parquet(f"{target}/year={year}")
    written = spark.read.schema(none.schema).parquet(target)
    return written.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Holder", "ISIN").alias("n_series"),
    )


def positions_as_of(
    spark: SparkSession, folder: str, as_of=dt.datetime(2024, 7, 1), start=START, end=dt.date(2024, 6, 30)
) -> DataFrame:
    """The positions panel as it could be built from the files downloaded before ``as_of``."""
    inp = Inputs(spark, folder)
    typed = inp.typed.where(F.col("fetched_at") < F.lit(as_timestamp(as_of)))
    records, _ = R.clean_records(typed, start, as_date(end))
    return P.positions_panel(records, as_date(end))


def load_csv_history(
    spark: SparkSession, folder: str, start=START, first_end=INITIAL_END, end=END,
    first_load=dt.datetime(2026, 1, 3), update_load=dt.datetime(2027, 3, 1),
) -> DataFrame:
    """Build a store from downloaded CSV files in two loads and return its records.

    Files fetched before ``first_load`` make the first load, later ones the
    update. Lines that neither can use are kept in the quarantine with a reason.
    """
    with row_by_row(spark):
        raw = materialize(read_csv_table(spark, f"{folder}/csv_files.parquet"), "csv-lines")
    first_load, update_load = as_timestamp(first_load), as_timestamp(update_load)
    early, later = raw.where(F.col("fetched_at") < F.lit(first_load)), raw.where(F.col("fetched_at") >= F.lit(first_load))
    store = fresh_store(spark, "csv-history")
    LD.initial_load(store, Inputs(spark, folder, early), start, first_end, first_load, DS.outside_range(early, as_date(start), as_date(first_end)), first_load)
    unused = DS.quarantine(later).unionByName(DS.outside_range(later, as_date(first_end) + dt.timedelta(days=1), as_date(end)))
    LD.incremental_load(store, Inputs(spark, folder, later), end, update_load, set_aside=unused)
    return store.read("records")


def stream_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest downloaded CSV files as a stream and return every valid line, typed."""
    table, work = f"{folder}/csv_files.parquet", new_work_dir(spark, "stream-csv")
    files = spark.readStream.schema(spark.read.parquet(table).schema).parquet(f"{table}*")
    with row_by_row(spark):
        SD.csv_file_stream(files, work, f"{work}/checkpoint")
    return SD.ingested_lines(spark, work)
