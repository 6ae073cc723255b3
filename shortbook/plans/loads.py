"""Full and incremental loads of the seven stored tables.

A first load cleans every disclosure of its range, builds holders,
positions, issuers, stocks and markets, and derives the daily statistics.
An incremental load advances a committed store to a later end: it takes marks
and ids from the load log, reads the stored seeds and dimensions, cleans only the
disclosures dated after the positions mark, continues both panels and the daily
statistics from their last stored day, and maps newly seen ISINs and backfills
their prices. It can also absorb late disclosures, however old their day: then
the series buckets that they touch are built anew, and statistics are continued
from the day before the earliest one. See :mod:`shortbook.plans.store` for how
loads stay safe to re-run after a stop.

Every load accounts for the rows downloaded since the one before: those it can't
use are kept in the quarantine with a reason, and what cleaning changed, repaired
positions and renamed holders, is kept in the audit table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortbook.config import as_date, as_timestamp, partitions_for
from shortbook.jobs.inputs import Inputs
from shortbook.operators import holders as H
from shortbook.operators import issuers as I
from shortbook.operators import positions as P
from shortbook.operators import prices as PR
from shortbook.operators import records as R
from shortbook.operators import statistics as S
from shortbook.plans.store import Store, series_bucket
from shortbook.sources import disclosures as D
from shortbook.sources import market as M


class StoreNotLoaded(RuntimeError):
    """An incremental load needs a store with a committed first load."""


class LoadStopped(RuntimeError):
    """Raised on purpose to stop a load after a number of table writes."""


def initial_load(store: Store, inp: Inputs, start, end, load_time, set_aside: DataFrame | None = None, fetched_before=None) -> DataFrame:
    """Load all seven tables from ``start`` to ``end``; returns row counts.

    What the store held before stays readable until this load is committed.
    The load accounts for the rows downloaded before ``fetched_before``, by default
    up to its end: invalid ones go to the quarantine, and ``set_aside``, rows that
    are known to fit no load.
    """
    start, end, load_time = as_date(start), as_date(end), as_timestamp(load_time)
    fetched_before = as_timestamp(fetched_before or dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    typed = inp.typed
    counts = {}
    with store.new_generation():
        invalid = D.quarantine(inp.raw.where(F.col("fetched_at") < F.lit(fetched_before)))
        store.write("quarantine", invalid if set_aside is None else invalid.unionByName(set_aside), start, validate=False)
        records_noid, spellings = R.clean_records(typed, start, end)
        store.write("audit", audit_rows(load_time, R.audit_position_repairs(typed, start, end), H.audit_holder_renames(spellings)), start, validate=False)
        records = store.write_batch("records", R.with_record_ids(records_noid, load_time), start)
        counts["records"] = store.last_count
        counts["holders"] = store.write("holders", R.build_holders(records, load_time), start)
        isins = records.select("ISIN").distinct()
        issuers = store.write_batch("issuers", I.build_issuers(isins, inp.responses, inp.bars, start, end, load_time), start)
        counts["issuers"] = store.last_count
        prices = M.read_price_bars(inp.bars, start, end)
        calendar = M.trading_calendar(inp.index, start, end)
        counts["stocks"] = store.write("stocks", PR.stocks_panel(prices, I.priced_tickers(issuers), calendar), start)
        counts["markets"] = store.write("markets", M.load_market_index(inp.index, start, end), start)
        partitions = partitions_for(store.spark, counts["records"])
        spans = store.write_positions(P.position_spans(records, end, partitions), start)
        counts["positions"] = store.last_count
        changes = P.by_series(S.change_days(spans), partitions)
        counts["sta_records"] = store.write("sta_records", S.daily_statistics_from_changes(changes, end), start)
        store.commit(start, start, end, load_time, fetched_before)
    store.drop_staging()
    # A first load replaces every table, so the rows written are the rows held.
    return store.spark.createDataFrame(
        [(t, int(counts[t])) for t in ["records", "holders", "issuers", "stocks", "markets", "positions", "sta_records"]],
        "table_name string, row_count bigint",
    )


def audit_rows(load_time: dt.datetime, repairs: DataFrame, renames: DataFrame) -> DataFrame:
    """Rows of the audit table from repaired positions (ISIN, Date, old, new) and renamed holders (rule, old, new)."""
    repairs = repairs.select(F.lit("position").alias("kind"), "ISIN", "Date", F.col("old").alias("old_position"), F.col("new").alias("new_position"))
    renames = renames.select(F.col("rule").alias("kind"), F.col("old").alias("old_name"), F.col("new").alias("new_name"))
    return repairs.unionByName(renames, allowMissingColumns=True).withColumn("load_time", F.lit(load_time))


@dataclass
class Update:
    """Everything an incremental load computes, from the committed state of a store.

    With ``absorb_late`` the batch is not what is dated after the positions
    mark, but everything downloaded since the last load, however old its day.
    """

    store: Store
    inp: Inputs
    end: dt.date
    load_time: dt.datetime
    absorb_late: bool = False
    fetched_before: dt.datetime | None = None
    cache: dict = field(default_factory=dict)

    def __post_init__(self):
        self.end, self.load_time = as_date(self.end), as_timestamp(self.load_time)
        last = self.store.last_load()
        if last is None:
            raise StoreNotLoaded("the store has no committed load; run a first load")
        self.start, self.fetched_since = last["start"], as_timestamp(last["fetched_before"])
        self.mark = self.store.mark("positions")
        if self.mark is None:
            raise StoreNotLoaded("the store has no positions")
        self.stocks_mark = self.store.mark("stocks")
        self.first_day = self.mark + dt.timedelta(days=1)
        # A load that only corrects history takes the next free name.
        self.load_start = max(self.first_day, last["load_start"] + dt.timedelta(days=1))
        self.empty = self.end <= self.mark
        if self.absorb_late:
            self.end = max(self.end, self.mark)

    def _once(self, key, build):
        if key not in self.cache:
            self.cache[key] = build()
        return self.cache[key]

    # Records and holders.

    def fetched(self) -> DataFrame:
        """Raw rows downloaded since the last load."""
        rows = self.inp.raw.where(F.col("fetched_at") >= F.lit(self.fetched_since))
        return rows.where(F.col("fetched_at") < F.lit(as_timestamp(self.fetched_before))) if self.fetched_before else rows

    def typed(self) -> DataFrame:
        """Valid rows that this update loads. Days of valid rows sort as text, so whole row groups can be skipped."""
        rows, first = (self.fetched(), self.start) if self.absorb_late else (self.inp.raw, self.first_day)
        return D.ingest(rows.where(F.col("Datum").between(str(first), str(self.end))))

    def batch(self) -> DataFrame:
        return self._once("batch", lambda: R.batch_rows(self.typed(), self.start, self.end))

    def stored_holders(self) -> DataFrame:
        return self.store.read("holders")

    def cleaned(self) -> tuple[DataFrame, DataFrame]:
        return self._once("cleaned", lambda: R.clean_update_records(self.batch(), self.stored_holders()))

    def unknown_holders(self) -> DataFrame:
        return self.cleaned()[1]

    def matched_holders(self) -> DataFrame:
        return H.match_holders_to_reference(self.unknown_holders(), self.stored_holders())

    def records_noid(self) -> DataFrame:
        records = self.cleaned()[0]
        return records.join(self.store.read("records"), R.RECORD_KEY, "left_anti") if self.absorb_late else records

    def records(self) -> DataFrame:
        return R.with_record_ids(self.records_noid(), self.load_time, self.store.max_id("records") + 1)

    def new_holders(self) -> DataFrame:
        return R.holders_from_names(H.new_holder_names(self.unknown_holders()), self.load_time, self.store.max_id("holders") + 1)

    def unused_rows(self) -> DataFrame:
        """Rows downloaded since the last load that this update can't load, with the reason."""
        outside = D.outside_range(self.fetched(), self.start if self.absorb_late else self.first_day, self.end)
        return D.quarantine(self.fetched()).unionByName(outside.replace({"before_range": "late", "after_range": "after_end"}, subset="reason"))

    def audit(self) -> DataFrame:
        """What cleaning changes: repaired positions, and holders renamed after stored ones."""
        renames = self.matched_holders().select(F.lit("stored_name").alias("rule"), F.col("org_name").alias("old"), F.col("new_name").alias("new"))
        return audit_rows(self.load_time, R.audit_position_repairs(self.typed(), self.start, self.end), renames)

    # Positions.

    def seed(self) -> DataFrame:
        return self._once("seed", self.store.positions_on_mark)

    def positions(self) -> tuple[DataFrame, DataFrame]:
        return P.positions_panel_update(self.seed(), self.records_noid(), self.mark, self.end)

    def corrected_spans(self, records: DataFrame, corrected: list[int]) -> DataFrame:
        """New panel rows as spans of days; series of the ``corrected`` buckets are built anew from all their records."""
        if not corrected:
            return P.position_spans_update(self.seed(), records, self.mark, self.end)
        touched = series_bucket().isin(corrected)
        columns = ["Holder", "ISIN", "Position", "Date"]
        of_touched = self.store.read("records").where(touched).select(columns).unionByName(records.where(touched).select(columns))
        others = P.position_spans_update(self.seed().where(~touched), records.where(~touched), self.mark, self.end)
        return P.position_spans(of_touched, self.end).unionByName(others)

    # Issuers and prices.

    def stored_issuers(self) -> DataFrame:
        return self.store.read("issuers")

    def new_isins(self) -> DataFrame:
        return self.records_noid().select("ISIN").distinct().join(self.stored_issuers().select("ISIN"), "ISIN", "left_anti")

    def new_issuers(self) -> DataFrame:
        first = self.store.max_id("issuers") + 1
        return I.build_issuers(self.new_isins(), self.inp.responses, self.inp.bars, self.start, self.end, self.load_time, first)

    def prices(self) -> DataFrame:
        return M.read_price_bars(self.inp.bars, self.start, self.end)

    def calendar(self) -> DataFrame:
        return M.trading_calendar(self.inp.index, self.start, self.end)

    def known_tickers(self) -> DataFrame:
        return I.priced_tickers(self.stored_issuers())

    def stocks_update(self) -> DataFrame:
        mark = self.stocks_mark or self.mark
        seed = self.store.read("stocks").where(F.col("Date") == F.lit(mark))
        calendar = self.calendar().where(F.col("Date") >= F.lit(mark))
        bars = self.prices().where(F.col("Date") > F.lit(self.mark))
        return PR.stocks_panel_update(seed, bars, self.known_tickers(), calendar, mark)

    def backfill_tickers(self, new_issuers: DataFrame) -> DataFrame:
        stored = self.store.read("stocks").select("Ticker").distinct()
        return (
            I.priced_tickers(new_issuers)
            .join(self.known_tickers(), "Ticker", "left_anti")
            .join(stored, "Ticker", "left_anti")
        )

    def backfill_stocks(self, new_issuers: DataFrame) -> DataFrame:
        return PR.stocks_panel(self.prices(), self.backfill_tickers(new_issuers), self.calendar())

    def markets(self) -> DataFrame:
        return M.load_market_index(self.inp.index, self.first_day, self.end)


def incremental_load(
    store: Store, inp: Inputs, end, load_time, stop_after: int | None = None, set_aside: DataFrame | None = None,
    absorb_late: bool = False, fetched_before=None,
) -> DataFrame:
    """Advance a committed store to ``end``; returns rows added per table.

    The load accounts for the rows downloaded since the last one and before
    ``fetched_before`` (by default all there are): those that are invalid, late or
    dated after ``end`` go to the quarantine, or ``set_aside`` in their place, if
    the caller knows the unused rows. With ``absorb_late`` late ones are loaded
    too, and the stored positions and statistics of their days are corrected.

    An ``end`` not after the positions mark adds nothing but late rows, if these
    are absorbed. ``stop_after`` stops the load after that many table writes (to
    exercise restarts).
    """
    up = Update(store, inp, end, load_time, absorb_late, fetched_before)
    names = ["records", "holders", "positions", "issuers", "stocks", "markets"]
    nothing = {n: 0 for n in names}
    if up.empty and not absorb_late:
        return _added(store, nothing | {"sta_records": store.read("sta_records").count()})
    up.cache["batch"] = store.stage(up.batch(), "batch")
    if up.empty and up.records_noid().isEmpty():
        store.drop_staging()
        return _added(store, nothing | {"sta_records": store.read("sta_records").count()})
    writes = [0]

    def step():
        writes[0] += 1
        if stop_after is not None and writes[0] > stop_after:
            raise LoadStopped(f"stopped after {stop_after} table writes")

    ls = up.load_start
    added = {}
    step()
    records = store.write_batch("records", up.records(), ls)
    added["records"] = store.last_count
    step()
    added["holders"] = store.write("holders", up.new_holders(), ls)
    step()
    new_issuers = store.write_batch("issuers", up.new_issuers(), ls)
    added["issuers"] = store.last_count
    step()
    stocks = up.stocks_update().unionByName(up.backfill_stocks(new_issuers))
    added["stocks"] = store.write("stocks", stocks, ls)
    step()
    added["markets"] = store.write("markets", up.markets(), ls)
    step()
    store.write("quarantine", up.unused_rows() if set_aside is None else set_aside, ls, validate=False)
    store.write("audit", up.audit(), ls, validate=False)
    late = records.where(F.col("Date") <= F.lit(up.mark))
    corrected = sorted(r[0] for r in late.select(series_bucket()).distinct().collect())
    # The day on the mark is read from the whole panel once, for the positions and their statistics.
    up.cache["seed"] = store.stage(up.seed(), "seed")
    positions = store.write_positions(up.corrected_spans(records, corrected), ls).drop("until")
    added["positions"] = store.last_count
    step()
    since = up.mark
    if corrected:
        since = late.agg(F.min("Date")).first()[0] - dt.timedelta(days=1)
        positions = store.read_through("positions", ls, corrected)
    else:
        positions = positions.unionByName(up.seed())
    before = store.read("sta_records").where(F.col("Date") <= F.lit(since))
    added["sta_records"] = store.write("sta_records", before.unionByName(S.continued_statistics(positions, since, up.end)), ls)
    step()
    known = fetched_before or inp.raw.agg(F.max("fetched_at") + F.expr("INTERVAL 1 MICROSECOND")).first()[0]
    store.commit(ls, up.start, up.end, up.load_time, max(up.fetched_since, as_timestamp(known)), corrected)
    store.drop_staging()
    return _added(store, added)


def _added(store: Store, added: dict) -> DataFrame:
    order = ["records", "holders", "positions", "issuers", "stocks", "markets", "sta_records"]
    return store.spark.createDataFrame([(t, int(added.get(t, 0))) for t in order], "table_name string, rows_added bigint")


def high_water_marks(store: Store) -> DataFrame:
    """Per panel table: its latest stored Date and the day after it."""
    rows = []
    for table in ["positions", "stocks"]:
        mark = store.mark(table)
        rows.append((table, mark, mark + dt.timedelta(days=1) if mark else None))
    return store.spark.createDataFrame(rows, "table_name string, mark date, next_day date")


def latest_snapshot(store: Store) -> DataFrame:
    """The stored positions rows on the positions mark."""
    return store.positions_on_mark()
