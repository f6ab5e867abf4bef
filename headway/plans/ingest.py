"""The daily refresh and the jobs around it: scans, selection, manifest, rebuilds.

``DailyRefresh`` processes every chosen date in one Spark plan: dates are a column,
so the roster join, the summary aggregation and the partition writes each run once
for the whole batch. Per date it then replaces the stored hourly delay and footprint
partitions (clearing a date that became empty) and, last, commits a new manifest
version. A run that dies before the manifest commit leaves its dates stale, so the
next run reprocesses them; partitions are replaced, never appended, so that is safe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from headway import schemas
from headway.config import DEFAULT_POLICY, Policy
from headway.functions import clock
from headway.operators import delay as delay_ops
from headway.operators import incremental as inc
from headway.operators import quality as quality_ops
from headway.operators import schedule as schedule_ops
from headway.sources.date_files import read_date_files, rows_in_date_files
from headway.sources.store import Store, fresh_store_root, write_by_date
from headway.sources.tables import Tables, scan_stop_events as read_stop_events

STOP_EVENT_COLUMNS = [
    "service_date", "trip_id", "route_id", "branch_route_id", "direction_id", "stop_sequence", "stop_id",
    "scheduled_arrival_time", "stop_timestamp",
]


@dataclass
class RunResult:
    """What one refresh run did: the dates it chose and how each ended."""

    outcomes: dict
    manifest_version: int | None
    #: Why a date ended in error.
    reasons: dict = field(default_factory=dict)
    #: Rows in each date's source file (null: unreadable), where dates have files of their own.
    rows_read: dict = field(default_factory=dict)

    @property
    def recorded(self) -> list:
        return sorted(d for d, s in self.outcomes.items() if s in ("ok", "empty"))

    @property
    def errors(self) -> list:
        return sorted(d for d, s in self.outcomes.items() if s == "error")


class DailyRefresh:
    """Incremental, idempotent refresh of the stored daily tables from a data folder.

    ``index`` replaces the folder's own list of daily source files.
    """

    def __init__(self, spark: SparkSession, tables_root: str, store_root: str, policy: Policy = DEFAULT_POLICY,
                 index: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_root)
        self.index = self.tables.partition_index() if index is None else index
        self.store = Store(spark, store_root)
        self.policy = policy

    def manifest(self, initial: DataFrame | None = None) -> DataFrame:
        return self.store.read_manifest(initial)

    def select(self, manifest: DataFrame, forced_date: dt.date | None = None,
               start_date: dt.date | None = None, limit: int = 0) -> list[dt.date]:
        """The chosen dates, collected: at most one per calendar day."""
        rows = inc.backfill_selection(self.index, manifest, forced_date, start_date, limit).select("service_date").collect()
        chosen = [r["service_date"] for r in rows]
        if forced_date is not None and not chosen:
            raise ValueError(f"{forced_date} is not in the partition index")
        return chosen

    def run(self, start_date: dt.date | None = None, limit: int = 0, forced_date: dt.date | None = None,
            initial_manifest: DataFrame | None = None) -> RunResult:
        manifest = self.manifest(initial_manifest)
        chosen = self.select(manifest, forced_date, start_date, limit)
        if not chosen:
            first = self.store.latest_version(self.store.manifest_root) is None
            return RunResult({}, self.store.write_manifest(manifest) if first else None)
        reasons: dict = {}
        outcomes = self._attempt(chosen, reasons)
        chosen_df = self._indexed(chosen)
        status_df = self.spark.createDataFrame(
            [(d, s) for d, s in outcomes.items()], "service_date date, status string"
        )
        new_manifest = inc.manifest_upsert(manifest, chosen_df.join(status_df, "service_date"))
        version = self.store.write_manifest(new_manifest)
        return RunResult(outcomes, version, reasons)

    def _indexed(self, dates: list[dt.date]) -> DataFrame:
        """The dates' index rows, whose revision times never leave Spark."""
        return self.index.where(F.col("service_date").isin(dates))

    def _attempt(self, dates: list[dt.date], reasons: dict) -> dict:
        """Process the dates in one batch. One bad source file fails all of it, so a failed
        batch is halved until the bad dates stand alone; these end in error."""
        try:
            return self._process(dates, reasons)
        except Exception as error:
            if len(dates) == 1:
                reasons[dates[0]] = str(error)
                return {dates[0]: "error"}
            half = len(dates) // 2
            return self._attempt(dates[:half], reasons) | self._attempt(dates[half:], reasons)

    def _events(self, dates: list[dt.date]) -> DataFrame:
        return read_stop_events(self.spark, self.tables.path("stop_events"), dates)

    def _process(self, dates: list[dt.date], reasons: dict) -> dict:
        selected = self._indexed(dates)
        events = self._events(dates).select(STOP_EVENT_COLUMNS)
        calendar = self.tables.service_calendar().where(F.col("service_date").isin(dates))
        trips = self.tables.trips()
        found = inc.date_outcomes(selected, events, calendar, trips).collect()
        outcomes = {r["service_date"]: r["status"] for r in found}
        reasons.update({r["service_date"]: r["reason"] for r in found if r["status"] == "error"})
        ok = [d for d, s in outcomes.items() if s == "ok"]
        replaced = [d for d, s in outcomes.items() if s in ("ok", "empty")]
        roster = schedule_ops.scheduled_roster(calendar.where(F.col("service_date").isin(ok)), trips, self.policy)
        candidates = delay_ops.delay_candidates(events, roster, self.policy)
        summary = delay_ops.hourly_delay_summary(delay_ops.dealt(candidates, events))
        versions = schedule_ops.roster_versions(roster) if ok else []
        stop_calls = schedule_ops.scheduled_stop_times(
            roster, schedule_ops.used_stop_times(self.tables.stop_times(), versions)
        )
        footprint = schedule_ops.schedule_footprint(stop_calls)
        # Both results are complete before either is stored, so that a failure stores neither.
        summary, footprint = summary.persist(), footprint.persist()
        try:
            summary.count(), footprint.count()
            self.store.replace_dates("hourly_delay", summary, replaced, schemas.HOURLY_DELAY)
            self.store.replace_dates("footprint", footprint, replaced, schemas.FOOTPRINT)
        finally:
            summary.unpersist()
            footprint.unpersist()
        return outcomes

    def backfill(self, batch: int, start_date: dt.date | None = None,
                 initial_manifest: DataFrame | None = None) -> list[RunResult]:
        """Repeat limited runs until one records nothing new.

        Error dates stay stale and are retried every round; a round that records no
        date ends the loop, so they never make it run forever.
        """
        results = []
        first = True
        while True:
            result = self.run(start_date=start_date, limit=batch,
                              initial_manifest=initial_manifest if first else None)
            first = False
            results.append(result)
            if not result.recorded:
                return results


class DateFileRefresh(DailyRefresh):
    """Refresh from one source file per service date, at the addresses in the index.

    Only the files of chosen dates are opened. A file that is missing or damaged fails its own
    date alone, as ``unreadable``. Any other failure isn't due to one date's file and ends
    the run before the manifest is written, so that the next run takes up the same dates.
    """

    def run(self, *args, **options) -> RunResult:
        self._rows: dict = {}
        result = super().run(*args, **options)
        result.rows_read = self._rows
        return result

    def _events(self, dates: list[dt.date]) -> DataFrame:
        return read_date_files(self.spark, {d: self._files[d] for d in dates})

    def _attempt(self, dates: list[dt.date], reasons: dict) -> dict:
        self._files = {r["service_date"]: r["file_url"] for r in self._indexed(dates).collect()}
        self._rows = rows_in_date_files(self.spark, self._files)
        unreadable = [d for d in dates if self._rows[d] is None]
        reasons.update(dict.fromkeys(unreadable, "unreadable"))
        readable = [d for d in dates if self._rows[d] is not None]
        return dict.fromkeys(unreadable, "error") | (self._process(readable, reasons) if readable else {})


# ---- jobs over a data folder ---------------------------------------------------------

def _refresh(spark: SparkSession, root: str, job: str) -> DailyRefresh:
    return DailyRefresh(spark, root, fresh_store_root(spark, job))


def ingest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Process every stale date of the folder's index against its manifest."""
    refresh = _refresh(spark, root, "ingest_daily")
    refresh.run(initial_manifest=refresh.tables.manifest())
    return refresh.manifest()


def date_report(refresh: DailyRefresh, result: RunResult) -> DataFrame:
    """One row per date of a run: rows read, outcome, reason of an error, and the
    observations now stored for it."""
    rows = [(d, result.rows_read.get(d), s, result.reasons.get(d)) for d, s in result.outcomes.items()]
    outcomes = refresh.spark.createDataFrame(rows, "service_date date, rows_read long, status string, reason string")
    ok = [d for d, s in result.outcomes.items() if s == "ok"]
    stored = refresh.store.read_hourly_delay().where(F.col("service_date").isin(ok))
    counts = stored.groupBy("service_date").agg(F.sum("n").alias("observations"))
    return outcomes.join(counts, "service_date", "left").fillna(0, ["observations"])


def ingest_date_files(spark: SparkSession, root: str, index: DataFrame) -> DataFrame:
    """Process every stale date of an index from that date's own file; how each date ended."""
    refresh = DateFileRefresh(spark, root, fresh_store_root(spark, "ingest_date_files"), index=index)
    return date_report(refresh, refresh.run(initial_manifest=refresh.tables.manifest()))


def ingest_daily_forced_date(spark: SparkSession, root: str, date: dt.date = dt.date(2024, 3, 10)) -> DataFrame:
    """Reprocess one named date regardless of the manifest, then record it."""
    refresh = _refresh(spark, root, "ingest_daily_forced_date")
    refresh.run(forced_date=date, initial_manifest=refresh.tables.manifest())
    return refresh.manifest()


def ingest_daily_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored hourly delay history from an empty manifest."""
    refresh = _refresh(spark, root, "ingest_daily_full_rebuild")
    refresh.run()
    return refresh.store.read_hourly_delay()


def backfill_until_current(spark: SparkSession, root: str, batch: int = 30) -> DataFrame:
    """Catch up the folder's backlog in rounds of ``batch`` dates; the final manifest."""
    refresh = _refresh(spark, root, "backfill_until_current")
    refresh.backfill(batch, initial_manifest=refresh.tables.manifest())
    return refresh.manifest()


def scan_daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly history after a full rebuild, read as one table."""
    refresh = _refresh(spark, root, "scan_daily_summaries")
    refresh.run()
    return read_daily_summaries(refresh.store)


def read_daily_summaries(store: Store) -> DataFrame:
    """All stored hourly summaries; fails when no stored date has rows."""
    history = store.read_hourly_delay()
    if not history.take(1):
        raise RuntimeError(f"no stored hourly delay rows under {store.hourly_delay_path}")
    return history


def scan_partition_index(spark: SparkSession, root: str) -> DataFrame:
    """The published list of daily source files, ordered by date."""
    return Tables(spark, root).partition_index()


def manifest_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the folder's manifest to a fresh store, ordered by date, and read it back."""
    store = Store(spark, fresh_store_root(spark, "manifest_roundtrip"))
    store.write_manifest(store.read_manifest(Tables(spark, root).manifest()))
    return store.read_manifest()


def scan_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """Stop arrivals of the stale dates only, with the declared types."""
    tables = Tables(spark, root)
    stale = inc.stale_partitions(tables.partition_index(), tables.manifest())
    dates = [r[0] for r in stale.select("service_date").collect()]
    return read_stop_events(spark, tables.path("stop_events"), dates).select(STOP_EVENT_COLUMNS)


def scan_schedule_tables(spark: SparkSession, root: str) -> DataFrame:
    """The service calendar with YYYYMMDD numbers turned into dates."""
    return Tables(spark, root).service_calendar()


def scan_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Stop calls of the schedule versions some rostered trip uses."""
    tables = Tables(spark, root)
    roster = schedule_ops.scheduled_roster(tables.service_calendar(), tables.trips())
    return schedule_ops.used_stop_times(tables.stop_times(), schedule_ops.roster_versions(roster))


def stale_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Index dates not yet recorded in the manifest, or revised since."""
    tables = Tables(spark, root)
    return inc.stale_partitions(tables.partition_index(), tables.manifest())


def backfill_selection(spark: SparkSession, root: str, start_date: dt.date = dt.date(2024, 1, 1),
                       limit: int = 20) -> DataFrame:
    """The oldest stale dates from ``start_date``, at most ``limit``."""
    tables = Tables(spark, root)
    return inc.backfill_selection(tables.partition_index(), tables.manifest(), None, start_date, limit)


def manifest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The manifest after recording every stale date's outcome (nothing written)."""
    tables = Tables(spark, root)
    manifest = tables.manifest()
    stale = inc.stale_partitions(tables.partition_index(), manifest)
    dates = [r[0] for r in stale.select("service_date").collect()]
    events = read_stop_events(spark, tables.path("stop_events"), dates)
    calendar = tables.service_calendar().where(F.col("service_date").isin(dates))
    outcomes = inc.date_outcomes(stale, events, calendar, tables.trips())
    return inc.manifest_upsert(manifest, outcomes)


def quarantine_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected arrivals with reasons and the summary of the accepted ones.

    Returns the quarantine table read back.
    """
    tables = Tables(spark, root)
    store = Store(spark, fresh_store_root(spark, "quarantine_stop_events"))
    roster = schedule_ops.scheduled_roster(tables.service_calendar(), tables.trips())
    classified = quality_ops.classify_stop_events(tables.stop_events(), roster).persist()
    try:
        n_dates = classified.select("service_date").distinct().count()
        write_by_date(quality_ops.quarantined(classified), store.quarantine_path, n_dates, dynamic=False)
        accepted = quality_ops.accepted(classified)
        observations = accepted.select(
            "service_date", "trip_id",
            schedule_ops.line_of(F.col("route_id"), F.col("branch_route_id")).alias("line"),
            "route_id", "direction_id",
            clock.scheduled_hour(F.col("scheduled_arrival_time")).alias("hour"),
            delay_ops.delay_column().alias("arrival_delay_sec"),
        )
        summary = delay_ops.hourly_delay_summary(delay_ops.dealt(observations, classified))
        write_by_date(summary, store.hourly_delay_path, n_dates, dynamic=False)
    finally:
        classified.unpersist()
    quarantine_schema = StructType(schemas.STOP_EVENTS.fields + [StructField("reason", StringType())])
    return store.read_partitioned("quarantine", quarantine_schema)
