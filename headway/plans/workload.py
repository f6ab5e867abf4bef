"""Shared derivations of one data folder, built lazily and reused across a job.

Every derived frame is a lazy plan; properties are cached so a job that uses, say,
the daily status twice builds one plan, and Spark reuses the repeated exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headway.config import DEFAULT_POLICY, Policy
from headway.operators import alerts as alert_ops
from headway.operators import delay as delay_ops
from headway.operators import reports as report_ops
from headway.operators import schedule as schedule_ops
from headway.operators import status as status_ops
from headway.sources.tables import Tables


class Workload:
    """Inputs and derived tables of one data folder.

    ``summary`` replaces the hourly summary computed from raw arrivals, e.g. with the
    stored table; ``occurrences`` likewise replaces the compacted alerts.
    """

    def __init__(self, spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                 summary: DataFrame | None = None, occurrences: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.policy = policy
        self._summary = summary
        self._occurrences = occurrences

    # ---- schedule --------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return self.tables.service_calendar()

    @cached_property
    def trips(self) -> DataFrame:
        return self.tables.trips()

    @cached_property
    def roster(self) -> DataFrame:
        return schedule_ops.scheduled_roster(self.calendar, self.trips, self.policy)

    @cached_property
    def used_stop_times(self) -> DataFrame:
        versions = schedule_ops.roster_versions(self.roster)
        return schedule_ops.used_stop_times(self.tables.stop_times(), versions)

    @cached_property
    def stop_calls(self) -> DataFrame:
        return schedule_ops.scheduled_stop_times(self.roster, self.used_stop_times)

    # ---- delay -----------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return self.tables.stop_events()

    @cached_property
    def candidates(self) -> DataFrame:
        """Arrivals that pass the row rules and the roster; delay null when unusable."""
        return delay_ops.delay_candidates(self.events, self.roster, self.policy)

    @cached_property
    def summary(self) -> DataFrame:
        """Hourly delay summary over all dates (stored or computed).

        A report of a recent window reads ``trailing`` or ``detail`` instead.
        """
        if self._summary is not None:
            return self._summary
        return self._computed(self.candidates, self.events)

    def _computed(self, candidates: DataFrame, events: DataFrame) -> DataFrame:
        """The summary of these candidates of ``events``, checkpointed to the session's checkpoint folder.

        Reports read it several times, and it is small next to the arrivals it condenses.
        It is persisted while the checkpoint is written, since writing the checkpoint files
        would otherwise compute it a second time.
        """
        computed = delay_ops.hourly_delay_summary(delay_ops.dealt(candidates, events)).persist()
        try:
            return computed.checkpoint(eager=True)
        finally:
            computed.unpersist()

    @cached_property
    def report_summary(self) -> DataFrame:
        return delay_ops.report_summary(self.summary, self.policy)

    @cached_property
    def reported(self) -> Row:
        """First and last date and the lines (a handful) of the reported summary.

        Taken from the arrivals where no summary is stored, without any percentile, so that
        reports of a short window need not summarise the whole history.
        """
        rows, counts = self._summary, F.lit(True)
        if rows is None:
            rows, counts = self.candidates, F.col("arrival_delay_sec").isNotNull()
        return delay_ops.report_summary(rows, self.policy).agg(
            F.min(F.when(counts, F.col("service_date"))).alias("first"),
            F.max(F.when(counts, F.col("service_date"))).alias("last"),
            F.collect_set(F.when(counts, F.col("line"))).alias("lines"),
        ).first()

    @cached_property
    def as_of(self) -> Column:
        return F.lit(self.reported["last"]).cast("date")

    @cached_property
    def first_date(self) -> Column:
        return F.lit(self.reported["first"]).cast("date")

    def _recent(self, days: int) -> DataFrame:
        """The reported summary of the last days; only their arrivals are read."""
        if self._summary is not None:
            return delay_ops.trailing_window(self.report_summary, self.as_of, days)
        events = delay_ops.trailing_window(self.events, self.as_of, days)
        roster = delay_ops.trailing_window(self.roster, self.as_of, days)
        computed = self._computed(delay_ops.delay_candidates(events, roster, self.policy), events)
        return delay_ops.report_summary(computed, self.policy)

    @cached_property
    def trailing(self) -> DataFrame:
        return self._recent(self.policy.overview_window_days)

    @cached_property
    def detail(self) -> DataFrame:
        return self._recent(self.policy.detail_window_days)

    @cached_property
    def trend(self) -> DataFrame:
        return delay_ops.daily_delay_trend(self.trailing)

    @cached_property
    def series(self) -> DataFrame:
        return delay_ops.direction_delay_series(self.detail, self.as_of, self.policy)

    @cached_property
    def durations(self) -> DataFrame:
        """Scheduled trip lengths, from the schedule versions of the sampled dates alone."""
        first = F.date_sub(self.as_of, self.policy.duration_sample_days - 1)
        sampled = self.roster.where(F.col("service_date").between(first, self.as_of))
        stop_times = schedule_ops.used_stop_times(self.tables.stop_times(), schedule_ops.roster_versions(sampled))
        return schedule_ops.scheduled_duration(sampled, stop_times, self.as_of, self.policy)

    # ---- alerts and status -------------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        return alert_ops.scan_alert_snapshots(self.tables.alert_snapshots_raw(), self.policy)

    @cached_property
    def occurrences(self) -> DataFrame:
        if self._occurrences is not None:
            return self._occurrences
        return alert_ops.alert_occurrences(self.snapshots)

    @cached_property
    def eligible(self) -> DataFrame:
        return alert_ops.eligible_alerts(self.occurrences, self.policy)

    @cached_property
    def lines(self) -> DataFrame:
        lines = F.array(*map(F.lit, sorted(self.reported["lines"]))).cast("array<string>")
        return self.spark.range(1).select(F.explode(lines).alias("line"))

    @cached_property
    def spine(self) -> DataFrame:
        return status_ops.line_date_spine(self.lines, self.first_date, self.as_of)

    @cached_property
    def line_alerts(self) -> DataFrame:
        return status_ops.line_alerts(self.lines, self.occurrences, self.policy)

    @cached_property
    def alert_days(self) -> DataFrame:
        eligible_line_alerts = status_ops.line_alerts(self.lines, self.eligible, self.policy)
        return status_ops.alert_days(eligible_line_alerts, self.first_date, self.as_of)

    @cached_property
    def daily_status(self) -> DataFrame:
        return status_ops.daily_status(self.spine, self.alert_days, self.policy)

    @cached_property
    def status_ranges(self) -> DataFrame:
        return status_ops.status_ranges(self.daily_status)

    @cached_property
    def clipped_ranges(self) -> DataFrame:
        return status_ops.clip_status_ranges(self.status_ranges, self.as_of, self.policy)

    @cached_property
    def availability(self) -> DataFrame:
        return status_ops.line_availability(self.daily_status, self.as_of, self.policy)

    # ---- reports -----------------------------------------------------------------
    @cached_property
    def overview(self) -> DataFrame:
        return report_ops.line_overview(self.trailing, self.durations, self.availability)

    @cached_property
    def masked_series(self) -> DataFrame:
        return report_ops.mask_disrupted_delays(self.series, self.clipped_ranges, self.policy)

    @cached_property
    def legend(self) -> DataFrame:
        return status_ops.effect_legend(self.clipped_ranges)


def distinct_times(events: DataFrame) -> DataFrame:
    """Distinct (service_date, scheduled_arrival_time) pairs with a time."""
    return events.where(F.col("scheduled_arrival_time").isNotNull()).select(
        "service_date", "scheduled_arrival_time"
    ).distinct()
