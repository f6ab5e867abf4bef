"""Delay and schedule jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import clock
from headway.operators import delay as delay_ops
from headway.operators import quality as quality_ops
from headway.operators import schedule as schedule_ops
from headway.plans.workload import Workload, distinct_times


def hourly_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50/p90 arrival delay and count per date, line, route, direction, hour."""
    return Workload(spark, root).summary


def scheduled_roster(spark: SparkSession, root: str) -> DataFrame:
    """Trips scheduled on each service date with their reported line."""
    return Workload(spark, root).roster


def rostered_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stop arrivals of trips rostered on their date; added trips fall away."""
    w = Workload(spark, root)
    return delay_ops.rostered_observations(w.events.drop("vehicle_id"), w.roster)


def complete_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stop arrivals with both the observed and the scheduled time."""
    return delay_ops.complete_observations(Workload(spark, root).events.drop("vehicle_id"))


def resolve_line(spark: SparkSession, root: str) -> DataFrame:
    """Stop arrivals with their reported line; unbranched Red rows dropped."""
    w = Workload(spark, root)
    return schedule_ops.resolve_line(w.events, w.policy).select(
        "service_date", "trip_id", "route_id", "branch_route_id", "stop_sequence", "line"
    )


def scheduled_epoch(spark: SparkSession, root: str) -> DataFrame:
    """UTC epoch of each distinct (date, scheduled seconds), DST-aware."""
    w = Workload(spark, root)
    return distinct_times(w.events).withColumn(
        "scheduled_epoch",
        clock.scheduled_epoch(F.col("service_date"), F.col("scheduled_arrival_time"), w.policy.time_zone),
    )


def arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Signed delay of each complete arrival within the plausible limit."""
    w = Workload(spark, root)
    return delay_ops.arrival_delay(w.events, w.policy)


def scheduled_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hour bucket of each distinct scheduled time."""
    events = Workload(spark, root).events
    times = events.where(F.col("scheduled_arrival_time").isNotNull()).select("scheduled_arrival_time").distinct()
    return times.withColumn("hour", clock.scheduled_hour(F.col("scheduled_arrival_time")))


def scheduled_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled stop call of every rostered trip, per date."""
    return Workload(spark, root).stop_calls


def schedule_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scheduled stops per date, line, route and direction."""
    return schedule_ops.schedule_footprint(Workload(spark, root).stop_calls)


def scheduled_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scheduled trips per date, line and direction."""
    return schedule_ops.scheduled_trip_counts(Workload(spark, root).roster)


def weighted_blend(spark: SparkSession, root: str) -> DataFrame:
    """Observation-weighted p50/p90 per line over the whole summary."""
    w = Workload(spark, root)
    return delay_ops.weighted_blend(w.report_summary, ["line"])


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    """The overview's recent slice of the summary, anchored on the latest date."""
    return Workload(spark, root).trailing


def daily_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Blended daily median per line over the overview window."""
    return Workload(spark, root).trend


def direction_delay_series(spark: SparkSession, root: str) -> DataFrame:
    """Blended daily p50/p90 per line, route and direction over the last year."""
    return Workload(spark, root).series


def scheduled_duration(spark: SparkSession, root: str) -> DataFrame:
    """Largest daily median scheduled trip span per line over 30 days."""
    return Workload(spark, root).durations


def hourly_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blended p50/p90 per line and hour of day over the overview window."""
    return delay_ops.hourly_delay_profile(Workload(spark, root).trailing)


def worst_delay_days(spark: SparkSession, root: str) -> DataFrame:
    """The five highest blended-median days of the last year per line."""
    w = Workload(spark, root)
    return delay_ops.worst_delay_days(w.detail, w.as_of, w.policy)


def approx_hourly_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hourly percentiles from a bounded-memory sketch; groups and n exact."""
    w = Workload(spark, root)
    return delay_ops.approx_hourly_delay(delay_ops.dealt(w.candidates, w.events), w.policy)


def line_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Pooled p50/p90 of raw delays per line over the overview window."""
    w = Workload(spark, root)
    events = delay_ops.trailing_window(w.events, w.as_of, w.policy.overview_window_days)
    candidates = delay_ops.report_summary(delay_ops.delay_candidates(events, w.roster, w.policy), w.policy)
    return delay_ops.line_delay_quantiles_approx(candidates, w.as_of, w.policy)


def stop_event_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per date: rows, repeats and counts per rejection reason of raw arrivals."""
    w = Workload(spark, root)
    return quality_ops.stop_event_quality(w.events, w.roster, w.policy)


def delay_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Blended p50/p90 per line and day of week over the last year."""
    w = Workload(spark, root)
    return delay_ops.delay_by_weekday(w.detail, w.as_of, w.policy)
