"""Daily-status jobs over a data folder: spine, alert days, status, ranges, availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import status as status_ops
from headway.plans.workload import Workload


def line_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every reported line with every day of the delay history."""
    return Workload(spark, root).spine


def line_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each reported line with its route's alert occurrences."""
    return Workload(spark, root).line_alerts


def alert_days(spark: SparkSession, root: str) -> DataFrame:
    """The days of the history each eligible alert touches, per line."""
    return Workload(spark, root).alert_days


def daily_status(spark: SparkSession, root: str) -> DataFrame:
    """Winning effect and reason per line and day; null when service was normal."""
    return Workload(spark, root).daily_status


def status_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days under one effect, over the whole history."""
    return Workload(spark, root).status_ranges


def clip_status_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Status ranges trimmed to the last 365 days."""
    return Workload(spark, root).clipped_ranges


def line_availability(spark: SparkSession, root: str) -> DataFrame:
    """Share of the last 365 days each line ran normal service."""
    return Workload(spark, root).availability


def disruption_days_by_effect(spark: SparkSession, root: str) -> DataFrame:
    """Days of the last year each line spent under each winning effect."""
    w = Workload(spark, root)
    return status_ops.disruption_days_by_effect(w.daily_status, w.as_of, w.policy)


def effect_legend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct effects of each line's recent status ranges."""
    return Workload(spark, root).legend


def status_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per subway route: status runs over the digest dates, the first fifteen shown."""
    w = Workload(spark, root)
    return status_ops.status_digest(w.occurrences, w.policy)
