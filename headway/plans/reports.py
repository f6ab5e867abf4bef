"""Report jobs over a data folder: overview, chart helpers, labels, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import reports as report_ops
from headway.plans.workload import Workload


def line_overview(spark: SparkSession, root: str) -> DataFrame:
    """Flagship per-line overview: delay, trip times, observations, availability."""
    return Workload(spark, root).overview


def mask_disrupted_delays(spark: SparkSession, root: str) -> DataFrame:
    """Detail series with delays blanked on days of a disrupted service pattern."""
    return Workload(spark, root).masked_series


def trend_delta(spark: SparkSession, root: str) -> DataFrame:
    """Second-half minus first-half mean of each line's trend, classed."""
    w = Workload(spark, root)
    return report_ops.trend_delta(w.overview, w.trend, w.policy)


def robust_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-resistant axis range per line and direction."""
    w = Workload(spark, root)
    return report_ops.robust_bounds(w.masked_series, w.policy)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Lines ranked by availability, ascending (the default view)."""
    w = Workload(spark, root)
    return report_ops.leaderboard(w.overview, "availability", None, w.policy)


def service_tones(spark: SparkSession, root: str) -> DataFrame:
    """good / warn / bad classes for each line's delay and availability."""
    w = Workload(spark, root)
    return report_ops.service_tones(w.overview, w.policy)


def line_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Readable per-line report values."""
    w = Workload(spark, root)
    return report_ops.line_scorecard(w.overview, w.as_of)


def dimension_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display names of each line, its directions and the effects in its legend."""
    w = Workload(spark, root)
    return report_ops.dimension_labels(w.series, w.legend, w.policy)


def status_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dense day grid per line with status and month markers."""
    w = Workload(spark, root)
    return report_ops.status_calendar(w.series, w.clipped_ranges)


def overview_entries(spark: SparkSession, root: str) -> DataFrame:
    """Flat overview entries with metadata and trend, as published."""
    w = Workload(spark, root)
    return report_ops.overview_rows(w.overview, w.trend, w.as_of, w.policy)


def line_detail_entries(spark: SparkSession, root: str) -> DataFrame:
    """One line-detail document row per line."""
    w = Workload(spark, root)
    return report_ops.line_detail_rows(w.series, w.clipped_ranges)
