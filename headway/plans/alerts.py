"""Alert jobs over a data folder: scan, compaction, eligibility rules, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import alerts as alert_ops
from headway.plans.workload import Workload


def scan_alert_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Subway-route snapshots from 2023 on, ten columns renamed and typed."""
    return Workload(spark, root).snapshots


def alert_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert occurrence compacted from its snapshots."""
    return Workload(spark, root).occurrences


def alert_effect_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per non-null effect, largest first."""
    return alert_ops.alert_effect_counts(Workload(spark, root).occurrences)


def alert_effect_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each occurrence's effect may set a status."""
    w = Workload(spark, root)
    return alert_ops.rule_passes(w.occurrences, alert_ops.effect_ok(w.policy))


def alert_duration_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each occurrence lasts at least twelve hours."""
    w = Workload(spark, root)
    return alert_ops.rule_passes(w.occurrences, alert_ops.duration_ok(w.policy))


def alert_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each occurrence is broader than a single-station bypass."""
    w = Workload(spark, root)
    return alert_ops.rule_passes(w.occurrences, alert_ops.scope_ok(w.policy))


def alert_facility_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each occurrence is more than a parking or garage notice."""
    w = Workload(spark, root)
    return alert_ops.rule_passes(w.occurrences, alert_ops.facility_ok(w.policy))


def eligible_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences allowed to set a line's daily status."""
    return Workload(spark, root).eligible


def alert_eligibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence with the rules it passes and whether it counts."""
    w = Workload(spark, root)
    return alert_ops.alert_eligibility_audit(w.occurrences, w.policy)
