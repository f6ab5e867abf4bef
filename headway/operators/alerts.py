"""Alert-archive operators: scan rules, occurrence compaction and eligibility.

The archive repeats an alert for every feed snapshot and informed entity. An
occurrence is keyed by (id, route_id, direction_id, start): ids are reused for
recurring patterns with new starts, and a null direction is its own key value.

Compaction is written as a mergeable state - greatest end, set of named stops and
the latest snapshot's texts - so a full rebuild, a keyed upsert of a new batch and a
streaming aggregation all compute the same occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_POLICY, Policy
from headway.functions.clock import duration_seconds, wall_seconds
from headway.functions.text import facility_noise

KEY = ["id", "route_id", "direction_id", "start"]
OCCURRENCE_COLUMNS = ["id", "route_id", "direction_id", "start", "end", "effect", "cause", "header", "n_stops"]


def scan_alert_snapshots(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Snapshots of the subway routes from the start date on, renamed and typed.

    Both predicates and the ten-column projection reach the Parquet scan.
    """
    start_from = F.expr(f"timestamp_ntz'{policy.alert_start_from}'")
    return raw.where(
        F.col("route_id").isin(list(policy.alert_routes)) & (F.col("start_datetime") >= start_from)
    ).select(
        "id",
        "effect",
        "cause",
        F.col("header_text").alias("header"),
        F.col("start_datetime").alias("start"),
        F.col("end_datetime").alias("end"),
        "route_id",
        F.col("direction_id").cast("boolean").alias("direction_id"),
        "stop_id",
        F.col("last_modified_datetime").alias("last_modified"),
    )


def _snapshot_order(latest: Column) -> Column:
    """Ordering of a candidate latest snapshot: null time counts as latest, then texts."""
    return F.struct(
        latest["last_modified"].isNull(), latest["last_modified"],
        latest["effect"], latest["cause"], latest["header"],
    )


def _latest_struct(df: DataFrame) -> Column:
    return F.struct(
        F.col("last_modified").alias("last_modified"),
        F.col("effect").alias("effect"),
        F.col("cause").alias("cause"),
        F.col("header").alias("header"),
    )


def occurrence_state(snapshots: DataFrame) -> DataFrame:
    """Per occurrence key: greatest end, the set of named stops, the latest texts.

    All three aggregates combine partially map-side, so an occurrence repeated in a
    large share of all snapshot rows does not gather its rows in one task.
    """
    with_latest = snapshots.withColumn("latest", _latest_struct(snapshots))
    return with_latest.groupBy(*KEY).agg(
        F.max("end").alias("end"),
        F.array_sort(F.collect_set("stop_id")).alias("stops"),
        F.max_by("latest", _snapshot_order(F.col("latest"))).alias("latest"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine occurrence states of several batches; equal to the state of their union."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*KEY).agg(
        F.max("end").alias("end"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("stops")))).alias("stops"),
        F.max_by("latest", _snapshot_order(F.col("latest"))).alias("latest"),
    )


def occurrences_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        *KEY,
        "end",
        F.col("latest.effect").alias("effect"),
        F.col("latest.cause").alias("cause"),
        F.col("latest.header").alias("header"),
        F.size("stops").cast("long").alias("n_stops"),
    )


def alert_occurrences(snapshots: DataFrame) -> DataFrame:
    """One row per alert occurrence from the scanned snapshots."""
    return occurrences_from_state(occurrence_state(snapshots))


def effect_ok(policy: Policy = DEFAULT_POLICY) -> Column:
    """Effect may set a status: anything but the excluded effects, null included."""
    return ~F.coalesce(F.col("effect").isin(list(policy.excluded_effects)), F.lit(False))


def duration_ok(policy: Policy = DEFAULT_POLICY) -> Column:
    """Lasts at least the minimum hours on the wall clock; a null end fails."""
    secs = duration_seconds(F.col("start"), F.col("end"))
    return F.coalesce(secs >= F.lit(policy.min_alert_hours * 3600), F.lit(False))


def scope_ok(policy: Policy = DEFAULT_POLICY) -> Column:
    """Broader than a single-station bypass: 0 stops (route-wide) or many."""
    return ~F.col("n_stops").between(1, policy.min_stops_affected - 1)


def facility_ok(policy: Policy = DEFAULT_POLICY) -> Column:
    """Not a parking or garage notice that names no line early on."""
    return ~facility_noise(F.col("header"), policy)


def alert_eligibility_audit(occurrences: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which eligibility rule each occurrence passes, and whether it counts."""
    audit = occurrences.select(
        *KEY,
        effect_ok(policy).alias("effect_ok"),
        duration_ok(policy).alias("duration_ok"),
        scope_ok(policy).alias("scope_ok"),
        facility_ok(policy).alias("facility_ok"),
    )
    return audit.withColumn(
        "eligible", F.col("effect_ok") & F.col("duration_ok") & F.col("scope_ok") & F.col("facility_ok")
    )


def rule_passes(occurrences: DataFrame, rule: Column) -> DataFrame:
    """Key columns and ``passes`` for one eligibility rule."""
    return occurrences.select(*KEY, rule.alias("passes"))


def eligible_alerts(occurrences: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Occurrences allowed to set a line's daily status."""
    return occurrences.where(
        effect_ok(policy) & duration_ok(policy) & scope_ok(policy) & facility_ok(policy)
    )


def alert_effect_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per non-null effect (exact text), largest first."""
    return (
        occurrences.where(F.col("effect").isNotNull())
        .groupBy("effect")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("effect"))
    )


def alert_end_slip(snapshots: DataFrame) -> DataFrame:
    """How far announced ends move, per route and effect.

    An occurrence's first and last announcement come from one aggregation that combines
    before the shuffle: the earliest and latest snapshot with an end, of equally old ones that
    with the greatest end. Occurrences that never had an end are left out.
    """
    end = wall_seconds(F.col("end"))
    counts = F.col("end").isNotNull() & F.col("last_modified").isNotNull()
    seen = snapshots.withColumn("latest", _latest_struct(snapshots)).groupBy(*KEY).agg(
        F.min(F.when(counts, F.struct("last_modified", (-end).alias("end")))).alias("a"),
        F.max(F.when(counts, F.struct("last_modified", end.alias("end")))).alias("b"),
        F.max_by("latest", _snapshot_order(F.col("latest"))).alias("latest"),
    )
    slips = seen.where(F.col("a").isNotNull()).select(
        "route_id", F.col("latest.effect").alias("effect"), (F.col("b.end") + F.col("a.end")).cast("double").alias("slip")
    )
    return slips.groupBy("route_id", "effect").agg(
        F.count("*").alias("occurrences"),
        F.count_if(F.col("slip") > 0).alias("extended"),
        F.count_if(F.col("slip") < 0).alias("shortened"),
        F.percentile("slip", 0.5).alias("slip_p50_sec"),
        F.percentile("slip", 0.9).alias("slip_p90_sec"),
    )
