"""Validation of raw stop arrivals: why a row cannot count, and per-date reports.

Each rejected row gets the first reason that applies, in the order the delay summary
applies its rules, so accepted rows are exactly the summary's observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_POLICY, Policy
from headway.functions import clock
from headway.operators.schedule import is_unbranched
from headway.operators.sizing import join_sides, tasks_for

REASONS = (
    "missing_time", "not_rostered", "unbranched_red", "null_direction", "no_instant", "implausible_delay",
)
TRIP_KEY = ["service_date", "trip_id"]


def classify_stop_events(events: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY,
                         dealt: int = 0) -> DataFrame:
    """``events`` with a ``reason`` column: the first rule a row fails, or null.

    The roster membership comes from a left join to the distinct (date, trip) keys
    of the roster, so every input row survives with its reason. ``dealt`` is the number of
    tasks over which ``events`` are dealt by date and trip already, if they are.
    """
    keys = roster.select(*TRIP_KEY).withColumn("_rostered", F.lit(True))
    events, keys = join_sides(events, keys, TRIP_KEY, dealt)
    joined = events.join(keys, TRIP_KEY, "left")
    epoch = clock.scheduled_epoch(F.col("service_date"), F.col("scheduled_arrival_time"), policy.time_zone)
    delay = F.col("stop_timestamp") - epoch
    reason = (
        F.when(F.col("stop_timestamp").isNull() | F.col("scheduled_arrival_time").isNull(), "missing_time")
        .when(F.col("_rostered").isNull(), "not_rostered")
        .when(is_unbranched(F.col("route_id"), F.col("branch_route_id"), policy), "unbranched_red")
        .when(F.col("direction_id").isNull(), "null_direction")
        .when(epoch.isNull(), "no_instant")
        .when(F.abs(delay) > F.lit(policy.max_plausible_delay_sec), "implausible_delay")
    )
    return joined.withColumn("reason", reason).drop("_rostered")


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def stop_event_quality(events: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per service date: rows, repeated rows, one count per rejection reason, accepted.

    Identical rows share a reason, so rows are first collapsed to distinct rows with
    a multiplicity (nulls equal). Rows are dealt by date and trip once, which serves both
    the copies and the roster join: whole rows are shuffled a single time.
    """
    cols, tasks = events.columns, tasks_for(events)
    distinct_rows = events.repartition(tasks, *TRIP_KEY).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    classified = classify_stop_events(distinct_rows, roster, policy, dealt=tasks)
    copies = F.col("_copies")
    per_reason = [
        F.sum(F.when(F.col("reason") == r, copies).otherwise(0)).cast("long").alias(r) for r in REASONS
    ]
    return classified.groupBy("service_date").agg(
        F.sum(copies).cast("long").alias("rows"),
        F.sum(copies - 1).cast("long").alias("repeated_rows"),
        *per_reason,
        F.sum(F.when(F.col("reason").isNull(), copies).otherwise(0)).cast("long").alias("accepted"),
    )
