"""Published-schedule operators: rosters, scheduled stop calls, footprint, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_POLICY, Policy

ROSTER_COLUMNS = [
    "service_date", "trip_id", "static_version_key", "route_id", "branch_route_id",
    "direction_id", "service_id", "line",
]


def line_of(route_id: Column, branch_route_id: Column) -> Column:
    """The reported line: the branch when there is one, else the route."""
    return F.coalesce(branch_route_id, route_id)


def is_unbranched(route_id: Column, branch_route_id: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Rows of the branched route that carry no branch (shuttle placeholders)."""
    return route_id.eqNullSafe(F.lit(policy.branched_route)) & branch_route_id.isNull()


def resolve_line(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop unbranched rows of the branched route and attach ``line``."""
    return df.where(~is_unbranched(F.col("route_id"), F.col("branch_route_id"), policy)).withColumn(
        "line", line_of(F.col("route_id"), F.col("branch_route_id"))
    )


def calendar_trips(calendar: DataFrame, trips: DataFrame) -> DataFrame:
    """Every trips row whose route, service and version run on a calendar date."""
    return calendar.join(trips, ["route_id", "service_id", "static_version_key"], "inner")


def scheduled_roster(calendar: DataFrame, trips: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trips scheduled on each service date, with the reported line resolved.

    One row per date and trips row; a date with two schedule versions can hold a
    trip id twice, once per version.
    """
    return resolve_line(calendar_trips(calendar, trips), policy).select(ROSTER_COLUMNS)


def roster_versions(roster: DataFrame) -> list[int]:
    """Schedule versions used by a roster: a handful per year, safe to collect."""
    return sorted(r[0] for r in roster.select("static_version_key").distinct().collect())


def used_stop_times(stop_times: DataFrame, versions: list[int]) -> DataFrame:
    """Stop calls of the given schedule versions; the filter is pushed to the scan."""
    return stop_times.where(F.col("static_version_key").isin(versions))


def scheduled_stop_times(roster: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every scheduled stop call of every rostered trip on each date."""
    return roster.select(
        "service_date", "line", "route_id", "direction_id", "trip_id", "static_version_key"
    ).join(
        stop_times.select("trip_id", "static_version_key", "stop_sequence", "stop_id", "arrival_time"),
        ["trip_id", "static_version_key"],
        "inner",
    ).select(
        "service_date", "line", "route_id", "direction_id", "trip_id", "static_version_key",
        "stop_sequence", "stop_id", "arrival_time",
    )


def schedule_footprint(stop_calls: DataFrame) -> DataFrame:
    """Distinct stops the schedule calls at per date, line, route and direction."""
    return stop_calls.select("service_date", "line", "route_id", "direction_id", "stop_id").distinct()


def scheduled_trip_counts(roster: DataFrame) -> DataFrame:
    """Distinct scheduled trips per date, line and direction."""
    return roster.groupBy("service_date", "line", "direction_id").agg(
        F.count_distinct("trip_id").alias("scheduled_trips")
    )


def scheduled_duration(roster: DataFrame, stop_times: DataFrame, as_of: Column,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Typical scheduled end-to-end trip length per line, robust to diversions.

    Over the ``duration_sample_days`` dates ending at ``as_of``: each trip's span is
    its last minus first scheduled arrival (directions pooled, all its rostered
    versions that day); each date's median span per line; the line's figure is the
    largest daily median, so one normal day recovers the real length mid-diversion.
    """
    first = F.date_sub(as_of, policy.duration_sample_days - 1)
    sampled = roster.where(F.col("service_date").between(first, as_of))
    calls = sampled.select("service_date", "line", "trip_id", "static_version_key").join(
        stop_times.select("trip_id", "static_version_key", "arrival_time"),
        ["trip_id", "static_version_key"],
    )
    spans = calls.groupBy("line", "service_date", "trip_id").agg(
        (F.max("arrival_time") - F.min("arrival_time")).alias("span")
    )
    daily = spans.groupBy("line", "service_date").agg(F.median("span").alias("median_span"))
    return daily.groupBy("line").agg(F.max("median_span").cast("double").alias("scheduled_duration_sec"))
