"""Arrival-delay operators: observation cleaning, hourly percentiles and blends.

The stored hourly summary holds exact linearly interpolated percentiles per service
date, line, route, direction and scheduled hour. Every report re-aggregates it as an
observation-weighted mean of percentiles (a blend), never as a pooled percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_POLICY, Policy
from headway.functions import clock
from headway.functions.numeric import round_half_even, tenths_mean, tenths_mean_rounded, to_tenths
from headway.operators.schedule import is_unbranched, line_of
from headway.operators.sizing import broadcast_if_small, join_sides, tasks_for

HOURLY_KEY = ["service_date", "line", "route_id", "direction_id", "hour"]
TRIP_KEY = ["service_date", "trip_id"]


def complete_observations(events: DataFrame) -> DataFrame:
    """Stop arrivals carrying both the observed and the scheduled time."""
    return events.where(F.col("stop_timestamp").isNotNull() & F.col("scheduled_arrival_time").isNotNull())


def rostered_observations(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Stop arrivals of trips scheduled that date (trip id alone, exact text).

    Repeated events stay repeated and a trip rostered under two versions adds no row.
    """
    keys = roster.select(*TRIP_KEY)
    if events.isStreaming:
        keys = keys if keys.isStreaming else broadcast_if_small(keys)
        return events.join(keys, TRIP_KEY, "left_semi")
    # Spark would move a semi-join ahead of the deal, to the session's number of partitions.
    events, keys = join_sides(events, keys, TRIP_KEY)
    return events.join(keys, TRIP_KEY)


def with_scheduled_epoch(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return df.withColumn(
        "scheduled_epoch",
        clock.scheduled_epoch(F.col("service_date"), F.col("scheduled_arrival_time"), policy.time_zone),
    )


def delay_column(policy: Policy = DEFAULT_POLICY) -> Column:
    epoch = clock.scheduled_epoch(F.col("service_date"), F.col("scheduled_arrival_time"), policy.time_zone)
    return F.col("stop_timestamp") - epoch


def plausible(delay: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Delay is known and within the plausible limit, both ends included."""
    return delay.isNotNull() & (F.abs(delay) <= F.lit(policy.max_plausible_delay_sec))


def arrival_delay(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Signed delay of each complete arrival; implausible or instant-less rows dropped."""
    return (
        complete_observations(events)
        .withColumn("arrival_delay_sec", delay_column(policy))
        .where(plausible(F.col("arrival_delay_sec"), policy))
        .select("service_date", "trip_id", "stop_sequence", "stop_id", "arrival_delay_sec")
    )


def usable_delay(policy: Policy = DEFAULT_POLICY) -> Column:
    """The arrival delay, or null when there is no instant or it is implausible."""
    delay = delay_column(policy)
    return F.when(F.abs(delay) <= F.lit(policy.max_plausible_delay_sec), delay)


def delay_candidates(events: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Rostered, complete, branch-resolved arrivals with line, hour and usable delay.

    ``arrival_delay_sec`` is null where the scheduled time has no instant or the
    delay is implausible. Row-local rules run before the roster semi-join so it
    shuffles only rows that can count, and only the columns the aggregation needs.
    The delay is filtered by the consumers' aggregates rather than by a row filter:
    a filter on it would be pushed below the projection and evaluate the zone
    conversions once per reference. ``keep`` names further columns of the arrivals to carry.
    """
    cleaned = (
        complete_observations(events)
        .where(~is_unbranched(F.col("route_id"), F.col("branch_route_id"), policy))
        .where(F.col("direction_id").isNotNull())
        .select(
            "service_date",
            "trip_id",
            line_of(F.col("route_id"), F.col("branch_route_id")).alias("line"),
            "route_id",
            "direction_id",
            clock.scheduled_hour(F.col("scheduled_arrival_time")).alias("hour"),
            usable_delay(policy).alias("arrival_delay_sec"),
            *keep,
        )
    )
    return rostered_observations(cleaned, roster)


def delay_observations(events: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The arrivals the hourly summary counts: candidates with a usable delay."""
    return delay_candidates(events, roster, policy).where(F.col("arrival_delay_sec").isNotNull())


def dealt(candidates: DataFrame, events: DataFrame, keys: Sequence[str] = HOURLY_KEY) -> DataFrame:
    """Candidates dealt by ``keys`` over as many tasks as the ``events`` they come from need.

    Nearly every delay of an hourly group differs, so combining before the shuffle would save
    little and hold all of a scan task's rows at once. Groupings by the keys follow without
    another shuffle.
    """
    return candidates.repartition(tasks_for(events), *keys)


def hourly_delay_summary(candidates: DataFrame) -> DataFrame:
    """Exact interpolated p50 and p90 of delay, and the row count, per hourly group.

    Rows with a null delay count nowhere, and groups left with no usable row are dropped.
    Equal delays of a group are counted first, in a plain hash aggregation; ``percentile``
    then takes each delay with its count. Large inputs are ``dealt`` before. The state
    per group is bounded by the distinct delays (at most 7,201 whole seconds) however many
    rows a hot group holds. A stream can't aggregate twice, so there ``percentile`` counts.
    Percentiles of whole seconds are multiples of 0.1; rounding to tenths removes the
    interpolation's floating residue.
    """
    delay, quantiles = F.col("arrival_delay_sec"), [0.5, 0.9]
    if candidates.isStreaming:
        agg = candidates.groupBy(*HOURLY_KEY).agg(F.percentile(delay, quantiles).alias("p"), F.count(delay).alias("n"))
    else:
        counted = candidates.groupBy(*HOURLY_KEY, "arrival_delay_sec").agg(F.count(delay).alias("times"))
        agg = counted.groupBy(*HOURLY_KEY).agg(
            F.percentile(delay, quantiles, F.col("times")).alias("p"), F.sum("times").alias("n")
        )
    agg = agg.where(F.col("n") > 0)
    return agg.select(
        *HOURLY_KEY,
        round_half_even(F.col("p")[0], 1).alias("delay_p50_sec"),
        round_half_even(F.col("p")[1], 1).alias("delay_p90_sec"),
        "n",
    )


def approx_hourly_delay(candidates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hourly percentiles from a bounded-memory quantile sketch; n stays exact."""
    accuracy = int(round(10.0 / policy.approx_rank_error)) * 10
    agg = candidates.groupBy(*HOURLY_KEY).agg(
        F.percentile_approx("arrival_delay_sec", [0.5, 0.9], accuracy).alias("p"),
        F.count("arrival_delay_sec").alias("n"),
    ).where(F.col("n") > 0)
    return agg.select(
        *HOURLY_KEY,
        F.col("p")[0].cast("double").alias("delay_p50_sec"),
        F.col("p")[1].cast("double").alias("delay_p90_sec"),
        "n",
    )


# ---- the stored summary as report input ----------------------------------------

def report_summary(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored summary without legacy unbranched rows of the branched route."""
    return summary.where(F.col("line") != F.lit(policy.branched_route))


def trailing_window(summary: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Rows with service_date on or after ``as_of - days`` (days + 1 dates)."""
    return summary.where(F.col("service_date") >= F.date_sub(as_of, days))


def _blend_sums(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum(to_tenths(F.col("delay_p50_sec")) * F.col("n")).alias("_p50_t"),
        F.sum(to_tenths(F.col("delay_p90_sec")) * F.col("n")).alias("_p90_t"),
        F.sum("n").alias("n"),
    )


def weighted_blend(df: DataFrame, group_cols: list[str], rounded: bool = False) -> DataFrame:
    """Observation-weighted means of the stored p50 and p90 per group.

    A null percentile adds nothing to the numerator while its n still counts. The
    sums run in integer tenths, so the result does not depend on summation order;
    ``rounded`` rounds half to even to one decimal, exactly.
    """
    mean = tenths_mean_rounded if rounded else tenths_mean
    return _blend_sums(df, group_cols).select(
        *group_cols,
        mean(F.col("_p50_t"), F.col("n")).alias("delay_p50_sec"),
        mean(F.col("_p90_t"), F.col("n")).alias("delay_p90_sec"),
        "n",
    )


def daily_delay_trend(trailing: DataFrame) -> DataFrame:
    """Blended median per line and date of the window, one decimal; no gap filling."""
    return weighted_blend(trailing, ["line", "service_date"], rounded=True).select(
        "line", "service_date", "delay_p50_sec"
    )


def direction_delay_series(summary: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Blended p50 and p90 per line, route, direction and date over the detail window."""
    recent = trailing_window(summary, as_of, policy.detail_window_days)
    return weighted_blend(recent, ["line", "route_id", "direction_id", "service_date"], rounded=True).select(
        "line", "route_id", "direction_id", "service_date", "delay_p50_sec", "delay_p90_sec"
    )


def hourly_delay_profile(trailing: DataFrame) -> DataFrame:
    """Blended p50 and p90 per line and hour of day over the window."""
    return weighted_blend(trailing, ["line", "hour"], rounded=True)


def worst_delay_days(summary: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The k dates of highest blended median per line in the detail window."""
    from pyspark.sql.window import Window

    recent = trailing_window(summary, as_of, policy.detail_window_days)
    daily = weighted_blend(recent, ["line", "service_date"], rounded=True)
    w = Window.partitionBy("line").orderBy(F.col("delay_p50_sec").desc_nulls_last(), F.col("service_date"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= policy.worst_days_k)
        .select("line", "rank", "service_date", "delay_p50_sec")
    )


def line_delay_quantiles_approx(candidates: DataFrame, as_of: Column,
                                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pooled p50 and p90 of raw delays per line over the overview window (a sketch)."""
    accuracy = int(round(10.0 / policy.approx_rank_error)) * 10
    recent = candidates.where(F.col("service_date") >= F.date_sub(as_of, policy.overview_window_days))
    agg = recent.groupBy("line").agg(
        F.percentile_approx("arrival_delay_sec", [0.5, 0.9], accuracy).alias("p"),
        F.count("arrival_delay_sec").alias("n"),
    ).where(F.col("n") > 0)
    return agg.select(
        "line",
        F.col("p")[0].cast("double").alias("delay_p50_sec"),
        F.col("p")[1].cast("double").alias("delay_p90_sec"),
        "n",
    )


def delay_by_weekday(summary: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Blended p50 and p90 per line and day of week (0 Sunday .. 6 Saturday) over the
    detail window, so weekday and weekend service can be compared."""
    recent = trailing_window(summary, as_of, policy.detail_window_days).withColumn(
        "weekday", (F.dayofweek("service_date") - 1).cast("int")
    )
    return weighted_blend(recent, ["line", "weekday"], rounded=True).select(
        "line", "weekday", "delay_p50_sec", "delay_p90_sec", "n"
    )


# ---- delay counts: a mergeable history ---------------------------------------------

def delay_counts(candidates: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many arrivals of each date, line and direction had which delay.

    Unlike percentiles, counts of several dates can be added up, so any span of dates has exact
    percentiles. A date, line and direction has at most 7,201 rows, however many trains run.
    """
    counted = report_summary(candidates, policy).groupBy("service_date", "line", "direction_id", "arrival_delay_sec")
    return counted.agg(F.count("arrival_delay_sec").alias("times")).where(F.col("times") > 0)


def pooled_delay_history(counts: DataFrame, as_of: Column, windows: Sequence[int]) -> DataFrame:
    """Exact p50 and p90 of all delays per line and direction, for each window of days up to ``as_of``."""
    days = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    recent = counts.where(F.col("service_date") >= F.date_sub(as_of, max(windows))).select("*", days)
    recent = recent.where(F.col("service_date") >= F.date_sub(as_of, F.col("window_days")))
    pooled = recent.groupBy("window_days", "line", "direction_id", "arrival_delay_sec").agg(F.sum("times").alias("times"))
    found = pooled.groupBy("window_days", "line", "direction_id").agg(
        F.sum("times").alias("n"), F.percentile("arrival_delay_sec", [0.5, 0.9], F.col("times")).alias("p")
    )
    return found.select(
        "window_days", "line", "direction_id", "n",
        round_half_even(F.col("p")[0], 1).alias("delay_p50_sec"), round_half_even(F.col("p")[1], 1).alias("delay_p90_sec"),
    )
