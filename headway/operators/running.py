"""How trains run: spacing at a stop, running time between stops and from end to end.

The feed delivers some calls again with a revised time. Each of these reports first picks the
latest revision of every call, in one aggregation that combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headway.config import DEFAULT_POLICY, Policy
from headway.functions import clock
from headway.functions.numeric import round_half_even
from headway.operators import delay as delay_ops
from headway.operators.schedule import resolve_line
from headway.operators.sizing import broadcast_if_small

TRIP = ["service_date", "line", "direction_id", "trip_id"]
CALL = [*TRIP, "stop_sequence", "stop_id"]
STOP = ["service_date", "line", "direction_id", "stop_id"]
#: What delay_candidates must keep for calls.
CALL_COLUMNS = ("stop_sequence", "stop_id", "stop_timestamp", "scheduled_arrival_time")


def _revision(counts: Column | None = None) -> Column:
    """The latest revision of a group: greatest arrival, then greatest timetable time."""
    revision = F.struct("stop_timestamp", "scheduled_arrival_time", "arrival_delay_sec")
    return F.max(revision if counts is None else F.when(counts, revision))


def _percentile(value: str, quantiles: list[float]) -> list[Column]:
    """Exact interpolated percentiles of whole seconds, which are multiples of a tenth here."""
    return [round_half_even(F.percentile(value, q), 1).alias(f"{value}_p{round(100 * q)}_sec") for q in quantiles]


def latest_calls(candidates: DataFrame) -> DataFrame:
    """One row per call of a trip at a stop, from candidates that keep `CALL_COLUMNS`."""
    latest = candidates.groupBy(*CALL).agg(_revision(F.col("arrival_delay_sec").isNotNull()).alias("r"))
    return latest.where(F.col("r").isNotNull()).select(*CALL, "r.stop_timestamp", "r.arrival_delay_sec")


def slow_segments(calls: DataFrame) -> DataFrame:
    """Running time between neighbouring stops, and time lost on the way, per month.

    Neighbours are calls of a trip whose sequence differs by exactly 1, so that no run spans a
    missing call.
    """
    departures = calls.select(
        *TRIP, (F.col("stop_sequence") + 1).alias("stop_sequence"), F.col("stop_id").alias("from_stop_id"),
        F.col("stop_timestamp").alias("_left"), F.col("arrival_delay_sec").alias("_delay"),
    )
    runs = calls.join(departures, [*TRIP, "stop_sequence"]).select(
        F.trunc("service_date", "month").alias("month"), "line", "direction_id", "from_stop_id",
        F.col("stop_id").alias("to_stop_id"),
        (F.col("stop_timestamp") - F.col("_left")).alias("run"),
        (F.col("arrival_delay_sec") - F.col("_delay")).alias("lost"),
    )
    segment = ["month", "line", "direction_id", "from_stop_id", "to_stop_id"]
    return runs.groupBy(*segment).agg(
        F.count("*").alias("n"), *_percentile("run", [0.5, 0.9]), *_percentile("lost", [0.5, 0.9])
    )


def trip_ends(roster: DataFrame, stop_times: DataFrame) -> DataFrame:
    """First and last scheduled stop of each trip and date, one row each (``last`` tells which).

    Ends are found per schedule version before dates multiply them. Of several versions that run
    on a date, the greatest counts. Trips of one stop have no ends.
    """
    call = F.struct("stop_sequence", "stop_id")
    ends = stop_times.groupBy("trip_id", "static_version_key").agg(F.min(call).alias("first"), F.max(call).alias("last"))
    dated = roster.select(*TRIP, "static_version_key").join(ends, ["trip_id", "static_version_key"])
    version = F.max(F.struct("static_version_key", "first", "last")).alias("v")
    chosen = dated.groupBy(*TRIP).agg(version).where("v.first.stop_sequence < v.last.stop_sequence")
    both = F.array(F.struct(F.lit(False).alias("last"), "v.first.*"), F.struct(F.lit(True).alias("last"), "v.last.*"))
    return chosen.select(*TRIP, F.explode(both).alias("e")).select(*TRIP, "e.*")


def actual_trip_times(candidates: DataFrame, ends: DataFrame) -> DataFrame:
    """Observed trip time from end to end per date, line and direction, next to the scheduled one.

    A trip counts if both its scheduled ends were observed. Only calls at ends are aggregated.
    """
    usable = F.col("arrival_delay_sec").isNotNull()
    trips = candidates.join(ends, CALL).groupBy(*TRIP).agg(
        _revision(usable & ~F.col("last")).alias("a"), _revision(usable & F.col("last")).alias("b")
    )
    actual = F.col("b.stop_timestamp") - F.col("a.stop_timestamp")
    timed = trips.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "service_date", "line", "direction_id", actual.alias("actual"),
        (actual - (F.col("b.arrival_delay_sec") - F.col("a.arrival_delay_sec"))).alias("scheduled"),
    )
    return timed.groupBy("service_date", "line", "direction_id").agg(
        F.count("*").alias("trips"), *_percentile("actual", [0.5, 0.9]), *_percentile("scheduled", [0.5])
    )


def train_spacing(events: DataFrame, roster: DataFrame, stop_calls: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every train at a stop with the seconds since the one before it, observed and scheduled.

    Added trips and trains without a usable delay aren't ``measured`` but still precede others.
    The scheduled spacing counts from the latest earlier call in the timetable. Trains and
    timetable calls of one stop and service date are ordered together in one window: a day's
    trains at a stop are the largest group, however busy the stop is over the years.
    """
    arrived = resolve_line(events, policy).where(F.col("stop_timestamp").isNotNull() & F.col("direction_id").isNotNull())
    latest = arrived.groupBy(*STOP, "trip_id").agg(F.max(F.struct("stop_timestamp", "scheduled_arrival_time")).alias("r"))
    trains = latest.select(*STOP, "trip_id", "r.*")
    keys = broadcast_if_small(roster.select("service_date", "trip_id").distinct()).withColumn("_rostered", F.lit(True))
    trains = trains.join(keys, ["service_date", "trip_id"], "left")
    trains = trains.withColumn("measured", F.col("_rostered").isNotNull() & delay_ops.usable_delay(policy).isNotNull())
    calls = stop_calls.select(*STOP, F.col("arrival_time").alias("_call")).distinct()
    rows = trains.drop("_rostered").unionByName(calls, allowMissingColumns=True)
    rows = rows.withColumn("_time", F.coalesce("_call", "scheduled_arrival_time"))
    # Timetable calls have no observed time and come first, so that no train follows one of them.
    observed = Window.partitionBy(*STOP).orderBy(F.col("stop_timestamp").asc_nulls_first(), "trip_id")
    earlier = Window.partitionBy(*STOP).orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    spaced = rows.select(
        "*",
        (F.col("stop_timestamp") - F.lag("stop_timestamp").over(observed)).alias("observed"),
        (F.col("scheduled_arrival_time") - F.max("_call").over(earlier)).alias("scheduled"),
    )
    return spaced.where(F.col("stop_timestamp").isNotNull()).select(
        *STOP, "trip_id", "scheduled_arrival_time", "measured", "observed", "scheduled"
    )


def train_spacing_regularity(trains: DataFrame) -> DataFrame:
    """Median spacing and its excess over the timetable per line, direction and scheduled hour."""
    measured = trains.where(F.col("measured") & F.col("observed").isNotNull() & F.col("scheduled").isNotNull())
    rows = measured.select(
        "line", "direction_id", clock.scheduled_hour(F.col("scheduled_arrival_time")).alias("hour"), "observed", "scheduled",
        (F.col("observed") - F.col("scheduled")).alias("excess"),
    )
    return rows.groupBy("line", "direction_id", "hour").agg(
        F.count("*").alias("n"), *_percentile("observed", [0.5]), *_percentile("scheduled", [0.5]), *_percentile("excess", [0.5, 0.9])
    )
