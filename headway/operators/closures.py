"""Alerts against what trains and the timetable did: delay under alerts, closed stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headway.config import DEFAULT_POLICY, Policy
from headway.functions.clock import epoch_wall_clock, wall_seconds
from headway.functions.numeric import round_half_even
from headway.operators.schedule import resolve_line
from headway.operators.sizing import broadcast_if_small
from headway.operators.status import alert_route

DAY = 86400


def alert_hours(occurrences: DataFrame, first: int, last: int) -> DataFrame:
    """When each effect is in force on each day of a route: one row per route and day with its
    separate ``spans`` (effect, start, end in wall clock seconds).

    Alerts are cut at midnight and merged within a day, so that overlapping alerts of an effect
    become one span. ``first`` and ``last`` bound the days.
    """
    start, end = (wall_seconds(F.col(c)).alias(c) for c in ("start", "end"))
    timed = occurrences.where("start < end").select("route_id", "effect", start, end).distinct().select(
        "*",
        F.greatest(F.floor(F.col("start") / DAY).cast("long"), F.lit(first).cast("long")).alias("_from"),
        F.least(F.floor(F.col("end") / DAY).cast("long"), F.lit(last).cast("long")).alias("_to"),
    )
    daily = timed.where("_from <= _to").select("*", F.explode(F.sequence("_from", "_to")).alias("day"))
    daily = daily.withColumn("start", F.greatest("start", F.col("day") * DAY)).withColumn("end", F.least("end", (F.col("day") + 1) * DAY))
    before = Window.partitionBy("route_id", "effect", "day").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = daily.where("start < end").withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("span", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("route_id", "effect", "day", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("route_id", "day").agg(F.collect_list(F.struct("effect", "start", "end")).alias("spans"))


def delay_under_alerts(candidates: DataFrame, occurrences: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Delay per line and effect while such an alert is in force, next to times without any.

    ``candidates`` keep ``stop_timestamp``. Each arrival meets one row, its route's spans of that
    day, and so counts once per effect. Arrivals with equal delays under equal effects are added
    up before percentiles are taken.
    """
    extent = candidates.agg(F.min("stop_timestamp"), F.max("stop_timestamp")).first()
    if extent[0] is None:
        extent = (0, 0)
    # A zone is less than a day away from UTC.
    spans = alert_hours(occurrences, extent[0] // DAY - 1, extent[1] // DAY + 1)
    moment = epoch_wall_clock(F.col("stop_timestamp"), policy.time_zone)
    arrivals = candidates.select("line", alert_route(F.col("line"), policy).alias("route_id"), moment.alias("moment"), "arrival_delay_sec")
    arrivals = arrivals.withColumn("day", F.floor(F.col("moment") / DAY)).join(broadcast_if_small(spans), ["route_id", "day"], "left")
    covering = F.filter("spans", lambda s: (s["start"] <= F.col("moment")) & (F.col("moment") < s["end"]))
    # An effect can be null; the structs around effects aren't.
    effects = F.array_sort(F.coalesce(F.transform(covering, lambda s: F.struct(s["effect"].alias("effect"))), F.array().cast("array<struct<effect:string>>")))
    counted = arrivals.groupBy("line", effects.alias("effects"), "arrival_delay_sec").agg(F.count("arrival_delay_sec").alias("times"))
    counted = counted.where("times > 0").select("line", "arrival_delay_sec", "times", F.explode_outer("effects").alias("e"))
    found = counted.groupBy("line", F.col("e").isNull().alias("clear"), F.col("e.effect").alias("effect")).agg(
        F.sum("times").alias("n"), F.percentile("arrival_delay_sec", [0.5, 0.9], F.col("times")).alias("p")
    )
    found = found.select("*", *(round_half_even(F.col("p")[i], 1).alias(f"delay_p{q}_sec") for i, q in enumerate((50, 90))))
    clear = found.where("clear").select(
        "line", F.col("n").alias("clear_n"), F.col("delay_p50_sec").alias("clear_p50_sec"), F.col("delay_p90_sec").alias("clear_p90_sec")
    )
    under = found.where("not clear").select("line", "effect", "n", "delay_p50_sec", "delay_p90_sec")
    return under.join(clear, "line", "left").fillna(0, ["clear_n"])


def served_stops(calendar: DataFrame, trips: DataFrame, stop_times: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stops served per date, line and direction. Each service's stops are found once, before
    the calendar multiplies them by dates."""
    calls = resolve_line(trips, policy).join(stop_times, ["trip_id", "static_version_key"])
    service = ["route_id", "service_id", "static_version_key"]
    stops = calls.select(*service, "line", "direction_id", "stop_id").distinct()
    return calendar.join(stops, service).select("service_date", "line", "direction_id", "stop_id").distinct()


def stop_closures(served: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs of service days on which a stop isn't served although it is before and after.

    Days are numbered per line and direction by service, so that dates without any service
    neither break nor lengthen a run. ``announced`` tells whether an alert named the stop meanwhile.
    """
    way = ["line", "direction_id"]
    in_order = Window.partitionBy(*way).orderBy("service_date")
    days = served.select(*way, "service_date").distinct().select(
        "*", F.row_number().over(in_order).alias("_day"),
        F.lag("service_date").over(in_order).alias("_before"), F.lead("service_date").over(in_order).alias("_after"),
    )
    visits = Window.partitionBy(*way, "stop_id").orderBy("_day")
    gaps = served.join(broadcast_if_small(days), [*way, "service_date"]).select(
        *way, "stop_id", F.lag("_after").over(visits).alias("first_date"), F.col("_before").alias("last_date"),
        (F.col("_day") - F.lag("_day").over(visits) - 1).cast("long").alias("service_days"),
    ).where("service_days > 0")
    alerts = snapshots.where("end is not null").select("route_id", F.col("stop_id").alias("_stop"), "start", "end").distinct()
    meanwhile = (
        (F.col("_stop") == F.col("stop_id")) & (F.col("route_id") == alert_route(F.col("line"), policy))
        & (F.col("start") < F.date_add("last_date", 1).cast("timestamp_ntz"))
        & (F.col("end") > F.col("first_date").cast("timestamp_ntz"))
    )
    closure = [*way, "stop_id", "first_date", "last_date", "service_days"]
    return gaps.join(alerts, meanwhile, "left").groupBy(*closure).agg((F.count("_stop") > 0).alias("announced"))
