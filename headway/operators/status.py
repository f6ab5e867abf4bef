"""Daily service status of each line from its eligible alerts, and what follows.

A line's days run midnight to midnight on the wall clock. An alert touches a day
when it starts before the day ends and ends after the day begins. Alerts are
exploded into the days they touch, clamped to the reported date span, so the
interval overlap becomes an equi-join on (line, date) instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headway.config import DEFAULT_POLICY, Policy
from headway.functions.clock import duration_seconds, last_touched_day
from headway.functions.numeric import div_round_half_even


def line_date_spine(lines: DataFrame, first: Column, last: Column) -> DataFrame:
    """Every line paired with every date from ``first`` to ``last``, both included."""
    return lines.select("line", F.explode(F.sequence(first, last)).alias("date"))


def alert_route(line: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Route whose alerts apply to a line: the trunk for branches, else the line."""
    mapping = policy.alert_route_map()
    if not mapping:
        return line
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), line), line)


def line_alerts(lines: DataFrame, occurrences: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each line with the occurrences of its alert route; every direction applies."""
    mapped = lines.select("line", alert_route(F.col("line"), policy).alias("_alert_route"))
    return mapped.join(occurrences, mapped["_alert_route"] == occurrences["route_id"], "inner").select(
        "line", "id", "route_id", "direction_id", "start", "end", "effect", "header", "n_stops"
    )


def alert_days(alerts: DataFrame, first: Column, last: Column) -> DataFrame:
    """(line, date, alert) for each day in [first, last] an alert touches.

    The last touched day is the date of ``end`` minus one microsecond, so an alert
    ending at 00:00 does not touch the day that begins then. Both ends are clamped
    to the span before exploding, since an end can lie far in the future.
    """
    lo = F.greatest(F.to_date("start"), first)
    hi = F.least(last_touched_day(F.col("end")), last)
    bounded = alerts.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    return bounded.select(
        "line",
        F.explode(F.sequence("_lo", "_hi")).alias("date"),
        "id", "route_id", "direction_id", "start", "end", "effect", "header",
    )


def _winner_order(policy: Policy) -> Column:
    """Ordering of active alerts on a day; the minimum wins.

    Listed effects in precedence order, the longest first within an effect; any
    unlisted (or null) effect ranks after them, earliest start first. Ties go to the
    earliest start, lowest id and a null direction.
    """
    precedence = F.array(*[F.lit(e) for e in policy.effect_precedence])
    pos = F.array_position(precedence, F.col("effect"))
    unlisted = len(policy.effect_precedence) + 1
    rank = F.when(pos.isNull() | (pos == 0), F.lit(unlisted)).otherwise(pos)
    longest = F.when(rank < unlisted, -duration_seconds(F.col("start"), F.col("end"))).otherwise(F.lit(0))
    return F.struct(rank, longest, F.col("start"), F.col("id"), F.col("direction_id"))


def daily_status(spine: DataFrame, days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per spine (line, date): the winning effect and its header as reason."""
    winners = days.groupBy("line", "date").agg(
        F.min_by(F.struct("effect", "header"), _winner_order(policy)).alias("w")
    )
    return spine.join(winners, ["line", "date"], "left").select(
        "line", "date", F.col("w.effect").alias("effect"), F.col("w.header").alias("reason")
    )


def status_ranges(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with the same non-null effect, per line.

    The spine is dense, so within (line, effect) consecutive dates minus their row
    number are constant exactly along a run (gaps and islands); a normal day or any
    other effect breaks it. The reason is the longest non-null daily reason, the
    earliest date winning a tie.
    """
    disrupted = daily.where(F.col("effect").isNotNull())
    w = Window.partitionBy("line", "effect").orderBy("date")
    runs = disrupted.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w)))
    reason_order = F.struct(F.char_length("reason"), -F.unix_date(F.col("date")))
    return runs.groupBy("line", "effect", "_run").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("reason", reason_order).alias("reason"),
    ).select("line", "start", "end", "days", "effect", "reason")


def clip_status_ranges(ranges: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ranges ending after the cutoff, moved to start no earlier than cutoff + 1."""
    cutoff = F.date_sub(as_of, policy.availability_window_days)
    kept = ranges.where(F.col("end") > cutoff)
    start = F.greatest(F.col("start"), F.date_add(cutoff, 1))
    return kept.withColumn("start", start).withColumn(
        "days", (F.datediff(F.col("end"), F.col("start")) + 1).cast("long")
    ).select("line", "start", "end", "days", "effect", "reason")


def availability_window(daily: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return daily.where(F.col("date") > F.date_sub(as_of, policy.availability_window_days))


def line_availability(daily: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Classifiable, normal and affected days of the window, and percent normal."""
    counts = availability_window(daily, as_of, policy).groupBy("line").agg(
        F.count(F.lit(1)).alias("classifiable_days"),
        F.count_if(F.col("effect").isNull()).alias("normal_days"),
    )
    pct = div_round_half_even(F.col("normal_days") * F.lit(1000), F.col("classifiable_days")).cast("double") / 10.0
    return counts.select(
        "line",
        "classifiable_days",
        "normal_days",
        (F.col("classifiable_days") - F.col("normal_days")).alias("affected_days"),
        pct.alias("availability_pct"),
    )


def disruption_days_by_effect(daily: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Days of the window each line spent under each winning effect."""
    return (
        availability_window(daily, as_of, policy)
        .where(F.col("effect").isNotNull())
        .groupBy("line", "effect")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def effect_legend(clipped: DataFrame) -> DataFrame:
    """Distinct effects of each line's recent ranges."""
    return clipped.select("line", "effect").distinct()


def range_days(ranges: DataFrame) -> DataFrame:
    """One row per (line, date) a range covers, with its effect; ranges never overlap."""
    return ranges.select("line", F.explode(F.sequence("start", "end")).alias("date"), "effect")


def status_digest(occurrences: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per subway route over the digest dates: number of runs and the first few.

    Each route uses its own eligible alerts (no branch mapping). Reasons are cut to
    a fixed number of characters, '' when null.
    """
    from headway.operators.alerts import eligible_alerts

    spark = occurrences.sparkSession
    routes = spark.createDataFrame([(r,) for r in policy.alert_routes], "line string")
    first = F.to_date(F.lit(policy.digest_from))
    last = F.to_date(F.lit(policy.digest_to))
    own = eligible_alerts(occurrences, policy).withColumn("line", F.col("route_id"))
    own = own.join(routes, "line", "left_semi")
    spine = line_date_spine(routes, first, last)
    daily = daily_status(spine, alert_days(own, first, last), policy)
    ranges = status_ranges(daily)
    w = Window.partitionBy("line").orderBy("start")
    shown = (
        ranges.withColumn("_i", F.row_number().over(w))
        .where(F.col("_i") <= policy.digest_max_ranges)
        .select(
            "line",
            F.struct(
                "_i",
                F.struct(
                    "start", "end", "days", "effect",
                    F.coalesce(F.substring("reason", 1, policy.digest_reason_chars), F.lit("")).alias("reason"),
                ).alias("r"),
            ).alias("item"),
        )
        .groupBy("line")
        .agg(F.transform(F.array_sort(F.collect_list("item")), lambda x: x["r"]).alias("ranges"))
    )
    counts = ranges.groupBy("line").agg(F.count(F.lit(1)).alias("n_ranges"))
    return (
        routes.join(counts, "line", "left")
        .join(shown, "line", "left")
        .select(
            F.col("line").alias("route_id"),
            F.coalesce("n_ranges", F.lit(0)).cast("long").alias("n_ranges"),
            F.coalesce("ranges", F.array().cast(
                "array<struct<start:date,end:date,days:bigint,effect:string,reason:string>>"
            )).alias("ranges"),
        )
    )
