"""Per-line report operators: the overview, chart series helpers and display values.

Tables here have one row per line or per line and date, so every window is
partitioned by line except the leaderboard's, whose input is the overview (one row
per line of the network).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headway import schemas
from headway.config import DEFAULT_POLICY, Policy
from headway.functions import text
from headway.functions.numeric import round_half_even
from headway.operators.delay import weighted_blend
from headway.operators.status import range_days

OVERVIEW_COLUMNS = [
    "line", "delay_p50_sec", "delay_p90_sec", "n_observations", "scheduled_duration_sec",
    "typical_trip_sec", "p90_trip_sec", "availability_pct", "normal_days", "classifiable_days",
]


def line_overview(trailing: DataFrame, durations: DataFrame, availability: DataFrame) -> DataFrame:
    """Recent blended delay, scheduled length, trip times and availability per line.

    Lines come from either the delay window or the schedule (a full outer join); a
    line with a schedule but no recent delays keeps null delays and 0 observations.
    Trip time adds the rounded delay to the duration and rounds again, half to even.
    """
    blend = weighted_blend(trailing, ["line"], rounded=True)
    joined = blend.join(durations, "line", "full").join(
        availability.select("line", "availability_pct", "normal_days", "classifiable_days"), "line", "left"
    )
    dur = F.col("scheduled_duration_sec")
    return joined.select(
        "line",
        "delay_p50_sec",
        "delay_p90_sec",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_observations"),
        dur.alias("scheduled_duration_sec"),
        round_half_even(dur + F.col("delay_p50_sec"), 0).alias("typical_trip_sec"),
        round_half_even(dur + F.col("delay_p90_sec"), 0).alias("p90_trip_sec"),
        "availability_pct",
        "normal_days",
        "classifiable_days",
    )


def mask_disrupted_delays(series: DataFrame, clipped: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Null the delays of days inside a masking range of the line; rows are kept.

    Masking ranges are exploded into their days (ranges of a line never overlap), so
    the range test is an equi-join on (line, date).
    """
    masking = clipped.where(F.col("effect").isin(list(policy.masking_effects)))
    days = range_days(masking).select("line", F.col("date").alias("service_date"), F.lit(True).alias("_m"))
    joined = series.join(days, ["line", "service_date"], "left")
    masked = F.coalesce(F.col("_m"), F.lit(False))
    return joined.select(
        "line", "route_id", "direction_id", "service_date",
        F.when(masked, F.lit(None).cast("double")).otherwise(F.col("delay_p50_sec")).alias("delay_p50_sec"),
        F.when(masked, F.lit(None).cast("double")).otherwise(F.col("delay_p90_sec")).alias("delay_p90_sec"),
        masked.alias("masked"),
    )


def trend_delta(lines: DataFrame, trend: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean of the second half of each line's trend minus the first half's.

    The first half is the first floor(n/2) non-null points in date order, so an odd
    point joins the second half. Fewer than the minimum points give nulls. Sums run in
    integer tenths, so that a difference exactly at the limit is not rounded below it.
    """
    values = trend.where(F.col("delay_p50_sec").isNotNull())
    w = Window.partitionBy("line").orderBy("service_date")
    ranked = values.withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("line"))
    )
    first_half = F.col("_i") <= F.floor(F.col("_n") / 2)
    tenths = F.round(F.col("delay_p50_sec") * 10).cast("long")
    stats = ranked.groupBy("line").agg(
        F.max("_n").alias("_n"),
        F.count_if(first_half).alias("_na"),
        F.sum(F.when(first_half, tenths)).alias("_a"),
        F.sum(F.when(~first_half, tenths)).alias("_b"),
    )
    nb = F.col("_n") - F.col("_na")
    difference = (F.col("_b") * F.col("_na") - F.col("_a") * nb) / (10 * F.col("_na") * nb)
    delta = F.when(F.col("_n") >= policy.min_trend_points, difference)
    out = lines.select("line").join(stats, "line", "left").withColumn("delta", delta)
    trend_class = (
        F.when(F.col("delta").isNull(), None)
        .when(F.abs(F.col("delta")) < policy.flat_trend_sec, "flat")
        .when(F.col("delta") > 0, "worse")
        .otherwise("better")
    )
    return out.select("line", "delta", trend_class.alias("trend"))


def robust_bounds(masked: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outlier-resistant axis range per line and direction of the masked series.

    p50 and p90 are pooled; q(p) is the sorted value at zero-based index
    floor(p * (count - 1)); the range is padded by a share of its spread (a fixed pad
    when flat), floored and ceiled, and optionally widened to include zero.
    """
    keys = ["line", "direction_id"]
    pooled = masked.select(
        *keys, F.explode(F.array("delay_p50_sec", "delay_p90_sec")).alias("v")
    ).where(F.col("v").isNotNull())
    w = Window.partitionBy(*keys).orderBy("v")
    ranked = pooled.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    lo_i = F.floor(F.lit(policy.bounds_low_q) * (F.col("_n") - 1))
    hi_i = F.floor(F.lit(policy.bounds_high_q) * (F.col("_n") - 1))
    picked = ranked.groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        F.max(F.when(F.col("_i") == lo_i, F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("_i") == hi_i, F.col("v"))).alias("_hi"),
    )
    spread = F.col("_hi") - F.col("_lo")
    pad = F.when(spread == 0, F.lit(policy.bounds_flat_pad)).otherwise(spread * F.lit(policy.bounds_pad_share))
    enough = F.col("_n") >= policy.bounds_min_values
    low = F.when(enough, F.floor(F.col("_lo") - pad).cast("double"))
    high = F.when(enough, F.ceil(F.col("_hi") + pad).cast("double"))
    out = masked.select(*keys).distinct().join(picked, keys, "left")
    out = out.withColumn("low", low).withColumn("high", high)
    return out.select(
        *keys, "low", "high",
        F.when(F.col("low").isNotNull(), F.least(F.col("low"), F.lit(0.0))).alias("low_zero"),
        F.when(F.col("high").isNotNull(), F.greatest(F.col("high"), F.lit(0.0))).alias("high_zero"),
    )


LEADERBOARD_KEYS = ("line", "availability", "typical_trip", "p90_trip")


def leaderboard(overview: DataFrame, sort_key: str = "availability", ascending: bool | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rank of each line by a metric; equal metrics keep ascending line order.

    ``line`` sorts by display label. Availability and label default to ascending,
    trip metrics to descending. A null trip time falls back to the raw delay, and a
    metric still null compares as 0. The overview holds one row per line of the
    network, so a single ordered window over it is small by construction.
    """
    if sort_key not in LEADERBOARD_KEYS:
        raise ValueError(f"sort_key must be one of {LEADERBOARD_KEYS}")
    if ascending is None:
        ascending = sort_key in ("line", "availability")
    if sort_key == "line":
        labeled = label_lines(overview, policy)
        metric = F.lit(None).cast("double")
        order = F.col("line_label")
    else:
        labeled = overview
        raw = {
            "availability": F.col("availability_pct"),
            "typical_trip": F.coalesce(F.col("typical_trip_sec"), F.col("delay_p50_sec")),
            "p90_trip": F.coalesce(F.col("p90_trip_sec"), F.col("delay_p90_sec")),
        }[sort_key]
        metric = F.coalesce(raw, F.lit(0.0)).cast("double")
        order = F.col("metric")
    labeled = labeled.withColumn("metric", metric)
    w = Window.orderBy(order.asc() if ascending else order.desc(), F.col("line").asc())
    return labeled.select("line", "metric", F.row_number().over(w).alias("rank"))


def _delay_tone(x: Column, policy: Policy) -> Column:
    return (
        F.when(x.isNull(), "neutral")
        .when(x <= policy.delay_good_max_sec, "good")
        .when(x <= policy.delay_warn_max_sec, "warn")
        .otherwise("bad")
    )


def _availability_tone(x: Column, policy: Policy) -> Column:
    return (
        F.when(x.isNull(), "neutral")
        .when(x >= policy.availability_good_min, "good")
        .when(x >= policy.availability_warn_min, "warn")
        .otherwise("bad")
    )


def service_tones(overview: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """good / warn / bad (neutral when null) for p50, p90 and availability."""
    return overview.select(
        "line",
        _delay_tone(F.col("delay_p50_sec"), policy).alias("p50_tone"),
        _delay_tone(F.col("delay_p90_sec"), policy).alias("p90_tone"),
        _availability_tone(F.col("availability_pct"), policy).alias("availability_tone"),
    )


def line_scorecard(overview: DataFrame, as_of: Column) -> DataFrame:
    """Readable per-line values: trip minutes (or signed delay), percent, count, date."""
    def trip(total: str, delay: str) -> Column:
        return F.when(F.col(total).isNotNull(), text.whole_minutes(F.col(total))).otherwise(
            text.signed_minutes(F.col(delay))
        )

    return overview.select(
        "line",
        text.or_dash(trip("typical_trip_sec", "delay_p50_sec")).alias("typical"),
        text.or_dash(trip("p90_trip_sec", "delay_p90_sec")).alias("p90"),
        text.or_dash(text.percent(F.col("availability_pct"))).alias("availability"),
        text.or_dash(text.thousands(F.col("n_observations"))).alias("observations"),
        text.or_dash(text.short_date(as_of)).alias("as_of"),
    )


# ---- display labels ----------------------------------------------------------------

def _dimension(df: DataFrame, rows: list[tuple], ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, ddl)


def label_lines(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``line_label``, falling back to the line id. The label table is config-sized."""
    labels = _dimension(df, list(policy.line_labels), "line string, _line_label string")
    return df.join(F.broadcast(labels), "line", "left").withColumn(
        "line_label", F.coalesce(F.col("_line_label"), F.col("line"))
    ).drop("_line_label")


def label_directions(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``direction_label``: 'Toward <terminus>', else 'Direction <key>'."""
    dest = _dimension(df, list(policy.direction_destinations), "line string, direction_id boolean, _dest string")
    fallback = F.concat(F.lit("Direction "), F.lower(F.col("direction_id").cast("string")))
    return df.join(F.broadcast(dest), ["line", "direction_id"], "left").withColumn(
        "direction_label",
        F.when(F.col("_dest").isNotNull(), F.concat(F.lit("Toward "), F.col("_dest"))).otherwise(fallback),
    ).drop("_dest")


def label_effects(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``effect_label`` (falling back to the raw effect) and ``effect_description``."""
    labels = _dimension(
        df, list(policy.effect_labels), "effect string, _effect_label string, effect_description string"
    )
    return df.join(F.broadcast(labels), "effect", "left").withColumn(
        "effect_label", F.coalesce(F.col("_effect_label"), F.col("effect"))
    ).drop("_effect_label")


def dimension_labels(series: DataFrame, legend: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every label a line page shows: line, each direction, each effect in its legend."""
    directions = series.select("line", "direction_id").distinct()
    labeled = label_directions(label_lines(directions, policy), policy)
    effects = label_effects(legend, policy)
    return labeled.join(effects, "line", "left").select(
        "line", "line_label", "direction_id", "direction_label", "effect", "effect_label", "effect_description"
    )


# ---- calendar --------------------------------------------------------------------

def status_calendar(series: DataFrame, clipped: DataFrame) -> DataFrame:
    """Dense day grid per line over its detail span, weeks starting on Sunday.

    Padding days before the first date have ``in_range`` false. A week carries the
    month abbreviation of its first in-range day when that differs from the previous
    week's.
    """
    spans = series.groupBy("line").agg(F.min("service_date").alias("_first"), F.max("service_date").alias("_last"))
    sunday = F.date_sub(F.col("_first"), F.dayofweek("_first") - 1)
    grid = spans.select(
        "line", "_first", F.explode(F.sequence(sunday, F.col("_last"))).alias("date")
    ).withColumn("_sunday", F.date_sub(F.col("_first"), F.dayofweek("_first") - 1))
    grid = grid.select(
        "line",
        "date",
        (F.col("date") >= F.col("_first")).alias("in_range"),
        (F.dayofweek("date") - 1).cast("int").alias("weekday"),
        F.floor(F.datediff("date", "_sunday") / 7).cast("int").alias("week"),
    )
    days = range_days(clipped)
    grid = grid.join(days, ["line", "date"], "left")
    weeks = grid.groupBy("line", "week").agg(
        F.min(F.when(F.col("in_range"), F.col("date"))).alias("_wfirst")
    ).withColumn("_month", F.date_format("_wfirst", "MMM"))
    prev = F.lag("_month").over(Window.partitionBy("line").orderBy("week"))
    weeks = weeks.withColumn(
        "month_label",
        F.when(F.col("_month").isNotNull() & (prev.isNull() | (prev != F.col("_month"))), F.col("_month")),
    )
    return grid.join(weeks.select("line", "week", "month_label"), ["line", "week"], "left").select(
        "line", "date", "in_range", "weekday", "week", "effect", "month_label"
    )


# ---- published documents -------------------------------------------------------------

def overview_rows(overview: DataFrame, trend: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flat overview entries: run metadata, the line's values and its date-ordered trend."""
    series = trend.groupBy("line").agg(
        F.array_sort(F.collect_list(F.struct("service_date", "delay_p50_sec"))).alias("trend")
    )
    empty = F.array().cast("array<struct<service_date:date,delay_p50_sec:double>>")
    return overview.join(series, "line", "left").select(
        "line",
        as_of.alias("as_of"),
        F.lit(policy.overview_window_days).cast("int").alias("window_days"),
        F.lit(policy.availability_window_days).cast("int").alias("availability_window_days"),
        "delay_p50_sec", "delay_p90_sec", "scheduled_duration_sec", "typical_trip_sec", "p90_trip_sec",
        "n_observations", "availability_pct", "normal_days", "classifiable_days",
        F.coalesce(F.col("trend"), empty).alias("trend"),
    )


def overview_document(rows: DataFrame, generated_at: Column) -> DataFrame:
    """The overview as one row: metadata and the lines ordered by line.

    Gathering the lines into one document is bounded by the network's line count.
    """
    entry = F.struct(
        "line", "delay_p50_sec", "delay_p90_sec", "scheduled_duration_sec", "typical_trip_sec",
        "p90_trip_sec", "n_observations",
        F.col("availability_pct").alias("availability_pct_last_year"),
        F.col("normal_days").alias("normal_days_last_year"),
        F.col("classifiable_days").alias("classifiable_days_last_year"),
        "trend",
    )
    return rows.groupBy().agg(
        F.max("window_days").alias("window_days"),
        F.max("availability_window_days").alias("availability_window_days"),
        F.max("as_of").alias("as_of"),
        F.array_sort(F.collect_list(entry)).alias("lines"),
    ).select(generated_at.alias("generated_at"), "window_days", "availability_window_days", "as_of", "lines")


def line_detail_rows(series: DataFrame, clipped: DataFrame) -> DataFrame:
    """One document row per line: route, per-direction series, recent status ranges."""
    per_direction = series.groupBy("line", "direction_id").agg(
        F.min("route_id").alias("_route"),
        F.array_sort(F.collect_list(F.struct("service_date", "delay_p50_sec", "delay_p90_sec"))).alias("_pts"),
    )
    docs = per_direction.groupBy("line").agg(
        F.min("_route").alias("route_id"),
        F.map_from_entries(
            F.collect_list(F.struct(F.lower(F.col("direction_id").cast("string")), F.col("_pts")))
        ).alias("by_direction"),
    )
    ranges = clipped.groupBy("line").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "days", "effect", "reason"))).alias("_ranges")
    )
    empty = F.array().cast(f"array<{schemas.STATUS_RANGE.simpleString()}>")
    return docs.join(ranges, "line", "left").select(
        "line",
        "route_id",
        "by_direction",
        F.coalesce(F.col("_ranges"), empty).alias("status_ranges"),
        F.regexp_replace(F.col("line"), "/", "-").alias("file_name"),
    )
