import datetime as dt

from pyspark.sql import functions as F

from headway import schemas
from headway.functions.clock import scheduled_epoch
from headway.operators import delay, schedule

D = dt.date(2024, 1, 15)
NOON = 43200


def _epoch(spark, date, seconds):
    df = spark.createDataFrame([(date, seconds)], "d date, s long")
    return df.select(scheduled_epoch(F.col("d"), F.col("s"), "America/New_York")).first()[0]


def _events(spark, rows):
    """Stop arrivals: (trip, route, branch, direction, delay seconds or None)."""
    base = _epoch(spark, D, NOON)
    data = [
        (D, trip, route, branch, direction, "V1", i + 1, f"S{i}", NOON,
         None if d is None else base + d)
        for i, (trip, route, branch, direction, d) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.STOP_EVENTS)


def _roster(spark, trips):
    cal = spark.createDataFrame([(D, "Blue", "S1", 1)], "service_date date, route_id string, service_id string, static_version_key long")
    tr = spark.createDataFrame(
        [(t, "Blue", None, True, "S1", 1) for t in trips], schemas.TRIPS
    )
    return schedule.scheduled_roster(cal, tr)


def test_delay_limit_keeps_both_ends(spark):
    events = _events(spark, [("T1", "Blue", None, True, d) for d in (-3601, -3600, 3600, 3601)])
    got = sorted(r.arrival_delay_sec for r in delay.arrival_delay(events).collect())
    assert got == [-3600, 3600]


def test_interpolated_percentiles_and_count(spark):
    events = _events(spark, [("T1", "Blue", None, True, d) for d in (0, 60, 120, 600)])
    row = delay.hourly_delay_summary(delay.delay_candidates(events, _roster(spark, ["T1"]))).first()
    assert (row.delay_p50_sec, row.delay_p90_sec, row.n, row.hour) == (90.0, 456.0, 4, 12)


def test_added_unbranched_and_directionless_rows_are_dropped(spark):
    events = _events(spark, [
        ("T1", "Blue", None, True, 30),
        ("ADDED-T1", "Blue", None, True, -1800),   # not in the roster
        ("T1", "Red", None, True, 900),            # unbranched Red
        ("T1", "Blue", None, None, 900),           # no direction
        ("T1", "Blue", None, True, None),          # no observation
        ("T1", "Blue", None, True, 30),            # repeated row counts twice
    ])
    rows = delay.hourly_delay_summary(delay.delay_candidates(events, _roster(spark, ["T1"]))).collect()
    assert [(r.line, r.n, r.delay_p50_sec) for r in rows] == [("Blue", 2, 30.0)]


def test_trip_in_two_versions_adds_no_row(spark):
    events = _events(spark, [("T1", "Blue", None, True, 10)])
    cal = spark.createDataFrame(
        [(D, "Blue", "S1", 1), (D, "Blue", "S1", 2)],
        "service_date date, route_id string, service_id string, static_version_key long",
    )
    tr = spark.createDataFrame([("T1", "Blue", None, True, "S1", 1), ("T1", "Blue", None, True, "S1", 2)], schemas.TRIPS)
    roster = schedule.scheduled_roster(cal, tr)
    assert roster.count() == 2
    assert delay.rostered_observations(events, roster).count() == 1


def test_blend_is_weighted_mean_of_percentiles(spark):
    df = spark.createDataFrame(
        [("Blue", 60.0, 60.0, 1), ("Blue", 120.0, 120.0, 3)],
        "line string, delay_p50_sec double, delay_p90_sec double, n long",
    )
    row = delay.weighted_blend(df, ["line"]).first()
    assert (row.delay_p50_sec, row.n) == (105.0, 4)


def test_blend_null_percentile_keeps_its_weight(spark):
    df = spark.createDataFrame(
        [("Blue", 60.0, None, 1), ("Blue", 120.0, 120.0, 1)],
        "line string, delay_p50_sec double, delay_p90_sec double, n long",
    )
    row = delay.weighted_blend(df, ["line"]).first()
    assert (row.delay_p50_sec, row.delay_p90_sec) == (90.0, 60.0)


def test_rounded_blend_is_half_even(spark):
    df = spark.createDataFrame(
        [("A", 0.1, 0.1, 1), ("A", 0.2, 0.2, 1), ("B", 0.3, 0.3, 1), ("B", 0.2, 0.2, 1)],
        "line string, delay_p50_sec double, delay_p90_sec double, n long",
    )
    got = {r.line: r.delay_p50_sec for r in delay.weighted_blend(df, ["line"], rounded=True).collect()}
    assert got == {"A": 0.2, "B": 0.2}


def test_scheduled_duration_takes_max_of_daily_medians(spark):
    d1, d2 = dt.date(2024, 3, 24), dt.date(2024, 3, 25)
    roster = spark.createDataFrame(
        [(d, f"T{d.day}{i}", 1, "Blue", None, True, "S", "Blue") for d, n in ((d1, 2), (d2, 3)) for i in range(n)],
        "service_date date, trip_id string, static_version_key long, route_id string, branch_route_id string, "
        "direction_id boolean, service_id string, line string",
    )
    spans = {f"T{d1.day}0": 1800, f"T{d1.day}1": 2000, f"T{d2.day}0": 900, f"T{d2.day}1": 1000, f"T{d2.day}2": 1100}
    stop_times = spark.createDataFrame(
        [(t, 1, seq, f"S{seq}", 3600 + (span if seq == 2 else 0), 0) for t, span in spans.items() for seq in (1, 2)],
        schemas.STOP_TIMES,
    )
    got = schedule.scheduled_duration(roster, stop_times, F.lit(d2)).collect()
    assert [(r.line, r.scheduled_duration_sec) for r in got] == [("Blue", 1900.0)]
