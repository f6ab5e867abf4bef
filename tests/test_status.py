import datetime as dt

from pyspark.sql import functions as F

from headway.operators import status

T = dt.datetime
D = dt.date


def _alerts(spark, rows):
    """Line alerts: (id, effect, start, end, header)."""
    return spark.createDataFrame(
        [("Red-A", i, "Red", None, s, e, eff, h) for i, eff, s, e, h in rows],
        "line string, id long, route_id string, direction_id boolean, start timestamp_ntz, "
        "`end` timestamp_ntz, effect string, header string",
    )


def _daily(spark, alerts, first, last):
    lines = spark.createDataFrame([("Red-A",)], "line string")
    spine = status.line_date_spine(lines, F.lit(first), F.lit(last))
    days = status.alert_days(alerts, F.lit(first), F.lit(last))
    return status.daily_status(spine, days)


def test_alert_touches_days_it_overlaps(spark):
    a = _alerts(spark, [(1, "DETOUR", T(2024, 1, 1, 20), T(2024, 1, 3, 0), "x")])
    days = status.alert_days(a, F.lit(D(2023, 12, 1)), F.lit(D(2024, 2, 1))).collect()
    assert sorted(r.date for r in days) == [D(2024, 1, 1), D(2024, 1, 2)]


def test_alert_days_are_clamped_to_span(spark):
    a = _alerts(spark, [(1, "DETOUR", T(2020, 1, 1), T(2099, 1, 1), "x")])
    days = status.alert_days(a, F.lit(D(2024, 1, 1)), F.lit(D(2024, 1, 3))).collect()
    assert len(days) == 3


def test_precedence_duration_and_unlisted_winners(spark):
    a = _alerts(spark, [
        (1, "DETOUR", T(2024, 1, 1), T(2024, 1, 11), "ten-day detour"),
        (2, "NO_SERVICE", T(2024, 1, 5), T(2024, 1, 6), "closure"),
        (3, "ODD_EFFECT", T(2024, 1, 20), T(2024, 1, 22), "earlier unlisted"),
        (4, "OTHER_ODD", T(2024, 1, 21), T(2024, 1, 28), "later, longer unlisted"),
        (5, None, T(2024, 1, 30), T(2024, 2, 1), "null effect"),
        (6, "DETOUR", T(2024, 1, 2), T(2024, 1, 3), "short detour"),
    ])
    daily = {r.date: (r.effect, r.reason) for r in _daily(spark, a, D(2024, 1, 1), D(2024, 2, 1)).collect()}
    assert daily[D(2024, 1, 5)] == ("NO_SERVICE", "closure")
    assert daily[D(2024, 1, 2)] == ("DETOUR", "ten-day detour")
    assert daily[D(2024, 1, 21)] == ("ODD_EFFECT", "earlier unlisted")
    assert daily[D(2024, 1, 30)] == (None, "null effect")
    assert daily[D(2024, 1, 15)] == (None, None)


def test_ranges_break_on_effect_and_take_longest_reason(spark):
    daily = spark.createDataFrame([
        ("L", D(2024, 1, 1), "DETOUR", "aa"),
        ("L", D(2024, 1, 2), "DETOUR", "bbb"),
        ("L", D(2024, 1, 3), None, None),
        ("L", D(2024, 1, 4), "DETOUR", "c"),
        ("L", D(2024, 1, 5), "NO_SERVICE", None),
        ("L", D(2024, 1, 6), "DETOUR", "dd"),
        ("L", D(2024, 1, 7), "DETOUR", "ee"),
    ], "line string, date date, effect string, reason string")
    got = sorted((r.start, r.days, r.effect, r.reason) for r in status.status_ranges(daily).collect())
    assert got == [
        (D(2024, 1, 1), 2, "DETOUR", "bbb"),
        (D(2024, 1, 4), 1, "DETOUR", "c"),
        (D(2024, 1, 5), 1, "NO_SERVICE", None),
        (D(2024, 1, 6), 2, "DETOUR", "dd"),
    ]


def test_clip_moves_start_and_recounts(spark):
    ranges = spark.createDataFrame(
        [("L", D(2023, 3, 20), D(2023, 3, 28), 9, "DETOUR", "r"), ("L", D(2023, 1, 1), D(2023, 3, 26), 85, "DETOUR", "old")],
        "line string, start date, `end` date, days long, effect string, reason string",
    )
    got = status.clip_status_ranges(ranges, F.lit(D(2024, 3, 25))).collect()
    assert [(r.start, r.days, r.reason) for r in got] == [(D(2023, 3, 27), 2, "r")]


def test_availability_rounds_half_even(spark):
    days = [("L", D(2023, 1, 1) + dt.timedelta(days=i), None if i < 292 else "DETOUR") for i in range(365)]
    daily = spark.createDataFrame(days, "line string, date date, effect string")
    row = status.line_availability(daily, F.lit(D(2023, 12, 31))).first()
    assert (row.classifiable_days, row.normal_days, row.affected_days, row.availability_pct) == (365, 292, 73, 80.0)
    one = spark.createDataFrame([("L", D(2024, 1, 1), None), ("L", D(2024, 1, 2), "X"), ("L", D(2024, 1, 3), "X"),
                                 ("L", D(2024, 1, 4), "X"), ("L", D(2024, 1, 5), "X"), ("L", D(2024, 1, 6), "X"),
                                 ("L", D(2024, 1, 7), "X"), ("L", D(2024, 1, 8), "X")], "line string, date date, effect string")
    assert status.line_availability(one, F.lit(D(2024, 1, 8))).first().availability_pct == 12.5


def test_range_days_add_up_to_affected_days(spark, sf001):
    from headway.plans.workload import Workload

    w = Workload(spark, sf001)
    affected = {r.line: r.n for r in w.daily_status.where("effect is not null").groupBy("line").agg(F.count("*").alias("n")).collect()}
    in_ranges = {r.line: r.n for r in w.status_ranges.groupBy("line").agg(F.sum("days").alias("n")).collect()}
    assert affected == in_ranges
