import datetime as dt

from pyspark.sql import functions as F

from headway.operators import reports

D = dt.date
OVERVIEW_DDL = (
    "line string, delay_p50_sec double, delay_p90_sec double, n_observations long, "
    "scheduled_duration_sec double, typical_trip_sec double, p90_trip_sec double, "
    "availability_pct double, normal_days long, classifiable_days long"
)


def test_trip_times_round_twice_and_missing_sides_survive(spark):
    trailing = spark.createDataFrame(
        [(D(2024, 3, 25), "Blue", "Blue", True, 8, 60.54, 100.0, 1), (D(2024, 3, 25), "Orange", "Orange", True, 8, 30.0, 50.0, 2)],
        "service_date date, line string, route_id string, direction_id boolean, hour tinyint, "
        "delay_p50_sec double, delay_p90_sec double, n long",
    )
    durations = spark.createDataFrame([("Blue", 1800.0), ("Mattapan", 900.0)], "line string, scheduled_duration_sec double")
    availability = spark.createDataFrame([("Blue", 365, 292, 73, 80.0)],
                                         "line string, classifiable_days long, normal_days long, affected_days long, availability_pct double")
    rows = {r.line: r for r in reports.line_overview(trailing, durations, availability).collect()}
    assert (rows["Blue"].delay_p50_sec, rows["Blue"].typical_trip_sec, rows["Blue"].availability_pct) == (60.5, 1860.0, 80.0)
    assert rows["Orange"].typical_trip_sec is None and rows["Orange"].n_observations == 2
    assert (rows["Mattapan"].delay_p50_sec, rows["Mattapan"].n_observations) == (None, 0)


def test_masking_only_for_masking_effects(spark):
    series = spark.createDataFrame(
        [("L", "R", True, D(2024, 1, d), 10.0, 20.0) for d in (1, 2, 3)],
        "line string, route_id string, direction_id boolean, service_date date, delay_p50_sec double, delay_p90_sec double",
    )
    ranges = spark.createDataFrame(
        [("L", D(2024, 1, 1), D(2024, 1, 1), 1, "DETOUR", None), ("L", D(2024, 1, 2), D(2024, 1, 2), 1, "SIGNIFICANT_DELAYS", None)],
        "line string, start date, `end` date, days long, effect string, reason string",
    )
    got = {r.service_date.day: (r.delay_p50_sec, r.masked) for r in reports.mask_disrupted_delays(series, ranges).collect()}
    assert got == {1: (None, True), 2: (10.0, False), 3: (10.0, False)}


def test_trend_delta(spark):
    lines = spark.createDataFrame([("A",), ("B",), ("C",)], "line string")
    pts = [("A", D(2024, 1, i + 1), v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 50.0])]
    pts += [("B", D(2024, 1, i + 1), v) for i, v in enumerate([10.0, 20.0, 30.0])]
    pts += [("C", D(2024, 1, i + 1), v) for i, v in enumerate([10.0, None, 12.0, 14.0, 11.0])]
    trend = spark.createDataFrame(pts, "line string, service_date date, delay_p50_sec double")
    got = {r.line: (r.delta, r.trend) for r in reports.trend_delta(lines, trend).collect()}
    assert got == {"A": (25.0, "worse"), "B": (None, None), "C": (1.5, "flat")}


def test_robust_bounds(spark):
    def series(line, values):
        return [(line, "R", True, D(2024, 1, i + 1), v, None, False) for i, v in enumerate(values)]

    rows = series("A", [10.0, 20.0, 30.0, 40.0, 1000.0]) + series("B", [100.0] * 5) + series("C", [1.0, 2.0, 3.0, 4.0])
    masked = spark.createDataFrame(
        rows, "line string, route_id string, direction_id boolean, service_date date, delay_p50_sec double, "
              "delay_p90_sec double, masked boolean")
    got = {r.line: (r.low, r.high, r.low_zero, r.high_zero) for r in reports.robust_bounds(masked).collect()}
    assert got == {"A": (6.0, 44.0, 0.0, 44.0), "B": (40.0, 160.0, 0.0, 160.0), "C": (None, None, None, None)}


def _overview(spark, rows):
    return spark.createDataFrame(rows, OVERVIEW_DDL)


def test_leaderboard_default_and_trip_fallback(spark):
    ov = _overview(spark, [
        ("Blue", 10.0, 20.0, 1, None, None, None, 40.0, 1, 1),
        ("Orange", 30.0, 40.0, 1, 1000.0, 1030.0, 1040.0, 40.0, 1, 1),
        ("Red-A", 5.0, 6.0, 1, 900.0, 905.0, 906.0, 10.0, 1, 1),
        ("Mattapan", None, None, 0, None, None, None, None, None, None),
    ])
    assert [r.line for r in reports.leaderboard(ov).orderBy("rank").collect()] == ["Mattapan", "Red-A", "Blue", "Orange"]
    trip = {r.line: (r.metric, r.rank) for r in reports.leaderboard(ov, "typical_trip").collect()}
    assert trip == {"Orange": (1030.0, 1), "Red-A": (905.0, 2), "Blue": (10.0, 3), "Mattapan": (0.0, 4)}
    labels = [r.line for r in reports.leaderboard(ov, "line").orderBy("rank").collect()]
    assert labels == ["Blue", "Mattapan", "Orange", "Red-A"]


def test_tones(spark):
    ov = _overview(spark, [
        ("a", 60.0, 240.0, 1, None, None, None, 50.0, 1, 1),
        ("b", 240.0, 240.1, 1, None, None, None, 20.0, 1, 1),
        ("c", None, 0.0, 1, None, None, None, 19.9, 1, 1),
    ])
    got = {r.line: (r.p50_tone, r.p90_tone, r.availability_tone) for r in reports.service_tones(ov).collect()}
    assert got == {"a": ("good", "warn", "good"), "b": ("warn", "bad", "warn"), "c": ("neutral", "good", "bad")}


def test_scorecard_strings(spark):
    ov = _overview(spark, [
        ("a", 60.0, 9.0, 12345, 1800.0, 1860.0, None, 80.0, 1, 1),
        ("b", -30.0, 0.0, 0, None, None, None, None, None, None),
        ("c", None, None, 0, None, None, None, 12.25, 1, 1),
    ])
    got = {r.line: (r.typical, r.p90, r.availability, r.observations, r.as_of)
           for r in reports.line_scorecard(ov, F.lit(D(2024, 3, 25))).collect()}
    assert got["a"] == ("31 min", "+0.2 min", "80.0%", "12,345", "Mar 25, 24")
    assert got["b"] == ("-0.5 min", "+0.0 min", "—", "0", "Mar 25, 24")
    assert got["c"] == ("—", "—", "12.3%", "0", "Mar 25, 24")


def test_calendar_weeks_start_on_sunday(spark):
    series = spark.createDataFrame(
        [("L", "R", True, D(2024, 1, 31), 1.0, 1.0), ("L", "R", True, D(2024, 2, 5), 1.0, 1.0)],
        "line string, route_id string, direction_id boolean, service_date date, delay_p50_sec double, delay_p90_sec double",
    )
    ranges = spark.createDataFrame([("L", D(2024, 2, 1), D(2024, 2, 2), 2, "DETOUR", None)],
                                   "line string, start date, `end` date, days long, effect string, reason string")
    rows = sorted(reports.status_calendar(series, ranges).collect(), key=lambda r: r.date)
    assert rows[0].date == D(2024, 1, 28) and rows[0].weekday == 0 and not rows[0].in_range
    assert rows[-1].date == D(2024, 2, 5) and rows[-1].week == 1
    assert {r.week: r.month_label for r in rows} == {0: "Jan", 1: "Feb"}
    assert [r.date.day for r in rows if r.effect] == [1, 2]


def test_labels_fall_back(spark):
    series = spark.createDataFrame([("Red-A", True), ("Ghost", False)], "line string, direction_id boolean")
    legend = spark.createDataFrame([("Red-A", "DETOUR"), ("Red-A", "ODD")], "line string, effect string")
    got = {(r.line, r.effect): (r.line_label, r.direction_label, r.effect_label)
           for r in reports.dimension_labels(series, legend).collect()}
    assert got[("Red-A", "DETOUR")] == ("Red Line (Ashmont)", "Toward Alewife", "Detour")
    assert got[("Red-A", "ODD")][2] == "ODD"
    assert got[("Ghost", None)] == ("Ghost", "Direction false", None)


def test_trend_exactly_at_the_limit_is_not_flat(spark):
    values = [10.1, 20.3, 30.7] * 3 + [16.1, 26.3, 36.7] * 3
    rows = [("Blue", f"2024-02-{i + 1:02d}", v) for i, v in enumerate(values)]
    trend = spark.createDataFrame(rows, "line string, service_date string, delay_p50_sec double")
    lines = spark.createDataFrame([("Blue",)], "line string")
    assert [tuple(r) for r in reports.trend_delta(lines, trend).collect()] == [("Blue", 6.0, "worse")]
