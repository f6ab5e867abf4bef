"""Tasks of bounded size: results stay the same, and no task holds more as tables grow."""

import datetime as dt

from headway import schemas
from headway.operators import delay, quality, sizing

D = dt.date(2024, 1, 15)


def _tables(spark):
    """Arrivals of 40 trips, of which all but the last are rostered, each under two versions."""
    events = [(D, f"T{t}", "Blue", None, True, "V1", s, f"S{s}", 43200, 1705338000 + t) for t in range(40) for s in range(5)]
    roster = [(D, f"T{t}") for t in range(39) for _ in range(2)]
    return spark.createDataFrame(events, schemas.STOP_EVENTS), spark.createDataFrame(roster, "service_date date, trip_id string")


def _shuffles(df) -> list[int]:
    """Numbers of partitions that the plan deals rows over."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(line.split("hashpartitioning(")[1].split("), ")[0].rsplit(", ", 1)[1]) for line in plan.splitlines() if "hashpartitioning(" in line]


def _small_tasks(monkeypatch):
    monkeypatch.setattr(sizing.tasks_for, "__defaults__", (5,))
    monkeypatch.setattr(sizing.join_sides, "__defaults__", (0, 10))


def test_delays_are_dealt_by_the_number_of_arrivals(spark, monkeypatch):
    events, roster = _tables(spark)
    plain = delay.hourly_delay_summary(delay.delay_candidates(events, roster)).collect()
    _small_tasks(monkeypatch)
    candidates = delay.dealt(delay.delay_candidates(events, roster), events)
    summary = delay.hourly_delay_summary(candidates)
    assert _shuffles(summary) == [40, 40, 40]
    assert summary.collect() == plain and plain[0].n == 195
    assert delay.approx_hourly_delay(candidates).first().n == 195


def test_the_quality_report_shuffles_whole_rows_once(spark, monkeypatch):
    events, roster = _tables(spark)
    plain = quality.stop_event_quality(events, roster).collect()
    _small_tasks(monkeypatch)
    report = quality.stop_event_quality(events, roster)
    # The arrivals, the roster's keys and the sums per date.
    assert sorted(_shuffles(report)) == [8, 40, 40]
    assert report.collect() == plain and plain[0].not_rostered == 5
