"""Shape of the physical plans: pushdown, pruning, no Python UDFs, no nested loops."""

import datetime as dt

from headway.operators.delay import hourly_delay_summary
from headway.plans.delay import line_delay_quantiles_approx
from headway.plans.workload import Workload


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_alert_scan_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(Workload(spark, sf0001).snapshots)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "GreaterThanOrEqual(start_datetime,2023-01-01T00:00)" in pushed[0]
    assert "In(route_id, [Blue,Green-B,Green-C,Green-D,Green-E,Mattapan,Orange,Red])" in pushed[0]
    assert "description_text" not in plan and "severity" not in plan


def test_stop_event_scan_reads_only_needed_columns(spark, sf0001):
    w = Workload(spark, sf0001)
    plan = _plan(hourly_delay_summary(w.candidates))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<service_date:date,trip_id")]
    assert scans and all("vehicle_id" not in s and "stop_id" not in s for s in scans)
    assert "IsNotNull(stop_timestamp)" in plan


def test_no_python_udfs_and_no_nested_loop_joins(spark, sf0001):
    w = Workload(spark, sf0001)
    for df in (hourly_delay_summary(w.candidates), w.daily_status, w.status_ranges, w.overview, w.masked_series, w.alert_days):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_short_reports_read_only_their_dates(spark, sf0001):
    w = Workload(spark, sf0001)
    first = w.reported["last"] - dt.timedelta(days=30)
    pushed = [line for line in _plan(line_delay_quantiles_approx(spark, sf0001)).splitlines() if line.startswith("PushedFilters:")]
    assert any(f"GreaterThanOrEqual(service_date,{first})" in line for line in pushed)
    assert "summary" not in w.__dict__ and w.trailing.agg({"service_date": "min"}).first()[0] >= first
