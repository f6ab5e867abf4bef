"""Sketch-based percentiles checked against the rank rule on the exact delays."""

from pyspark.sql import functions as F

from headway.operators import delay
from headway.plans import delay as delay_jobs
from headway.plans.workload import Workload


def _rank_ok(values, v, q):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    n = len(values)
    in_range = min(values) <= v <= max(values)
    # Some rank in [below, at_or_below] lies within 0.01 * n of q * n.
    return in_range and below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_hourly_delay_meets_rank_rule(spark, sf001):
    w = Workload(spark, sf001)
    approx = {tuple(r[:5]): r for r in delay_jobs.approx_hourly_delay(spark, sf001).collect()}
    exact = w.candidates.where(F.col("arrival_delay_sec").isNotNull()).groupBy(*delay.HOURLY_KEY).agg(
        F.collect_list("arrival_delay_sec").alias("v")
    ).collect()
    assert len(exact) == len(approx)
    for row in exact:
        got = approx[tuple(row[:5])]
        assert got.n == len(row.v)
        assert _rank_ok(row.v, got.delay_p50_sec, 0.5) and _rank_ok(row.v, got.delay_p90_sec, 0.9)


def test_line_quantiles_meet_rank_rule(spark, sf001):
    w = Workload(spark, sf001)
    got = {r.line: r for r in delay_jobs.line_delay_quantiles_approx(spark, sf001).collect()}
    recent = w.candidates.where(F.col("arrival_delay_sec").isNotNull()).where(
        F.col("service_date") >= F.date_sub(w.as_of, 30)
    )
    exact = recent.groupBy("line").agg(F.collect_list("arrival_delay_sec").alias("v")).collect()
    assert {r.line for r in exact} == set(got)
    for row in exact:
        assert got[row.line].n == len(row.v)
        assert _rank_ok(row.v, got[row.line].delay_p50_sec, 0.5)
        assert _rank_ok(row.v, got[row.line].delay_p90_sec, 0.9)


def test_status_digest_against_per_route_status(spark, sf001):
    from headway.operators import status as status_ops
    from headway.plans import status as status_jobs

    w = Workload(spark, sf001)
    digest = {r.route_id: r for r in status_jobs.status_digest(spark, sf001).collect()}
    assert set(digest) == set(w.policy.alert_routes)
    routes = spark.createDataFrame([(r,) for r in w.policy.alert_routes], "line string")
    first, last = F.to_date(F.lit(w.policy.digest_from)), F.to_date(F.lit(w.policy.digest_to))
    own = w.eligible.withColumn("line", F.col("route_id"))
    ranges = status_ops.status_ranges(
        status_ops.daily_status(status_ops.line_date_spine(routes, first, last), status_ops.alert_days(own, first, last))
    ).collect()
    for route, row in digest.items():
        mine = sorted((r for r in ranges if r.line == route), key=lambda r: r.start)
        assert row.n_ranges == len(mine)
        assert [(x.start, x.days, x.effect, x.reason) for x in row.ranges] == [
            (r.start, r.days, r.effect, (r.reason or "")[:90]) for r in mine[:15]
        ]
