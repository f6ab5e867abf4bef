"""Jobs over a data folder about the service that riders got: spacing, running times, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import alerts as alert_ops
from headway.operators import closures as closure_ops
from headway.operators import delay as delay_ops
from headway.operators import running as running_ops
from headway.plans.workload import Workload
from headway.sources.store import Store, fresh_store_root, write_by_date


def _calls(w: Workload) -> DataFrame:
    return delay_ops.delay_candidates(w.events, w.roster, w.policy, keep=running_ops.CALL_COLUMNS)


def train_spacing_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Spacing of consecutive trains against the timetable's, per line, direction and hour."""
    w = Workload(spark, root)
    return running_ops.train_spacing_regularity(running_ops.train_spacing(w.events, w.roster, w.stop_calls, w.policy))


def slow_segments(spark: SparkSession, root: str) -> DataFrame:
    """Running time and time lost between neighbouring stops, month by month."""
    return running_ops.slow_segments(running_ops.latest_calls(_calls(Workload(spark, root))))


def actual_trip_times(spark: SparkSession, root: str) -> DataFrame:
    """Observed trip times from end to end per date, line and direction."""
    w = Workload(spark, root)
    return running_ops.actual_trip_times(_calls(w), running_ops.trip_ends(w.roster, w.used_stop_times))


def delay_under_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Delay while an alert is in force, per line and effect, against times without one."""
    w = Workload(spark, root)
    candidates = delay_ops.delay_candidates(w.events, w.roster, w.policy, keep=["stop_timestamp"])
    return closure_ops.delay_under_alerts(candidates, w.occurrences, w.policy)


def stop_closures(spark: SparkSession, root: str) -> DataFrame:
    """Stops that the timetable left out for a while, and whether an alert said so."""
    w = Workload(spark, root)
    served = closure_ops.served_stops(w.calendar, w.trips, w.used_stop_times, w.policy)
    return closure_ops.stop_closures(served, w.snapshots, w.policy)


def alert_end_slip(spark: SparkSession, root: str) -> DataFrame:
    """How far alerts' ends move between their first and last announcement."""
    return alert_ops.alert_end_slip(Workload(spark, root).snapshots)


def pooled_delay_history(spark: SparkSession, root: str) -> DataFrame:
    """Store delay counts per service date, then answer the overview and detail windows from them."""
    w = Workload(spark, root)
    store = Store(spark, fresh_store_root(spark, "pooled_delay_history"))
    dates = w.calendar.select("service_date").distinct().count()
    candidates = delay_ops.dealt(w.candidates, w.events, ["service_date", "line", "direction_id"])
    write_by_date(delay_ops.delay_counts(candidates, w.policy), store.delay_counts_path, dates, dynamic=False)
    counts = store.read_delay_counts()
    as_of = F.lit(counts.agg(F.max("service_date")).first()[0]).cast("date")
    return delay_ops.pooled_delay_history(counts, as_of, [w.policy.overview_window_days, w.policy.detail_window_days])
