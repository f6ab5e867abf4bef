"""Streaming jobs over split inputs, out of order, with a stop and a restart."""

import tempfile

from headway import schemas
from headway.operators import alerts as alert_ops
from headway.operators import delay, schedule
from headway.plans.workload import Workload
from headway.sources.tables import Tables
from headway.streaming.alerts import run_alert_compaction, stream_alert_occurrences
from headway.streaming.hourly import run_hourly_delay, stream_hourly_delay


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, later dates first (out of order)."""
    ordered = df.orderBy(df.columns[0]).coalesce(1).collect()
    size = len(ordered) // parts + 1
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)][::-1]
    for i, chunk in enumerate(chunks):
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return f"{folder}/part*"


def test_hourly_stream_with_restart_equals_batch(spark, sf0001):
    tables = Tables(spark, sf0001)
    events = tables.stop_events().orderBy("service_date")
    base = tempfile.mkdtemp(prefix="headway-stream-")
    source = f"{base}/source"
    _split(events, source, 4)
    roster = schedule.scheduled_roster(tables.service_calendar(), tables.trips())
    ck, sink_dir = f"{base}/ck", f"{base}/sink"
    import glob
    import os
    os.makedirs(f"{base}/flat")
    for i, path in enumerate(sorted(glob.glob(f"{source}/part*/*.parquet"))):
        os.link(path, f"{base}/flat/f{i:03d}.parquet")
    run_hourly_delay(spark, f"{base}/flat", roster, sink_dir, ck, files_per_batch=1, max_batches=2)
    sink = run_hourly_delay(spark, f"{base}/flat", roster, sink_dir, ck, files_per_batch=1)
    got = sorted(sink.current(schemas.HOURLY_DELAY).collect())
    expected = sorted(Workload(spark, sf0001).summary.collect())
    assert got == expected


def test_alert_stream_with_restart_equals_batch(spark, sf0001):
    raw = Tables(spark, sf0001).alert_snapshots_raw()
    base = tempfile.mkdtemp(prefix="headway-stream-")
    import glob
    import os
    _split(raw, f"{base}/source", 5)
    os.makedirs(f"{base}/flat")
    for i, path in enumerate(sorted(glob.glob(f"{base}/source/part*/*.parquet"))):
        os.link(path, f"{base}/flat/f{i:03d}.parquet")
    run_alert_compaction(spark, f"{base}/flat", f"{base}/sink", f"{base}/ck", files_per_batch=2, max_batches=1)
    sink = run_alert_compaction(spark, f"{base}/flat", f"{base}/sink", f"{base}/ck", files_per_batch=2)
    got = sorted(sink.current(schemas.ALERTS).collect(), key=str)
    expected = sorted(alert_ops.alert_occurrences(alert_ops.scan_alert_snapshots(raw)).select(alert_ops.OCCURRENCE_COLUMNS).collect(), key=str)
    assert got == expected


def test_candidates_keep_unusable_delays_out_of_counts(spark, sf0001):
    w = Workload(spark, sf0001)
    usable = w.candidates.where("arrival_delay_sec is not null").count()
    assert w.summary.groupBy().sum("n").first()[0] == usable
    assert delay.hourly_delay_summary(w.candidates).where("n = 0").count() == 0


def test_tables_of_several_files_are_streamed_whole(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    tables.alert_snapshots_raw().repartition(3).write.parquet(f"{tmp_path}/alert_snapshots.parquet")
    for folder in (sf0001, str(tmp_path)):
        got = sorted(stream_alert_occurrences(spark, folder).collect(), key=str)
        snapshots = alert_ops.scan_alert_snapshots(tables.alert_snapshots_raw())
        assert got == sorted(alert_ops.alert_occurrences(snapshots).select(alert_ops.OCCURRENCE_COLUMNS).collect(), key=str)


def test_arrivals_stored_by_date_are_streamed_whole(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    few = tables.stop_events().where("service_date between '2024-03-01' and '2024-04-10'")
    few.write.partitionBy("service_date").parquet(f"{tmp_path}/stop_events.parquet")
    for name in ("trips", "stop_times", "service_calendar"):
        spark.read.parquet(tables.path(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    got = stream_hourly_delay(spark, str(tmp_path)).collect()
    assert got and sorted(got) == sorted(Workload(spark, str(tmp_path)).summary.collect())
