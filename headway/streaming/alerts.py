"""Continuous compaction of the alert archive into occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway import schemas
from headway.config import DEFAULT_POLICY, Policy
from headway.operators import alerts as alert_ops
from headway.sources.fs import stream_folder
from headway.sources.store import fresh_store_root
from headway.sources.tables import Tables
from headway.streaming.sink import KeyedUpsertLog


def read_snapshot_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ALERT_SNAPSHOTS_RAW)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_alert_compaction(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         file_glob: str | None = None, files_per_batch: int | None = None,
                         policy: Policy = DEFAULT_POLICY, max_batches: int | None = None) -> KeyedUpsertLog:
    """Compact all snapshots available now into the occurrence sink, then stop.

    The occurrence state (greatest end, stop set, latest texts) is kept per key with
    no watermark, so snapshots arriving out of order or after an occurrence closed
    still count. ``max_batches`` stops early (to model an interrupted run).
    """
    raw = read_snapshot_stream(spark, source_dir, file_glob, files_per_batch)
    state = alert_ops.occurrence_state(alert_ops.scan_alert_snapshots(raw, policy))
    sink = KeyedUpsertLog(spark, sink_dir, alert_ops.KEY)
    occurrences = alert_ops.occurrences_from_state(state)
    query = (
        occurrences.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()
    return sink


def stream_alert_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Compact the folder's alert archive as a stream; the occurrence table once drained."""
    base = fresh_store_root(spark, "stream_alert_occurrences")
    folder, name = stream_folder(spark, Tables(spark, root).path("alert_snapshots"))
    sink = run_alert_compaction(spark, folder, f"{base}/occurrences", f"{base}/_checkpoint", file_glob=name)
    return sink.current(schemas.ALERTS)
