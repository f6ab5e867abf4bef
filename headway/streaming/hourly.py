"""Hourly delay percentiles maintained from a stream of stop arrivals.

Arrivals stream in; the calendar and trips are static, so the roster semi-join is a
stream-static join. The exact ``percentile`` state of a group is a value -> count map
of whole-second delays, bounded however many rows a group collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway import schemas
from headway.config import DEFAULT_POLICY, Policy
from headway.operators import delay as delay_ops
from headway.operators import schedule as schedule_ops
from headway.sources.fs import stream_folder
from headway.sources.store import fresh_store_root
from headway.sources.tables import Tables
from headway.streaming.sink import KeyedUpsertLog


def read_arrival_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.STOP_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_hourly_delay(spark: SparkSession, source_dir: str, roster: DataFrame, sink_dir: str,
                     checkpoint_dir: str, file_glob: str | None = None, files_per_batch: int | None = None,
                     policy: Policy = DEFAULT_POLICY, max_batches: int | None = None) -> KeyedUpsertLog:
    """Aggregate every arrival available now into the hourly sink, then stop."""
    events = read_arrival_stream(spark, source_dir, file_glob, files_per_batch)
    summary = delay_ops.hourly_delay_summary(delay_ops.delay_candidates(events, roster, policy))
    sink = KeyedUpsertLog(spark, sink_dir, delay_ops.HOURLY_KEY)
    query = (
        summary.writeStream.outputMode("update")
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


def stream_hourly_delay(spark: SparkSession, root: str) -> DataFrame:
    """Stream the folder's stop arrivals into the hourly summary; the table once drained."""
    tables = Tables(spark, root)
    roster = schedule_ops.scheduled_roster(tables.service_calendar(), tables.trips())
    base = fresh_store_root(spark, "stream_hourly_delay")
    folder, name = stream_folder(spark, tables.path("stop_events"))
    sink = run_hourly_delay(spark, folder, roster, f"{base}/hourly", f"{base}/_checkpoint", file_glob=name)
    return sink.current(schemas.HOURLY_DELAY)
