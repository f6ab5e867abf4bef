"""Incremental refresh bookkeeping: which dates to process and what to record.

A source date is stale when the manifest has no revision for it or the index's
revision is strictly newer. Each processed date ends ``ok``, ``empty`` or ``error``;
only ok and empty dates are recorded, so a failed date stays stale and is retried by
the next run. Dates that left the index are never removed from the manifest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.schedule import calendar_trips

INDEX_COLUMNS = ["service_date", "last_modified", "file_url"]


def stale_partitions(index: DataFrame, manifest: DataFrame) -> DataFrame:
    """Index rows not yet recorded, or revised since they were recorded."""
    done = manifest.select("service_date", F.col("last_modified").alias("_done"))
    joined = index.join(done, "service_date", "left")
    stale = F.col("_done").isNull() | (F.col("last_modified") > F.col("_done"))
    return joined.where(stale).select(*INDEX_COLUMNS)


def backfill_selection(index: DataFrame, manifest: DataFrame, forced_date: dt.date | None = None,
                       start_date: dt.date | None = None, limit: int = 0) -> DataFrame:
    """Dates a run processes: the forced date alone, or the oldest stale dates.

    A forced date ignores the manifest, start date and limit. Otherwise stale dates
    on or after ``start_date`` are taken oldest first, at most ``limit`` of them
    (0 means all). The caller checks that a forced date is indexed.
    """
    if forced_date is not None:
        return index.where(F.col("service_date") == F.lit(forced_date)).select(*INDEX_COLUMNS)
    candidates = index
    if start_date is not None:
        candidates = candidates.where(F.col("service_date") >= F.lit(start_date))
    stale = stale_partitions(candidates, manifest).orderBy("service_date")
    return stale.limit(limit) if limit and limit > 0 else stale


def date_outcomes(selected: DataFrame, events: DataFrame, calendar: DataFrame, trips: DataFrame) -> DataFrame:
    """Status of each selected date from three per-date counts.

    ``empty``: the source has no row for the date. ``error``: some rows carry both
    times but no trip matches the date's calendar (or the date has no calendar rows).
    ``ok`` otherwise - including a date whose rows all fall to later rules, which then
    stores an empty summary. ``reason`` tells a date without calendar rows (``no_calendar``)
    from one whose calendar rows match no trip (``no_trips``).
    """
    rows = events.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("stop_timestamp").isNotNull() & F.col("scheduled_arrival_time").isNotNull()).alias(
            "_complete"
        ),
    )
    matches = calendar_trips(calendar, trips).groupBy("service_date").agg(F.count(F.lit(1)).alias("_matched"))
    planned = calendar.select("service_date", F.lit(True).alias("_planned")).distinct()
    joined = selected.join(rows, "service_date", "left").join(matches, "service_date", "left")
    joined = joined.join(planned, "service_date", "left")
    status = (
        F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, "empty")
        .when((F.col("_complete") > 0) & (F.coalesce(F.col("_matched"), F.lit(0)) == 0), "error")
        .otherwise("ok")
    )
    reason = F.when(F.col("_planned"), "no_trips").otherwise("no_calendar")
    return joined.select(*INDEX_COLUMNS, status.alias("status"), F.when(status == "error", reason).alias("reason"))


def manifest_upsert(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Record ok and empty dates with the index revision; keep every other row."""
    recorded = outcomes.where(F.col("status").isin("ok", "empty")).select(
        "service_date", "last_modified", "status"
    )
    kept = manifest.join(recorded.select("service_date"), "service_date", "left_anti")
    return kept.select("service_date", "last_modified", "status").unionByName(recorded)
