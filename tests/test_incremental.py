import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.operators import incremental
from headway.plans.ingest import DailyRefresh, read_daily_summaries
from headway.sources.store import Store

D1, D2, D3, D4 = dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11), dt.date(2024, 3, 12)
UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def _events(day_date, trips, base_epoch):
    return [
        (day_date, t, "Blue", None, True, "V", s, f"S{s}", 36000 + 60 * s, base_epoch + 60 * s + 30)
        for t in trips for s in (1, 2)
    ]


@pytest.fixture()
def folder(spark):
    """A small data folder of made-up rows for the test.

    D1 is already recorded, D2 is new, D3 has events but no calendar rows, and D4 is
    indexed without events.
    """
    root = tempfile.mkdtemp(prefix="headway-folder-")
    # 10:00 local on each date, in UTC epoch seconds (EST before Mar 10, EDT from it).
    base = {D1: 1709996400, D2: 1710079200, D3: 1710165600}
    events = _events(D1, ["T1"], base[D1]) + _events(D2, ["T1", "T2"], base[D2]) + _events(D3, ["T1"], base[D3])
    _write(spark, root, "stop_events", events, schemas.STOP_EVENTS)
    _write(spark, root, "trips", [("T1", "Blue", None, True, "S", 1), ("T2", "Blue", None, False, "S", 1)], schemas.TRIPS)
    _write(spark, root, "stop_times", [(t, 1, s, f"S{s}", 36000 + 60 * s, 36000 + 60 * s) for t in ("T1", "T2") for s in (1, 2)],
           schemas.STOP_TIMES)
    _write(spark, root, "service_calendar", [(20240309, "Blue", "S", 1), (20240310, "Blue", "S", 1), (20240312, "Blue", "S", 1)],
           schemas.SERVICE_CALENDAR_RAW)
    index = [(d, ts(d.day + 1, 5), f"file://{d}") for d in (D1, D2, D3, D4)]
    _write(spark, root, "partition_index", index, schemas.PARTITION_INDEX)
    _write(spark, root, "manifest", [(D1, ts(D1.day + 1, 5), "ok"), (dt.date(2023, 1, 1), ts(1), "ok")], schemas.MANIFEST)
    return root


def test_stale_rules(spark):
    index = spark.createDataFrame([(D1, ts(10)), (D2, ts(10)), (D3, ts(10)), (D4, ts(10))], "service_date date, last_modified timestamp").withColumn("file_url", F.lit("u"))
    manifest = spark.createDataFrame([(D1, ts(9), "ok"), (D2, ts(10), "ok"), (D3, ts(11), "ok"), (dt.date(2020, 1, 1), ts(1), "ok")],
                                     schemas.MANIFEST)
    got = sorted(r.service_date for r in incremental.stale_partitions(index, manifest).collect())
    assert got == [D1, D4]


def test_refresh_outcomes_and_idempotence(spark, folder):
    refresh = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    result = refresh.run(initial_manifest=refresh.tables.manifest())
    assert result.outcomes == {D2: "ok", D3: "error", D4: "empty"}
    manifest = {r.service_date: r.status for r in refresh.manifest().collect()}
    assert manifest == {D1: "ok", D2: "ok", D4: "empty", dt.date(2023, 1, 1): "ok"}
    stored = {(r.service_date, r.direction_id): r.n for r in refresh.store.read_hourly_delay().collect()}
    # Direction comes from the event rows, not from the trips table.
    assert stored == {(D2, True): 4}
    assert refresh.store.read_footprint().where(F.col("service_date") == D2).count() == 4
    # Nothing new: a second run records nothing and changes nothing but retries the error date.
    again = refresh.run()
    assert again.outcomes == {D3: "error"}
    assert sorted(refresh.manifest().collect()) == sorted(
        spark.createDataFrame([(d, s) for d, s in manifest.items()], "service_date date, status string")
        .join(refresh.manifest(), ["service_date", "status"]).select("service_date", "last_modified", "status").collect()
    )


def test_forced_date_replaces_and_unknown_date_fails(spark, folder):
    refresh = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    refresh.run()
    before = sorted(refresh.store.read_hourly_delay().collect())
    result = refresh.run(forced_date=D2)
    assert result.outcomes == {D2: "ok"}
    assert sorted(refresh.store.read_hourly_delay().collect()) == before
    with pytest.raises(ValueError):
        refresh.run(forced_date=dt.date(2030, 1, 1))


def test_emptied_date_is_cleared(spark, folder):
    store_root = tempfile.mkdtemp(prefix="headway-store-")
    refresh = DailyRefresh(spark, folder, store_root)
    refresh.run()
    assert refresh.store.read_hourly_delay().where(F.col("service_date") == D2).count() == 1
    store = Store(spark, store_root)
    empty = spark.createDataFrame([], schemas.HOURLY_DELAY)
    store.replace_dates("hourly_delay", empty, [D2], schemas.HOURLY_DELAY)
    assert store.read_hourly_delay().where(F.col("service_date") == D2).count() == 0
    files = spark.read.parquet(f"{store.hourly_delay_path}/service_date={D2.isoformat()}")
    assert set(files.columns) == {"line", "route_id", "direction_id", "hour", "delay_p50_sec", "delay_p90_sec", "n"}


def test_incremental_equals_full_rebuild(spark, folder):
    one = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    one.run()
    rounds = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    # Rounds of two: larger than the number of dates that end in error.
    results = rounds.backfill(batch=2)
    assert results[-1].recorded == []
    assert sorted(one.store.read_hourly_delay().collect()) == sorted(rounds.store.read_hourly_delay().collect())
    assert sorted(one.manifest().collect()) == sorted(rounds.manifest().collect())


def test_empty_history_fails_to_load(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="headway-store-"))
    with pytest.raises(RuntimeError):
        read_daily_summaries(store)


def test_missing_manifest_reads_as_empty_typed_table(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="headway-store-"))
    m = store.read_manifest()
    assert m.count() == 0 and m.schema == schemas.MANIFEST


def test_first_run_with_nothing_stale_keeps_the_whole_manifest(spark, folder):
    refresh = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    given = refresh.tables.partition_index().selectExpr("service_date", "last_modified", "'ok' as status")
    assert refresh.run(initial_manifest=given).outcomes == {}
    assert sorted(refresh.manifest().collect()) == sorted(given.collect())


def test_half_written_versions_do_not_block_the_next(spark, folder):
    store = Store(spark, tempfile.mkdtemp(prefix="headway-store-"))
    store.write_manifest(store.read_manifest())
    for root in (store.manifest_root, store.alerts_root):
        os.makedirs(f"{root}/v=00000002/_temporary")
    assert store.write_manifest(spark.createDataFrame([(D1, ts(1), "ok")], schemas.MANIFEST)) == 3
    assert store.read_manifest().count() == 1
    assert store.write_alerts_state(spark.createDataFrame([("Red", ts(1))], "route_id string, start timestamp")) == 3


def test_failed_dates_store_nothing_and_say_why(spark, folder):
    spark.createDataFrame([("T1", "x")], "trip_id string, static_version_key string").write.mode("overwrite").parquet(f"{folder}/stop_times.parquet")
    refresh = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
    result = refresh.run()
    assert result.outcomes[D2] == "error" and result.reasons[D2]
    assert result.outcomes[D4] == "empty"
    assert not os.path.exists(f"{refresh.store.hourly_delay_path}/service_date={D2.isoformat()}")


def test_revision_in_a_repeated_hour_is_recorded_exactly(spark, folder):
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        index = spark.sql(f"select date'{D2}' as service_date, timestamp'2023-11-05T06:30:00Z' as last_modified, 'u' as file_url")
        index.write.mode("overwrite").parquet(f"{folder}/partition_index.parquet")
        refresh = DailyRefresh(spark, folder, tempfile.mkdtemp(prefix="headway-store-"))
        refresh.run()
        assert refresh.manifest().selectExpr("unix_seconds(last_modified)").first()[0] == 1699165800
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()
