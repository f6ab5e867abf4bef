import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway import schemas
from headway.plans.ingest import DateFileRefresh, DailyRefresh, date_report
from headway.sources.date_files import read_date_files, rows_in_date_files
from headway.sources.fs import list_names
from tests.test_incremental import D1, D2, D3, D4, folder  # noqa: F401

D5, D6, D7 = (dt.date(2024, 3, day) for day in (13, 14, 15))


@pytest.fixture()
def files(spark, folder, tmp_path):
    """A file per date; those of D5 and D6 are damaged, that of D7 is missing."""
    out = {}
    events = spark.read.parquet(f"{folder}/stop_events.parquet")
    for date in (D1, D2, D3, D4):
        path = f"{tmp_path}/day {date}"
        events.where(F.col("service_date") == date).drop("service_date").coalesce(1).write.parquet(path)
        out[date] = next(f"{path}/{name}" for name in list_names(spark, path) if name.startswith("part-"))
    spark.range(50_000).selectExpr("cast(id as string) trip_id").coalesce(1).write.parquet(f"{tmp_path}/long")
    name = next(n for n in list_names(spark, f"{tmp_path}/long") if n.startswith("part-"))
    whole = bytearray((tmp_path / "long" / name).read_bytes())
    middle = len(whole) // 2
    whole[middle : middle + 2000] = bytes(2000)
    (tmp_path / "rotten.parquet").write_bytes(whole)
    (tmp_path / "cut.parquet").write_bytes(whole[:900])
    return out | {D5: f"{tmp_path}/rotten.parquet", D6: f"{tmp_path}/cut.parquet", D7: f"{tmp_path}/none.parquet"}


def test_rows_and_damage_of_each_file(spark, folder, files):
    assert rows_in_date_files(spark, files) == {D1: 2, D2: 4, D3: 2, D4: 0, D5: None, D6: None, D7: None}
    assert rows_in_date_files(spark, {D7: files[D7]}) == {D7: None}
    rows = read_date_files(spark, {d: files[d] for d in (D1, D2, D4)})
    expected = spark.read.parquet(f"{folder}/stop_events.parquet").where(F.col("service_date").isin(D1, D2))
    assert rows.schema == schemas.STOP_EVENTS and sorted(rows.collect()) == sorted(expected.collect())


def test_damaged_files_fail_their_own_date(spark, folder, files, tmp_path):
    revised = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    index = spark.createDataFrame([(d, revised, f) for d, f in files.items() if d != D1], schemas.PARTITION_INDEX)
    refresh = DateFileRefresh(spark, folder, f"{tmp_path}/store", index=index)
    report = {r["service_date"]: tuple(r)[1:] for r in date_report(refresh, refresh.run()).collect()}
    assert report == {
        D2: (4, "ok", None, 4),
        D3: (2, "error", "no_calendar", 0),
        D4: (0, "empty", None, 0),
        **{d: (None, "error", "unreadable", 0) for d in (D5, D6, D7)},
    }
    assert set(refresh.run().outcomes) == {D3, D5, D6, D7}
    flat = DailyRefresh(spark, folder, f"{tmp_path}/flat")
    flat.run()
    stored = refresh.store.read_hourly_delay().collect()
    assert stored == flat.store.read_hourly_delay().where(F.col("service_date") == D2).collect()
