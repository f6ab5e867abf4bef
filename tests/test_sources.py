"""Readers: the CSV form of the partition index and the manifest round trip."""

import datetime as dt
import os
import tempfile

from headway import schemas
from headway.sources.store import Store
from headway.sources.tables import read_partition_index


def test_partition_index_csv_is_typed_and_ordered(spark):
    folder = tempfile.mkdtemp(prefix="headway-index-")
    path = os.path.join(folder, "index.csv")
    # Made-up index rows; dates come as timestamp text and revisions carry offsets.
    with open(path, "w") as f:
        f.write("service_date,last_modified,file_url\n")
        f.write("2024-03-11 00:00:00,2024-03-12T05:00:00-04:00,u2\n")
        f.write("2024-03-10 00:00:00,2024-03-11T09:30:00+00:00,u1\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = read_partition_index(spark, path).collect()
        epochs = [r[0] for r in read_partition_index(spark, path).selectExpr("unix_seconds(last_modified)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.service_date for r in rows] == [dt.date(2024, 3, 10), dt.date(2024, 3, 11)]
    assert epochs == [1710149400, 1710234000]
    assert [r.file_url for r in rows] == ["u1", "u2"]


def test_manifest_versions_round_trip_instants(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="headway-store-"))
    utc = dt.timezone.utc
    rows = [(dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 4, 5, 6, 789, tzinfo=utc), "ok"),
            (dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, tzinfo=utc), "empty")]
    manifest = spark.createDataFrame(rows, schemas.MANIFEST)
    assert store.write_manifest(manifest) == 1
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        back = store.read_manifest().selectExpr("service_date", "unix_micros(last_modified) AS t", "status").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.service_date, r.t, r.status) for r in back] == [
        (dt.date(2024, 1, 1), 1704153600000000, "empty"),
        (dt.date(2024, 1, 2), 1704254706000789, "ok"),
    ]
    assert store.write_manifest(store.read_manifest()) == 2
