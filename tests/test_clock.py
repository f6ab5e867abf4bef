import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions import clock

# (service date, seconds since midnight, expected epoch, expected hour)
CASES = [
    ("2024-01-15", 28800, 1705323600, 8),     # ordinary
    ("2024-01-15", 91800, 1705386600, 1),     # 25:30 belongs to the earlier service date
    ("2024-03-10", 7199, 1710053999, 1),      # just before the spring gap
    ("2024-03-10", 7200, 1710054000, 2),      # gap start moves to 03:00
    ("2024-03-10", 9000, 1710054000, 2),      # inside the gap moves to 03:00
    ("2024-03-10", 28800, 1710072000, 8),     # after the change
    ("2024-03-09", 95400, 1710054000, 2),     # 26:30 of the day before lands in the gap
    ("2024-11-03", 3599, 1730609999, 0),      # just before the repeated hour
    ("2024-11-03", 3600, None, 1),            # repeated hour: no single instant
    ("2024-11-03", 5400, None, 1),
    ("2024-11-03", 7200, 1730617200, 2),      # just after the repeated hour
    ("2024-11-02", 91800, None, 1),           # 25:30 of the day before lands in the repeat
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Auckland"])
def test_scheduled_epoch_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.date.fromisoformat(d), s) for d, s, _, _ in CASES], "d date, s long"
        )
        got = df.select(
            clock.scheduled_epoch(F.col("d"), F.col("s"), "America/New_York").alias("e"),
            clock.scheduled_hour(F.col("s")).alias("h"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.e for r in got] == [e for _, _, e, _ in CASES]
    assert [r.h for r in got] == [h for _, _, _, h in CASES]


def test_last_touched_day_excludes_midnight_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 3, 0, 0),), (dt.datetime(2024, 1, 3, 0, 0, 1),)], "e timestamp_ntz"
    )
    got = [r[0] for r in df.select(clock.last_touched_day(F.col("e"))).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
