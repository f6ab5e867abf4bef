"""Clock arithmetic: timetable seconds to UTC epochs, hour buckets, day bounds.

Timetable times are local seconds since the service date's midnight and may exceed
86,400 for trips that run past midnight. Wall clocks are handled as local seconds or
TIMESTAMP_NTZ values, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(service_date: Column, seconds: Column) -> Column:
    """The naive local wall clock ``service_date`` midnight + ``seconds``."""
    return F.timestamp_add("SECOND", seconds, service_date.cast("timestamp_ntz"))


def local_seconds(service_date: Column, seconds: Column) -> Column:
    """The wall clock of a timetable time as seconds since 1970-01-01 00:00 local."""
    return F.unix_date(service_date).cast("long") * F.lit(86400) + seconds


def scheduled_epoch(service_date: Column, seconds: Column, zone: str) -> Column:
    """UTC epoch seconds of a timetable time, read as wall clock in ``zone``.

    A wall time inside the spring-forward gap means the first instant after the gap
    (03:00:00 local). A wall time inside the repeated autumn hour has no single instant
    and yields null. Assumes whole-hour clock changes on whole UTC hours.

    ``to_utc_timestamp`` and ``from_utc_timestamp`` work on epoch seconds with the
    zone's rules only, so nothing depends on the session time zone. The zone resolves
    a gap time forward by the gap's length, which the round trip detects; a repeated
    hour is detected by the instant one hour later mapping to the same wall clock.
    """
    w = local_seconds(service_date, seconds)
    e = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(w), zone))
    back = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(e), zone))
    later = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(e + F.lit(3600)), zone))
    return (
        F.when(later == w, F.lit(None).cast("long"))
        .when(back != w, e - F.pmod(e, F.lit(3600)))
        .otherwise(e)
    )


def scheduled_hour(seconds: Column) -> Column:
    """Hour of day of a timetable time; 25:30 is hour 1 (the date does not move)."""
    return F.pmod(F.floor(seconds / F.lit(3600)), F.lit(24)).cast("tinyint")


def day_start(d: Column) -> Column:
    """Midnight starting a date, as a wall clock."""
    return d.cast("timestamp_ntz")


def last_touched_day(end: Column) -> Column:
    """Last day an interval ending (exclusively) at ``end`` touches."""
    return F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two wall clocks (null if either is null)."""
    return F.timestamp_diff("SECOND", start, end)


def wall_seconds(t: Column) -> Column:
    """Seconds of a wall clock since 1970-01-01 00:00, with fractions, whatever the session's zone."""
    whole = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return whole.cast("decimal(20,6)") + F.extract(F.lit("SECOND"), t)


def epoch_wall_clock(epoch: Column, zone: str) -> Column:
    """The wall clock in ``zone`` at a UTC epoch, in seconds since 1970-01-01 00:00 local."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))
