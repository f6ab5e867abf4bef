"""Declared schemas of the input tables and of the stored and published outputs.

Readers apply these instead of inferring, so a source file with a drifted physical
type is cast (or fails) at the boundary rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOP_EVENTS = _schema(
    ("service_date", DateType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("branch_route_id", StringType()),
    ("direction_id", BooleanType()),
    ("vehicle_id", StringType()),
    ("stop_sequence", IntegerType()),
    ("stop_id", StringType()),
    ("scheduled_arrival_time", LongType()),
    ("stop_timestamp", LongType()),
)

TRIPS = _schema(
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("branch_route_id", StringType()),
    ("direction_id", BooleanType()),
    ("service_id", StringType()),
    ("static_version_key", LongType()),
)

STOP_TIMES = _schema(
    ("trip_id", StringType()),
    ("static_version_key", LongType()),
    ("stop_sequence", IntegerType()),
    ("stop_id", StringType()),
    ("arrival_time", LongType()),
    ("departure_time", LongType()),
)

# Calendar as published: service_date is a YYYYMMDD number.
SERVICE_CALENDAR_RAW = _schema(
    ("service_date", LongType()),
    ("route_id", StringType()),
    ("service_id", StringType()),
    ("static_version_key", LongType()),
)

PARTITION_INDEX = _schema(
    ("service_date", DateType()),
    ("last_modified", TimestampType()),
    ("file_url", StringType()),
)

MANIFEST = _schema(
    ("service_date", DateType()),
    ("last_modified", TimestampType()),
    ("status", StringType()),
)

# Alert archive as published, with the columns the workload reads.
ALERT_SNAPSHOTS_RAW = _schema(
    ("id", LongType()),
    ("effect", StringType()),
    ("cause", StringType()),
    ("severity", IntegerType()),
    ("alert_lifecycle", StringType()),
    ("header_text", StringType()),
    ("description_text", StringType()),
    ("start_datetime", TimestampNTZType()),
    ("end_datetime", TimestampNTZType()),
    ("route_id", StringType()),
    ("direction_id", IntegerType()),
    ("stop_id", StringType()),
    ("last_modified_datetime", TimestampNTZType()),
)

ALERT_SNAPSHOTS = _schema(
    ("id", LongType()),
    ("effect", StringType()),
    ("cause", StringType()),
    ("header", StringType()),
    ("start", TimestampNTZType()),
    ("end", TimestampNTZType()),
    ("route_id", StringType()),
    ("direction_id", BooleanType()),
    ("stop_id", StringType()),
    ("last_modified", TimestampNTZType()),
)

HOURLY_DELAY = _schema(
    ("service_date", DateType()),
    ("line", StringType()),
    ("route_id", StringType()),
    ("direction_id", BooleanType()),
    ("hour", ByteType()),
    ("delay_p50_sec", DoubleType()),
    ("delay_p90_sec", DoubleType()),
    ("n", LongType()),
)

DELAY_COUNTS = _schema(
    ("service_date", DateType()),
    ("line", StringType()),
    ("direction_id", BooleanType()),
    ("arrival_delay_sec", LongType()),
    ("times", LongType()),
)

FOOTPRINT = _schema(
    ("service_date", DateType()),
    ("line", StringType()),
    ("route_id", StringType()),
    ("direction_id", BooleanType()),
    ("stop_id", StringType()),
)

ALERTS = _schema(
    ("id", LongType()),
    ("route_id", StringType()),
    ("direction_id", BooleanType()),
    ("start", TimestampNTZType()),
    ("end", TimestampNTZType()),
    ("effect", StringType()),
    ("cause", StringType()),
    ("header", StringType()),
    ("n_stops", LongType()),
)

STATUS_RANGE = StructType([
    StructField("start", DateType()),
    StructField("end", DateType()),
    StructField("days", LongType()),
    StructField("effect", StringType()),
    StructField("reason", StringType()),
])

SERIES_POINT = StructType([
    StructField("service_date", DateType()),
    StructField("delay_p50_sec", DoubleType()),
    StructField("delay_p90_sec", DoubleType()),
])

BY_DIRECTION = MapType(StringType(), ArrayType(SERIES_POINT))

OCCURRENCE_KEY = ["id", "route_id", "direction_id", "start"]
HOURLY_KEY = ["service_date", "line", "route_id", "direction_id", "hour"]


def ddl(schema: StructType) -> str:
    """DDL string of a schema, for readers that take one."""
    return schema.simpleString()[len("struct<"):-1]
