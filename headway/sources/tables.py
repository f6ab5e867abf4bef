"""Typed readers of the workload's input tables.

Each reader applies the declared schema from :mod:`headway.schemas` instead of
inferring one, and leaves filters and projections to the caller so Catalyst can push
them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.sources.fs import path_exists


def _table_path(spark: SparkSession, root: str, name: str) -> str:
    """A table is ``<root>/<name>.parquet`` (file or folder), else ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    plain = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, candidate) and path_exists(spark, plain):
        return plain
    return candidate


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, cast to exactly that schema."""
    df = spark.read.schema(schema).parquet(path)
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with a declared schema and ISO-8601 instants with offsets."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("mode", "FAILFAST")
        .csv(path)
    )


@dataclass(frozen=True)
class Tables:
    """The input tables of one data folder, each read lazily with its schema."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return _table_path(self.spark, self.root, name)

    def stop_events(self) -> DataFrame:
        return read_parquet(self.spark, self.path("stop_events"), schemas.STOP_EVENTS)

    def trips(self) -> DataFrame:
        return read_parquet(self.spark, self.path("trips"), schemas.TRIPS)

    def stop_times(self) -> DataFrame:
        return read_parquet(self.spark, self.path("stop_times"), schemas.STOP_TIMES)

    def service_calendar_raw(self) -> DataFrame:
        return read_parquet(self.spark, self.path("service_calendar"), schemas.SERVICE_CALENDAR_RAW)

    def service_calendar(self) -> DataFrame:
        """Calendar with its YYYYMMDD numbers turned into dates."""
        return calendar_dates(self.service_calendar_raw())

    def partition_index(self) -> DataFrame:
        return read_partition_index(self.spark, self.path("partition_index"))

    def manifest(self) -> DataFrame:
        return read_parquet(self.spark, self.path("manifest"), schemas.MANIFEST)

    def alert_snapshots_raw(self) -> DataFrame:
        return read_parquet(self.spark, self.path("alert_snapshots"), schemas.ALERT_SNAPSHOTS_RAW)


def calendar_dates(raw: DataFrame) -> DataFrame:
    """Turn the calendar's YYYYMMDD ``service_date`` numbers into dates."""
    return raw.withColumn(
        "service_date", F.to_date(F.col("service_date").cast("string"), "yyyyMMdd")
    ).select("service_date", "route_id", "service_id", "static_version_key")


def read_partition_index(spark: SparkSession, path: str) -> DataFrame:
    """The published list of daily source files, ordered by date.

    Accepts Parquet or a headered CSV (``service_date`` as a date or timestamp text,
    ``last_modified`` as an ISO-8601 instant).
    """
    if path.endswith(".csv"):
        raw = (
            spark.read.option("header", True)
            .schema("service_date string, last_modified string, file_url string")
            .csv(path)
        )
        df = raw.select(
            F.to_date(F.substring("service_date", 1, 10)).alias("service_date"),
            F.to_timestamp("last_modified").alias("last_modified"),
            "file_url",
        )
    else:
        df = read_parquet(spark, path, schemas.PARTITION_INDEX)
    return df.orderBy("service_date")


def scan_stop_events(
    spark: SparkSession, path: str, dates: Iterable | None = None
) -> DataFrame:
    """Stop arrivals of the given service dates, with the declared types.

    ``dates`` is a small, bounded list (one entry per calendar day at most), so it
    becomes literal ``IN`` filters: partition pruning on a date-partitioned source and
    row-group skipping on a flat one.
    """
    df = read_parquet(spark, path, schemas.STOP_EVENTS)
    if dates is not None:
        df = df.where(F.col("service_date").isin(list(dates)))
    return df
