"""The store the jobs write to: date-partitioned tables and versioned small tables.

Layout under a store root::

    hourly_delay/service_date=YYYY-MM-DD/...   stored daily delay summary
    footprint/service_date=YYYY-MM-DD/...      stored schedule footprint
    delay_counts/service_date=YYYY-MM-DD/...   arrivals per line, direction and delay
    quarantine/service_date=YYYY-MM-DD/...     rejected stop arrivals with reasons
    manifest/v=00000001/...                    processed-date manifest, one version per run
    alerts/v=00000001/...                      compact alert occurrences, one version per run
    reports/...                                published JSON documents

Date partitions are replaced with dynamic partition overwrite, so a re-processed
date never accumulates rows. Small tables that a run both reads and rewrites (the
manifest, the alerts table) are written to a new version folder; readers take the
newest version whose write committed (``_SUCCESS``), so a crash mid-write leaves the
previous version in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.sources.fs import hadoop_path, path_exists
from headway.sources.tables import read_csv

_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def committed_versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending: those whose write committed, or all."""
    p, fs = hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete or fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version, so that one left half-written is never in the way."""
    return max(committed_versions(spark, root, complete=False), default=0) + 1


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state in the session"
        )
    return base.rstrip("/")


def fresh_store_root(spark: SparkSession, job: str) -> str:
    """A new, empty store folder for one run of ``job`` under the shared work root."""
    return f"{shared_work_root(spark)}/headway-runs/{job}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_by_date(rows: DataFrame, path: str, n_dates: int, dynamic: bool = True) -> None:
    """Write ``rows`` partitioned by service_date, one file per date.

    Rows are hash-partitioned on the date into as many write tasks as there are
    dates, capped at a few tasks per core, so the per-file cost of many small daily
    partitions is spread over the cluster instead of a handful of tasks.
    """
    spark = rows.sparkSession
    tasks = max(1, min(n_dates, spark.sparkContext.defaultParallelism * 8))
    writer = rows.repartition(tasks, "service_date").write.mode("overwrite").partitionBy("service_date")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    # ---- paths -------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def hourly_delay_path(self) -> str:
        return self.table_path("hourly_delay")

    @property
    def footprint_path(self) -> str:
        return self.table_path("footprint")

    @property
    def delay_counts_path(self) -> str:
        return self.table_path("delay_counts")

    @property
    def quarantine_path(self) -> str:
        return self.table_path("quarantine")

    @property
    def manifest_root(self) -> str:
        return self.table_path("manifest")

    @property
    def alerts_root(self) -> str:
        return self.table_path("alerts")

    @property
    def reports_path(self) -> str:
        return self.table_path("reports")

    # ---- date-partitioned tables --------------------------------------------
    def read_partitioned(self, name: str, schema: StructType) -> DataFrame:
        """A date-partitioned table; an absent table reads as an empty typed frame."""
        path = self.table_path(name)
        if not path_exists(self.spark, path):
            return empty_frame(self.spark, schema)
        df = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read_hourly_delay(self) -> DataFrame:
        return self.read_partitioned("hourly_delay", schemas.HOURLY_DELAY)

    def read_footprint(self) -> DataFrame:
        return self.read_partitioned("footprint", schemas.FOOTPRINT)

    def read_delay_counts(self) -> DataFrame:
        return self.read_partitioned("delay_counts", schemas.DELAY_COUNTS)

    def replace_dates(self, name: str, rows: DataFrame, dates: Iterable, schema: StructType) -> None:
        """Make each of ``dates`` hold exactly its rows of ``rows`` in table ``name``.

        Dates with rows are replaced by one dynamic-overwrite write. A date of
        ``dates`` with no rows is cleared by overwriting its folder with an empty,
        typed file, so a date whose source became empty keeps no stale rows.
        """
        wanted = sorted(set(dates))
        if not wanted:
            return
        path = self.table_path(name)
        rows = rows.where(F.col("service_date").isin(wanted)).select(
            [F.col(f.name).cast(f.dataType) for f in schema.fields]
        ).persist()
        try:
            write_by_date(rows, path, len(wanted))
            with_rows = {r[0] for r in rows.select("service_date").distinct().collect()}
        finally:
            rows.unpersist()
        data_schema = StructType([f for f in schema.fields if f.name != "service_date"])
        for d in wanted:
            if d not in with_rows:
                empty_frame(self.spark, data_schema).coalesce(1).write.mode("overwrite").parquet(
                    f"{path}/service_date={d.isoformat()}"
                )

    # ---- versioned small tables ---------------------------------------------
    def latest_version(self, root: str) -> int | None:
        versions = committed_versions(self.spark, root)
        return versions[-1] if versions else None

    def read_manifest(self, initial: DataFrame | None = None) -> DataFrame:
        """The newest committed manifest; else ``initial``; else an empty typed table."""
        v = self.latest_version(self.manifest_root)
        if v is None:
            if initial is not None:
                return initial.select([F.col(f.name).cast(f.dataType) for f in schemas.MANIFEST.fields])
            return empty_frame(self.spark, schemas.MANIFEST)
        return read_csv(self.spark, version_path(self.manifest_root, v), schemas.MANIFEST)

    def write_manifest(self, manifest: DataFrame) -> int:
        """Commit ``manifest`` as a new version, ordered by date; returns the version."""
        v = next_version(self.spark, self.manifest_root)
        (
            manifest.select([F.col(f.name).cast(f.dataType) for f in schemas.MANIFEST.fields])
            .orderBy("service_date")
            .write.mode("errorifexists")
            .option("header", True)
            .option("timestampFormat", _INSTANT_FORMAT)
            .csv(version_path(self.manifest_root, v))
        )
        return v

    def read_alerts_state(self) -> DataFrame | None:
        v = self.latest_version(self.alerts_root)
        if v is None:
            return None
        return self.spark.read.parquet(version_path(self.alerts_root, v))

    def write_alerts_state(self, state: DataFrame) -> int:
        """Commit the alerts table as a new version, ordered by route_id then start."""
        v = next_version(self.spark, self.alerts_root)
        state.orderBy("route_id", "start").write.mode("errorifexists").parquet(
            version_path(self.alerts_root, v)
        )
        return v
