"""A keyed upsert sink for streaming aggregations in update mode.

Each micro-batch's updated rows are written to their own ``batch=<id>`` folder; the
current table keeps, per key, the row of the newest batch. Replaying a batch after a
failure overwrites the same folder with the same rows, so writes are idempotent, and
no batch ever reads the table it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.fs import path_exists


class KeyedUpsertLog:
    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")

    def current(self, schema) -> DataFrame:
        """The table as of the newest batch: one row per key."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.root)
        cols = [f.name for f in schema.fields]
        latest = log.groupBy(*self.key).agg(
            F.max_by(F.struct(*[c for c in cols if c not in self.key]), F.col("batch")).alias("_r")
        )
        return latest.select(*self.key, "_r.*").select(
            [F.col(f.name).cast(f.dataType) for f in schema.fields]
        )
