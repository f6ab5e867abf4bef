"""Stop arrivals kept as one file per service date, as the published index lists them.

The files don't hold their date; it comes from the index. Many dates are read in one plan, in
which every row finds its date by the address of its file.
"""

from __future__ import annotations

import datetime as dt
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.sources.fs import hadoop_path

FILE_SCHEMA = StructType([f for f in schemas.STOP_EVENTS.fields if f.name != "service_date"])
#: A local file's address starts with one slash or with three.
_LOCAL = "^file:/+"


def _address() -> Column:
    """The address of a row's file."""
    return F.regexp_replace("_metadata.file_path", _LOCAL, "/").alias("address")


def _dates_by_address(spark: SparkSession, files: dict[dt.date, str]) -> DataFrame:
    """Each date with its file's full address, as Spark reports it for a row."""
    rows = []
    for date, file in files.items():
        path, fs = hadoop_path(spark, file)
        rows.append((re.sub(_LOCAL, "/", fs.makeQualified(path).toUri().toString()), date))
    return spark.createDataFrame(rows, "address string, service_date date")


def _counted(files: DataFrame, *read: Column) -> dict[str, int]:
    """Rows by address; a damaged file counts as far as it can be read. ``read`` are aggregates
    of the columns to decode."""
    counts = files.groupBy(_address()).agg(F.count("*").alias("n"), *read)
    return {r["address"]: r["n"] for r in counts.collect()}


def _opens(spark: SparkSession, file: str) -> bool:
    try:
        return bool(spark.read.parquet(file).schema.fields)
    except (PySparkException, Py4JJavaError):
        return False


def rows_in_date_files(spark: SparkSession, files: dict[dt.date, str]) -> dict[dt.date, int | None]:
    """Number of rows in each date's file; None where the file is missing or damaged.

    A file is damaged if fewer rows can be decoded than it promises. Both numbers come from one
    job for all files; only files without any row are opened singly.
    """
    present = {}
    for date, file in files.items():
        path, fs = hadoop_path(spark, file)
        if fs.exists(path):
            present[date] = file
    if not present:
        return dict.fromkeys(files)
    source = spark.read.schema(FILE_SCHEMA).option("ignoreCorruptFiles", True).parquet(*present.values())
    promised = _counted(source)
    decoded = _counted(source, F.bit_xor(F.xxhash64(*FILE_SCHEMA.names)))
    out: dict[dt.date, int | None] = dict.fromkeys(files)
    for row in _dates_by_address(spark, present).collect():
        date, n = row["service_date"], promised.get(row["address"], 0)
        if n == decoded.get(row["address"], 0) and (n or _opens(spark, present[date])):
            out[date] = n
    return out


def read_date_files(spark: SparkSession, files: dict[dt.date, str]) -> DataFrame:
    """The rows of all files with the columns of the stop arrivals table, in one plan."""
    if not files:
        return spark.createDataFrame([], schemas.STOP_EVENTS)
    rows = spark.read.schema(FILE_SCHEMA).parquet(*files.values()).withColumn("address", _address())
    # At most one row per calendar day.
    dated = rows.join(F.broadcast(_dates_by_address(spark, files)), "address")
    return dated.select(schemas.STOP_EVENTS.names)
