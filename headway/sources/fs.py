"""Existence and listing checks through the session's Hadoop filesystem, so paths on any
filesystem the cluster can read (local, HDFS, object stores) behave alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where a stream finds a table: its folder, or that of a single file and the file's name."""
    p, fs = hadoop_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return p.getParent().toString(), p.getName()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    p, fs = hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def move_part_files(spark: SparkSession, targets: dict[str, str]) -> None:
    """Give Spark's output files fixed names: move the single part file of each folder to its
    target, which it replaces."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    for folder, target in targets.items():
        (part,) = [name for name in list_names(spark, folder) if name.startswith("part-")]
        source, _ = hadoop_path(spark, f"{folder}/{part}")
        to, fs = hadoop_path(spark, target)
        fs.mkdirs(to.getParent())
        # A reader finds either document, never a part of one.
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(source, to, overwrite)


def remove_written(spark: SparkSession, written: str) -> None:
    """Remove a folder that this run wrote."""
    path, fs = hadoop_path(spark, written)
    fs.delete(path, True)
