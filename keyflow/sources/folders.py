"""Versioned output folders.

A published table lives in a folder of numbered versions (``v000001``, ``v000002``, ...).
Publishing writes the next version beside the old ones and never deletes anything, so a
reader either sees the previous complete version or the new one: a version counts only
once its ``_SUCCESS`` marker exists. Rewriting a table "in place" (compaction, retention,
snapshot merges) publishes a new version of the same folder; removing superseded versions
is left to the storage's own retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _started(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Every version begun in ``folder``, and whether it is complete."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")
            out[int(name[1:])] = bool(fs.exists(marker))
    return out


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Complete versions in ``folder``, ascending."""
    return sorted(v for v, complete in _started(spark, folder).items() if complete)


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{_PREFIX}{version:06d}"


def publish(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``folder``; returns its path. The numbers of
    versions that a crash left incomplete are not used again."""
    spark = df.sparkSession
    path = version_path(folder, max(_started(spark, folder), default=0) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_path(spark: SparkSession, folder: str) -> str | None:
    existing = versions(spark, folder)
    return version_path(folder, existing[-1]) if existing else None


def read_current(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """The latest complete version of ``folder``, or None if nothing was published."""
    path = current_path(spark, folder)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
