"""Writing micro-batches exactly once from ``foreachBatch``.

``foreachBatch`` may run a batch again after a failure. Each batch is written to its own
folder ``batch_id=<n>``: the rows go to a fresh attempt folder first, which is renamed
into place once complete. A batch whose folder already exists was written before and is
skipped, so a replay neither repeats nor loses rows. Attempt folders live under
``_attempts`` (hidden from readers by the leading underscore).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def batch_written(spark: SparkSession, folder: str, batch_id: int) -> bool:
    fs, hpath = _fs(spark, batch_path(folder, batch_id))
    return bool(fs.exists(hpath))


def write_batch_once(df: DataFrame, folder: str, batch_id: int,
                     partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``folder`` unless it is already there.
    Returns True when this call wrote it."""
    spark = df.sparkSession
    if batch_written(spark, folder, batch_id):
        return False
    attempt = f"{folder.rstrip('/')}/_attempts/{batch_id}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, batch_path(folder, batch_id))
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move batch {batch_id} from {attempt} into {folder}")
    return True


def batch_mover(spark: SparkSession, written: str, folder: str) -> Callable[[int, int], None]:
    """A function of (number, batch id) that moves the complete folder ``written`` + number into
    place as that batch of ``folder``. Paths are looked up once, for use with many batches."""
    fs, src = _fs(spark, written)
    _, dst = _fs(spark, f"{folder.rstrip('/')}/batch_id=")
    fs.mkdirs(dst.getParent())

    def move(number: int, batch_id: int) -> None:
        if not fs.rename(src.suffix(str(number)), dst.suffix(str(batch_id))):
            raise OSError(f"could not move batch {batch_id} from {written}{number} into {folder}")

    return move


def write_new_records(rows: DataFrame, folder: str, batch_id: int, position: list[str]) -> bool:
    """Write ``rows`` as batch ``batch_id`` without redelivered copies: each ``position`` (column
    names, the offset last) once, and none that an earlier batch of ``folder`` holds.

    What was written serves as the memory of positions, so the stream keeps no state that
    grows with the log. Only the range of offsets that ``rows`` touches is read, which the
    file statistics narrow down; ``rows`` are read twice, so callers persist them.
    """
    spark = rows.sparkSession
    if batch_written(spark, folder, batch_id):
        return False
    offset = F.col(position[-1])
    low, high = rows.agg(F.min(offset), F.max(offset)).first()
    new = rows.dropDuplicates(position)
    if low is not None and batch_id > 0:
        schema = StructType([*(rows.schema[c] for c in position), StructField("batch_id", LongType())])
        earlier = read_batches(spark, folder, schema).where((F.col("batch_id") < batch_id) & offset.between(low, high))
        new = new.join(earlier.select(*position), position, "left_anti").select(*rows.columns)
    return write_batch_once(new, folder, batch_id)


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batches written to ``folder`` (the ``batch_id`` column comes from the path)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/batch_id=*")


def read_batch(spark: SparkSession, folder: str, batch_ids: int | list[int], schema) -> DataFrame:
    """The rows of some batches of ``folder``; no other batch is listed or opened."""
    batch_ids = [batch_ids] if isinstance(batch_ids, int) else batch_ids
    if not batch_ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(batch_path(folder, i) for i in batch_ids))


def last_batch(spark: SparkSession, folder: str) -> int | None:
    """The number of the last batch written to ``folder``."""
    fs, hpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((int(n.split("=")[1]) for n in names if n.startswith("batch_id=")), default=None)
