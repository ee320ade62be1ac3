"""Schema-checked batch and stream readers for the logs.

Every reader compares the files' schema with the declared one (names and types) and fails
on a mismatch instead of silently casting. Stream readers take the declared schema, so a
file that does not match fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.sources import schemas

POSITION = ["topic", "partition", "offset"]


class SchemaMismatch(ValueError):
    """Raised when input files do not carry the declared schema."""


def check_schema(actual: StructType, declared: StructType, what: str = "input") -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet at ``path`` and return exactly the declared columns, checked."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*[f.name for f in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schemas.BY_NAME[name])


def _split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source needs a folder; a single file becomes folder + name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def read_stream(spark: SparkSession, path: str | DataFrame, declared: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet at ``path`` as a stream with the declared schema, from the earliest file. A
    stream from elsewhere, such as a live topic, can be given instead of a path.

    The files present at start are checked against the declared schema; files that arrive
    later are read with it and fail the query if their types do not fit.
    """
    if isinstance(path, DataFrame):
        check_schema(path.schema, declared, "the stream")
        return path.select(*declared.fieldNames())
    check_schema(spark.read.parquet(path).schema, declared, path)
    folder, name = _split_file_path(spark, path)
    reader = spark.readStream.schema(declared)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic (pushed down to the Parquet scan as a filter)."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_positions(records: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per log position: redelivered copies are identical, so any copy is kept."""
    return records.dropDuplicates(position or POSITION)


def order_struct(*cols: str | Column) -> Column:
    """A struct whose natural ordering is the lexicographic order of ``cols``."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
