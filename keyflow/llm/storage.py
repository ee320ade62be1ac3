"""Intermediate tables that several later passes read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder below ``spark.checkpoint.dir`` and read
    back, so a lost executor does not cost the work before it."""
    folder = new_run_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
