"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder of the shared checkpoint folder and read again.

    This cuts the lineage like a checkpoint, keeps the columns in a compact columnar form and
    leaves nothing on an executor's own disk.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
