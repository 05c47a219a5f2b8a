"""Intermediate tables of the text operators, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.session import scratch_path


def held(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table under ``root``; only the named columns, if any are named."""
    table = spark.read.parquet(f"{root}/documents.parquet")
    return table.select(*columns) if columns else table
