"""File sinks: partition overwrite for period-partitioned layers, snapshot overwrite for small tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PERIOD_PARTITIONS = ("year", "month")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Iterable[str] = PERIOD_PARTITIONS) -> None:
    """Replace only the partitions present in ``df``, leaving every other partition's files as they were.

    Dynamic partition overwrite is set on the writer, not the session, so a
    caller's session is not changed. A ``rebalance`` hint lets adaptive
    execution split a large period into several files and merge small ones,
    instead of one task writing a whole hot period. A write of zero rows
    replaces nothing.
    """
    cols = list(partition_by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table whole (used for the location dimension on every run)."""
    df.write.mode("overwrite").parquet(path)


def append_report(report: DataFrame, path: str) -> None:
    """Add a job's per-period report, stamped with the time of writing, to those of earlier runs in ``path``."""
    report.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def clear_partitions(
    spark: SparkSession, df_schema_source: DataFrame, path: str, periods: Iterable[tuple[int, int]]
) -> None:
    """Empty the given (year, month) partitions of a period-partitioned Parquet layer.

    Each partition folder is overwritten by Spark's writer with zero rows of the
    layer's schema, so readers see the period as present and empty.
    """
    data_columns = [c for c in df_schema_source.columns if c not in PERIOD_PARTITIONS]
    empty = spark.createDataFrame([], df_schema_source.select(*data_columns).schema)
    for year, month in periods:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={int(year)}/month={int(month)}")
