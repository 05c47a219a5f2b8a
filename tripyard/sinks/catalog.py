"""Catalog table load: write a DataFrame into a database table of the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.session import scratch_path

MODES = ("append", "replace", "if_empty")


class LoadRefused(RuntimeError):
    """An only-if-empty load found rows already in the table."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def load_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    mode: str = "append",
    database_location: str | None = None,
    partition_by: tuple[str, ...] = ("year", "month"),
) -> DataFrame:
    """Load ``df`` into ``database.table``, creating the database when missing.

    Modes: 'append' adds rows (twice appended is twice the rows), 'replace'
    overwrites the table, 'if_empty' loads only into a missing or empty table
    and otherwise raises ``LoadRefused``. The row counts before and after are
    read from the table itself. Returns one row: table_name, mode,
    rows_before, rows_loaded, rows_after, status.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    name = f"{database}.{table}"
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{location}")
    exists = spark.catalog.tableExists(name)
    before = spark.table(name).count() if exists else 0
    if mode == "if_empty" and before > 0:
        report = _report(spark, name, mode, before, 0, before, "refused")
        raise LoadRefused(f"{name} holds {before} rows; nothing loaded: {report.first()}")
    observation = Observation("load")
    partitions = [c for c in partition_by if c in df.columns]
    # Rows of a partition meet in a few tasks, which write a few files instead of one per task and partition.
    gathered = df.hint("rebalance", *partitions) if partitions else df
    writer = gathered.observe(observation, F.count(F.lit(1)).alias("rows")).write.format("parquet").partitionBy(*partitions)
    if mode == "replace" or not exists:
        writer.mode("overwrite").saveAsTable(name)
    else:
        writer.mode("append").saveAsTable(name)
    loaded = int(observation.get.get("rows", 0))
    spark.catalog.refreshTable(name)
    after = spark.table(name).count()
    return _report(spark, name, mode, before, loaded, after, "loaded")


def _report(spark: SparkSession, name: str, mode: str, before: int, loaded: int, after: int, status: str) -> DataFrame:
    return spark.createDataFrame(
        [(name, mode, before, loaded, after, status)],
        "table_name string, mode string, rows_before bigint, rows_loaded bigint, rows_after bigint, status string",
    )


def scratch_database(spark: SparkSession, label: str) -> str:
    """A new database, named after ``label``, under the session's shared checkpoint folder."""
    location = scratch_path(spark, label)
    name = location.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {_quote(name)} LOCATION '{location}'")
    return name
