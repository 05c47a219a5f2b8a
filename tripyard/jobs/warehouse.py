"""Warehouse load: the gold fact into a catalog table, with row counts before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.keys import with_trip_id
from tripyard.operators.model import fact_columns
from tripyard.schema import FACT_COLUMNS
from tripyard.session import scratch_path
from tripyard.sinks.catalog import load_table
from tripyard.tables import Warehouse

DEFAULT_DATABASE = "tripyard_gold"
DEFAULT_TABLE = "fact_trip"


def gold_fact(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact built straight from the warehouse's landing tables (keys included)."""
    return with_trip_id(fact_columns(Warehouse(spark, root).gold())).select(*FACT_COLUMNS)


def warehouse_table_load(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    mode: str = "append",
) -> DataFrame:
    """Load the gold fact into ``database.table`` of the session catalog and report the counts.

    A database created here is placed under the session's shared checkpoint
    folder, so a cluster without a configured warehouse still writes to
    shared storage.
    """
    location = None
    if not spark.catalog.databaseExists(database):
        location = scratch_path(spark, f"catalog-{database}")
    return load_table(spark, gold_fact(spark, root), database, table, mode, database_location=location)
