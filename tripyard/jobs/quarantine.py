"""Split current rows into gold and a quarantine of rejected rows, each with its reason, so no row is lost silently.

Both outputs are period-partitioned Parquet written side by side. Valid rows
go to gold unchanged (landing layout plus ``source_file``); rejected rows
carry the first rule they fail. Per period, kept + rejected = input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.trips import is_valid_trip
from tripyard.operators.cleaning import rejection_reason
from tripyard.schema import LANDING_COLUMNS, LANDING_FILE
from tripyard.session import scratch_path
from tripyard.sinks.files import append_report, clear_partitions, overwrite_partitions
from tripyard.tables import Warehouse

ROW_COLUMNS = LANDING_COLUMNS + ["source_file", "year", "month"]
QUARANTINE_COLUMNS = ROW_COLUMNS + ["reason"]


def split_quarantine(spark: SparkSession, current: DataFrame, gold_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``gold_path`` and rejected rows with a reason to ``quarantine_path``.

    A period without valid or without rejected rows has that partition emptied,
    so a re-run leaves no earlier rows behind. Returns per period: input, kept
    and rejected row counts, and adds them to the reports in
    ``<quarantine_path>_report``.
    """
    rows = current.select(*LANDING_COLUMNS, F.col(LANDING_FILE).alias("source_file"), "year", "month")
    overwrite_partitions(rows.where(is_valid_trip()), gold_path)
    rejected = rows.where(~is_valid_trip()).withColumn("reason", rejection_reason())
    overwrite_partitions(rejected, quarantine_path)
    counts = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(is_valid_trip(), 1)).alias("kept_rows"),
        F.count(F.when(~is_valid_trip(), 1)).alias("rejected_rows"),
    )
    periods = counts.collect()  # at most one row per calendar month
    clear_partitions(spark, rows, gold_path, [(p["year"], p["month"]) for p in periods if not p["kept_rows"]])
    clear_partitions(spark, rejected, quarantine_path, [(p["year"], p["month"]) for p in periods if not p["rejected_rows"]])
    report = spark.createDataFrame(periods, counts.schema)
    append_report(report, f"{quarantine_path.rstrip('/')}_report")
    return report


def rejected_rows_quarantine(spark: SparkSession, root: str, work_path: str | None = None) -> DataFrame:
    """Quarantine every rejected current row beside gold; returns the quarantine as read back."""
    work = work_path or scratch_path(spark, "warehouse")
    split_quarantine(spark, Warehouse(spark, root).current(), f"{work}/gold/trips", f"{work}/quarantine/trips")
    return spark.read.parquet(f"{work}/quarantine/trips").select(*QUARANTINE_COLUMNS)


def _quarantine_sql() -> str:
    from tripyard.sources.landing import CURRENT_TRIPS_SQL

    columns = ", ".join(LANDING_COLUMNS)
    return CURRENT_TRIPS_SQL + f"""
SELECT {columns}, landing_file AS source_file, year, month,
       CASE WHEN trip_distance IS NULL THEN 'distance_null'
            WHEN trip_distance <= 0 THEN 'distance_not_positive'
            WHEN total_amount IS NULL THEN 'total_null'
            ELSE 'total_not_positive' END AS reason
FROM current_trips WHERE NOT coalesce(trip_distance > 0 AND total_amount > 0, false)
"""


# DuckDB text of the quarantine's rows.
REJECTED_ROWS_QUARANTINE_SQL = _quarantine_sql()
