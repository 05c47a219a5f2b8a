"""Backfill: re-run ingest and gold build for a chosen set of periods.

Both jobs replace only the partitions of the requested periods, and keys of a
period depend only on its own rows, so a backfill after a full build equals a
full build, re-running it changes nothing, and partitions outside the set keep
their files. A requested period without a delivery is reported as missing and
skipped by both jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.stamps import parse_period
from tripyard.jobs.bronze import ingest_bronze
from tripyard.jobs.gold import build_gold, read_fact
from tripyard.session import scratch_path
from tripyard.sources.landing import delivered_files
from tripyard.tables import Warehouse

EXTRA_BACKFILL_PERIODS = ("2020-04", "2025-01")


def run_backfill(
    spark: SparkSession, landing: DataFrame, zones: DataFrame, work: str, periods: list[tuple[int, int]]
) -> DataFrame:
    """Re-ingest and rebuild ``periods`` under ``work``; returns bronze status joined to gold actions."""
    bronze_path = f"{work}/bronze/trip_data"
    status = ingest_bronze(spark, landing, bronze_path, periods)
    present = [(r["year"], r["month"]) for r in status.where(F.col("status") == "ingested").collect()]
    actions = build_gold(spark, bronze_path, zones, f"{work}/gold/fact_trip", f"{work}/gold/dim_location", present)
    return status.join(actions, ["year", "month"], "left")


def redelivered_periods(landing: DataFrame) -> list[tuple[int, int]]:
    """Periods delivered more than once (a small list: at most one entry per calendar month)."""
    files = delivered_files(landing.select("landing_file", "file_modified_at"))
    many = files.groupBy("year", "month").count().where(F.col("count") > 1)
    return [(r["year"], r["month"]) for r in many.collect()]


def backfill_periods(
    spark: SparkSession, root: str, periods: list[str] | None = None, work_path: str | None = None
) -> DataFrame:
    """Full build, then a backfill of ``periods``; returns ``fact_trip`` read back.

    ``periods`` defaults to every redelivered period plus 2020-04 and 2025-01.
    """
    wh = Warehouse(spark, root)
    work = work_path or scratch_path(spark, "warehouse")
    landing = wh.landing()
    run_backfill(spark, landing, wh.zones(), work, periods=None)
    if periods is None:
        chosen = redelivered_periods(landing) + [parse_period(p) for p in EXTRA_BACKFILL_PERIODS]
    else:
        chosen = [parse_period(p) for p in periods]
    run_backfill(spark, landing, wh.zones(), work, sorted(set(chosen)))
    return read_fact(spark, f"{work}/gold/fact_trip")
