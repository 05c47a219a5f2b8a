"""A daily revenue table for reports, refreshed only where a period was delivered again.

The table keeps each period's share of a day apart, partitioned by period. A corrected delivery then
replaces its own partition, even though its pickups fall on days that other periods also have, and
readers add up the shares. The change is one step in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.schema import FILE_MODIFIED_AT, LANDING_FILE
from tripyard.sinks.catalog import scratch_database
from tripyard.sinks.files import PERIOD_PARTITIONS
from tripyard.sinks.versions import turn_to, with_periods_replaced, write_version
from tripyard.sources.landing import CURRENT_TRIPS_SQL, delivered_files, rank_deliveries, with_file_period
from tripyard.tables import Warehouse

MART_KEYS = ["pickup_date", "PULocationID", "payment_type"]


def _daily_shares(rows: DataFrame) -> DataFrame:
    by_day = clean_trips(rows).withColumn("pickup_date", F.col("tpep_pickup_datetime").cast("date"))
    return by_day.groupBy(*PERIOD_PARTITIONS, LANDING_FILE, *MART_KEYS).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips")
    )


def refresh_daily_mart(spark: SparkSession, landing: DataFrame, files: DataFrame, name: str) -> list[tuple[int, int]]:
    """Bring the mart ``name`` (database.view) to the deliveries in ``files``; returns the periods that changed.

    ``files`` has year, month and landing_file, at most one row per period. Only rows of deliveries that the
    mart does not hold yet are read. Each period also has a row without trips that names its
    delivery, so one without valid trips is not read again either.
    """
    exists = spark.catalog.tableExists(name)
    due = files.select(*PERIOD_PARTITIONS, LANDING_FILE)
    if exists:
        due = due.join(spark.table(name).select(*due.columns).distinct(), due.columns, "left_anti")
    deliveries = [tuple(r) for r in due.collect()]
    if not deliveries:
        return []
    due = spark.createDataFrame(deliveries, "year int, month int, landing_file string")
    rows = with_file_period(landing.where(F.col(LANDING_FILE).isin([d[2] for d in deliveries])), due)
    shares = _daily_shares(rows).unionByName(due, allowMissingColumns=True)
    periods = sorted((y, m) for y, m, _ in deliveries)
    turn_to(spark, name, with_periods_replaced(spark, name, shares, periods) if exists else write_version(spark, name, shares, PERIOD_PARTITIONS))
    return periods


def daily_mart(spark: SparkSession, name: str) -> DataFrame:
    """The mart as its readers see it: trips, revenue and tips per pickup date, zone and payment type."""
    shares = spark.table(name).where("trips > 0")
    return shares.groupBy(*MART_KEYS).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("tips").alias("tips"))


def daily_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The mart built from every period's first delivery, after a refresh with the periods that were delivered again."""
    landing = Warehouse(spark, root).landing()
    ranked = rank_deliveries(delivered_files(landing.select(LANDING_FILE, FILE_MODIFIED_AT)))
    first = ranked.groupBy(*PERIOD_PARTITIONS).agg(F.min_by(LANDING_FILE, F.struct("delivered_at", LANDING_FILE)).alias(LANDING_FILE))
    name = f"{scratch_database(spark, 'mart')}.daily_revenue"
    refresh_daily_mart(spark, landing, first, name)
    refresh_daily_mart(spark, landing, ranked.where("delivery_rank = 1"), name)
    return daily_mart(spark, name)


DAILY_MART_REFRESH_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, payment_type,
       count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM gold_trips GROUP BY ALL
"""
