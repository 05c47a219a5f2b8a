"""How many vehicles were busy at once: the peak of trips under way on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse


def peak_under_way(intervals: DataFrame) -> DataFrame:
    """trip_date, trips, peak_trips and peak_at for every date on which an interval of ``intervals`` begins.

    ``intervals`` has begun_at and ended_at (TIMESTAMP_NTZ); one lasts until just before its end. Those that
    are open or do not end after they begin take no part.

    A sweep over starts and ends in two levels. Changes are summed per instant, and running sums kept
    within an hour, so a busy day is many tasks. Hours then pass on their net change: that table has
    one row per hour at most, whatever the number of trips. Midnight counts as an instant of every
    date with trips, which brings in what is under way from earlier dates.
    """
    whole = intervals.where(F.col("ended_at") > F.col("begun_at"))
    event = lambda at, begins, change: F.struct(at.alias("at"), F.lit(begins).alias("begins"), F.lit(change).alias("change"))
    midnight = F.col("begun_at").cast("date").cast("timestamp_ntz")
    events = whole.select(F.explode(F.array(event(F.col("begun_at"), 1, 1), event(F.col("ended_at"), 0, -1), event(midnight, 0, 0))).alias("e")).select("e.*")
    instants = events.groupBy("at").agg(F.sum("begins").alias("begins"), F.sum("change").alias("change"))

    instants = instants.withColumns({"trip_date": F.col("at").cast("date"), "hour": F.hour("at")})
    in_hour = Window.partitionBy("trip_date", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("running", F.sum("change").over(in_hour))
    highest_first = F.struct(-F.col("running"), F.col("at"))
    hours = running.groupBy("trip_date", "hour").agg(
        F.sum("begins").alias("begins"), F.sum("change").alias("change"), F.max("running").alias("highest"), F.min_by("at", highest_first).alias("at")
    )

    earlier = Window.orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("peak", F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("highest"))
    days = hours.groupBy("trip_date").agg(F.sum("begins").alias("trips"), F.max("peak").alias("peak_trips"), F.min_by("at", F.struct(-F.col("peak"), F.col("at"))).alias("peak_at"))
    return days.where("trips > 0")


def fleet_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """The least fleet each day needed: the most valid trips under way at once, and when that was first so."""
    trips = Warehouse(spark, root).gold()
    return peak_under_way(trips.select(F.col("tpep_pickup_datetime").alias("begun_at"), F.col("tpep_dropoff_datetime").alias("ended_at")))


FLEET_PEAK_DEMAND_SQL = CURRENT_TRIPS_SQL + """,
t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM gold_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
e AS (SELECT a AS instant, 1 AS d FROM t UNION ALL SELECT b, -1 FROM t UNION ALL SELECT DISTINCT CAST(CAST(a AS DATE) AS TIMESTAMP), 0 FROM t),
n AS (SELECT instant, sum(d) AS d FROM e GROUP BY instant),
r AS (SELECT instant, sum(d) OVER (ORDER BY instant) AS busy FROM n)
SELECT trip_date, trips, CAST(busy AS BIGINT) AS peak_trips, instant AS peak_at
FROM r JOIN (SELECT CAST(a AS DATE) AS trip_date, count(*) AS trips FROM t GROUP BY 1) ON CAST(instant AS DATE) = trip_date
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY busy DESC, instant) = 1
"""
