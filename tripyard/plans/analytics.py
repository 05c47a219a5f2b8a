"""Analytic reports over gold trips (the valid rows of each period's current delivery).

Every report is one declarative plan: scan -> filter -> (broadcast dimension
lookup) -> partial aggregate -> shuffle of partial results -> final aggregate.
Per-row work stays in the scan stage; what crosses the network is one partial
row per group per task, so a hot zone (one airport holds about a tenth of all
pickups) does not skew any task. Windows and rankings run only over aggregated
rows whose number is bounded by periods, zones or calendar days.

Each report has a DuckDB text of the same question (``*_SQL``), used by the
tests as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.trips import elapsed_seconds, truncate_to_int
from tripyard.operators.joins import fits_broadcast, lookup_role
from tripyard.operators.model import star_lookup
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse


def _pickup_borough(gold: DataFrame, dim: DataFrame) -> DataFrame:
    side = dim.select("location_id", "borough")
    return lookup_role(gold, side, "PULocationID", "location_id", {"borough": "pickup_borough"}, fits_broadcast(side))


def revenue_by_period_borough(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, tips and average fare per period and pickup borough.

    The flagship star query: gold trips joined to the zone dimension in the
    pickup role. An unmatched pickup id forms the NULL-borough group; 'N/A'
    and 'Unknown' are ordinary text groups.
    """
    wh = Warehouse(spark, root)
    gold = _pickup_borough(wh.gold(), wh.zone_dimension())
    return gold.groupBy("year", "month", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        F.avg("fare_amount").alias("avg_fare"),
    )


REVENUE_BY_PERIOD_BOROUGH_SQL = CURRENT_TRIPS_SQL + """
SELECT g.year, g.month, z.borough AS pickup_borough, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips, avg(fare_amount) AS avg_fare
FROM gold_trips g LEFT JOIN zones z ON z.location_id = g.PULocationID
GROUP BY 1, 2, 3
"""


def star_lookup_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every gold trip with pickup and dropoff borough, zone and service zone attached."""
    wh = Warehouse(spark, root)
    gold = wh.gold().select(
        "year",
        "month",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "total_amount",
    )
    return star_lookup(gold, wh.zone_dimension(), {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"})


STAR_LOOKUP_SQL = CURRENT_TRIPS_SQL + """
SELECT g.year, g.month, g.PULocationID AS pickup_location_id, g.DOLocationID AS dropoff_location_id,
       g.total_amount,
       p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM gold_trips g
LEFT JOIN zones p ON p.location_id = g.PULocationID
LEFT JOIN zones d ON d.location_id = g.DOLocationID
"""


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean signed duration per (pickup, dropoff) zone pair over all periods."""
    gold = Warehouse(spark, root).gold()
    return gold.groupBy(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(elapsed_seconds()).alias("avg_seconds"),
    )


ZONE_PAIR_FLOWS_SQL = CURRENT_TRIPS_SQL + """
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS trips,
       sum(total_amount) AS revenue,
       avg(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_seconds
FROM gold_trips GROUP BY 1, 2
"""


def hourly_demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and revenue per zone, weekday (1 = Monday .. 7 = Sunday) and hour of the wall-clock pickup."""
    gold = Warehouse(spark, root).gold()
    return gold.groupBy(
        F.col("PULocationID").alias("pickup_location_id"),
        (F.weekday("tpep_pickup_datetime") + 1).alias("day_of_week"),
        F.hour("tpep_pickup_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


HOURLY_DEMAND_BY_ZONE_SQL = CURRENT_TRIPS_SQL + """
SELECT PULocationID AS pickup_location_id, CAST(isodow(tpep_pickup_datetime) AS INT) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INT) AS hour, count(*) AS trips, sum(total_amount) AS revenue
FROM gold_trips GROUP BY 1, 2, 3
"""


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """How often riders tip (share of trips with a tip) and how much (mean tip over fare), per payment type."""
    gold = Warehouse(spark, root).gold()
    tipped = F.count(F.when(F.col("tip_amount") > 0, 1))
    return gold.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        tipped.alias("tipped_trips"),
        (tipped / F.count(F.lit(1))).alias("tip_share"),
        F.avg(F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount"))).alias("avg_tip_pct"),
    )


TIP_RATE_BY_PAYMENT_SQL = CURRENT_TRIPS_SQL + """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tip_share,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END) AS avg_tip_pct
FROM gold_trips GROUP BY 1
"""


def fare_per_mile_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Trips and fare per mile per rate code (truncated to int); NaN distances are left out of the ratio."""
    gold = Warehouse(spark, root).gold()
    measurable = ~F.isnan("trip_distance")
    return gold.groupBy(truncate_to_int("RatecodeID").alias("rate_code_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(
            F.sum(F.when(measurable, F.col("fare_amount"))), F.sum(F.when(measurable, F.col("trip_distance")))
        ).alias("fare_per_mile"),
    )


FARE_PER_MILE_BY_RATE_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(trunc(RatecodeID) AS INT) AS rate_code_id, count(*) AS trips,
       sum(fare_amount) FILTER (WHERE CAST(trip_distance AS VARCHAR) <> 'nan')
         / sum(trip_distance) FILTER (WHERE CAST(trip_distance AS VARCHAR) <> 'nan') AS fare_per_mile
FROM gold_trips GROUP BY 1
"""


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Per period: share of trips and revenue with pickup or dropoff in an airport zone, and airport fees."""
    wh = Warehouse(spark, root)
    airports = wh.zone_dimension().where(F.col("service_zone") == "Airports").select("location_id").distinct()
    small = fits_broadcast(airports)
    marked = lookup_role(
        wh.gold(), airports.withColumn("is_air", F.lit(True)), "PULocationID", "location_id", {"is_air": "pu_air"}, small
    )
    marked = lookup_role(
        marked, airports.withColumn("is_air", F.lit(True)), "DOLocationID", "location_id", {"is_air": "do_air"}, small
    )
    airport = F.coalesce(F.col("pu_air"), F.lit(False)) | F.coalesce(F.col("do_air"), F.lit(False))
    return marked.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(airport, 1)).alias("airport_trips"),
        (F.count(F.when(airport, 1)) / F.count(F.lit(1))).alias("airport_share"),
        F.coalesce(F.sum(F.when(airport, F.col("total_amount"))), F.lit(0.0)).alias("airport_revenue"),
        F.coalesce(F.sum("airport_fee"), F.lit(0.0)).alias("airport_fees"),
    )


AIRPORT_TRIP_SHARE_SQL = CURRENT_TRIPS_SQL + """,
airports AS (SELECT DISTINCT location_id FROM zones WHERE service_zone = 'Airports'),
marked AS (
  SELECT g.*, (g.PULocationID IN (SELECT location_id FROM airports)
               OR g.DOLocationID IN (SELECT location_id FROM airports)) IS TRUE AS is_airport
  FROM gold_trips g
)
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE is_airport) AS airport_trips,
       count(*) FILTER (WHERE is_airport) / count(*) AS airport_share,
       coalesce(sum(total_amount) FILTER (WHERE is_airport), 0) AS airport_revenue,
       coalesce(sum(airport_fee), 0) AS airport_fees
FROM marked GROUP BY 1, 2
"""


def vendor_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per period and vendor: trips, revenue, mean passengers and the store-and-forward share."""
    gold = Warehouse(spark, root).gold()
    flag = F.col("store_and_fwd_flag")
    return gold.groupBy("year", "month", F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(truncate_to_int("passenger_count")).alias("avg_passengers"),
        F.try_divide(F.count(F.when(flag == "Y", 1)), F.count(F.when(flag.isin("Y", "N"), 1))).alias(
            "store_forward_share"
        ),
    )


VENDOR_MONTHLY_KPIS_SQL = CURRENT_TRIPS_SQL + """
SELECT year, month, VendorID AS vendor_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(CAST(trunc(passenger_count) AS INT)) AS avg_passengers,
       CASE WHEN count(*) FILTER (WHERE store_and_fwd_flag IN ('Y', 'N')) > 0 THEN
         count(*) FILTER (WHERE store_and_fwd_flag = 'Y')
         / count(*) FILTER (WHERE store_and_fwd_flag IN ('Y', 'N')) END AS store_forward_share
FROM gold_trips GROUP BY 1, 2, 3
"""


def top_pickup_zones_monthly(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zones of each period (ties to the smaller id), with zone names.

    Counts are aggregated first; the ranking window then runs over at most one
    row per (period, zone).
    """
    wh = Warehouse(spark, root)
    counts = wh.gold().groupBy("year", "month", F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("trips"), F.asc("pickup_location_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    dim = wh.zone_dimension().select("location_id", "zone")
    named = lookup_role(ranked, dim, "pickup_location_id", "location_id", {"zone": "zone"}, fits_broadcast(dim))
    return named.select("year", "month", "rank", "pickup_location_id", "zone", "trips")


TOP_PICKUP_ZONES_MONTHLY_SQL = CURRENT_TRIPS_SQL + """,
counts AS (SELECT year, month, PULocationID AS pickup_location_id, count(*) AS trips
           FROM gold_trips GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                       ORDER BY trips DESC, pickup_location_id) AS INT) AS rank FROM counts)
SELECT r.year, r.month, r.rank, r.pickup_location_id, z.zone, r.trips
FROM ranked r LEFT JOIN zones z ON z.location_id = r.pickup_location_id
WHERE r.rank <= 5
"""


def top_routes(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` most travelled (pickup, dropoff) pairs over all periods, with revenue.

    A top-k report: pair counts are aggregated, then ``orderBy().limit()``
    plans as a per-partition top-k merged on one task, never a full sort.
    """
    gold = Warehouse(spark, root).gold().where(F.col("DOLocationID").isNotNull())
    pairs = gold.groupBy(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    order = [F.desc("trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")]
    best = pairs.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "pickup_location_id", "dropoff_location_id", "trips", "revenue")


TOP_ROUTES_SQL = CURRENT_TRIPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INT) AS rank,
       pickup_location_id, dropoff_location_id, trips, revenue
FROM (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
             count(*) AS trips, sum(total_amount) AS revenue
      FROM gold_trips WHERE DOLocationID IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 20
"""


def rolling_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup date with a trailing seven-calendar-day total.

    The range window runs over the per-date aggregate (one row per calendar
    date), so it is small however large the trip table grows.
    """
    gold = Warehouse(spark, root).gold()
    daily = gold.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))
    day_number = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


ROLLING_DAILY_TRIPS_SQL = CURRENT_TRIPS_SQL + """,
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
          FROM gold_trips GROUP BY 1)
SELECT pickup_date, trips,
       sum(trips) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS trips_7d
FROM daily
"""


def _pivot_column(borough: str) -> str:
    return "to_" + borough.lower().replace(" ", "_").replace("/", "_")


def borough_od_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Borough-to-borough trip matrix: a row per pickup borough, a column per dropoff borough.

    The pivot columns are the lookup's distinct Borough values (a handful, read
    from the small lookup), plus ``to_unmatched`` for a NULL or unknown
    dropoff id. Passing the values to ``pivot`` keeps it a single aggregation.
    """
    wh = Warehouse(spark, root)
    dim = wh.zone_dimension()
    boroughs = sorted({r[0] for r in dim.select("borough").distinct().collect() if r[0] is not None})
    columns = sorted({_pivot_column(b) for b in boroughs}) + ["to_unmatched"]
    trips = star_lookup(
        wh.gold().select("PULocationID", "DOLocationID"), dim, {"pickup": "PULocationID", "dropoff": "DOLocationID"}
    )
    target = F.lower(F.col("dropoff_borough"))
    target = F.concat(F.lit("to_"), F.translate(target, " /", "__"))
    target = F.when(F.col("dropoff_borough").isNull(), F.lit("to_unmatched")).otherwise(target)
    matrix = trips.withColumn("target", target).groupBy("pickup_borough").pivot("target", columns).count()
    return matrix.select("pickup_borough", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue rolled up: pickup zone within borough, borough, and grand total.

    One ``rollup`` aggregation; ``grouping_id`` names the level, so a NULL
    borough group is kept apart from the rolled-up rows.
    """
    wh = Warehouse(spark, root)
    gold = _pickup_borough(wh.gold(), wh.zone_dimension())
    rolled = gold.rollup("pickup_borough", F.col("PULocationID").alias("pickup_location_id")).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("all")
    return rolled.select(level.alias("level"), "pickup_borough", "pickup_location_id", "trips", "revenue")


REVENUE_ROLLUP_SQL = CURRENT_TRIPS_SQL + """,
b AS (SELECT g.*, z.borough AS pickup_borough FROM gold_trips g
      LEFT JOIN zones z ON z.location_id = g.PULocationID)
SELECT CASE grouping(pickup_borough, PULocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       pickup_borough, PULocationID AS pickup_location_id, count(*) AS trips, sum(total_amount) AS revenue
FROM b GROUP BY ROLLUP (pickup_borough, PULocationID)
"""


def surcharge_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per period: totals of every fare component, and trips whose total differs from its parts by over 0.011."""
    from tripyard.schema import AMOUNT_COLUMNS, TOTAL_PARTS

    gold = Warehouse(spark, root).gold()
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in TOTAL_PARTS), F.lit(0.0))
    mismatch = F.abs(F.col("total_amount") - parts) > 0.011
    order = [c for c in AMOUNT_COLUMNS if c != "total_amount"]
    order.insert(6, "total_amount")
    return gold.groupBy("year", "month").agg(
        *[F.sum(c).alias(f"sum_{c}") for c in order], F.count(F.when(mismatch, 1)).alias("mismatch_rows")
    )


SURCHARGE_BREAKDOWN_SQL = CURRENT_TRIPS_SQL + """
SELECT year, month, sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
       sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
       sum(improvement_surcharge) AS sum_improvement_surcharge, sum(total_amount) AS sum_total_amount,
       sum(congestion_surcharge) AS sum_congestion_surcharge, sum(airport_fee) AS sum_airport_fee,
       count(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0)
         + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
         + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
         + coalesce(airport_fee, 0))) > 0.011) AS mismatch_rows
FROM gold_trips GROUP BY 1, 2
"""


def refund_void_report(spark: SparkSession, root: str) -> DataFrame:
    """Refunds (negative total) and voids (zero total) per period and payment type, over current rows."""
    current = Warehouse(spark, root).current().where(F.col("total_amount") <= 0)
    refund = F.col("total_amount") < 0
    out = current.groupBy("year", "month", "payment_type").agg(
        F.count(F.when(refund, 1)).alias("refunds"),
        F.count(F.when(F.col("total_amount") == 0, 1)).alias("voids"),
        F.coalesce(F.sum(F.when(refund, F.col("total_amount"))), F.lit(0.0)).alias("refunded_amount"),
    )
    return out


REFUND_VOID_REPORT_SQL = CURRENT_TRIPS_SQL + """
SELECT year, month, payment_type, count(*) FILTER (WHERE total_amount < 0) AS refunds,
       count(*) FILTER (WHERE total_amount = 0) AS voids,
       coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS refunded_amount
FROM current_trips WHERE total_amount <= 0 GROUP BY 1, 2, 3
"""


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue with growth against the previous calendar month.

    Periods are aggregated first, then joined to themselves shifted by one
    month: a join of two tables of one row per period.
    """
    gold = Warehouse(spark, root).gold()
    monthly = gold.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    ).withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select(
        (F.col("idx") + 1).alias("idx"), F.col("trips").alias("prev_trips"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(prev, "idx", "left")
    return joined.select(
        "year",
        "month",
        "trips",
        "revenue",
        "prev_trips",
        "prev_revenue",
        (F.try_divide(F.col("trips"), F.col("prev_trips")) - 1).alias("trips_growth"),
        (F.try_divide(F.col("revenue"), F.col("prev_revenue")) - 1).alias("revenue_growth"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = CURRENT_TRIPS_SQL + """,
m AS (SELECT year, month, count(*) AS trips, sum(total_amount) AS revenue, year * 12 + month - 1 AS idx
      FROM gold_trips GROUP BY 1, 2)
SELECT m.year, m.month, m.trips, m.revenue, p.trips AS prev_trips, p.revenue AS prev_revenue,
       m.trips / p.trips - 1 AS trips_growth, m.revenue / p.revenue - 1 AS revenue_growth
FROM m LEFT JOIN m p ON p.idx + 1 = m.idx
"""


def approx_fare_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per period (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    partial summaries are combined after the shuffle instead of sorting fares.
    """
    gold = Warehouse(spark, root).gold()
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    out = gold.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select(
        "year",
        "month",
        "trips",
        F.col("q")[0].alias("fare_p50"),
        F.col("q")[1].alias("fare_p90"),
        F.col("q")[2].alias("fare_p99"),
    )


def approx_distinct_routes(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (pickup, dropoff) routes per period with HyperLogLog++ (relative error ``rsd``)."""
    gold = Warehouse(spark, root).gold()
    route = F.when(
        F.col("DOLocationID").isNotNull(),
        F.shiftleft(F.col("PULocationID").cast("bigint"), 32) + (F.col("DOLocationID").cast("bigint") % (1 << 32)),
    )
    return gold.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(route, rsd).alias("routes")
    )


def approx_duration_median_by_zone(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median signed trip duration per pickup zone; trips without dropoff are left out."""
    gold = Warehouse(spark, root).gold().where(F.col("tpep_dropoff_datetime").isNotNull())
    seconds = elapsed_seconds()
    return gold.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(seconds, 0.5, accuracy).cast("double").alias("median_seconds"),
    )
