"""Data-quality reports: late and repeated rows, odd durations, per-period scorecards and reconciliations.

Each report is one or two aggregations over the current landing rows. Where
rows must be compared as whole rows (repeats, redeliveries) the comparison is
a group-by over every landing column, which collapses copies map-side before
the shuffle; group keys treat NULL as equal to NULL and NaN as equal to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.trips import SECONDS_PER_DAY, clock_text, elapsed_seconds, is_valid_trip
from tripyard.operators.joins import fits_broadcast
from tripyard.schema import LANDING_COLUMNS, LANDING_FILE
from tripyard.sources.landing import CURRENT_TRIPS_SQL, delivered_files, rank_deliveries
from tripyard.tables import Warehouse


def _period_start() -> F.Column:
    return F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period: rows whose pickup falls before the file's month or at/after its end, and the largest lag."""
    current = Warehouse(spark, root).current()
    start = _period_start()
    end = F.add_months(start, 1).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    early = pickup < start
    lag_days = F.floor(F.timestamp_diff("SECOND", pickup, start) / SECONDS_PER_DAY)
    return current.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(early, 1)).alias("earlier_rows"),
        F.count(F.when(pickup >= end, 1)).alias("later_rows"),
        F.max(F.when(early, lag_days)).cast("int").alias("max_lag_days"),
    )


LATE_ROW_REPORT_SQL = CURRENT_TRIPS_SQL + """,
p AS (SELECT *, make_timestamp(year, month, 1, 0, 0, 0) AS start_at,
             make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS end_at FROM current_trips)
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < start_at) AS earlier_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= end_at) AS later_rows,
       CAST(max(floor(date_sub('second', tpep_pickup_datetime, start_at) / 86400))
            FILTER (WHERE tpep_pickup_datetime < start_at) AS INT) AS max_lag_days
FROM p GROUP BY 1, 2
"""


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period: rows, distinct rows over the 19 landing columns, extra copies and repeated groups."""
    current = Warehouse(spark, root).current()
    groups = current.groupBy("year", "month", *LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.groupBy("year", "month").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
    )


DUPLICATE_ROW_REPORT_SQL = CURRENT_TRIPS_SQL + f""",
g AS (SELECT year, month, count(*) AS copies FROM current_trips GROUP BY year, month, {', '.join(LANDING_COLUMNS)})
SELECT year, month, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS extra_copies,
       count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM g GROUP BY 1, 2
"""


def period_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per file period: nulls, zeros, negatives, odd durations, bad flags, unknown zones."""
    wh = Warehouse(spark, root)
    zones = wh.zone_dimension().select("location_id").where(F.col("location_id").isNotNull()).distinct()
    small = fits_broadcast(zones)
    side = zones.withColumn("known", F.lit(True))
    pu = side.select(F.col("location_id").alias("PULocationID"), F.col("known").alias("pu_known"))
    do = side.select(F.col("location_id").alias("DOLocationID"), F.col("known").alias("do_known"))
    rows = wh.current()
    rows = rows.join(F.broadcast(pu) if small else pu, "PULocationID", "left")
    rows = rows.join(F.broadcast(do) if small else do, "DOLocationID", "left")
    seconds = elapsed_seconds()
    flag = F.col("store_and_fwd_flag")
    unknown = F.col("pu_known").isNull() | (F.col("DOLocationID").isNotNull() & F.col("do_known").isNull())
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("passenger_count").isNull(), 1)).alias("null_passengers"),
        F.count(F.when(F.col("trip_distance") == 0, 1)).alias("zero_distance"),
        F.count(F.when(F.col("total_amount") < 0, 1)).alias("negative_total"),
        F.count(F.when(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), 1)).alias("reversed"),
        F.count(F.when(seconds >= SECONDS_PER_DAY, 1)).alias("day_or_more"),
        F.count(F.when(F.col("tpep_dropoff_datetime").isNull(), 1)).alias("no_dropoff"),
        F.count(F.when(flag.isNull() | ~flag.isin("Y", "N"), 1)).alias("bad_flag"),
        F.count(F.when(unknown, 1)).alias("unknown_zone"),
        (F.count(F.when(is_valid_trip(), 1)) / F.count(F.lit(1))).alias("valid_share"),
    )


PERIOD_QUALITY_SCORECARD_SQL = CURRENT_TRIPS_SQL + """,
ids AS (SELECT DISTINCT location_id FROM zones WHERE location_id IS NOT NULL)
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS reversed,
       count(*) FILTER (WHERE date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) >= 86400) AS day_or_more,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS no_dropoff,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')) AS bad_flag,
       count(*) FILTER (WHERE PULocationID NOT IN (SELECT location_id FROM ids)
                         OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT location_id FROM ids)))
         AS unknown_zone,
       count(*) FILTER (WHERE trip_distance > 0 AND total_amount > 0) / count(*) AS valid_share
FROM current_trips GROUP BY 1, 2
"""


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose dropoff is missing, before the pickup, or a day or more after it."""
    current = Warehouse(spark, root).current()
    seconds = elapsed_seconds()
    kind = (
        F.when(F.col("tpep_dropoff_datetime").isNull(), "no_dropoff")
        .when(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), "reversed")
        .when(seconds >= SECONDS_PER_DAY, "day_or_more")
    )
    out = current.select(
        F.col(LANDING_FILE).alias("source_file"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        seconds.alias("elapsed_seconds"),
        kind.alias("kind"),
        clock_text(seconds).alias("total_time_travel"),
    )
    return out.where(F.col("kind").isNotNull())


DURATION_ANOMALIES_SQL = CURRENT_TRIPS_SQL + """,
d AS (SELECT landing_file AS source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
             date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS elapsed_seconds
      FROM current_trips)
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, elapsed_seconds,
       CASE WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'reversed'
            ELSE 'day_or_more' END AS kind,
       CASE WHEN elapsed_seconds IS NOT NULL THEN printf('%02d:%02d:%02d', (abs(elapsed_seconds) % 86400) // 3600,
            (abs(elapsed_seconds) % 3600) // 60, abs(elapsed_seconds) % 60) END AS total_time_travel
FROM d
WHERE tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime < tpep_pickup_datetime OR elapsed_seconds >= 86400
"""


def speed_outliers(spark: SparkSession, root: str, max_mph: float = 100.0) -> DataFrame:
    """Valid trips whose average speed exceeds ``max_mph`` (a sign of bad distance or times)."""
    gold = Warehouse(spark, root).gold()
    seconds = elapsed_seconds()
    rows = gold.where(
        (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")) & ~F.isnan("trip_distance")
    ).select(
        F.col(LANDING_FILE).alias("source_file"),
        "tpep_pickup_datetime",
        "PULocationID",
        "trip_distance",
        seconds.alias("elapsed_seconds"),
        F.try_divide(F.col("trip_distance"), seconds / 3600).alias("speed_mph"),
    )
    return rows.where(F.col("speed_mph") > max_mph)


SPEED_OUTLIERS_SQL = CURRENT_TRIPS_SQL + """,
s AS (SELECT landing_file AS source_file, tpep_pickup_datetime, PULocationID, trip_distance,
             date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS elapsed_seconds
      FROM gold_trips
      WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND CAST(trip_distance AS VARCHAR) <> 'nan')
SELECT *, CASE WHEN elapsed_seconds <> 0 THEN trip_distance / (elapsed_seconds / 3600) END AS speed_mph
FROM s WHERE CASE WHEN elapsed_seconds <> 0 THEN trip_distance / (elapsed_seconds / 3600) END > 100
"""


def period_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per period: landing, gold and rejected row counts against the warehouse copy's rows."""
    wh = Warehouse(spark, root)
    landing = wh.current().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("landing_rows"), F.count(F.when(is_valid_trip(), 1)).alias("gold_rows")
    )
    served = wh.table("served_trips").groupBy("year", "month").agg(F.count(F.lit(1)).alias("served_rows"))
    joined = landing.join(served, ["year", "month"], "full_outer")
    z = F.lit(0).cast("bigint")
    landing_rows = F.coalesce(F.col("landing_rows"), z)
    gold_rows = F.coalesce(F.col("gold_rows"), z)
    served_rows = F.coalesce(F.col("served_rows"), z)
    return joined.select(
        "year",
        "month",
        landing_rows.alias("landing_rows"),
        gold_rows.alias("gold_rows"),
        (landing_rows - gold_rows).alias("rejected_rows"),
        served_rows.alias("served_rows"),
        (served_rows - gold_rows).alias("served_minus_gold"),
    )


PERIOD_RECONCILIATION_SQL = CURRENT_TRIPS_SQL + """,
l AS (SELECT year, month, count(*) AS landing_rows,
             count(*) FILTER (WHERE trip_distance > 0 AND total_amount > 0) AS gold_rows
      FROM current_trips GROUP BY 1, 2),
s AS (SELECT year, month, count(*) AS served_rows FROM served_trips GROUP BY 1, 2)
SELECT coalesce(l.year, s.year) AS year, coalesce(l.month, s.month) AS month,
       coalesce(landing_rows, 0) AS landing_rows, coalesce(gold_rows, 0) AS gold_rows,
       coalesce(landing_rows, 0) - coalesce(gold_rows, 0) AS rejected_rows,
       coalesce(served_rows, 0) AS served_rows, coalesce(served_rows, 0) - coalesce(gold_rows, 0) AS served_minus_gold
FROM l FULL OUTER JOIN s ON l.year = s.year AND l.month = s.month
"""

SERVED_COLUMNS_BUT_KEY = [
    "vendor_id",
    "pickup_time",
    "dropoff_time",
    "total_time_travel",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_fwd_bool",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]


def serving_gold_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per period: warehouse rows (all and distinct ignoring the key) and revenue against freshly built gold."""
    wh = Warehouse(spark, root)
    served = wh.table("served_trips")
    distinct = served.groupBy("year", "month", *SERVED_COLUMNS_BUT_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("total_amount").alias("revenue")
    )
    served_agg = distinct.groupBy("year", "month").agg(
        F.sum("copies").alias("served_rows"),
        F.count(F.lit(1)).alias("served_distinct"),
        F.sum("revenue").alias("served_revenue"),
    )
    gold = wh.gold().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum("total_amount").alias("gold_revenue")
    )
    joined = served_agg.join(gold, ["year", "month"], "full_outer")
    z = F.lit(0).cast("bigint")
    presence = (
        F.when(F.col("served_rows").isNotNull() & F.col("gold_rows").isNotNull(), "both")
        .when(F.col("served_rows").isNotNull(), "only_served")
        .otherwise("only_gold")
    )
    return joined.select(
        "year",
        "month",
        F.coalesce("served_rows", z).alias("served_rows"),
        F.coalesce("served_distinct", z).alias("served_distinct"),
        F.coalesce("gold_rows", z).alias("gold_rows"),
        presence.alias("presence"),
        F.when(F.col("served_rows").isNull(), F.lit(0.0)).otherwise(F.col("served_revenue")).alias("served_revenue"),
        F.when(F.col("gold_rows").isNull(), F.lit(0.0)).otherwise(F.col("gold_revenue")).alias("gold_revenue"),
    )


SERVING_GOLD_DIFF_SQL = CURRENT_TRIPS_SQL + f""",
s AS (SELECT year, month, count(*) AS served_rows, sum(total_amount) AS served_revenue FROM served_trips GROUP BY 1, 2),
sd AS (SELECT year, month, count(*) AS served_distinct FROM
         (SELECT DISTINCT year, month, {', '.join(SERVED_COLUMNS_BUT_KEY)} FROM served_trips) GROUP BY 1, 2),
g AS (SELECT year, month, count(*) AS gold_rows, sum(total_amount) AS gold_revenue FROM gold_trips GROUP BY 1, 2)
SELECT coalesce(s.year, g.year) AS year, coalesce(s.month, g.month) AS month,
       coalesce(s.served_rows, 0) AS served_rows, coalesce(sd.served_distinct, 0) AS served_distinct,
       coalesce(g.gold_rows, 0) AS gold_rows,
       CASE WHEN s.served_rows IS NOT NULL AND g.gold_rows IS NOT NULL THEN 'both'
            WHEN s.served_rows IS NOT NULL THEN 'only_served' ELSE 'only_gold' END AS presence,
       CASE WHEN s.served_rows IS NULL THEN 0 ELSE s.served_revenue END AS served_revenue,
       CASE WHEN g.gold_rows IS NULL THEN 0 ELSE g.gold_revenue END AS gold_revenue
FROM s LEFT JOIN sd ON s.year = sd.year AND s.month = sd.month
FULL OUTER JOIN g ON s.year = g.year AND s.month = g.month
"""


def serving_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per period of the warehouse fact: repeated rows from double loads and trip_ids reused in other periods.

    Reuse is found on distinct (trip_id, period) pairs, so the window per
    trip_id holds at most one row per period however often an id repeats.
    """
    served = Warehouse(spark, root).table("served_trips")
    all_columns = served.columns
    rows = served.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("copies")).groupBy("year", "month").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    pairs = served.select("trip_id", "year", "month").distinct()
    pairs = pairs.withColumn("periods", F.count(F.lit(1)).over(Window.partitionBy("trip_id")))
    reused = pairs.groupBy("year", "month").agg(
        F.count(F.when((F.col("periods") > 1) & F.col("trip_id").isNotNull(), 1)).alias("reused_ids")
    )
    return rows.join(reused, ["year", "month"], "left").select(
        "year",
        "month",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.coalesce(F.col("reused_ids"), F.lit(0).cast("bigint")).alias("reused_ids"),
    )


SERVING_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT year, month, count(*) AS rows FROM served_trips GROUP BY 1, 2),
d AS (SELECT year, month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM served_trips) GROUP BY 1, 2),
p AS (SELECT DISTINCT trip_id, year, month FROM served_trips),
m AS (SELECT trip_id FROM p WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
u AS (SELECT year, month, count(*) AS reused_ids FROM p WHERE trip_id IN (SELECT trip_id FROM m) GROUP BY 1, 2)
SELECT r.year, r.month, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS duplicate_rows,
       coalesce(u.reused_ids, 0) AS reused_ids
FROM r JOIN d ON r.year IS NOT DISTINCT FROM d.year AND r.month IS NOT DISTINCT FROM d.month
LEFT JOIN u ON r.year = u.year AND r.month = u.month
"""


def redelivery_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """For periods delivered more than once: the current and the earlier file, and what the correction changed.

    Only the two latest deliveries of such periods are read (a broadcast join
    to the small file table); rows are matched as multisets over the 19
    landing columns by one group-by that counts copies on each side.
    """
    landing = Warehouse(spark, root).landing()
    files = rank_deliveries(delivered_files(landing.select(LANDING_FILE, "file_modified_at")))
    multi = files.withColumn("deliveries", F.count(F.lit(1)).over(Window.partitionBy("year", "month")))
    pair = multi.where((F.col("deliveries") > 1) & (F.col("delivery_rank") <= 2)).select(
        LANDING_FILE, "year", "month", "delivery_rank", "rows"
    )
    rows = landing.join(F.broadcast(pair.select(LANDING_FILE, "year", "month", "delivery_rank")), LANDING_FILE)
    is_cur = F.col("delivery_rank") == 1
    matched = rows.groupBy("year", "month", *LANDING_COLUMNS).agg(
        F.count(F.when(is_cur, 1)).alias("cur"), F.count(F.when(~is_cur, 1)).alias("ear")
    )
    diff = matched.groupBy("year", "month").agg(
        F.sum(F.greatest(F.col("ear") - F.col("cur"), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(F.col("cur") - F.col("ear"), F.lit(0))).alias("rows_added"),
    )
    totals = rows.groupBy("year", "month").agg(
        (
            F.coalesce(F.sum(F.when(is_cur, F.col("total_amount"))), F.lit(0.0))
            - F.coalesce(F.sum(F.when(~is_cur, F.col("total_amount"))), F.lit(0.0))
        ).alias("total_change")
    )
    cur = pair.where(F.col("delivery_rank") == 1).select(
        "year", "month", F.col(LANDING_FILE).alias("current_file"), F.col("rows").alias("current_rows")
    )
    ear = pair.where(F.col("delivery_rank") == 2).select(
        "year", "month", F.col(LANDING_FILE).alias("earlier_file"), F.col("rows").alias("earlier_rows")
    )
    out = cur.join(ear, ["year", "month"]).join(diff, ["year", "month"], "left").join(totals, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "earlier_file",
        "current_file",
        "earlier_rows",
        "current_rows",
        F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        "total_change",
    )


REDELIVERY_LATEST_WINS_SQL = CURRENT_TRIPS_SQL.split("current_files AS")[0] + f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY delivered_at DESC, landing_file DESC) AS rk,
         count(*) OVER (PARTITION BY year, month) AS n
  FROM delivered WHERE month BETWEEN 1 AND 12
),
pair AS (SELECT * FROM ranked WHERE n > 1 AND rk <= 2),
rws AS (SELECT l.*, p.year, p.month, p.rk FROM landing l JOIN pair p USING (landing_file)),
m AS (SELECT year, month, count(*) FILTER (WHERE rk = 1) AS cur, count(*) FILTER (WHERE rk = 2) AS ear
      FROM rws GROUP BY year, month, {', '.join(LANDING_COLUMNS)}),
d AS (SELECT year, month, sum(greatest(ear - cur, 0)) AS rows_removed, sum(greatest(cur - ear, 0)) AS rows_added
      FROM m GROUP BY 1, 2),
t AS (SELECT year, month, coalesce(sum(total_amount) FILTER (WHERE rk = 1), 0)
                          - coalesce(sum(total_amount) FILTER (WHERE rk = 2), 0) AS total_change
      FROM rws GROUP BY 1, 2)
SELECT c.year, c.month, e.landing_file AS earlier_file, c.landing_file AS current_file, e.rows AS earlier_rows,
       c.rows AS current_rows, CAST(d.rows_removed AS BIGINT) AS rows_removed,
       CAST(d.rows_added AS BIGINT) AS rows_added, t.total_change
FROM pair c JOIN pair e ON c.year = e.year AND c.month = e.month AND c.rk = 1 AND e.rk = 2
JOIN d ON d.year = c.year AND d.month = c.month
JOIN t ON t.year = c.year AND t.month = c.month
"""
