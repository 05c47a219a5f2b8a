"""Row-level jobs: each applies one transform of the model to whole landing tables.

These are the building blocks of the bronze and gold jobs, runnable on their
own to inspect or check one step. All are narrow (map-only) plans except where
a count per value is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.trips import (
    decode_store_flag,
    elapsed_seconds,
    travel_time_text,
    truncate_to_int,
)
from tripyard.operators.checks import key_violations, orphan_keys
from tripyard.operators.cleaning import clean_trips, strict_trips
from tripyard.operators.keys import with_trip_id
from tripyard.operators.model import dim_location, fact_columns
from tripyard.operators.stamps import parse_period, select_periods, stamp_lineage, stamp_period
from tripyard.schema import FILE_MODIFIED_AT, LANDING_COLUMNS, LANDING_FILE
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import LANDING_TABLES, Warehouse

LANDING_WITH_LINEAGE = LANDING_COLUMNS + [LANDING_FILE, FILE_MODIFIED_AT]


def decode_store_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw store-and-forward flag of both layouts, its row count and decoded value."""
    wh = Warehouse(spark, root)
    counts = wh.landing().groupBy("store_and_fwd_flag").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("store_fwd_bool", decode_store_flag())


DECODE_STORE_FLAG_SQL = """
SELECT store_and_fwd_flag, count(*) AS rows,
       CASE WHEN store_and_fwd_flag = 'Y' THEN true WHEN store_and_fwd_flag = 'N' THEN false END AS store_fwd_bool
FROM (SELECT store_and_fwd_flag FROM trip_records UNION ALL SELECT store_and_fwd_flag FROM trip_records_old)
GROUP BY 1
"""


def elapsed_seconds_rows(spark: SparkSession, root: str) -> DataFrame:
    """Signed whole seconds from pickup to dropoff for every landing row of the current layout."""
    trips = Warehouse(spark, root).table("trip_records")
    return trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", elapsed_seconds().alias("elapsed_seconds"))


ELAPSED_SECONDS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS elapsed_seconds
FROM trip_records
"""


def travel_time_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clock text gold stores for every landing row of the current layout."""
    trips = Warehouse(spark, root).table("trip_records")
    return trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime", travel_time_text().alias("total_time_travel"))


CLOCK_TEXT_SQL = """
CASE WHEN tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL THEN
  printf('%02d:%02d:%02d',
    (abs(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) % 86400) // 3600,
    (abs(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) % 3600) // 60,
    abs(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) % 60) END
"""

TRAVEL_TIME_TEXT_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {CLOCK_TEXT_SQL} AS total_time_travel FROM trip_records
"""


def _coerced(df: DataFrame, lenient: bool) -> DataFrame:
    def as_int(column: str):
        return truncate_to_int(F.col(column).cast("double"), lenient)

    return df.select(
        F.col("VendorID").cast("bigint").alias("vendor_id"),
        as_int("passenger_count").alias("passenger_count"),
        as_int("RatecodeID").alias("rate_code_id"),
        as_int("PULocationID").alias("pickup_location_id"),
        as_int("DOLocationID").alias("dropoff_location_id"),
        as_int("payment_type").alias("payment_type"),
        F.col("trip_distance").cast("double"),
    )


def coerce_numeric(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    """Drifted counts, codes and ids of both raw layouts cast to the fact's types, truncating through double.

    Strict by default: a NaN or out-of-range value fails the job. ``lenient``
    yields NULL for such values instead.
    """
    wh = Warehouse(spark, root)
    layouts = [_coerced(wh.table(t), lenient) for t in LANDING_TABLES]
    return layouts[0].unionByName(layouts[1])


COERCE_NUMERIC_SQL = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(trunc(passenger_count) AS INT) AS passenger_count,
       CAST(trunc(RatecodeID) AS INT) AS rate_code_id, CAST(PULocationID AS INT) AS pickup_location_id,
       CAST(DOLocationID AS INT) AS dropoff_location_id, CAST(payment_type AS INT) AS payment_type,
       CAST(trip_distance AS DOUBLE) AS trip_distance
FROM trip_records
UNION ALL
SELECT CAST(VendorID AS BIGINT), CAST(passenger_count AS INT), CAST(RatecodeID AS INT), CAST(PULocationID AS INT),
       CAST(DOLocationID AS INT), CAST(payment_type AS INT), CAST(trip_distance AS DOUBLE)
FROM trip_records_old
"""


def valid_trip_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows of the current layout, every delivery, that pass the gold rule."""
    return clean_trips(Warehouse(spark, root).table("trip_records").select(*LANDING_WITH_LINEAGE))


VALID_TRIP_FILTER_SQL = """
SELECT * FROM trip_records WHERE trip_distance > 0 AND total_amount > 0
"""


def strict_trip_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows of the current layout, every delivery, that pass the profiling rule."""
    return strict_trips(Warehouse(spark, root).table("trip_records").select(*LANDING_WITH_LINEAGE))


STRICT_TRIP_FILTER_SQL = """
SELECT * FROM trip_records WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count > 0
"""


def dim_location_table(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension projected from the zone lookup."""
    return dim_location(Warehouse(spark, root).zones())


DIM_LOCATION_SQL = """
SELECT CAST(LocationID AS INT) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_lookup
"""


def fact_trip_projection(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of the current layout, every delivery, mapped to the fact columns (key excluded)."""
    trips = clean_trips(stamp_period(Warehouse(spark, root).table("trip_records")))
    return fact_columns(trips)


FACT_COLUMNS_SQL = f"""
CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
{CLOCK_TEXT_SQL} AS total_time_travel,
CAST(trunc(passenger_count) AS INT) AS passenger_count, trip_distance,
CAST(trunc(RatecodeID) AS INT) AS rate_code_id,
CASE WHEN store_and_fwd_flag = 'Y' THEN true WHEN store_and_fwd_flag = 'N' THEN false END AS store_fwd_bool,
CAST(PULocationID AS INT) AS pickup_location_id, CAST(DOLocationID AS INT) AS dropoff_location_id,
CAST(payment_type AS INT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
improvement_surcharge, total_amount, congestion_surcharge, airport_fee, year, month
"""

FACT_TRIP_PROJECTION_SQL = f"""
WITH t AS (
  SELECT *, TRY_CAST(regexp_extract(landing_file, 'trips_(\\d{{4}})-(\\d{{1,2}})\\.parquet$', 1) AS INT) AS year,
            TRY_CAST(regexp_extract(landing_file, 'trips_(\\d{{4}})-(\\d{{1,2}})\\.parquet$', 2) AS INT) AS month
  FROM trip_records WHERE trip_distance > 0 AND total_amount > 0
)
SELECT {FACT_COLUMNS_SQL} FROM t
"""


def stamp_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landing row of both layouts with the year and month of the file it arrived in."""
    landing = Warehouse(spark, root).landing()
    stamped = stamp_period(landing.select("tpep_pickup_datetime", "PULocationID", "total_amount", LANDING_FILE))
    return stamped


STAMP_PERIOD_SQL = r"""
SELECT tpep_pickup_datetime, CAST(PULocationID AS INT) AS PULocationID, total_amount, landing_file,
       TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 1) AS INT) AS year,
       TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 2) AS INT) AS month
FROM (SELECT tpep_pickup_datetime, PULocationID, total_amount, landing_file FROM trip_records
      UNION ALL SELECT tpep_pickup_datetime, PULocationID, total_amount, landing_file FROM trip_records_old)
"""


def stamp_lineage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows of the current layout with ingestion time (one instant per run) and source file."""
    trips = Warehouse(spark, root).table("trip_records")
    return stamp_lineage(trips, LANDING_FILE).select(*LANDING_COLUMNS, "ingestion_timestamp", "source_file")


DEFAULT_SELECTED_PERIODS = ("2020-04", "2022-12", "2024-01", "2030-01")


def select_periods_rows(spark: SparkSession, root: str, periods: list[str] | None = None) -> DataFrame:
    """Rows of the current layout, every delivery, whose file period is one of ``periods``."""
    wanted = [parse_period(p) for p in (periods or DEFAULT_SELECTED_PERIODS)]
    trips = stamp_period(Warehouse(spark, root).table("trip_records").select(*LANDING_WITH_LINEAGE))
    return select_periods(trips, wanted)


SELECT_PERIODS_SQL = r"""
SELECT * FROM (
  SELECT *, TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 1) AS INT) AS year,
            TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 2) AS INT) AS month
  FROM trip_records)
WHERE (year, month) IN ((2020, 4), (2022, 12), (2024, 1), (2030, 1))
"""


def conform_landing_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both layouts in the declared landing schema, with lineage columns, then any further columns of a layout."""
    landing = Warehouse(spark, root).landing()
    return landing.select(*LANDING_WITH_LINEAGE, *(c for c in landing.columns if c not in LANDING_WITH_LINEAGE))


CONFORM_LANDING_SCHEMAS_SQL = CURRENT_TRIPS_SQL + """
SELECT * FROM landing
"""


def trip_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with their repeatable, unique ``trip_id``."""
    gold = Warehouse(spark, root).gold().drop(LANDING_FILE, FILE_MODIFIED_AT)
    keyed = with_trip_id(gold)
    return keyed.select("year", "month", "tpep_pickup_datetime", "PULocationID", "total_amount", "trip_id")


def orphan_location_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact location ids, per role, that the location dimension does not hold, with their row counts."""
    wh = Warehouse(spark, root)
    return orphan_keys(wh.gold(), wh.zone_dimension(), {"pickup": "PULocationID", "dropoff": "DOLocationID"})


ORPHAN_LOCATION_CHECK_SQL = CURRENT_TRIPS_SQL + """
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS rows FROM gold_trips
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM gold_trips
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY 2
"""


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys of the warehouse copies: location_id of served_zones, trip_id of served_trips."""
    wh = Warehouse(spark, root)
    zones = key_violations(wh.table("served_zones"), "location_id", "served_zones")
    trips = key_violations(wh.table("served_trips"), "trip_id", "served_trips")
    return zones.unionByName(trips)


PRIMARY_KEY_CHECK_SQL = """
SELECT 'served_zones' AS table_name, CAST(location_id AS BIGINT) AS key_value, count(*) AS occurrences
FROM served_zones GROUP BY 2 HAVING CAST(location_id AS BIGINT) IS NULL OR count(*) > 1
UNION ALL
SELECT 'served_trips', CAST(trip_id AS BIGINT), count(*) FROM served_trips
GROUP BY 2 HAVING CAST(trip_id AS BIGINT) IS NULL OR count(*) > 1
"""
