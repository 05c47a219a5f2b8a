"""Profiles of bronze (the current landing rows) as the exploration notebook draws them.

The combined profile is computed in one scan: each row is tagged once per
profile facet inside the scan stage and every figure comes from one
aggregation, so adding a facet adds work to that stage rather than another
pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.trips import is_strict_trip, is_valid_trip
from tripyard.operators.stamps import month_range
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse

STAT_COLUMNS = ["trip_distance", "fare_amount", "total_amount"]


def cleaned_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Current rows, rows passing the gold rule and rows passing the stricter profiling rule, in one scan."""
    current = Warehouse(spark, root).current()
    return current.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(is_valid_trip(), 1)).alias("rows_valid"),
        F.count(F.when(is_strict_trip(), 1)).alias("rows_strict"),
    )


CLEANED_ROW_COUNT_SQL = CURRENT_TRIPS_SQL + """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE trip_distance > 0 AND total_amount > 0) AS rows_valid,
       count(*) FILTER (WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count > 0) AS rows_strict
FROM current_trips
"""


def rows_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Uncleaned current rows per month number of the file period, years pooled."""
    current = Warehouse(spark, root).current()
    return current.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


ROWS_PER_MONTH_SQL = CURRENT_TRIPS_SQL + """
SELECT month, count(*) AS rows FROM current_trips GROUP BY 1
"""


def code_text(column: str) -> F.Column:
    """A numeric code as integer text ('99', '0'); NaN reads 'NaN' instead of failing the cast."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("bigint").cast("string"))


def _frequency_values(df: DataFrame) -> DataFrame:
    """One row per (row, profiled column): codes as integer text, the flag as raw text."""
    pairs = F.array(
        F.struct(F.lit("RatecodeID").alias("column_name"), code_text("RatecodeID").alias("value")),
        F.struct(F.lit("store_and_fwd_flag").alias("column_name"), F.col("store_and_fwd_flag").alias("value")),
        F.struct(F.lit("payment_type").alias("column_name"), F.col("payment_type").cast("string").alias("value")),
    )
    return df.select(F.inline(pairs))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of rate code, raw store-and-forward flag and payment type, among strict rows.

    Each row is expanded to its three (column, value) pairs inside the scan
    stage and counted by one aggregation; a NULL value is its own group.
    """
    strict = Warehouse(spark, root).current().where(is_strict_trip())
    return _frequency_values(strict).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


VALUE_FREQUENCIES_SQL = CURRENT_TRIPS_SQL + """,
strict AS (SELECT * FROM current_trips WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count > 0)
SELECT 'RatecodeID' AS column_name,
       CASE WHEN CAST(RatecodeID AS VARCHAR) = 'nan' THEN 'NaN'
            ELSE CAST(TRY_CAST(trunc(RatecodeID) AS BIGINT) AS VARCHAR) END AS value, count(*) AS rows
FROM strict GROUP BY 2
UNION ALL
SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*) FROM strict GROUP BY 2
UNION ALL
SELECT 'payment_type', CAST(payment_type AS VARCHAR), count(*) FROM strict GROUP BY 2
"""


def _stat_aggregates(column: str) -> list:
    c = F.col(column)
    return [
        F.count(c).alias(f"{column}__count"),
        F.avg(c).alias(f"{column}__mean"),
        F.stddev_samp(c).alias(f"{column}__stddev"),
        F.min(c).alias(f"{column}__min"),
        F.max(c).alias(f"{column}__max"),
    ]


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of distance, fare and total over all current rows.

    NaN counts as a value and sorts above every number, so a column holding
    NaN has NaN mean, deviation and maximum.
    """
    current = Warehouse(spark, root).current()
    wide = current.agg(*[a for c in STAT_COLUMNS for a in _stat_aggregates(c)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in STAT_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


SUMMARY_STATS_SQL = CURRENT_TRIPS_SQL + """
SELECT 'trip_distance' AS column_name, count(trip_distance) AS n, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min, max(trip_distance) AS max
FROM current_trips
UNION ALL
SELECT 'fare_amount', count(fare_amount), avg(fare_amount), stddev_samp(fare_amount), min(fare_amount),
       max(fare_amount) FROM current_trips
UNION ALL
SELECT 'total_amount', count(total_amount), avg(total_amount), stddev_samp(total_amount), min(total_amount),
       max(total_amount) FROM current_trips
"""


def eda_profile(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's profile in long format: (section, column_name, group_value, measure, value).

    Sections: 'stats' (before cleaning), 'per_month' (row counts per month
    number), 'freq' (strict rows per code value, NULL as 'NULL') and
    'cleaned' (strict row count). One scan: rows are expanded into facets
    (``all`` for statistics, ``month`` and one per code column), then one
    aggregation per (facet, value) computes every figure.
    """
    current = Warehouse(spark, root).current()
    strict = is_strict_trip()
    facets = F.array(
        F.struct(F.lit("all").alias("facet"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("month").alias("facet"), F.col("month").cast("string").alias("group_value")),
        F.struct(
            F.lit("RatecodeID").alias("facet"),
            F.coalesce(code_text("RatecodeID"), F.lit("NULL")).alias("group_value"),
        ),
        F.struct(
            F.lit("store_and_fwd_flag").alias("facet"),
            F.coalesce(F.col("store_and_fwd_flag"), F.lit("NULL")).alias("group_value"),
        ),
        F.struct(
            F.lit("payment_type").alias("facet"),
            F.coalesce(F.col("payment_type").cast("string"), F.lit("NULL")).alias("group_value"),
        ),
    )
    tagged = current.select(*STAT_COLUMNS, strict.alias("strict"), F.inline(facets))
    tagged = tagged.where((F.col("facet").isin("all", "month")) | F.col("strict"))
    figures = tagged.groupBy("facet", "group_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("strict"), 1)).alias("strict_rows"),
        *[a for c in STAT_COLUMNS for a in _stat_aggregates(c)],
    )
    stat_cells = [
        F.struct(
            F.lit("stats").alias("section"),
            F.lit(c).alias("column_name"),
            F.lit(None).cast("string").alias("group_value"),
            F.lit(m).alias("measure"),
            F.col(f"{c}__{m}").cast("double").alias("value"),
        )
        for c in STAT_COLUMNS
        for m in ("count", "mean", "stddev", "min", "max")
    ] + [
        F.struct(
            F.lit("cleaned").alias("section"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("group_value"),
            F.lit("count").alias("measure"),
            F.col("strict_rows").cast("double").alias("value"),
        )
    ]
    month_cells = [
        F.struct(
            F.lit("per_month").alias("section"),
            F.lit("month").alias("column_name"),
            F.col("group_value"),
            F.lit("count").alias("measure"),
            F.col("rows").cast("double").alias("value"),
        )
    ]
    freq_cells = [
        F.struct(
            F.lit("freq").alias("section"),
            F.col("facet").alias("column_name"),
            F.col("group_value"),
            F.lit("count").alias("measure"),
            F.col("rows").cast("double").alias("value"),
        )
    ]
    cells = (
        F.when(F.col("facet") == "all", F.array(*stat_cells))
        .when(F.col("facet") == "month", F.array(*month_cells))
        .otherwise(F.array(*freq_cells))
    )
    return figures.select(F.inline(cells))


EDA_PROFILE_SQL = CURRENT_TRIPS_SQL + """,
strict AS (SELECT * FROM current_trips WHERE trip_distance > 0 AND total_amount > 0 AND passenger_count > 0),
stats AS (
  SELECT 'trip_distance' AS c, count(trip_distance) AS n, avg(trip_distance) AS mean,
         stddev_samp(trip_distance) AS sd, min(trip_distance) AS lo, max(trip_distance) AS hi FROM current_trips
  UNION ALL SELECT 'fare_amount', count(fare_amount), avg(fare_amount), stddev_samp(fare_amount),
         min(fare_amount), max(fare_amount) FROM current_trips
  UNION ALL SELECT 'total_amount', count(total_amount), avg(total_amount), stddev_samp(total_amount),
         min(total_amount), max(total_amount) FROM current_trips
)
SELECT 'stats' AS section, c AS column_name, CAST(NULL AS VARCHAR) AS group_value, 'count' AS measure,
       CAST(n AS DOUBLE) AS value FROM stats
UNION ALL SELECT 'stats', c, NULL, 'mean', mean FROM stats
UNION ALL SELECT 'stats', c, NULL, 'stddev', sd FROM stats
UNION ALL SELECT 'stats', c, NULL, 'min', lo FROM stats
UNION ALL SELECT 'stats', c, NULL, 'max', hi FROM stats
UNION ALL SELECT 'per_month', 'month', CAST(month AS VARCHAR), 'count', count(*) FROM current_trips GROUP BY month
UNION ALL SELECT 'freq', 'RatecodeID', coalesce(CASE WHEN CAST(RatecodeID AS VARCHAR) = 'nan' THEN 'NaN'
       ELSE CAST(TRY_CAST(trunc(RatecodeID) AS BIGINT) AS VARCHAR) END, 'NULL'),
       'count', count(*) FROM strict GROUP BY 3
UNION ALL SELECT 'freq', 'store_and_fwd_flag', coalesce(store_and_fwd_flag, 'NULL'), 'count', count(*)
       FROM strict GROUP BY 3
UNION ALL SELECT 'freq', 'payment_type', coalesce(CAST(payment_type AS VARCHAR), 'NULL'), 'count', count(*)
       FROM strict GROUP BY 3
UNION ALL SELECT 'cleaned', NULL, NULL, 'count', count(*) FROM strict
"""


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` current rows in ascending order of every column (NULLs first, NaN last).

    A top-k: each task keeps its own ``n`` smallest rows and one task merges
    them, so the table is never sorted as a whole.
    """
    current = Warehouse(spark, root).current()
    from tripyard.schema import LANDING_COLUMNS

    columns = LANDING_COLUMNS + ["year", "month"]
    return current.select(*columns).orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)


def table_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the two gold tables, labelled, as one result."""
    wh = Warehouse(spark, root)
    dim = wh.zones().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("dim_location").alias("table_name"), "rows")
    fact = wh.gold().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("fact_trip").alias("table_name"), "rows")
    return dim.unionByName(fact)


TABLE_COUNT_RECONCILIATION_SQL = CURRENT_TRIPS_SQL + """
SELECT 'dim_location' AS table_name, count(*) AS rows FROM zone_lookup
UNION ALL SELECT 'fact_trip', count(*) FROM gold_trips
"""

DEFAULT_GUARD_PERIODS = ("2018-01", "2025-06")


def period_frame(spark: SparkSession, periods: list[tuple[int, int]]) -> DataFrame:
    """A small DataFrame of requested (year, month) periods."""
    return spark.createDataFrame(periods, "year int, month int")


def empty_period_guard(
    spark: SparkSession, root: str, periods: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Per requested period: bronze rows, valid rows, and the gold action they call for.

    'skipped' when bronze has no rows (gold left alone), 'cleared' when it has
    rows but none valid (gold partition removed), otherwise 'built'. Counts come
    from one aggregation over current rows, joined to the requested periods.
    """
    periods = periods or month_range(*DEFAULT_GUARD_PERIODS)
    counts = Warehouse(spark, root).current().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count(F.when(is_valid_trip(), 1)).alias("valid_rows")
    )
    joined = period_frame(spark, periods).join(counts, ["year", "month"], "left")
    bronze = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint")
    action = F.when(bronze == 0, "skipped").when(valid == 0, "cleared").otherwise("built")
    return joined.select(
        "year", "month", bronze.alias("bronze_rows"), valid.alias("valid_rows"), action.alias("action")
    )


EMPTY_PERIOD_GUARD_SQL = CURRENT_TRIPS_SQL + """,
requested AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month
  FROM range(DATE '2018-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)
),
counts AS (
  SELECT year, month, count(*) AS bronze_rows,
         count(*) FILTER (WHERE trip_distance > 0 AND total_amount > 0) AS valid_rows
  FROM current_trips GROUP BY 1, 2
)
SELECT r.year, r.month, coalesce(c.bronze_rows, 0) AS bronze_rows, coalesce(c.valid_rows, 0) AS valid_rows,
       CASE WHEN coalesce(c.bronze_rows, 0) = 0 THEN 'skipped'
            WHEN coalesce(c.valid_rows, 0) = 0 THEN 'cleared' ELSE 'built' END AS action
FROM requested r LEFT JOIN counts c USING (year, month)
"""


PREVIEW_ROWS_SQL = CURRENT_TRIPS_SQL + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, year, month
FROM current_trips
ORDER BY ALL NULLS FIRST
LIMIT 10
"""
