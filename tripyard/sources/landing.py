"""Landing trip files: conforming drifted layouts and choosing each period's current delivery.

Landing data arrives as one file per period, ``.../trips_YYYY-MM.parquet``, and a
period may be delivered again later as a corrected file. Two physical layouts
exist (types and name case drift between them), so rows are brought to the
declared landing schema on read, one scan per layout, then unioned by name.

The *current* rows of a period are the rows of its latest delivery. Choosing
them needs one small aggregate over the ``landing_file`` column (one row per
delivered file), a window over that small table, and a broadcast join back to
the rows. The broadcast side holds at most one row per (year, month) period
(months 1-12, four-digit years), so its size is bounded by the calendar and
not by the data; the large side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.trips import period_month, period_year
from tripyard.operators.cleaning import clean_trips
from tripyard.schema import FILE_MODIFIED_AT, LANDING_FILE, LANDING_SCHEMA
from tripyard.session import checkpoint_dir


def conform_to_schema(df: DataFrame, target: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """Bring one physical layout to ``target``.

    Names match case-insensitively (``Congestion_Surcharge`` is
    ``congestion_surcharge``); types are cast to the declared ones (integer to
    double is exact; long to int keeps values that fit and fails under ANSI
    otherwise); a declared column the layout lacks becomes a typed NULL.
    Columns with no declared match are kept, after the declared ones, in their
    original order and type.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = {f.name.lower() for f in target.fields}
    out = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(source) if source is not None else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*out, *extras)


def union_layouts(frames: Iterable[DataFrame]) -> DataFrame:
    """Union conformed layouts by name; a column only some layouts have is NULL elsewhere."""
    frames = list(frames)
    if not frames:
        raise ValueError("no landing layout to read")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def landing_reader(spark: SparkSession, rebase_mode: str | None = None) -> DataFrameReader:
    """A reader that takes old dates by ``rebase_mode``, or by Spark's own rule."""
    reader = spark.read
    if rebase_mode:
        reader = reader.option("datetimeRebaseMode", rebase_mode).option("int96RebaseMode", rebase_mode)
    return reader


def read_landing(
    spark: SparkSession,
    paths: Iterable[str],
    target: T.StructType = LANDING_SCHEMA,
    rebase_mode: str | None = None,
) -> DataFrame:
    """Read landing data stored under ``paths``, one path per physical layout.

    Each path is scanned with its own footer schema, conformed to ``target``
    and unioned by name, so files whose types drift never meet in one scan
    (a plain multi-file read or ``mergeSchema`` fails on int64 versus double).
    ``rebase_mode`` ('LEGACY' or 'CORRECTED') sets how dates and timestamps
    before 1900 written by old writers are read; by default Spark's own rule.
    """
    return union_layouts(conform_to_schema(landing_reader(spark, rebase_mode).parquet(p), target) for p in paths)


def delivered_files(landing: DataFrame) -> DataFrame:
    """One row per delivered landing file: period from its name, delivery time, row count.

    A partial aggregate: each task collapses its rows to one per file before
    the (tiny) shuffle, so a file holding a third of all rows costs nothing
    extra. The result is checkpointed into the shared checkpoint folder: the
    period is parsed once per file, and filters on it are not inferred back
    through joins on ``landing_file`` into per-row regular expressions on the
    trip scan.
    """
    checkpoint_dir(landing.sparkSession)
    files = landing.groupBy(LANDING_FILE).agg(
        F.max(FILE_MODIFIED_AT).alias("delivered_at"), F.count(F.lit(1)).alias("rows")
    )
    files = files.select(
        period_year(LANDING_FILE).alias("year"),
        period_month(LANDING_FILE).alias("month"),
        LANDING_FILE,
        "delivered_at",
        "rows",
    )
    return files.checkpoint()


def rank_deliveries(files: DataFrame) -> DataFrame:
    """Number each period's deliveries from the latest (1) back.

    Latest means the greatest delivery time; equal times fall back to the
    greater file name, whose path starts with the arrival date.
    """
    w = Window.partitionBy("year", "month").orderBy(F.desc("delivered_at"), F.desc(LANDING_FILE))
    return files.where(F.col("month").between(1, 12)).withColumn("delivery_rank", F.row_number().over(w))


def current_files(landing: DataFrame) -> DataFrame:
    """The latest delivery of each period: (year, month, landing_file, delivered_at, rows)."""
    ranked = rank_deliveries(delivered_files(landing.select(LANDING_FILE, FILE_MODIFIED_AT)))
    return ranked.where(F.col("delivery_rank") == 1).drop("delivery_rank")


def with_file_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows of the given files and attach each file's period.

    ``files`` must hold at most one row per period (such as ``current_files``),
    which bounds the broadcast by the number of calendar months.
    """
    keys = files.select(LANDING_FILE, "year", "month")
    return rows.join(F.broadcast(keys), LANDING_FILE, "inner")


def current_rows(landing: DataFrame) -> DataFrame:
    """Rows of each period's latest delivery, with ``year`` and ``month`` of the file's period.

    Repeated rows stay. Column order: the landing columns, then year, month.
    """
    joined = with_file_period(landing, current_files(landing))
    return joined.select(*landing.columns, "year", "month")


def gold_rows(current: DataFrame) -> DataFrame:
    """Current rows that pass the gold cleaning rule."""
    return clean_trips(current)


# DuckDB text of the same definitions, for checking queries against an
# independent engine. Each oracle query appends its own SELECT to this prefix.
CURRENT_TRIPS_SQL = r"""
WITH landing AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, landing_file, file_modified_at
  FROM trip_records
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
         store_and_fwd_flag, CAST(PULocationID AS INT), CAST(DOLocationID AS INT),
         CAST(payment_type AS INT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, Congestion_Surcharge AS congestion_surcharge,
         CAST(NULL AS DOUBLE) AS airport_fee, landing_file, file_modified_at
  FROM trip_records_old
),
delivered AS (
  SELECT landing_file, max(file_modified_at) AS delivered_at, count(*) AS rows,
         TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 1) AS INT) AS year,
         TRY_CAST(regexp_extract(landing_file, 'trips_(\d{4})-(\d{1,2})\.parquet$', 2) AS INT) AS month
  FROM landing GROUP BY landing_file
),
current_files AS (
  SELECT * FROM delivered WHERE month BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY delivered_at DESC, landing_file DESC) = 1
),
current_trips AS (
  SELECT l.*, f.year, f.month FROM landing l JOIN current_files f USING (landing_file)
),
gold_trips AS (
  SELECT * FROM current_trips WHERE trip_distance > 0 AND total_amount > 0
),
zones AS (
  SELECT CAST(LocationID AS INT) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_lookup
)
"""
