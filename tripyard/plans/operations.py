"""Operational reports over the job and storage logs: downloads, run arguments, latency, storage, retention.

These read the run log (``run_requests``), the download log (``fetch_log``),
the storage listing (``stored_objects``) and the landing tables' file
metadata. All parsing of the raw months argument happens in Spark
expressions, so a log of millions of runs is parsed in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.stamps import month_range
from tripyard.schema import LANDING_SCHEMA, LANDING_FILE
from tripyard.sources.landing import CURRENT_TRIPS_SQL, delivered_files, rank_deliveries
from tripyard.tables import LANDING_TABLES, Warehouse

# A well-formed period token: four ASCII digits, '-', one or two ASCII digits.
PERIOD_TOKEN = r"^[0-9]{4}-[0-9]{1,2}\z"


def _latest_attempts(fetch_log: DataFrame) -> DataFrame:
    """Per (run_id, period text): attempts, first and last attempt time, and the latest attempt's outcome.

    Latest is by attempt time, then attempt id; should a log repeat both, the
    higher status and then the larger body win, so the choice is repeatable.
    """
    order = F.struct(
        F.col("attempted_at"),
        F.col("attempt_id"),
        F.coalesce(F.col("http_status"), F.lit(-1)),
        F.coalesce(F.col("content_length"), F.lit(-1)),
    )
    last = F.max_by(F.struct(F.col("http_status"), F.col("content_length")), order)
    out = fetch_log.groupBy("run_id", "period").agg(
        F.count(F.lit(1)).alias("attempts"),
        last.alias("last"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    return out.select(
        "run_id",
        "period",
        "attempts",
        F.col("last.http_status").alias("last_status"),
        F.col("last.content_length").alias("bytes"),
        "first_attempt_at",
        "last_attempt_at",
    )


def _outcome() -> F.Column:
    status, size = F.col("last_status"), F.col("bytes")
    return (
        F.when((status == 200) & (size > 0), "ok")
        .when((status == 200) & (size.isNull() | (size == 0)), "empty")
        .otherwise("failed")
    )


def landing_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and requested period: download attempts, the final outcome and bytes, and who ran it."""
    wh = Warehouse(spark, root)
    attempts = _latest_attempts(wh.table("fetch_log")).withColumn("outcome", _outcome())
    runs = wh.table("run_requests").select("run_id", "job", "submitted_by")
    out = attempts.join(runs, "run_id", "left")
    return out.select(
        "run_id",
        "period",
        "attempts",
        "last_status",
        "bytes",
        "outcome",
        "first_attempt_at",
        "last_attempt_at",
        "job",
        "submitted_by",
    )


LANDING_FETCH_AUDIT_SQL = """
WITH a AS (
  SELECT run_id, period, count(*) AS attempts,
         arg_max({'s': http_status, 'b': content_length}, (attempted_at, attempt_id, coalesce(http_status, -1), coalesce(content_length, -1))).s AS last_status,
         arg_max({'s': http_status, 'b': content_length}, (attempted_at, attempt_id, coalesce(http_status, -1), coalesce(content_length, -1))).b AS bytes,
         min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
  FROM fetch_log GROUP BY 1, 2
)
SELECT a.run_id, a.period, a.attempts, a.last_status, a.bytes,
       CASE WHEN last_status = 200 AND bytes > 0 THEN 'ok'
            WHEN last_status = 200 AND (bytes IS NULL OR bytes = 0) THEN 'empty' ELSE 'failed' END AS outcome,
       a.first_attempt_at, a.last_attempt_at, r.job, r.submitted_by
FROM a LEFT JOIN run_requests r USING (run_id)
"""


def _tokens(runs: DataFrame) -> DataFrame:
    """One row per kept token of each run's months argument, or one row with position 0 when none is kept."""
    pieces = F.filter(F.transform(F.split(F.col("months_arg"), ","), lambda p: F.trim(p)), lambda p: p != "")
    exploded = runs.select("run_id", "job", F.posexplode_outer(pieces).alias("pos", "token"))
    position = F.when(F.col("token").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).cast("int")
    valid_shape = F.coalesce(F.col("token").rlike(PERIOD_TOKEN), F.lit(False))
    month_int = F.when(valid_shape, F.split(F.col("token"), "-").getItem(1).cast("int"))
    valid = valid_shape & F.coalesce(month_int.between(1, 12), F.lit(False))
    out = exploded.select("run_id", "job", position.alias("position"), "token", valid.alias("valid"))
    return out.select(
        "*",
        F.when(F.col("valid"), F.split(F.col("token"), "-").getItem(0).cast("int")).alias("year"),
        F.when(F.col("valid"), F.split(F.col("token"), "-").getItem(1).cast("int")).alias("month"),
    )


def parse_period_args(spark: SparkSession, root: str) -> DataFrame:
    """Each run's raw months argument parsed into periods, with malformed, out-of-range and repeated tokens flagged.

    Windows are per run, whose argument holds a handful of tokens.
    """
    tokens = _tokens(Warehouse(spark, root).table("run_requests"))
    first = Window.partitionBy("run_id", "year", "month").orderBy("position")
    run = Window.partitionBy("run_id")
    is_repeat = F.col("valid") & (F.row_number().over(first) > 1)
    run_valid = (F.min(F.col("valid").cast("int")).over(run) == 1) & (F.max("position").over(run) > 0)
    return tokens.select(
        "run_id", "job", "position", "token", "year", "month", "valid", is_repeat.alias("is_repeat"), run_valid.alias("run_valid")
    )


TOKENS_SQL = """
WITH runs AS (SELECT run_id, job, months_arg FROM run_requests),
pieces AS (
  SELECT run_id, job, list_filter(list_transform(string_split(months_arg, ','), lambda p: trim(p)), lambda p: p <> '') AS toks
  FROM runs
),
kept AS (
  SELECT run_id, job, CAST(i AS INT) AS position, toks[i] AS token
  FROM pieces, range(1, coalesce(len(toks), 0) + 1) r(i)
  UNION ALL
  SELECT run_id, job, 0, NULL FROM pieces WHERE toks IS NULL OR len(toks) = 0
),
parsed AS (
  SELECT *, coalesce(regexp_matches(token, '^[0-9]{4}-[0-9]{1,2}$')
                     AND TRY_CAST(split_part(token, '-', 2) AS INT) BETWEEN 1 AND 12, false) AS valid
  FROM kept
),
typed AS (
  SELECT run_id, job, position, token,
         CASE WHEN valid THEN CAST(split_part(token, '-', 1) AS INT) END AS year,
         CASE WHEN valid THEN CAST(split_part(token, '-', 2) AS INT) END AS month, valid
  FROM parsed
)
"""

PARSE_PERIOD_ARGS_SQL = TOKENS_SQL + """
SELECT run_id, job, position, token, year, month, valid,
       valid AND row_number() OVER (PARTITION BY run_id, year, month ORDER BY position) > 1 AS is_repeat,
       bool_and(valid) OVER (PARTITION BY run_id) AND max(position) OVER (PARTITION BY run_id) > 0 AS run_valid
FROM typed
"""


def run_request_audit(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: periods asked for, well-formed tokens, distinct periods, downloads and usable files."""
    wh = Warehouse(spark, root)
    runs = wh.table("run_requests")
    tokens = _tokens(runs)
    per_run = tokens.groupBy("run_id").agg(
        F.count(F.when(F.col("position") > 0, 1)).cast("int").alias("tokens"),
        F.count(F.when(F.col("valid"), 1)).cast("int").alias("valid_tokens"),
        F.count_distinct(F.when(F.col("valid"), F.struct("year", "month"))).cast("int").alias("periods"),
    )
    latest = _latest_attempts(wh.table("fetch_log"))
    fetched = latest.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count(F.when((F.col("last_status") == 200) & (F.col("bytes") > 0), 1)).alias("fetched_ok"),
    )
    out = runs.select("run_id", "job", "submitted_at").join(per_run, "run_id", "left").join(fetched, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        "job",
        "submitted_at",
        "tokens",
        "valid_tokens",
        "periods",
        F.coalesce("attempts", z).alias("attempts"),
        F.coalesce("fetched_ok", z).alias("fetched_ok"),
        ((F.col("tokens") > 0) & (F.col("tokens") == F.col("valid_tokens"))).alias("run_valid"),
    )


RUN_REQUEST_AUDIT_SQL = TOKENS_SQL + """,
per_run AS (
  SELECT run_id, CAST(count(*) FILTER (WHERE position > 0) AS INT) AS tokens,
         CAST(count(*) FILTER (WHERE valid) AS INT) AS valid_tokens,
         CAST(count(DISTINCT (year, month)) FILTER (WHERE valid) AS INT) AS periods
  FROM typed GROUP BY 1
),
latest AS (
  SELECT run_id, period, count(*) AS attempts,
         arg_max({'s': http_status, 'b': content_length}, (attempted_at, attempt_id, coalesce(http_status, -1), coalesce(content_length, -1))).s AS last_status,
         arg_max({'s': http_status, 'b': content_length}, (attempted_at, attempt_id, coalesce(http_status, -1), coalesce(content_length, -1))).b AS bytes
  FROM fetch_log GROUP BY 1, 2
),
f AS (SELECT run_id, sum(attempts) AS attempts,
             count(*) FILTER (WHERE last_status = 200 AND bytes > 0) AS fetched_ok FROM latest GROUP BY 1)
SELECT r.run_id, r.job, r.submitted_at, p.tokens, p.valid_tokens, p.periods,
       CAST(coalesce(f.attempts, 0) AS BIGINT) AS attempts, coalesce(f.fetched_ok, 0) AS fetched_ok,
       p.tokens > 0 AND p.tokens = p.valid_tokens AS run_valid
FROM run_requests r LEFT JOIN per_run p USING (run_id) LEFT JOIN f USING (run_id)
"""


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered period: first delivery, first successful download at or after it, and the hours between."""
    wh = Warehouse(spark, root)
    files = delivered_files(wh.landing().select(LANDING_FILE, "file_modified_at"))
    periods = files.where(F.col("year").isNotNull()).groupBy("year", "month").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    periods = periods.withColumn("period", F.format_string("%04d-%02d", "year", "month"))
    ok = wh.table("fetch_log").where((F.col("http_status") == 200) & (F.col("content_length") > 0))
    ok = ok.select("period", "attempted_at")
    # One row per calendar month is broadcast, so the log is reduced to its minima before any shuffle.
    after = ok.join(F.broadcast(periods), "period").where("attempted_at >= delivered_at")
    fetched = after.groupBy("period").agg(F.min("attempted_at").alias("first_ok_fetch"))
    first = periods.join(fetched, "period", "left")
    hours = (F.unix_micros("first_ok_fetch") - F.unix_micros("delivered_at")) / 3_600_000_000
    return first.select("year", "month", "delivered_at", "first_ok_fetch", hours.alias("latency_hours"))


INGEST_LATENCY_SQL = CURRENT_TRIPS_SQL + """,
p AS (SELECT year, month, min(delivered_at) AS delivered_at, printf('%04d-%02d', year, month) AS period
      FROM delivered WHERE year IS NOT NULL GROUP BY year, month),
f AS (SELECT p.year, p.month, p.delivered_at, min(l.attempted_at) AS first_ok_fetch
      FROM p LEFT JOIN fetch_log l ON l.period = p.period AND l.http_status = 200 AND l.content_length > 0
                                   AND l.attempted_at >= p.delivered_at
      GROUP BY 1, 2, 3)
SELECT year, month, delivered_at, first_ok_fetch,
       (epoch_us(first_ok_fetch) - epoch_us(delivered_at)) / 3600000000.0 AS latency_hours
FROM f
"""


def storage_usage_by_layer(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes and write-time range rolled up: (layer, dataset, year), (layer, dataset), layer, all."""
    objects = Warehouse(spark, root).table("stored_objects")
    rolled = objects.rollup("layer", "dataset", "year").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    level = F.when(F.col("gid") == 0, "year").when(F.col("gid") == 1, "dataset").when(F.col("gid") == 3, "layer")
    return rolled.select(
        level.otherwise("all").alias("level"),
        "layer",
        "dataset",
        "year",
        "objects",
        "total_bytes",
        "first_written",
        "last_written",
    )


STORAGE_USAGE_BY_LAYER_SQL = """
SELECT CASE grouping(layer, dataset, year) WHEN 0 THEN 'year' WHEN 1 THEN 'dataset' WHEN 3 THEN 'layer'
            ELSE 'all' END AS level,
       layer, dataset, year, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM stored_objects GROUP BY ROLLUP (layer, dataset, year)
"""

# Datasets whose objects age out; the zone lookup and the dimension are exempt.
RETAINED_DATASETS = ("trips", "trip_data", "fact_trip")
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
MAX_AGE_DAYS = 1825


def retention_expiry(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Stored trip objects with their age in whole days at ``as_of`` and whether they are past retention.

    Each object ages by its own write time, not its period. This is the
    report the lifecycle rule acts on; it deletes nothing.
    """
    objects = Warehouse(spark, root).table("stored_objects").where(F.col("dataset").isin(*RETAINED_DATASETS))
    as_of_col = F.lit(as_of).cast("timestamp")
    seconds = F.unix_micros(as_of_col) - F.unix_micros(F.col("written_at"))
    age = F.floor(seconds / (86_400 * 1_000_000)).cast("int")
    return objects.select(
        "object_id",
        "layer",
        "dataset",
        "path",
        "year",
        "month",
        "written_at",
        age.alias("age_days"),
        (age >= max_age_days).alias("expired"),
    )


RETENTION_EXPIRY_SQL = """
SELECT object_id, layer, dataset, path, year, month, written_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(written_at)) / 86400000000.0) AS INT)
         AS age_days,
       floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(written_at)) / 86400000000.0) >= 1825
         AS expired
FROM stored_objects WHERE dataset IN ('trips', 'trip_data', 'fact_trip')
"""

DEFAULT_AUDIT_PERIODS = ("2018-01", "2025-06")


def landing_audit(spark: SparkSession, root: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per requested period: deliveries, the current file, when it landed, its rows, and present or missing."""
    periods = periods or month_range(*DEFAULT_AUDIT_PERIODS)
    files = rank_deliveries(delivered_files(Warehouse(spark, root).landing().select(LANDING_FILE, "file_modified_at")))
    per_period = files.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.max_by(F.struct(LANDING_FILE, "delivered_at", "rows"), -F.col("delivery_rank")).alias("cur"),
    )
    req = spark.createDataFrame(periods, "year int, month int")
    joined = req.join(per_period, ["year", "month"], "left")
    rows = F.coalesce(F.col("cur.rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "year",
        "month",
        F.coalesce(F.col("files"), F.lit(0)).alias("files"),
        F.col(f"cur.{LANDING_FILE}").alias("current_file"),
        F.col("cur.delivered_at").alias("delivered_at"),
        rows.alias("current_rows"),
        F.when(rows > 0, "present").otherwise("missing").alias("status"),
    )


LANDING_AUDIT_SQL = CURRENT_TRIPS_SQL + """,
req AS (SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month
        FROM range(DATE '2018-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d)),
n AS (SELECT year, month, CAST(count(*) AS INT) AS files FROM delivered GROUP BY 1, 2)
SELECT r.year, r.month, coalesce(n.files, 0) AS files, c.landing_file AS current_file, c.delivered_at,
       coalesce(c.rows, 0) AS current_rows, CASE WHEN coalesce(c.rows, 0) > 0 THEN 'present' ELSE 'missing' END AS status
FROM req r LEFT JOIN n USING (year, month) LEFT JOIN current_files c USING (year, month)
"""


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each landing layout's physical columns against the declared landing schema.

    Reads only the tables' footers. Actions: 'same', 'cast' (type differs),
    'rename' (only name case differs), 'missing' (declared column absent)
    and 'extra' (no declared match, such as the lineage columns).
    """
    declared = {f.name.lower(): f for f in LANDING_SCHEMA.fields}
    rows = []
    for table in LANDING_TABLES:
        physical = Warehouse(spark, root).table(table).schema
        seen = set()
        for field in physical.fields:
            target = declared.get(field.name.lower())
            source_type = field.dataType.simpleString()
            if target is None:
                rows.append((table, field.name, source_type, None, None, "extra"))
                continue
            seen.add(target.name.lower())
            target_type = target.dataType.simpleString()
            if target_type != source_type:
                action = "cast"
            elif target.name != field.name:
                action = "rename"
            else:
                action = "same"
            rows.append((table, field.name, source_type, target.name, target_type, action))
        for key, target in declared.items():
            if key not in seen:
                rows.append((table, None, None, target.name, target.dataType.simpleString(), "missing"))
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("table_name", "column_name", "source_type", "target_name", "target_type", "action")]
    )
    return spark.createDataFrame(rows, schema)
