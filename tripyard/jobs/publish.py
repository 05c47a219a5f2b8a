"""Publish gold to the serving warehouse (catalog tables): check keys, merge the dimension, replace fact periods.

The serving warehouse is a database of the Spark catalog holding
``served_zones`` (location dimension) and ``served_trips`` (fact, partitioned
by year and month), both views of versions (``tripyard.sinks.versions``). Publishing:

1. runs the foreign- and primary-key checks the serving database would
   enforce, and reports them;
2. merges the dimension: source ids take the source text, target-only ids
   keep their most frequent row, repeats collapse to one row per id;
3. writes the requested fact periods and puts them in a new version of the fact
   beside the other periods' files; requested periods without gold rows are
   left out. When both tables are written, each is switched in one catalog
   operation, the dimension first: readers see the old or the new rows of all
   requested periods, never a mix, and a failure before that changes nothing;
4. reconciles the row counts of both tables after loading, and logs those that differ.

Publishing twice gives the same tables. Connection secrets never appear
here: catalog access goes through the session.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.checks import key_violations, orphan_keys
from tripyard.operators.stamps import select_periods
from tripyard.session import scratch_path
from tripyard.sinks.versions import current_version, turn_to, with_periods_replaced, write_version

log = logging.getLogger(__name__)

DIM_TEXT = ["borough", "zone", "service_zone"]


def apply_dimension_merge(spark: SparkSession, source: DataFrame, name: str) -> DataFrame:
    """Upsert ``source`` into the dimension behind the view ``name`` in one step; returns the merged rows with their action."""
    merged = merge_dimension(source, spark.table(current_version(spark, name)))
    turn_to(spark, name, write_version(spark, name, merged.drop("action")))
    return merged


def merge_dimension(source: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert ``source`` (one row per id) into ``target`` (possibly repeated ids): one row per id, with an action.

    'inserted': id absent from target; 'unchanged': every target row of the id
    equals the source row (NULL never equals text); 'updated': otherwise;
    'kept': id only in target, which keeps its most frequent row, ties going
    to the smallest zone text. Every step is a group-by or a join on id.
    """
    src = source.select("location_id", *[F.col(c).alias(f"s_{c}") for c in DIM_TEXT], F.lit(True).alias("in_source"))
    rows = target.groupBy("location_id", *DIM_TEXT).agg(F.count(F.lit(1)).alias("copies"))
    pick = Window.partitionBy("location_id").orderBy(F.desc("copies"), F.asc_nulls_last("zone"), F.asc_nulls_last("borough"), F.asc_nulls_last("service_zone"))
    kept_row = rows.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1).select(
        "location_id", *[F.col(c).alias(f"t_{c}") for c in DIM_TEXT]
    )
    compared = rows.join(src, "location_id", "left")
    same = F.coalesce(
        (F.col("borough") == F.col("s_borough"))
        & (F.col("zone") == F.col("s_zone"))
        & (F.col("service_zone") == F.col("s_service_zone")),
        F.lit(False),
    )
    status = compared.groupBy("location_id").agg(F.min(same.cast("int")).alias("all_same"))
    merged = src.join(kept_row, "location_id", "full_outer").join(status, "location_id", "left")
    in_source = F.col("in_source").isNotNull()
    in_target = F.col("all_same").isNotNull()
    action = (
        F.when(in_source & ~in_target, "inserted")
        .when(in_source & (F.col("all_same") == 1), "unchanged")
        .when(in_source, "updated")
        .otherwise("kept")
    )
    return merged.select(
        "location_id",
        *[F.when(in_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in DIM_TEXT],
        action.alias("action"),
    )


def served_layout(gold_fact: DataFrame, served: DataFrame) -> DataFrame:
    """Gold fact rows cast to the serving table's columns and types, in its column order; columns gold lacks are NULL."""
    value = lambda f: (F.col(f.name) if f.name in gold_fact.columns else F.lit(None)).cast(f.dataType)
    return gold_fact.select(*[value(f).alias(f.name) for f in served.schema.fields])


def publish(
    spark: SparkSession,
    gold_fact: DataFrame,
    dimension: DataFrame,
    database: str,
    periods: list[tuple[int, int]] | None = None,
) -> dict[str, DataFrame]:
    """Publish ``gold_fact`` and ``dimension`` into ``database``; returns the check and reconciliation reports."""
    fact_name, dim_name = f"{database}.served_trips", f"{database}.served_zones"
    if periods is None:
        periods = [(r[0], r[1]) for r in gold_fact.select("year", "month").distinct().collect()]
    periods = sorted({(int(y), int(m)) for y, m in periods})
    # Computed once: every check, the load and the reconciliation read the staged rows.
    staged = scratch_path(spark, "staged-fact")
    select_periods(gold_fact, periods).write.parquet(staged)
    fact = spark.read.parquet(staged)

    orphans = orphan_keys(
        fact, dimension, {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}
    ).cache()
    repeated = key_violations(fact, "trip_id", "fact_trip").unionByName(
        key_violations(dimension, "location_id", "dim_location")
    ).cache()
    orphans.count()
    repeated.count()

    merged = merge_dimension(dimension, spark.table(current_version(spark, dim_name))).cache()
    new_dimension = write_version(spark, dim_name, merged.drop("action"))
    new_fact = with_periods_replaced(spark, fact_name, served_layout(fact, spark.table(fact_name)), periods)
    turn_to(spark, dim_name, new_dimension)
    turn_to(spark, fact_name, new_fact)

    expected = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("gold_rows"))
    loaded = select_periods(spark.table(fact_name), periods).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("served_rows")
    )
    reconciled = expected.join(loaded, ["year", "month"], "full_outer").select(
        "year",
        "month",
        F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
        F.coalesce("served_rows", F.lit(0)).alias("served_rows"),
    )
    dimension_rows = spark.createDataFrame([(merged.count(), spark.table(dim_name).count())], "gold_rows bigint, served_rows bigint")
    reconciled = reconciled.withColumn("table_name", F.lit("served_trips")).unionByName(
        dimension_rows.withColumn("table_name", F.lit("served_zones")), allowMissingColumns=True
    )
    reconciled = reconciled.withColumn("matches", F.col("gold_rows") == F.col("served_rows")).cache()
    for row in reconciled.where("not matches").collect():
        log.error("Row counts differ after publishing: %s", row)
    return {"orphans": orphans, "repeated_keys": repeated, "dimension": merged, "reconciliation": reconciled}


def _served_sql() -> str:
    from tripyard.plans.transforms import FACT_COLUMNS_SQL
    from tripyard.sources.landing import CURRENT_TRIPS_SQL

    served_columns = [
        "vendor_id", "pickup_time", "dropoff_time", "total_time_travel", "passenger_count", "trip_distance",
        "rate_code_id", "store_fwd_bool", "pickup_location_id", "dropoff_location_id", "payment_type",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "congestion_surcharge", "airport_fee", "year", "month",
    ]
    casts = {"vendor_id": "CAST(vendor_id AS INT) AS vendor_id", "payment_type": "CAST(payment_type AS DOUBLE) AS payment_type"}
    projected = ", ".join(casts.get(c, c) for c in served_columns)
    return CURRENT_TRIPS_SQL + f""",
g AS (SELECT {FACT_COLUMNS_SQL} FROM gold_trips)
SELECT {projected} FROM g
UNION ALL
SELECT {', '.join(served_columns)} FROM served_trips
WHERE NOT EXISTS (SELECT 1 FROM gold_trips t WHERE t.year = served_trips.year AND t.month = served_trips.month)
"""


# DuckDB text of the served fact after publishing every gold period, all columns but the key.
PUBLISHED_FACT_WITHOUT_KEY_SQL = _served_sql()

DIMENSION_MERGE_SQL = """
WITH src AS (SELECT CAST(LocationID AS INT) AS location_id, Borough AS borough, Zone AS zone, service_zone
             FROM zone_lookup),
rows AS (SELECT location_id, borough, zone, service_zone, count(*) AS copies FROM served_zones GROUP BY ALL),
kept AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY location_id
           ORDER BY copies DESC, zone ASC NULLS LAST, borough ASC NULLS LAST, service_zone ASC NULLS LAST) = 1),
status AS (
  SELECT r.location_id,
         min(CASE WHEN coalesce(r.borough = s.borough AND r.zone = s.zone AND r.service_zone = s.service_zone, false)
             THEN 1 ELSE 0 END) AS all_same
  FROM rows r LEFT JOIN src s USING (location_id) GROUP BY 1
)
SELECT coalesce(s.location_id, k.location_id) AS location_id,
       CASE WHEN s.location_id IS NOT NULL THEN s.borough ELSE k.borough END AS borough,
       CASE WHEN s.location_id IS NOT NULL THEN s.zone ELSE k.zone END AS zone,
       CASE WHEN s.location_id IS NOT NULL THEN s.service_zone ELSE k.service_zone END AS service_zone,
       CASE WHEN s.location_id IS NOT NULL AND st.all_same IS NULL THEN 'inserted'
            WHEN s.location_id IS NOT NULL AND st.all_same = 1 THEN 'unchanged'
            WHEN s.location_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM src s FULL OUTER JOIN kept k ON s.location_id = k.location_id
LEFT JOIN status st ON st.location_id = coalesce(s.location_id, k.location_id)
"""
