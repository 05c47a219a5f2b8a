"""The fact's code columns in a dimension of their own, with keys that later periods do not change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast
from tripyard.operators.model import fact_columns
from tripyard.plans.transforms import FACT_COLUMNS_SQL
from tripyard.sinks.catalog import scratch_database
from tripyard.sinks.files import PERIOD_PARTITIONS
from tripyard.sinks.versions import turn_to, with_periods_replaced, write_version
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse

CODES = {"vendor_id": "bigint", "rate_code_id": "int", "store_fwd_bool": "boolean", "payment_type": "int"}
#: The first year of the periods that come to the dimension after it was built.
EXTENDED_FROM = 2020


class UnknownCodes(RuntimeError):
    """Fact rows have codes that the dimension lacks, so the fact stays as it was."""


def _same_codes(one: DataFrame, other: DataFrame) -> Column:
    return reduce(Column.__and__, [one[c].eqNullSafe(other[c]) for c in CODES])


def extended_codes(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """``dimension`` (code_id and the codes) with the combinations that only ``fact`` has, numbered on from its last key.

    NULL is a code of its own. The new combinations are numbered in one task: there are few, however many trips there are.
    """
    found = fact.select(*CODES).distinct()
    fresh = found.join(dimension, _same_codes(found, dimension), "left_anti")
    last = dimension.agg(F.max("code_id")).first()[0] or 0
    number = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in CODES]))
    return dimension.unionByName(fresh.select((number + F.lit(last)).cast("bigint").alias("code_id"), *CODES))


def load_coded_fact(spark: SparkSession, fact: DataFrame, database: str) -> None:
    """Put the periods of ``fact`` into ``database``.coded_trips, with code_id for its codes, after extending ``database``.trip_codes.

    Readers see the longer dimension first, which fits the earlier fact as well. Periods that are not in ``fact`` keep their files.
    """
    codes_name, fact_name = f"{database}.trip_codes", f"{database}.coded_trips"
    empty = spark.createDataFrame([], "code_id bigint, " + ", ".join(f"{c} {t}" for c, t in CODES.items()))
    known = spark.table(codes_name) if spark.catalog.tableExists(codes_name) else empty
    version = write_version(spark, codes_name, extended_codes(known, fact))
    turn_to(spark, codes_name, version)

    codes = spark.table(version)
    side = F.broadcast(codes) if fits_broadcast(codes) else codes
    coded = fact.join(side, _same_codes(fact, codes), "left").select("code_id", *[fact[c] for c in fact.columns if c not in CODES])
    if spark.catalog.tableExists(fact_name):
        periods = [tuple(r) for r in fact.select(*PERIOD_PARTITIONS).distinct().collect()]
        loaded = with_periods_replaced(spark, fact_name, coded, periods)
    else:
        loaded = write_version(spark, fact_name, coded, PERIOD_PARTITIONS)
    if not spark.table(loaded).join(codes, "code_id", "left_anti").isEmpty():
        raise UnknownCodes(f"{fact_name} is not replaced: it has codes that {codes_name} lacks")
    turn_to(spark, fact_name, loaded)


def trip_code_dimension(spark: SparkSession, root: str, extended_from: int = EXTENDED_FROM) -> DataFrame:
    """The code dimension after later periods joined earlier ones, with each combination's trips and first period."""
    fact = fact_columns(Warehouse(spark, root).gold())
    database = scratch_database(spark, "codes")
    load_coded_fact(spark, fact.where(F.col("year") < extended_from), database)
    load_coded_fact(spark, fact.where(F.col("year") >= extended_from), database)
    used = spark.table(f"{database}.coded_trips").groupBy("code_id").agg(F.count("*").alias("trips"), F.min(F.struct("year", "month")).alias("first"))
    return spark.table(f"{database}.trip_codes").join(used, "code_id").select(
        "code_id", *CODES, "trips", F.col("first.year").alias("first_year"), F.col("first.month").alias("first_month")
    )


TRIP_CODES_WITHOUT_KEY_SQL = CURRENT_TRIPS_SQL + f""",
g AS (SELECT {FACT_COLUMNS_SQL} FROM gold_trips)
SELECT vendor_id, rate_code_id, store_fwd_bool, payment_type, count(*) AS trips,
       min(year * 12 + month - 1) // 12 AS first_year, min(year * 12 + month - 1) % 12 + 1 AS first_month
FROM g GROUP BY ALL
"""
