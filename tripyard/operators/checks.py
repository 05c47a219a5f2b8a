"""Key integrity checks the serving database would enforce, run as Spark jobs before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast


def orphan_keys(fact: DataFrame, dim: DataFrame, roles: dict[str, str], dim_key: str = "location_id") -> DataFrame:
    """Foreign-key check: per role, fact ids absent from the dimension, with their row counts.

    ``roles`` maps role name to fact column. Ids are compared as the dimension's key type and returned
    under its name. NULL ids are never orphans. The
    fact is first reduced to one row per (role, id) by a partial aggregate,
    so the anti join touches at most roles x distinct ids rows.
    """
    keys = dim.select(dim_key).where(F.col(dim_key).isNotNull()).distinct()
    kind = dim.schema[dim_key].dataType
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    stacked = None
    for role, column in roles.items():
        part = fact.where(F.col(column).isNotNull()).groupBy(F.col(column).cast(kind).alias(dim_key)).agg(
            F.count(F.lit(1)).alias("rows")
        )
        part = part.select(F.lit(role).alias("role"), dim_key, "rows")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.join(keys, dim_key, "left_anti").select("role", dim_key, "rows")


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Primary-key check: key values that are NULL or occur more than once, with their counts."""
    counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
