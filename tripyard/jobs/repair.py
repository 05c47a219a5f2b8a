"""Repair of the served fact after double loads.

Rows equal in every column are one trip loaded more than once: one stays. Every trip then gets
a key that is unique over all periods, as loads restart their numbers. The repaired table is
checked before it takes the place of the served one in one catalog change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.checks import key_violations
from tripyard.operators.keys import with_trip_id
from tripyard.sinks.files import PERIOD_PARTITIONS
from tripyard.sinks.versions import current_version, turn_to, write_version

log = logging.getLogger(__name__)


class RepairRefused(RuntimeError):
    """The repaired rows fail a check, so the served table stays as it was."""


def repaired_fact(served: DataFrame) -> DataFrame:
    """One row per distinct row of ``served`` with a new ``trip_id``, the stored one as ``old_trip_id``.

    NULL equals NULL and NaN equals NaN. The key depends on the rows alone, not on their order.
    A table repaired before keeps the ids it was first loaded with.
    """
    loaded = served.drop("trip_id") if "old_trip_id" in served.columns else served.withColumnRenamed("trip_id", "old_trip_id")
    columns = ["old_trip_id", *(c for c in loaded.columns if c != "old_trip_id")]
    return with_trip_id(loaded.select(*columns).dropDuplicates())


def repair_served_fact(spark: SparkSession, name: str) -> DataFrame:
    """Repair the fact behind the view ``name``; returns rows before, after and removed per period.

    Raises ``RepairRefused`` if a key is NULL or repeated, or a period is lost; the served rows then stay.
    """
    served = spark.table(current_version(spark, name))
    version = write_version(spark, name, repaired_fact(served), PERIOD_PARTITIONS)
    repaired = spark.table(version)
    counted = lambda df, label: df.groupBy("year", "month").agg(F.count("*").alias(label))
    report = counted(served, "rows_before").join(counted(repaired, "rows_after"), ["year", "month"], "full_outer")
    report = report.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")).cache()

    bad_key = key_violations(repaired, "trip_id", name).first()
    if bad_key:
        raise RepairRefused(f"{name} is not replaced: trip_id {bad_key.key_value} occurs {bad_key.occurrences} times")
    lost = report.where("rows_before is null or rows_after is null").first()
    if lost:
        raise RepairRefused(f"{name} is not replaced: period {lost.year}-{lost.month} is not in both tables")
    turn_to(spark, name, version)
    for row in report.where("rows_removed > 0").orderBy("year", "month").collect():
        log.info("%d-%02d: %d rows loaded twice were removed", row.year, row.month, row.rows_removed)
    return report


SERVED_FACT_REPAIR_WITHOUT_KEY_SQL = """
SELECT DISTINCT trip_id AS old_trip_id, * EXCLUDE (trip_id) FROM served_trips
"""
