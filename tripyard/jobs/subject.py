"""One run of a subject from its landing folder to gold, with a status per month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs.bronze import ingest_landing_folder
from tripyard.jobs.gold import build_gold
from tripyard.operators.checks import orphan_keys
from tripyard.sources.files import latest_files
from tripyard.subjects import Subject

log = logging.getLogger(__name__)


def build_subject(
    spark: SparkSession, subject: Subject, landing_root: str, dimension: DataFrame, work_path: str, periods: list[tuple[int, int]] | None = None
) -> dict[str, DataFrame]:
    """Bring ``periods`` of ``subject`` (default: all that have a landing file) into bronze and gold under ``work_path``.

    Returns ``status``, one row per month: its file, rows, whether it was ingested and what gold did; and
    ``orphans``, the ids that the fact refers to and the dimension lacks, with their rows.
    """
    if periods is None:
        periods = [(r.year, r.month) for r in latest_files(spark, landing_root, subject.name).collect()]
    bronze_path, fact_path, dimension_path = (f"{work_path}/{part}" for part in (f"bronze/{subject.name}", f"gold/fact_{subject.name}", f"gold/dim_{subject.name}"))
    ingested = ingest_landing_folder(spark, landing_root, bronze_path, periods, subject=subject)
    present = [(r.year, r.month) for r in ingested.where("status = 'ingested'").collect()]
    built = build_gold(spark, bronze_path, dimension, fact_path, dimension_path, present, subject)
    column, key = subject.reference
    orphans = orphan_keys(spark.read.parquet(fact_path), spark.read.parquet(dimension_path), {column: column}, key)
    for row in orphans.orderBy(F.desc("rows")).limit(20).collect():
        log.warning("%s %s is not in the dimension: %d rows", column, row[key], row.rows)
    status = ingested.join(built.select("year", "month", "valid_rows", "action"), ["year", "month"], "left")
    return {"status": status, "orphans": orphans}
