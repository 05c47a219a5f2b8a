"""Compaction: partitions of many small files become few large ones, without changing a row.

Rows are dealt out by their place in the old files, so copies of one row spread as well as others. The
new files are compared with the old ones before the catalog turns a partition to them, one
operation each: readers see the old files or the new. The old files stay for readers that have begun.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.stamps import select_periods
from tripyard.session import checkpoint_dir
from tripyard.sinks.files import PERIOD_PARTITIONS

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def partition_files(layer: DataFrame) -> DataFrame:
    """Data files with rows, and their bytes, per year and month. Reads no column."""
    files = layer.groupBy(*PERIOD_PARTITIONS, F.col("_metadata.file_path").alias("path")).agg(F.max("_metadata.file_size").alias("size"))
    return files.groupBy(*PERIOD_PARTITIONS).agg(F.count("*").cast("int").alias("files"), F.sum("size").alias("bytes"))


def contents(layer: DataFrame) -> DataFrame:
    """Rows per year and month and a sum over all of them that changes with any value; order plays no part."""
    digest = F.xxhash64(*layer.columns).cast("decimal(20,0)")
    return layer.groupBy(*PERIOD_PARTITIONS).agg(F.count("*").alias("rows"), F.sum(digest).alias("digest"))


def compact_layer(spark: SparkSession, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the partitions (year, month) of catalog table ``name`` to files of about ``target_bytes``.

    Returns year, month, files_before, files_after and status: 'compacted', 'untouched' (its files are
    few enough, as a single one always is) or 'differs' (the new files do not hold the same rows, so the old ones stay).
    """
    checkpoint_dir(spark)
    layer = spark.table(name)
    before = partition_files(layer).withColumn("wanted", F.ceil(F.col("bytes") / target_bytes).cast("int")).checkpoint()
    due = before.where("files > wanted")
    periods = [(r.year, r.month) for r in due.select(*PERIOD_PARTITIONS).collect()]
    same: set[tuple[int, int]] = set()
    if periods:
        old = select_periods(layer, periods)
        place = F.xxhash64("_metadata.file_path") + F.col("_metadata.row_index")
        dealt = old.select("*", place.alias("_place")).join(F.broadcast(due.select(*PERIOD_PARTITIONS, "wanted")), list(PERIOD_PARTITIONS))
        dealt = dealt.repartition(*PERIOD_PARTITIONS, F.pmod("_place", "wanted"))
        database, table = name.split(".")
        folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}_compacted_{uuid.uuid4().hex[:12]}"
        dealt.select(*layer.columns).write.partitionBy(*PERIOD_PARTITIONS).parquet(folder)
        new = spark.read.schema(layer.schema).parquet(folder)
        same = {(r.year, r.month) for r in contents(old).intersect(contents(new.select(*layer.columns))).collect()}
    for year, month in periods:
        if (year, month) in same:
            spark.sql(f"ALTER TABLE {name} PARTITION (year={year}, month={month}) SET LOCATION '{folder}/year={year}/month={month}'")
        else:
            log.error("%s: the new files of %d-%02d hold other rows; the old ones stay", name, year, month)
    spark.catalog.refreshTable(name)

    results = [(*p, "compacted" if p in same else "differs") for p in periods]
    status = spark.createDataFrame(results, "year int, month int, status string")
    after = partition_files(spark.table(name)).select(*PERIOD_PARTITIONS, F.col("files").alias("files_after"))
    report = before.join(after, list(PERIOD_PARTITIONS)).join(F.broadcast(status), list(PERIOD_PARTITIONS), "left")
    return report.select(*PERIOD_PARTITIONS, F.col("files").alias("files_before"), "files_after", F.coalesce("status", F.lit("untouched")).alias("status"))
