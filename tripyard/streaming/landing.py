"""Incremental ingest of landing files as they arrive, into bronze, exactly once across restarts.

A ``binaryFile`` stream tracks which files have arrived (path and modification
time only; contents are never read by it). Each micro-batch then reads its new
files with the batch reader, grouped by footer layout so drifted files are
conformed, and replaces the bronze partition of every period whose newest
delivery is in the batch. A small manifest, one row per ingested file, records the
deliveries bronze has taken in, so a delivery older than the one already ingested never
overwrites it.

Exactly once: the stream's checkpoint records which files each batch held; a
batch replayed after a failure rewrites the same partitions with the same rows
(the writes are partition overwrites, hence idempotent), and a restarted
stream only sees files it has not committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.trips import PERIOD_IN_FILE_NAME
from tripyard.schema import LANDING_COLUMNS
from tripyard.sinks.files import overwrite_partitions
from tripyard.sources.files import footer_layouts, landing_file_glob, read_by_layout, relative_name

BRONZE_STREAM_COLUMNS = LANDING_COLUMNS + ["source_file", "year", "month"]

# The fixed schema of Spark's binaryFile source; only path and time are read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 100) -> DataFrame:
    """A stream of newly arrived landing files: (path, modificationTime), oldest first."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", landing_file_glob())
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_root)
        .select("path", "modificationTime")
    )


def _read_files(spark: SparkSession, paths: list[str], landing_root: str) -> DataFrame:
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = read_by_layout(spark, [(r["path"], r["layout"]) for r in footer_layouts(listing).collect()])
    return rows.select(
        *LANDING_COLUMNS,
        relative_name(F.col("_path"), landing_root).alias("source_file"),
        F.regexp_extract("_path", PERIOD_IN_FILE_NAME, 1).cast("int").alias("year"),
        F.regexp_extract("_path", PERIOD_IN_FILE_NAME, 2).cast("int").alias("month"),
    )


def ingest_batch(spark: SparkSession, batch: DataFrame, landing_root: str, bronze_path: str, manifest_path: str) -> None:
    """Ingest one micro-batch of arrived files (a batch's file list is bounded by ``maxFilesPerTrigger``)."""
    arrived = batch.select(
        "path",
        "modificationTime",
        relative_name(F.col("path"), landing_root).alias("source_file"),
        F.regexp_extract("path", PERIOD_IN_FILE_NAME, 1).cast("int").alias("year"),
        F.regexp_extract("path", PERIOD_IN_FILE_NAME, 2).cast("int").alias("month"),
    ).where(F.col("month").between(1, 12))
    try:
        held = spark.read.parquet(manifest_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        held = spark.createDataFrame([], "year int, month int, source_file string, arrived_at timestamp, path string")
    candidates = arrived.select("year", "month", "source_file", F.col("modificationTime").alias("arrived_at"), "path")
    newest = Window.partitionBy("year", "month").orderBy(F.desc("arrived_at"), F.desc("source_file"), F.desc("held"))
    manifest = (
        held.withColumn("held", F.lit(True))
        .unionByName(candidates.withColumn("held", F.lit(False)))
        .withColumn("r", F.row_number().over(newest))
        .where(F.col("r") == 1)
        .drop("r")
    ).cache()
    winners = manifest.where(~F.col("held")).select("path", "arrived_at").collect()
    if winners:
        rows = _read_files(spark, [r["path"] for r in winners], landing_root)
        overwrite_partitions(rows.select(*BRONZE_STREAM_COLUMNS), bronze_path)
        # Only ever added to: a crash before this line ingests the same files again, one after it finds them held.
        manifest.where(~F.col("held")).drop("held").coalesce(1).write.mode("append").parquet(manifest_path)
    manifest.unpersist()


def start_landing_stream(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 100,
) -> StreamingQuery:
    """Start ingesting ``landing_root`` into ``bronze_path``; progress is checkpointed in ``checkpoint``."""
    manifest_path = bronze_path.rstrip("/") + "_manifest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, landing_root, bronze_path, manifest_path)

    writer = landing_file_stream(spark, landing_root, files_per_batch).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
