"""Continuous trip aggregates over landing rows as their files arrive.

Both streams read landing files of the current layout with Structured
Streaming, keep running aggregates in the checkpointed state store and
rewrite a small result table after every micro-batch (complete output mode:
the result has one row per hour window or per zone, bounded by the calendar
or the zone list, not by the number of trips). No watermark is set, so a row
is never dropped for arriving late: its window is updated, however old.
A restart resumes from the checkpoint without losing or double-counting a
file: the file log and the state are committed together per batch, and the
result table is rewritten whole, so a replayed batch writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.trips import is_valid_trip
from tripyard.sinks.files import overwrite_snapshot
from tripyard.sources.files import landing_file_glob


def landing_row_stream(spark: SparkSession, landing_root: str, schema: T.StructType, files_per_batch: int = 50) -> DataFrame:
    """Rows of landing files (one layout) as they arrive, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", landing_file_glob())
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_root)
    )


def hourly_trip_counts(rows: DataFrame) -> DataFrame:
    """Valid trips and revenue per one-hour window of the wall-clock pickup time."""
    valid = rows.where(is_valid_trip())
    counts = valid.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return counts.select(F.col("w.start").alias("window_start"), "trips", "revenue")


def zone_revenue_totals(rows: DataFrame) -> DataFrame:
    """Running valid trips, revenue and latest pickup per pickup zone."""
    valid = rows.where(is_valid_trip())
    return valid.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def start_aggregate_stream(
    aggregate: DataFrame, result_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate, rewriting ``result_path`` with the full result after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_snapshot(batch.repartition(1), result_path)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
