"""Deals a corpus into shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: rows are shuffled by a seeded hash within their
source, ranked, and ordered by fractional rank, so any stretch of the order holds every
source in proportion. The order is then cut into shards of equal counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import documents, held, shuffle_partitions

CELL_ROWS = 50_000


def _earlier(counts: DataFrame, cell: str, *within: str) -> DataFrame:
    """``counts`` with the number of rows in earlier cells; the table has one row per cell."""
    order = Window.partitionBy(*(within or [F.lit(0)])).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("earlier", F.coalesce(F.sum("rows").over(order), F.lit(0)))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """doc_id, source, size (UTF-8 bytes and 1), text_crc32, shard and slot of every row of ``docs``.

    Shards hold equal numbers of rows, at most one apart. A null text has no bytes; rows
    without a source are a source of their own. The result depends on the rows and the seed alone.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = held(rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    total = rows.count()
    cells = max(shuffle_partitions(docs.sparkSession), total // CELL_ROWS + 1)

    in_source = F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull())
    rows = rows.withColumn("stratum", in_source).withColumn("cell", F.floor(F.shiftrightunsigned("key", 11) * 2.0**-53 * cells))
    counts = _earlier(rows.groupBy("stratum", "cell").agg(F.count("*").alias("rows")), "cell", "stratum")
    sources = rows.groupBy("stratum").agg(F.count("*").alias("of_source"))
    counts = counts.join(sources, "stratum").drop("rows")
    shuffled = Window.partitionBy("stratum", "cell").orderBy("key", "doc_id", "size", "text_crc32")
    ranked = rows.withColumn("n", F.row_number().over(shuffled)).join(counts, ["stratum", "cell"])
    ranked = ranked.withColumn("fraction", (F.col("earlier") + F.col("n") - 0.5) / F.col("of_source")).drop("earlier", "n", "cell", "of_source")

    ranked = held(ranked.withColumn("cell", F.floor(F.col("fraction") * cells)), "shard-ranks")
    counts = _earlier(ranked.groupBy("cell").agg(F.count("*").alias("rows")), "cell").drop("rows")
    mixed = Window.partitionBy("cell").orderBy("fraction", "stratum", "key", "doc_id", "size", "text_crc32")
    placed = ranked.withColumn("n", F.row_number().over(mixed)).join(counts, "cell").withColumn("place", F.col("earlier") + F.col("n") - 1)
    shard = F.expr(f"(place * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal counts and like mixture."""
    placed = interleaved_shards(documents(spark, root, "doc_id", "text", "source"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
