"""Repeatable 64-bit surrogate keys for fact rows.

``trip_id = yyyymm * 10^12 + bucket * 10^9 + n``

* ``yyyymm`` is the row's file period, so keys never collide across periods
  and rebuilding one period leaves every other period's keys alone;
* ``bucket`` is a hash of the row's content modulo 1000, which spreads every
  period evenly over 1000 window partitions whatever its size;
* ``n`` numbers the rows of one (period, bucket) in the order of their
  content, ``ASC NULLS FIRST`` over every column.

Identical rows carry no identifier, yet each needs its own key. They are first
collapsed into one row with a copy count (a partial aggregate, so a group of
copies holding a third of the table is one row after the map side). A count
above ``split`` is cut into chunks of at most ``split`` copies, and chunk
``q`` moves ``q`` buckets on, so the chunks of a huge group land in different
window partitions. Each (chunk) row then gets a block of consecutive ``n`` by
a running sum of copies within its bucket, and is expanded to that many rows
where it is: no task expands more than ``split`` copies of one row per bucket
it holds.

The key depends only on the period's content and ``split``: not on file
splits, partition counts, cluster size, or which other periods are built in
the same run. Grouping normalises ``-0.0`` to ``0.0`` and all NaNs to one NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1000
PER_BUCKET = 10**9
PER_PERIOD = BUCKETS * PER_BUCKET


def with_trip_id(
    rows: DataFrame, content: list[str] | None = None, key: str = "trip_id", split: int = 100_000
) -> DataFrame:
    """Add a repeatable, unique ``key`` to ``rows``, which must carry integer ``year`` and ``month``.

    ``content`` lists the columns that order a row's content (default: all
    columns). The output holds the same multiset of rows plus the key.
    """
    columns = [c for c in rows.columns if c not in ("year", "month", key)]
    content = content or columns
    copies = rows.groupBy("year", "month", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = copies.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / split)))
    )
    chunks = chunks.withColumns(
        {
            "_size": F.least(F.col("_copies") - F.col("_chunk") * split, F.lit(split).cast("bigint")),
            "_bucket": (F.pmod(F.xxhash64(*content), F.lit(BUCKETS)) + F.col("_chunk")) % BUCKETS,
        }
    )
    order = [F.col(c).asc_nulls_first() for c in content] + [F.col("_chunk")]
    w = (
        Window.partitionBy("year", "month", "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = chunks.withColumn("_first", F.sum("_size").over(w) - F.col("_size"))
    expanded = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_size") - 1)))
    n = F.col("_first") + F.col("_k")
    trip_id = (
        (F.col("year") * 100 + F.col("month")).cast("bigint") * PER_PERIOD
        + F.col("_bucket").cast("bigint") * PER_BUCKET
        + F.when(n < PER_BUCKET, n).otherwise(F.raise_error(F.lit("more than 10^9 rows in one key bucket")))
    )
    return expanded.withColumn(key, trip_id).select(key, *[c for c in rows.columns if c != key])
