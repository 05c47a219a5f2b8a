"""Relational database source and sink through Spark's JDBC data source.

Reads split a table into ranges of a numeric column so each task fetches its
own slice over its own connection; timestamps come back as wall-clock values
(``TIMESTAMP_NTZ``) so no session time zone shifts them. Writes append rows
from many tasks with a cap on concurrent connections and batched inserts.
Credentials are passed as connection properties and never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000
DEFAULT_WRITE_CONNECTIONS = 8


def read_options(
    url: str,
    table: str,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> dict[str, str]:
    """Options of a JDBC table read, optionally split into ``partitions`` ranges of ``partition_column``.

    Spark's ranges cover every value: the first range also takes values
    below the lower bound and NULLs, the last one values above the upper
    bound, so each row is read exactly once for any number of ranges.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    if partition_column and partitions and partitions > 1:
        if bounds is None:
            raise ValueError("a split read needs the column's lower and upper bounds")
        options.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(bounds[0]),
                "upperBound": str(bounds[1]),
                "numPartitions": str(partitions),
            }
        )
    return options


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Least and greatest value of ``column``, computed by the database (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(url=url, dbtable=query, **properties).load().first()
    lo, hi = row[0], row[1]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    partitions: int | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Read a database table, in ``partitions`` parallel ranges of ``partition_column`` when given."""
    bounds = None
    if partition_column and partitions and partitions > 1:
        bounds = column_bounds(spark, url, table, partition_column, properties)
    options = read_options(url, table, fetch_size, partition_column, bounds, partitions)
    return spark.read.format("jdbc").options(**options, **properties).load()


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    connections: int = DEFAULT_WRITE_CONNECTIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Append ``df`` to a database table: at most ``connections`` concurrent writers, batched inserts.

    Each task commits its own rows, so a failed append can leave some
    partitions' rows behind; publishing jobs load staging tables and switch
    them in one transaction when all-or-nothing is needed.
    """
    (
        df.write.format("jdbc")
        .mode("append")
        .options(url=url, dbtable=table, batchsize=str(batch_size), numPartitions=str(connections), **properties)
        .save()
    )
