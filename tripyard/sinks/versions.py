"""Catalog tables whose data changes in one step.

Readers use a view that selects from the current version of the data. A version is an external
table with folders of its own; its partitions may also lie in folders of earlier versions, so
replacing some periods copies no others. A new version is complete before one catalog change turns
the view to it: readers see the old data or the new, and a job that fails midway leaves the old.

Earlier versions stay, for readers that have begun and for going back; drop them when no one needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripyard.sinks.files import PERIOD_PARTITIONS


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that view ``name`` (database.view) selects from, or None if there is no such name yet."""
    if not spark.catalog.tableExists(name):
        return None
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if "View Text" not in described:
        raise ValueError(f"{name} is a table, not a view of versions: write its rows to a new name with write_version and turn_to")
    return described["View Text"].rsplit(" ", 1)[1]


def partition_locations(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every partition of ``table``, by its name (such as 'year=2024/month=1')."""
    found = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({_spec(row[0])})").collect()
        # The partition's own location comes before the table's.
        found[row[0]] = next(r[1] for r in described if r[0] == "Location")
    return found


def _spec(partition: str) -> str:
    return ", ".join("{}='{}'".format(*part.split("=", 1)) for part in partition.split("/"))


def write_version(
    spark: SparkSession, name: str, df: DataFrame, partition_by: Iterable[str] = (), keep: dict[str, str] | None = None
) -> str:
    """A new version of ``name`` with the rows of ``df`` and the partitions of ``keep`` (name and folder); no reader sees it yet."""
    database = name.split(".")[0]
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{version.split('.')[1]}"
    columns = list(partition_by)
    gathered = df.hint("rebalance", *columns) if columns else df
    gathered.write.format("parquet").option("path", folder).partitionBy(*columns).saveAsTable(version)
    for partition, location in (keep or {}).items():
        spark.sql(f"ALTER TABLE {version} ADD PARTITION ({_spec(partition)}) LOCATION '{location}'")
    return version


def turn_to(spark: SparkSession, name: str, version: str) -> None:
    """Let readers of ``name`` see ``version`` from now on: one change in the catalog."""
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT * FROM {version}")


def with_periods_replaced(spark: SparkSession, name: str, df: DataFrame, periods: Iterable[tuple[int, int]]) -> str:
    """A version of ``name`` in which ``periods`` hold exactly the rows of ``df``; the other periods keep their files."""
    replaced = {f"year={int(y)}/month={int(m)}" for y, m in periods}
    kept = {p: folder for p, folder in partition_locations(spark, current_version(spark, name)).items() if p not in replaced}
    return write_version(spark, name, df, PERIOD_PARTITIONS, kept)
