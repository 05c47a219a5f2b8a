"""Access to the warehouse's stored tables, by name, under one root folder.

Every job takes the root (a local path, HDFS or object-store URI) as an argument;
a table named ``t`` is the Parquet data at ``<root>/t.parquet``. Accessors return
lazy DataFrames, so projections and filters of the caller reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.landing import current_files, current_rows, gold_rows, read_landing

# Landing layouts, newest first: the current layout and the older one it drifted from.
LANDING_TABLES = ("trip_records", "trip_records_old")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def landing(self) -> DataFrame:
        """Every landing row of both layouts, every delivery, conformed to the declared schema."""
        return read_landing(self.spark, [self.path(t) for t in LANDING_TABLES])

    def current(self) -> DataFrame:
        """Rows of each period's latest delivery, with the file's year and month."""
        return current_rows(self.landing())

    def current_files(self) -> DataFrame:
        return current_files(self.landing())

    def gold(self) -> DataFrame:
        """Current rows passing the cleaning rule: the rows gold is built from."""
        return gold_rows(self.current())

    def zones(self) -> DataFrame:
        """The zone lookup as its CSV gives it: four string columns."""
        return self.table("zone_lookup")

    def zone_dimension(self) -> DataFrame:
        """Zone lookup with an integer id: (location_id, borough, zone, service_zone)."""
        z = self.zones()
        return z.select(
            F.col("LocationID").cast("int").alias("location_id"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone"),
            F.col("service_zone"),
        )
