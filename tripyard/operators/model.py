"""The star schema: location dimension, fact projection and the two-role star lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import decode_store_flag, travel_time_text, truncate_to_int
from tripyard.operators.joins import fits_broadcast, lookup_role
from tripyard.schema import AMOUNT_COLUMNS


def dim_location(zones: DataFrame) -> DataFrame:
    """Project the zone lookup into ``dim_location``.

    Snake-case names; the id cast to int (strictly: a non-integer id fails the
    job); text unchanged, ``N/A`` stays text; no de-duplication.
    """
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def fact_columns(rows: DataFrame, lenient: bool = False) -> DataFrame:
    """Map landing rows (with year and month) to the fact layout, without the key.

    Renames to snake case, truncates counts and codes to int, decodes the flag,
    derives the clock text, keeps amounts as they are and drops lineage.
    """
    return rows.select(
        F.col("VendorID").cast("bigint").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").alias("dropoff_time"),
        travel_time_text().alias("total_time_travel"),
        truncate_to_int("passenger_count", lenient).alias("passenger_count"),
        F.col("trip_distance"),
        truncate_to_int("RatecodeID", lenient).alias("rate_code_id"),
        decode_store_flag().alias("store_fwd_bool"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("payment_type").cast("int").alias("payment_type"),
        *[F.col(c).cast("double") for c in AMOUNT_COLUMNS],
        F.col("year").cast("int"),
        F.col("month").cast("int"),
    )


ROLE_COLUMNS = {"borough": "borough", "zone": "zone", "service_zone": "service_zone"}


def star_lookup(fact: DataFrame, dim: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Attach dimension text for each role: ``roles`` maps role name to fact key column.

    One dimension serves every role. The dimension is broadcast after a size
    check, so the fact side is never shuffled for these joins.
    """
    side = dim.select("location_id", *ROLE_COLUMNS)
    small = fits_broadcast(side)
    out = fact
    for role, key in roles.items():
        names = {c: f"{role}_{n}" for c, n in ROLE_COLUMNS.items()}
        out = lookup_role(out, side, key, "location_id", names, broadcast=small)
    return out
