"""Row filters of the warehouse and the reasons rows are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import is_valid_trip


def clean_trips(df: DataFrame) -> DataFrame:
    """Gold rule: keep trips whose distance and total are both above zero (NaN passes, NULL fails).

    Both comparisons are plain column predicates, so they reach the Parquet
    reader as pushed filters.
    """
    return df.where((F.col("trip_distance") > 0) & (F.col("total_amount") > 0))


def rejected_trips(df: DataFrame) -> DataFrame:
    """Rows the gold rule drops; with ``clean_trips`` they are exactly the input."""
    return df.where(~is_valid_trip())


def strict_trips(df: DataFrame) -> DataFrame:
    """Profiling rule: the gold rule plus a positive passenger count (a NULL count is dropped)."""
    return clean_trips(df).where(F.col("passenger_count") > 0)


def rejection_reason() -> Column:
    """Why the gold rule rejects a row, checked in order; NULL for a valid row."""
    d, t = F.col("trip_distance"), F.col("total_amount")
    return (
        F.when(d.isNull(), "distance_null")
        .when(d <= 0, "distance_not_positive")
        .when(t.isNull(), "total_null")
        .when(t <= 0, "total_not_positive")
    )
