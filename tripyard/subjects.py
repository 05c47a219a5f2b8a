"""The subjects of the warehouse, each described once for the jobs that carry it from landing to gold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.trips import is_valid_trip
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.keys import with_trip_id
from tripyard.operators.model import dim_location, fact_columns
from tripyard.schema import FACT_COLUMNS, LANDING_SCHEMA


@dataclass(frozen=True)
class Subject:
    """What the jobs need to know: file names, columns, the rule of gold, and the star's two tables.

    Landing files are named ``<name>_YYYY-MM.parquet`` and hold the columns of ``landing``. ``valid`` says
    which bronze rows gold takes; ``fact`` makes the keyed fact of bronze rows, and leaves out the others;
    ``dimension`` makes the dimension of its source table. ``reference`` names the fact's column and the dimension's key that it refers to.
    """

    name: str
    landing: T.StructType
    valid: Callable[[], Column]
    fact: Callable[[DataFrame], DataFrame]
    dimension: Callable[[DataFrame], DataFrame]
    reference: tuple[str, str]


def trip_fact(bronze: DataFrame) -> DataFrame:
    """Valid trips in the ``fact_trip`` layout with their ``trip_id``."""
    return with_trip_id(fact_columns(clean_trips(bronze))).select(*FACT_COLUMNS)


TRIPS = Subject("trips", LANDING_SCHEMA, is_valid_trip, trip_fact, dim_location, ("pickup_location_id", "location_id"))


def _is_valid_order() -> Column:
    """A price above zero; NULL fails, NaN passes."""
    return F.coalesce(F.col("o_totalprice") > 0, F.lit(False))


_ORDER_COLUMNS = {
    "o_orderkey": ("order_id", T.LongType()),
    "o_custkey": ("customer_id", T.LongType()),
    "o_orderdate": ("order_time", T.TimestampNTZType()),
    "o_orderstatus": ("order_status", T.StringType()),
    "o_orderpriority": ("order_priority", T.StringType()),
    "o_totalprice": ("total_price", T.DoubleType()),
}
_CUSTOMER_COLUMNS = {"c_custkey": "customer_id", "c_name": "name", "c_nationkey": "nation_id", "c_acctbal": "account_balance", "c_mktsegment": "market_segment"}

#: Orders bring their own key, so building them again gives the same rows without numbering.
ORDERS = Subject(
    "orders",
    T.StructType([T.StructField(source, kind) for source, (_, kind) in _ORDER_COLUMNS.items()]),
    _is_valid_order,
    lambda bronze: bronze.where(F.col("o_totalprice") > 0).select(*(F.col(c).alias(n) for c, (n, _) in _ORDER_COLUMNS.items()), "year", "month"),
    lambda customers: customers.select(*(F.col(c).alias(n) for c, n in _CUSTOMER_COLUMNS.items())),
    ("customer_id", "customer_id"),
)
