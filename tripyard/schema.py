"""Column layouts of the trip warehouse: landing, bronze, gold and serving.

Landing files come in two physical layouts. The declared landing schema below is
the newer layout; older files are conformed to it on read. Gold is a star schema:
``fact_trip`` (one row per valid trip) and ``dim_location`` (one row per zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 landing columns, in file order, with the declared (newer-layout) types.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# The nine money columns; total_amount is normally the sum of the other eight.
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]
TOTAL_PARTS = [c for c in AMOUNT_COLUMNS if c != "total_amount"]

# Lineage columns carried by the landing tables (one value per delivered file).
LANDING_FILE = "landing_file"
FILE_MODIFIED_AT = "file_modified_at"

PERIOD_COLUMNS = ["year", "month"]

# fact_trip as gold stores it, in output order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
        T.StructField("dropoff_time", T.TimestampNTZType()),
        T.StructField("total_time_travel", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_fwd_bool", T.BooleanType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The serving copy of the fact differs in two types: vendor_id int, payment_type double.
SERVED_FACT_TYPES = {"vendor_id": T.IntegerType(), "payment_type": T.DoubleType()}

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
