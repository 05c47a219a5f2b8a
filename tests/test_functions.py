"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException

from tripyard.functions.trips import decode_store_flag, elapsed_seconds, travel_time_text, truncate_to_int
from tripyard.operators.cleaning import clean_trips, rejected_trips, strict_trips


def test_valid_trip_filter_keeps_positive_distance_and_total(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 10.0), (2, 5.5, 20.0), (3, 3.0, -5.0)], "VendorID long, trip_distance double, total_amount double"
    )
    assert [r.VendorID for r in clean_trips(df).collect()] == [2]


def test_valid_and_strict_rules_on_odd_values(spark):
    rows = [
        (1, None, 10.0, 1.0),
        (2, -1.0, 10.0, 1.0),
        (3, 1.0, 0.0, 1.0),
        (4, float("nan"), 10.0, 1.0),
        (5, 1.0, 10.0, 0.0),
        (6, 1.0, 10.0, None),
        (7, -0.0, 10.0, 1.0),
        (8, 1.0, float("nan"), 2.0),
    ]
    df = spark.createDataFrame(rows, "VendorID long, trip_distance double, total_amount double, passenger_count double")
    assert sorted(r.VendorID for r in clean_trips(df).collect()) == [4, 5, 6, 8]
    assert sorted(r.VendorID for r in strict_trips(df).collect()) == [4, 8]
    kept = clean_trips(df).count()
    assert kept + rejected_trips(df).count() == df.count()


def test_flag_decoding_is_exact(spark):
    values = ["Y", "N", "garbage", None, "y", "Y ", "", "true", "n "]
    df = spark.createDataFrame([(v,) for v in values], "store_and_fwd_flag string")
    got = [r[0] for r in df.select(decode_store_flag()).collect()]
    assert got == [True, False, None, None, None, None, None, None, None]


def _durations(spark, pairs):
    df = spark.createDataFrame(pairs, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    return [tuple(r) for r in df.select(elapsed_seconds(), travel_time_text()).collect()]


def test_travel_time_text_cases(spark):
    t = dt.datetime(2023, 1, 1, 12, 0, 0)
    pairs = [
        (t, t + dt.timedelta(minutes=30)),
        (t, t - dt.timedelta(minutes=5)),
        (t, t + dt.timedelta(hours=24)),
        (t, t + dt.timedelta(hours=26, minutes=3, seconds=4)),
        (t, t + dt.timedelta(seconds=1.9)),
        (t, None),
        (None, t),
    ]
    assert _durations(spark, pairs) == [
        (1800, "00:30:00"),
        (-300, "00:05:00"),
        (86400, "00:00:00"),
        (93784, "02:03:04"),
        (1, "00:00:01"),
        (None, None),
        (None, None),
    ]


def test_wall_clock_times_ignore_daylight_saving(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pair = (dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10))
        assert _durations(spark, [pair]) == [(4800, "01:20:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_truncating_casts_strict_and_lenient(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [1, -1, None]
    nan = spark.createDataFrame([(float("nan"),)], "x double")
    assert [r[0] for r in nan.select(truncate_to_int("x", lenient=True)).collect()] == [None]
    with pytest.raises(PySparkException):
        nan.select(truncate_to_int("x")).collect()


def test_nan_distance_is_a_value(spark):
    df = spark.createDataFrame([(float("nan"), 1.0)], "trip_distance double, total_amount double")
    row = clean_trips(df).first()
    assert math.isnan(row.trip_distance)


def test_code_text_handles_nan_and_null(spark):
    from tripyard.plans.profile import code_text

    df = spark.createDataFrame([(99.0,), (1.0,), (float("nan"),), (None,)], "RatecodeID double")
    assert [r[0] for r in df.select(code_text("RatecodeID")).collect()] == ["99", "1", "NaN", None]
