"""Surrogate keys: unique, repeatable, and independent of partitioning and of other periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripyard.operators.keys import PER_PERIOD, with_trip_id
from tripyard.plans.transforms import trip_surrogate_key
from tripyard.tables import Warehouse


def _keyed(df):
    # repr makes NaN equal to NaN, which tuple comparison would not.
    return sorted(repr(tuple(r)) for r in df.collect())


def test_keys_unique_and_never_null(spark, sf_mid):
    out = trip_surrogate_key(spark, sf_mid)
    stats = out.agg(F.count("*").alias("n"), F.countDistinct("trip_id").alias("d"), F.count("trip_id").alias("k"))
    n, d, k = stats.first()
    assert n == d == k
    assert n == Warehouse(spark, sf_mid).gold().count()


def test_keys_repeatable_under_repartition_and_period_subsets(spark, sf_mid):
    gold = Warehouse(spark, sf_mid).gold().drop("landing_file", "file_modified_at")
    whole = with_trip_id(gold)
    shuffled = with_trip_id(gold.repartition(13, "tpep_dropoff_datetime"))
    one_period = with_trip_id(gold.where((F.col("year") == 2021) & (F.col("month") == 3)))
    assert _keyed(whole) == _keyed(shuffled)
    assert _keyed(whole.where((F.col("year") == 2021) & (F.col("month") == 3))) == _keyed(one_period)


def test_identical_rows_get_distinct_keys_even_past_the_split(spark):
    # Made-up trips: one group of 7 identical rows, cut into chunks of 3 copies.
    t = dt.datetime(2021, 3, 1, 8, 0)
    rows = [(2021, 3, t, 140, 10.0)] * 7 + [(2021, 3, t, 141, 12.5)] * 2 + [(2021, 4, None, 1, None)]
    df = spark.createDataFrame(rows, "year int, month int, ts timestamp_ntz, zone int, total double")
    small_split = with_trip_id(df, split=3).collect()
    assert len(small_split) == len(rows) == len({r.trip_id for r in small_split})
    again = with_trip_id(df.repartition(5), split=3).collect()
    assert sorted(map(repr, map(tuple, small_split))) == sorted(map(repr, map(tuple, again)))
    # The period prefixes the key; the seven copies spread over three buckets (chunks of 3, 3 and 1).
    assert {r.trip_id // PER_PERIOD for r in small_split} == {202103, 202104}
    buckets = {(r.trip_id % PER_PERIOD) // 10**9 for r in small_split if r.zone == 140}
    assert len(buckets) == 3
    default_split = with_trip_id(df).collect()
    assert len({r.trip_id for r in default_split}) == len(rows)
