"""Bronze, gold and backfill jobs: contents against DuckDB, and the re-run laws."""

from __future__ import annotations

import datetime as dt
import os

from oracle import assert_same_rows, duckdb_rows

from tripyard.jobs.backfill import backfill_periods, run_backfill
from tripyard.jobs.bronze import BRONZE_COLUMNS, bronze_ingest, ingest_bronze, read_bronze
from tripyard.jobs.gold import FACT_TRIP_WITHOUT_KEY_SQL, build_gold, gold_build, read_fact
from tripyard.schema import FACT_COLUMNS, LANDING_COLUMNS
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse

BRONZE_SQL = CURRENT_TRIPS_SQL + f"SELECT {', '.join(LANDING_COLUMNS)}, landing_file AS source_file, year, month FROM current_trips"


def _listing(path):
    out = {}
    for folder, _, names in os.walk(path):
        for n in names:
            full = os.path.join(folder, n)
            out[os.path.relpath(full, path)] = os.stat(full).st_mtime_ns
    return out


def test_bronze_holds_current_rows_with_one_ingestion_instant(spark, sf_mid, scratch):
    out = bronze_ingest(spark, sf_mid, bronze_path=f"{scratch}/bronze")
    assert out.columns == BRONZE_COLUMNS
    assert out.select("ingestion_timestamp").distinct().count() == 1
    assert_same_rows(out.drop("ingestion_timestamp"), duckdb_rows(BRONZE_SQL, sf_mid))


def test_bronze_status_reports_missing_and_order_does_not_matter(spark, sf_small, scratch):
    landing = Warehouse(spark, sf_small).landing()
    periods = [(2021, 3), (2030, 1), (2019, 12)]
    status = ingest_bronze(spark, landing, f"{scratch}/a", periods)
    got = {(r["year"], r["month"]): r["status"] for r in status.collect()}
    assert got == {(2021, 3): "ingested", (2030, 1): "missing", (2019, 12): "ingested"}
    ingest_bronze(spark, landing, f"{scratch}/b", list(reversed(periods)))
    a = read_bronze(spark, f"{scratch}/a").drop("ingestion_timestamp")
    b = read_bronze(spark, f"{scratch}/b").drop("ingestion_timestamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_build_matches_duckdb_and_keys_are_unique(spark, sf_mid, scratch):
    fact = gold_build(spark, sf_mid, work_path=scratch)
    assert fact.columns == FACT_COLUMNS
    assert fact.select("trip_id").distinct().count() == fact.count()
    assert_same_rows(fact.drop("trip_id"), duckdb_rows(FACT_TRIP_WITHOUT_KEY_SQL, sf_mid))
    dim = spark.read.parquet(f"{scratch}/gold/dim_location")
    assert dim.count() == 265


def test_backfill_equals_full_build_and_leaves_other_periods_alone(spark, sf_small, scratch):
    full = gold_build(spark, sf_small, work_path=f"{scratch}/full")
    full_rows = sorted(repr(tuple(r)) for r in full.collect())

    work = f"{scratch}/bf"
    wh = Warehouse(spark, sf_small)
    run_backfill(spark, wh.landing(), wh.zones(), work, None)
    before = _listing(f"{work}/gold/fact_trip")
    chosen = [(2021, 3), (2025, 1)]
    result = run_backfill(spark, wh.landing(), wh.zones(), work, chosen)
    statuses = {(r["year"], r["month"]): r["status"] for r in result.collect()}
    assert statuses == {(2021, 3): "ingested", (2025, 1): "missing"}
    after = _listing(f"{work}/gold/fact_trip")
    untouched = {k: v for k, v in before.items() if "year=2021/month=3/" not in k}
    assert {k: after.get(k) for k in untouched} == untouched
    rows = sorted(repr(tuple(r)) for r in read_fact(spark, f"{work}/gold/fact_trip").collect())
    assert rows == full_rows
    run_backfill(spark, wh.landing(), wh.zones(), work, chosen)
    again = sorted(repr(tuple(r)) for r in read_fact(spark, f"{work}/gold/fact_trip").collect())
    assert again == full_rows


def test_backfill_job_default_set(spark, sf_small, scratch):
    out = backfill_periods(spark, sf_small, work_path=scratch)
    assert out.select("trip_id").distinct().count() == out.count()
    assert_same_rows(out.drop("trip_id"), duckdb_rows(FACT_TRIP_WITHOUT_KEY_SQL, sf_small))


def _landing_row(when, distance, total, landing_file, modified):
    # Made-up trips for the test: one period whose rows are all invalid after a redelivery.
    values = {c: None for c in LANDING_COLUMNS}
    values.update(
        VendorID=1,
        tpep_pickup_datetime=when,
        tpep_dropoff_datetime=when + dt.timedelta(minutes=5),
        trip_distance=distance,
        total_amount=total,
        PULocationID=1,
        DOLocationID=2,
        store_and_fwd_flag="N",
    )
    return tuple(values[c] for c in LANDING_COLUMNS) + (landing_file, modified)


def test_period_without_valid_rows_is_cleared_and_dimension_always_written(spark, sf_small, scratch):
    from tripyard.schema import LANDING_SCHEMA

    schema = LANDING_SCHEMA.add("landing_file", "string").add("file_modified_at", "timestamp")
    t = dt.datetime(2021, 3, 2, 10, 0)
    first = [_landing_row(t, 2.0, 10.0, "arrivals/2021-04-02/trips_2021-03.parquet", dt.datetime(2021, 4, 2))]
    zones = Warehouse(spark, sf_small).zones()
    work = scratch
    landing = spark.createDataFrame(first, schema)
    ingest_bronze(spark, landing, f"{work}/bronze")
    actions = build_gold(spark, f"{work}/bronze", zones, f"{work}/fact", f"{work}/dim")
    assert [r["action"] for r in actions.collect()] == ["built"]
    assert read_fact(spark, f"{work}/fact").count() == 1

    second = first + [_landing_row(t, 0.0, 10.0, "arrivals/2021-05-01/trips_2021-03.parquet", dt.datetime(2021, 5, 1))]
    ingest_bronze(spark, spark.createDataFrame(second, schema), f"{work}/bronze")
    actions = build_gold(spark, f"{work}/bronze", zones, f"{work}/fact", f"{work}/dim", [(2021, 3), (2022, 1)])
    got = {(r["year"], r["month"]): r["action"] for r in actions.collect()}
    assert got == {(2021, 3): "cleared", (2022, 1): "skipped"}
    assert read_fact(spark, f"{work}/fact").count() == 0
    assert spark.read.parquet(f"{work}/dim").count() == 265


def test_one_bad_period_does_not_stop_the_others(spark, scratch):
    from pyspark.sql import types as T

    from tripyard.schema import LANDING_COLUMNS
    from tripyard.sources.landing import conform_to_schema

    # Made-up landing rows of an old layout: one period holds a zone id too large for an int.
    fields = [T.StructField(c, T.LongType() if c in ("PULocationID", "VendorID") else T.DoubleType()) for c in ("VendorID", "PULocationID", "trip_distance", "total_amount")]
    schema = T.StructType(fields + [T.StructField("landing_file", T.StringType()), T.StructField("file_modified_at", T.TimestampType())])
    when = dt.datetime(2021, 5, 1)
    raw = spark.createDataFrame(
        [
            (1, 10, 1.0, 5.0, "arrivals/2021-05-01/trips_2021-04.parquet", when),
            (1, 2**40, 1.0, 5.0, "arrivals/2021-06-01/trips_2021-05.parquet", when),
        ],
        schema,
    )
    landing = conform_to_schema(raw)
    status = ingest_bronze(spark, landing, f"{scratch}/bronze", [(2021, 4), (2021, 5)])
    got = {(r["year"], r["month"]): r["status"] for r in status.collect()}
    assert got == {(2021, 4): "ingested", (2021, 5): "failed"}
    assert read_bronze(spark, f"{scratch}/bronze").select("year", "month").distinct().collect() == [(2021, 4)]
    assert set(LANDING_COLUMNS) <= set(read_bronze(spark, f"{scratch}/bronze").columns)
