"""The daily mart and the code dimension: results against DuckDB, and what a second load leaves alone."""

from __future__ import annotations

from oracle import assert_same_rows, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from tripyard.jobs.codes import CODES, TRIP_CODES_WITHOUT_KEY_SQL, load_coded_fact, trip_code_dimension
from tripyard.jobs.mart import DAILY_MART_REFRESH_SQL, daily_mart, daily_mart_refresh, refresh_daily_mart
from tripyard.operators.model import fact_columns
from tripyard.sinks.catalog import scratch_database
from tripyard.tables import Warehouse


def test_mart_matches_duckdb(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert_same_rows(daily_mart_refresh(spark, folder), duckdb_rows(DAILY_MART_REFRESH_SQL, folder))


def test_refresh_changes_only_new_deliveries(spark, sf_small):
    wh = Warehouse(spark, sf_small)
    files = wh.current_files().where("year >= 2022")
    name = f"{scratch_database(spark, 'mart')}.daily_revenue"
    periods = refresh_daily_mart(spark, wh.landing(), files.where("year = 2022"), name)
    assert periods and all(y == 2022 for y, _ in periods)
    before = spark_rows(daily_mart(spark, name))
    assert refresh_daily_mart(spark, wh.landing(), files.where("year = 2022"), name) == []
    assert_same_rows(daily_mart(spark, name), before)
    added = refresh_daily_mart(spark, wh.landing(), files, name)
    assert added and all(y > 2022 for y, _ in added)


def test_codes_match_duckdb(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        codes = trip_code_dimension(spark, folder).cache()
        assert codes.where("code_id is null").count() == 0 and codes.select("code_id").distinct().count() == codes.count()
        assert_same_rows(codes.drop("code_id"), duckdb_rows(TRIP_CODES_WITHOUT_KEY_SQL, folder))


def test_codes_keep_their_keys_and_lead_back(spark, sf_small):
    fact = fact_columns(Warehouse(spark, sf_small).gold()).where("year >= 2022").cache()
    database = scratch_database(spark, "codes")
    load_coded_fact(spark, fact.where("year = 2022 and payment_type = 1"), database)
    first = {tuple(r) for r in spark.table(f"{database}.trip_codes").collect()}
    for _ in range(2):
        load_coded_fact(spark, fact, database)
        codes = spark.table(f"{database}.trip_codes")
        assert first < {tuple(r) for r in codes.collect()}
        back = spark.table(f"{database}.coded_trips").join(codes, "code_id")
        counted = lambda rows: rows.groupBy(*CODES, "pickup_time", "year", "month").agg(F.count("*").alias("n"))
        assert_same_rows(counted(back), spark_rows(counted(fact)))
