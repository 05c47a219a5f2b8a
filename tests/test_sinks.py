"""Catalog load modes, quarantine split, and the period-file scan's missing-period report."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from tripyard.jobs.quarantine import REJECTED_ROWS_QUARANTINE_SQL, rejected_rows_quarantine, split_quarantine
from tripyard.sinks.catalog import LoadRefused, load_table
from tripyard.tables import Warehouse


def test_quarantine_matches_duckdb_and_reconciles(spark, sf_mid, scratch):
    out = rejected_rows_quarantine(spark, sf_mid, work_path=scratch)
    assert_same_rows(out, duckdb_rows(REJECTED_ROWS_QUARANTINE_SQL, sf_mid))
    gold = spark.read.parquet(f"{scratch}/gold/trips")
    current = Warehouse(spark, sf_mid).current()
    assert gold.count() + out.count() == current.count()


def test_quarantine_counts_per_period(spark, sf_small, scratch):
    counts = split_quarantine(spark, Warehouse(spark, sf_small).current(), f"{scratch}/g", f"{scratch}/q")
    bad = counts.where(F.col("input_rows") != F.col("kept_rows") + F.col("rejected_rows")).count()
    assert bad == 0


def test_quarantine_rerun_leaves_no_earlier_rows(spark, sf_small, scratch):
    current = Warehouse(spark, sf_small).current().where("year = 2021 and month = 3")
    paths = f"{scratch}/again/gold", f"{scratch}/again/quarantine"
    split_quarantine(spark, current, *paths)
    valid = current.where("trip_distance > 0 and total_amount > 0")
    split_quarantine(spark, valid, *paths)
    assert spark.read.parquet(paths[1]).count() == 0
    assert spark.read.parquet(paths[0]).count() == valid.count() > 0
    reports = spark.read.parquet(f"{paths[1]}_report").orderBy("reported_at").collect()
    assert [r.rejected_rows > 0 for r in reports] == [True, False]


def test_catalog_load_modes(spark, scratch):
    import uuid

    db = f"load_test_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, 2021, 3), (2, 2021, 4)], "trip_id long, year int, month int")
    first = load_table(spark, df, db, "facts", "append", database_location=f"{scratch}/db").first()
    assert (first.rows_before, first.rows_loaded, first.rows_after, first.status) == (0, 2, 2, "loaded")
    second = load_table(spark, df, db, "facts", "append").first()
    assert (second.rows_before, second.rows_loaded, second.rows_after) == (2, 2, 4)
    with pytest.raises(LoadRefused):
        load_table(spark, df, db, "facts", "if_empty")
    assert spark.table(f"{db}.facts").count() == 4
    replaced = load_table(spark, df, db, "facts", "replace").first()
    assert (replaced.rows_before, replaced.rows_after) == (4, 2)
    fresh = load_table(spark, df, db, "other", "if_empty").first()
    assert (fresh.rows_before, fresh.rows_after, fresh.status) == (0, 2, "loaded")
    spark.sql(f"DROP DATABASE {db} CASCADE")
