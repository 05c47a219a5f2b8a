"""Profiles and row-level transforms against DuckDB over the same tables, on regular and odd rows."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows

from tripyard.plans import profile as P
from tripyard.plans import transforms as T

CASES = [
    (P.cleaned_row_count, P.CLEANED_ROW_COUNT_SQL),
    (P.rows_per_month, P.ROWS_PER_MONTH_SQL),
    (P.value_frequencies, P.VALUE_FREQUENCIES_SQL),
    (P.summary_stats, P.SUMMARY_STATS_SQL),
    (P.eda_profile, P.EDA_PROFILE_SQL),
    (P.table_count_reconciliation, P.TABLE_COUNT_RECONCILIATION_SQL),
    (P.empty_period_guard, P.EMPTY_PERIOD_GUARD_SQL),
    (T.decode_store_flag_values, T.DECODE_STORE_FLAG_SQL),
    (T.elapsed_seconds_rows, T.ELAPSED_SECONDS_SQL),
    (T.travel_time_text_rows, T.TRAVEL_TIME_TEXT_SQL),
    (T.coerce_numeric, T.COERCE_NUMERIC_SQL),
    (T.valid_trip_filter, T.VALID_TRIP_FILTER_SQL),
    (T.strict_trip_filter, T.STRICT_TRIP_FILTER_SQL),
    (T.dim_location_table, T.DIM_LOCATION_SQL),
    (T.fact_trip_projection, T.FACT_TRIP_PROJECTION_SQL),
    (T.stamp_period_rows, T.STAMP_PERIOD_SQL),
    (T.select_periods_rows, T.SELECT_PERIODS_SQL),
    (T.conform_landing_schemas, T.CONFORM_LANDING_SCHEMAS_SQL),
    (T.orphan_location_check, T.ORPHAN_LOCATION_CHECK_SQL),
    (T.primary_key_check, T.PRIMARY_KEY_CHECK_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), duckdb_rows(sql, sf_mid))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_rows(sql, odd_dir))


def test_preview_is_first_rows_in_column_order(spark, sf_mid):
    from tripyard.schema import LANDING_COLUMNS
    from tripyard.tables import Warehouse

    preview = [tuple(r) for r in P.preview_rows(spark, sf_mid, n=10).collect()]
    columns = LANDING_COLUMNS + ["year", "month"]
    everything = Warehouse(spark, sf_mid).current().select(*columns).toPandas()
    # A brute-force ordering in pandas: NULLs first, NaN after every number.
    expected = everything.sort_values(columns, na_position="first", kind="mergesort").head(10)
    assert len(preview) == 10
    assert [r[:2] for r in preview] == [tuple(r)[:2] for r in expected.itertuples(index=False)]


def test_stamp_lineage_shares_one_instant(spark, sf_small):
    import datetime as dt

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = T.stamp_lineage_rows(spark, sf_small)
    rows = out.select("ingestion_timestamp", "source_file").distinct().collect()
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    instants = {r[0] for r in rows}
    assert len(instants) == 1
    (instant,) = instants
    assert started - dt.timedelta(seconds=1) <= instant <= finished + dt.timedelta(seconds=1)
    assert out.count() == spark.read.parquet(f"{sf_small}/trip_records.parquet").count()
