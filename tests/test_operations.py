"""Operational reports against DuckDB over the same tables, and the schema drift report by hand."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows

from tripyard.plans import operations as O

CASES = [
    (O.landing_fetch_audit, O.LANDING_FETCH_AUDIT_SQL),
    (O.parse_period_args, O.PARSE_PERIOD_ARGS_SQL),
    (O.run_request_audit, O.RUN_REQUEST_AUDIT_SQL),
    (O.ingest_latency, O.INGEST_LATENCY_SQL),
    (O.storage_usage_by_layer, O.STORAGE_USAGE_BY_LAYER_SQL),
    (O.retention_expiry, O.RETENTION_EXPIRY_SQL),
    (O.landing_audit, O.LANDING_AUDIT_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), duckdb_rows(sql, sf_mid))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_rows(sql, odd_dir))


def test_schema_drift_report(spark, sf_small):
    rows = {(r.table_name, r.column_name, r.target_name): r for r in O.schema_drift_report(spark, sf_small).collect()}
    assert rows[("trip_records", "VendorID", "VendorID")].action == "same"
    assert rows[("trip_records_old", "VendorID", "VendorID")].action == "cast"
    assert rows[("trip_records_old", "VendorID", "VendorID")].source_type == "int"
    cs = rows[("trip_records_old", "Congestion_Surcharge", "congestion_surcharge")]
    assert (cs.action, cs.source_type, cs.target_type) == ("rename", "double", "double")
    assert rows[("trip_records_old", None, "airport_fee")].action == "missing"
    assert rows[("trip_records", "landing_file", None)].action == "extra"
    assert len([r for r in rows.values() if r.table_name == "trip_records"]) == 21
    assert len([r for r in rows.values() if r.table_name == "trip_records_old"]) == 21


def test_parse_period_args_edge_tokens(spark):
    # Made-up run arguments covering spaces, empties, bad months and repeats.
    runs = spark.createDataFrame(
        [(1, "bronze", " 2021-3, 2021-03 ,,2021-13,03/2021 "), (2, "gold", None), (3, "gold", " , "), (4, "gold", "2021-03x")],
        "run_id long, job string, months_arg string",
    )
    out = {(r.run_id, r.position): r for r in O._tokens(runs).collect()}
    assert (out[(1, 1)].token, out[(1, 1)].year, out[(1, 1)].month, out[(1, 1)].valid) == ("2021-3", 2021, 3, True)
    assert out[(1, 2)].token == "2021-03" and out[(1, 2)].valid
    assert not out[(1, 3)].valid and out[(1, 3)].year is None
    assert not out[(1, 4)].valid
    assert out[(2, 0)].token is None and out[(3, 0)].token is None
    assert not out[(4, 1)].valid
