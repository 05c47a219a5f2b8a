"""Drift of a month's values against the year before."""

from __future__ import annotations

from oracle import assert_same_rows, duckdb_rows

from tripyard.plans.drift import PERIOD_DRIFT_REPORT_SQL, period_drift_report, value_drift
from tripyard.schema import LANDING_SCHEMA


def test_matches_duckdb(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        expected = duckdb_rows(PERIOD_DRIFT_REPORT_SQL, folder)
        assert expected.rows
        assert_same_rows(period_drift_report(spark, folder), expected, rel=1e-7)


def test_drift_of_made_up_months(spark):
    """Half of a month's distances move above all earlier ones, and every flag changes."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA) + ", year int, month int"

    def row(distance, flag, year, month):
        values = {"trip_distance": distance, "store_and_fwd_flag": flag, "year": year, "month": month}
        return tuple(values.get(c) for c in [*LANDING_SCHEMA.names, "year", "month"])

    rows = [row(float(i), "N", 2023, 12) for i in range(4)] + [row(float(i + 2), "Y", 2024, 1) for i in range(4)] + [row(1.0, "N", 2025, 3)]
    got = {(r.year, r.month, r.column_name): (r.baseline_rows, r.drift) for r in value_drift(spark.createDataFrame(rows, schema)).collect()}
    assert got[2024, 1, "trip_distance"] == (4, 0.5)
    assert got[2024, 1, "store_and_fwd_flag"] == (4, 1.0)
    assert got[2024, 1, "fare_amount"] == (4, 0.0)
    assert got[2023, 12, "trip_distance"] == got[2025, 3, "VendorID"] == (0, None)
