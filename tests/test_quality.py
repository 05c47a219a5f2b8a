"""Data-quality reports against DuckDB over the same tables, on regular and odd rows."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows

from tripyard.plans import quality as Q

CASES = [
    (Q.late_row_report, Q.LATE_ROW_REPORT_SQL),
    (Q.duplicate_row_report, Q.DUPLICATE_ROW_REPORT_SQL),
    (Q.period_quality_scorecard, Q.PERIOD_QUALITY_SCORECARD_SQL),
    (Q.duration_anomalies, Q.DURATION_ANOMALIES_SQL),
    (Q.speed_outliers, Q.SPEED_OUTLIERS_SQL),
    (Q.period_reconciliation, Q.PERIOD_RECONCILIATION_SQL),
    (Q.serving_gold_diff, Q.SERVING_GOLD_DIFF_SQL),
    (Q.serving_duplicate_report, Q.SERVING_DUPLICATE_REPORT_SQL),
    (Q.redelivery_latest_wins, Q.REDELIVERY_LATEST_WINS_SQL),
]
IDS = [q.__name__ for q, _ in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), duckdb_rows(sql, sf_mid))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_rows(sql, odd_dir))
