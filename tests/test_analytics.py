"""Analytic reports against DuckDB over the same tables, on regular and odd rows."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_rows

from tripyard.plans import analytics as A

CASES = [
    (A.revenue_by_period_borough, A.REVENUE_BY_PERIOD_BOROUGH_SQL),
    (A.star_lookup_trips, A.STAR_LOOKUP_SQL),
    (A.zone_pair_flows, A.ZONE_PAIR_FLOWS_SQL),
    (A.hourly_demand_by_zone, A.HOURLY_DEMAND_BY_ZONE_SQL),
    (A.tip_rate_by_payment, A.TIP_RATE_BY_PAYMENT_SQL),
    (A.fare_per_mile_by_rate, A.FARE_PER_MILE_BY_RATE_SQL),
    (A.airport_trip_share, A.AIRPORT_TRIP_SHARE_SQL),
    (A.vendor_monthly_kpis, A.VENDOR_MONTHLY_KPIS_SQL),
    (A.top_pickup_zones_monthly, A.TOP_PICKUP_ZONES_MONTHLY_SQL),
    (A.top_routes, A.TOP_ROUTES_SQL),
    (A.rolling_daily_trips, A.ROLLING_DAILY_TRIPS_SQL),
    (A.revenue_rollup, A.REVENUE_ROLLUP_SQL),
    (A.surcharge_breakdown, A.SURCHARGE_BREAKDOWN_SQL),
    (A.refund_void_report, A.REFUND_VOID_REPORT_SQL),
    (A.month_over_month_growth, A.MONTH_OVER_MONTH_GROWTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), duckdb_rows(sql, sf_mid))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_rows(sql, odd_dir))
