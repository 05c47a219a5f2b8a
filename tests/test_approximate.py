"""Approximate reports within their error bounds of exact DuckDB answers; the borough pivot by hand."""

from __future__ import annotations

import bisect

import pytest
from oracle import duckdb_rows

from tripyard.plans import analytics as A
from tripyard.sources.landing import CURRENT_TRIPS_SQL


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return below <= q * n + slack * n and at_or_below >= q * n - slack * n


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_fare_quantiles_within_one_percent_of_rank(spark, request, folder):
    root = request.getfixturevalue(folder)
    fares = {}
    for y, m, f in duckdb_rows(CURRENT_TRIPS_SQL + "SELECT year, month, fare_amount FROM gold_trips", root).rows:
        fares.setdefault((y, m), [])
        if f is not None:
            fares[(y, m)].append(f)
    out = A.approx_fare_quantiles(spark, root).collect()
    assert {(r.year, r.month) for r in out} == set(fares)
    for r in out:
        values = sorted(fares[(r.year, r.month)])
        assert r.trips >= len(values)
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            assert _rank_ok(values, v, q), (r, q)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_distinct_routes_within_ten_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {
        (y, m): (t, d)
        for y, m, t, d in duckdb_rows(
            CURRENT_TRIPS_SQL
            + "SELECT year, month, count(*), count(DISTINCT (PULocationID, DOLocationID)) FILTER (WHERE DOLocationID IS NOT NULL) FROM gold_trips GROUP BY 1, 2",
            root,
        ).rows
    }
    out = A.approx_distinct_routes(spark, root).collect()
    assert {(r.year, r.month) for r in out} == set(exact)
    for r in out:
        trips, routes = exact[(r.year, r.month)]
        assert r.trips == trips
        assert abs(r.routes - routes) <= 0.1 * routes


def test_duration_median_within_one_percent_of_rank(spark, sf_mid):
    sql = CURRENT_TRIPS_SQL + """
    SELECT PULocationID, date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)
    FROM gold_trips WHERE tpep_dropoff_datetime IS NOT NULL"""
    durations = {}
    for z, s in duckdb_rows(sql, sf_mid).rows:
        durations.setdefault(z, []).append(s)
    out = A.approx_duration_median_by_zone(spark, sf_mid).collect()
    assert {r.pickup_location_id for r in out} == set(durations)
    for r in out:
        values = sorted(durations[r.pickup_location_id])
        assert r.trips == len(values)
        assert _rank_ok(values, r.median_seconds, 0.5)


def test_borough_pivot_counts(spark, sf_mid):
    out = A.borough_od_pivot(spark, sf_mid)
    boroughs = [r[0] for r in duckdb_rows("SELECT DISTINCT Borough FROM zone_lookup", sf_mid).rows]
    names = sorted({"to_" + b.lower().replace(" ", "_").replace("/", "_") for b in boroughs})
    assert out.columns == ["pickup_borough"] + names + ["to_unmatched"]
    sql = CURRENT_TRIPS_SQL + """
    SELECT p.borough, CASE WHEN d.borough IS NULL THEN 'to_unmatched'
           ELSE 'to_' || replace(replace(lower(d.borough), ' ', '_'), '/', '_') END, count(*)
    FROM gold_trips g LEFT JOIN zones p ON p.location_id = g.PULocationID
    LEFT JOIN zones d ON d.location_id = g.DOLocationID GROUP BY 1, 2"""
    exact = {(p, c): n for p, c, n in duckdb_rows(sql, sf_mid).rows}
    for row in out.collect():
        for c in names + ["to_unmatched"]:
            assert row[c] == exact.get((row.pickup_borough, c), 0)
    assert {r.pickup_borough for r in out.collect()} == {p for p, _ in exact}
