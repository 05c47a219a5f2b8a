"""Fleet peaks, rebuild plans and served versions against DuckDB and plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import assert_same_rows, duckdb_rows

from tripyard.plans.fleet import FLEET_PEAK_DEMAND_SQL, fleet_peak_demand, peak_under_way
from tripyard.plans.history import PERIOD_REBUILD_PLAN_SQL, period_rebuild_plan, rebuild_plan, served_version_history, served_versions
from tripyard.tables import Warehouse

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("job,sql", [(fleet_peak_demand, FLEET_PEAK_DEMAND_SQL), (period_rebuild_plan, PERIOD_REBUILD_PLAN_SQL)], ids=["fleet", "plan"])
def test_jobs_match_duckdb(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert_same_rows(job(spark, folder), duckdb_rows(sql, folder))


def test_peaks_match_a_plain_sweep(spark):
    """Trips that meet at the same instants, over midnight, over whole days, reversed and open ones."""
    rng = random.Random(1)
    minutes = lambda most: dt.timedelta(minutes=10 * rng.randrange(most))
    rows = [(a := START + minutes(900), a + minutes(60)) for _ in range(150)]
    rows += [(START, START + dt.timedelta(days=4)), (START + dt.timedelta(days=1), START + dt.timedelta(days=2)), (START, None), (START, START)] + rows[:5]
    rows += [(START + dt.timedelta(days=20, hours=23), START + dt.timedelta(days=21)), (START + dt.timedelta(days=21, hours=5), START + dt.timedelta(days=21, hours=6))]
    got = {r.trip_date: (r.trips, r.peak_trips, r.peak_at) for r in peak_under_way(spark.createDataFrame(rows, "begun_at timestamp_ntz, ended_at timestamp_ntz")).collect()}
    whole = [(a, b) for a, b in rows if b and b > a]
    expected = {}
    for day in {a.date() for a, _ in whole}:
        midnight = dt.datetime.combine(day, dt.time())
        instants = sorted({midnight, *(t for trip in whole for t in trip if t.date() == day)})
        busy = [sum(a <= t < b for a, b in whole) for t in instants]
        expected[day] = (sum(a.date() == day for a, _ in whole), max(busy), instants[busy.index(max(busy))])
    assert got == expected


def _made_up_log(rng):
    """Deliveries and runs at few distinct times, so that many fall together, with malformed arguments between."""
    at = lambda: START + dt.timedelta(hours=rng.randrange(12))
    files = [(2024, rng.randrange(1, 5), f"f{rng.randrange(100)}", at()) for _ in range(14)]
    files = list({(y, m, f): (y, m, f, t) for y, m, f, t in files}.values())
    args = ["2024-1", " 2024-02 , 2024-01,", "2024-1,2024-01", "2024-13", "2024-1,oops", None, "", "2024-03", "2024-4, 2024-3", "2024-1\n", "12024-1"]
    runs = [(i, rng.choice(["bronze", "gold", "publish", "other"]), rng.choice(args), at()) for i in range(120)]
    return files, runs


def _named(argument):
    pieces = [p.strip(" ") for p in (argument or "").split(",") if p.strip(" ")]
    known = {f"2024-{z}{m}": (2024, m) for m in range(1, 10) for z in ("", "0")}
    return {known[p] for p in pieces} if all(p in known for p in pieces) else set()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plan_and_versions_match_a_plain_replay(spark, seed):
    rng = random.Random(seed)
    files, runs = _made_up_log(rng)
    log = spark.createDataFrame(runs, "run_id long, job string, months_arg string, submitted_at timestamp")
    utc = lambda t: t and t.replace(tzinfo=None)

    current = {(y, m): max((t, f) for a, b, f, t in files if (a, b) == (y, m)) for y, m, *_ in files}
    rows = [(y, m, f, t) for (y, m), (t, f) in current.items()]
    got = {(r.year, r.month): tuple(map(utc, r[4:7])) + (r.next_job,) for r in rebuild_plan(spark.createDataFrame(rows, "year int, month int, current_file string, delivered_at timestamp"), log).collect()}
    for period, (since, _) in current.items():
        times, due = [], "none"
        for job in ("bronze", "gold", "publish"):
            since = since and min((t for _, j, arg, t in runs if j == job and period in _named(arg) and t >= since), default=None)
            due = job if since is None and due == "none" else due
            times.append(since)
        assert got[period] == (*times, due)

    expected = {}
    for period in current:
        events = [(t, 0, f, None, None) for y, m, f, t in files if (y, m) == period] + [(t, 1, "", i, j) for i, j, arg, t in runs if period in _named(arg)]
        state = {"bronze": None, "gold": None, "publish": None}
        latest = last = None
        for t, _, f, run, job in sorted(events, key=lambda e: (e[0], e[1], e[3] or 0, e[2])):
            source = {"bronze": latest, "gold": state["bronze"], "publish": state["gold"]}
            if job is None:
                latest = f
            elif source.get(job):
                state[job] = source[job]
            if job == "publish" and state["publish"] not in (None, last):
                if last:
                    expected[(*period, last)][2] = t
                last = state["publish"]
                expected[(*period, last)] = [run, t, None]
    table = spark.createDataFrame(files, "year int, month int, landing_file string, delivered_at timestamp")
    versions = served_versions(table, log).collect()
    assert {tuple(r)[:3]: [r.run_id, utc(r.served_from), utc(r.served_until)] for r in versions} == expected and expected


def test_served_versions_of_the_warehouse_are_its_files(spark, sf_mid):
    rows = served_version_history(spark, sf_mid).collect()
    files = {r.landing_file for r in Warehouse(spark, sf_mid).landing().select("landing_file").distinct().collect()}
    assert rows and {r.served_file for r in rows} <= files
    assert all(r.served_until is None or r.served_from <= r.served_until for r in rows)
