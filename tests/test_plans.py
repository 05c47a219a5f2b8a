"""Physical plans: filters reach the scan, periods prune partitions, lookups broadcast, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
from tripyard.plans import analytics, profile, transforms
from tripyard.tables import Warehouse


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_filters_are_pushed_to_the_scan(spark, sf_small):
    plan = _plan(transforms.valid_trip_filter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(total_amount), GreaterThan(trip_distance,0.0), GreaterThan(total_amount,0.0)]" in plan


def test_flagship_broadcasts_lookups_and_prunes_columns(spark, sf_small):
    df = analytics.revenue_by_period_borough(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tip_amount" in line]
    assert len(schemas) == 2
    # Columns the report does not use are never read.
    assert all("congestion_surcharge" not in s and "tolls_amount" not in s for s in schemas)


def test_trip_scan_is_not_burdened_with_period_parsing(spark, sf_small):
    plan = _plan(Warehouse(spark, sf_small).current())
    conditions = [line for line in plan.splitlines() if line.startswith("Condition") and "landing_file" in line]
    assert conditions and all("regexp_extract" not in c for c in conditions)


def test_no_python_in_any_report(spark, sf_small):
    for job in (profile.eda_profile, transforms.trip_surrogate_key, analytics.star_lookup_trips):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "EvalPython" not in plan
