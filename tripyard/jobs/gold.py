"""Gold build: clean, decode and derive bronze rows into ``fact_trip``; refresh ``dim_location``.

Per requested period, one small aggregate over bronze decides the action:
'skipped' when bronze has no rows (gold left alone), 'cleared' when it has
rows but none valid (its gold partition is emptied), 'built' otherwise. All
built periods are written in one dynamic partition overwrite; keys come from
``with_trip_id``, so a rebuilt period gets the same keys and other periods
keep theirs. The dimension is written whole on every run, even when no
period has rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.trips import is_valid_trip
from tripyard.operators.stamps import select_periods
from tripyard.jobs.bronze import ingest_bronze
from tripyard.schema import FACT_COLUMNS
from tripyard.session import scratch_path
from tripyard.sinks.files import append_report, clear_partitions, overwrite_partitions, overwrite_snapshot
from tripyard.subjects import TRIPS, Subject
from tripyard.tables import Warehouse


def period_actions(
    spark: SparkSession, bronze: DataFrame, periods: list[tuple[int, int]] | None, valid: Callable[[], Column] = is_valid_trip
) -> DataFrame:
    """Per requested period (default: every period in bronze): bronze rows, valid rows and the gold action.

    One aggregation over bronze, pruned to the requested partitions.
    """
    selected = bronze if periods is None else select_periods(bronze, periods)
    counts = selected.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count(F.when(valid(), 1)).alias("valid_rows")
    )
    joined = counts
    if periods is not None:
        req = spark.createDataFrame(sorted({(int(y), int(m)) for y, m in periods}), "year int, month int")
        joined = req.join(counts, ["year", "month"], "left")
    bronze_rows = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    valid_rows = F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint")
    action = F.when(bronze_rows == 0, "skipped").when(valid_rows == 0, "cleared").otherwise("built")
    return joined.select(
        "year", "month", bronze_rows.alias("bronze_rows"), valid_rows.alias("valid_rows"), action.alias("action")
    )


def build_gold(
    spark: SparkSession,
    bronze_path: str,
    dimension: DataFrame,
    fact_path: str,
    dim_path: str,
    periods: list[tuple[int, int]] | None = None,
    subject: Subject = TRIPS,
) -> DataFrame:
    """Build gold of ``subject`` for ``periods`` (default: every period in bronze); return the per-period actions.

    The actions (one row per period) are decided on the driver; built periods
    are written in one dynamic partition overwrite, cleared ones emptied.
    They are also added to the reports in ``<fact_path>_report``.
    """
    bronze = spark.read.parquet(bronze_path)
    actions = spark.createDataFrame(period_actions(spark, bronze, periods, subject.valid).collect(), ACTIONS_SCHEMA)
    decided = {(r["year"], r["month"]): r["action"] for r in actions.collect()}
    built = [p for p, a in decided.items() if a == "built"]
    cleared = [p for p, a in decided.items() if a == "cleared"]
    if built:
        overwrite_partitions(subject.fact(select_periods(bronze, built)), fact_path)
    if cleared:
        clear_partitions(spark, spark.createDataFrame([], subject.fact(bronze).schema), fact_path, cleared)
    overwrite_snapshot(subject.dimension(dimension), dim_path)
    append_report(actions, f"{fact_path.rstrip('/')}_report")
    return actions


ACTIONS_SCHEMA = "year int, month int, bronze_rows bigint, valid_rows bigint, action string"


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def gold_build(spark: SparkSession, root: str, work_path: str | None = None) -> DataFrame:
    """Full build from the warehouse's landing tables: bronze, then gold; returns ``fact_trip`` read back."""
    work = work_path or scratch_path(spark, "warehouse")
    wh = Warehouse(spark, root)
    ingest_bronze(spark, wh.landing(), f"{work}/bronze/trip_data")
    build_gold(spark, f"{work}/bronze/trip_data", wh.zones(), f"{work}/gold/fact_trip", f"{work}/gold/dim_location")
    return read_fact(spark, f"{work}/gold/fact_trip")


def _fact_rows_sql() -> str:
    from tripyard.plans.transforms import FACT_COLUMNS_SQL
    from tripyard.sources.landing import CURRENT_TRIPS_SQL

    return CURRENT_TRIPS_SQL + f"SELECT {FACT_COLUMNS_SQL} FROM gold_trips"


# DuckDB text of the fact rows gold holds, every column but the key (whose values are open).
FACT_TRIP_WITHOUT_KEY_SQL = _fact_rows_sql()
