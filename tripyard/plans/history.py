"""What the job log and the deliveries say together: what to run next, and what was served when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.plans.operations import TOKENS_SQL
from tripyard.schema import FILE_MODIFIED_AT, LANDING_FILE
from tripyard.session import checkpoint_dir
from tripyard.sources.landing import CURRENT_TRIPS_SQL, current_files, delivered_files
from tripyard.tables import Warehouse

_PERIOD = "^[0-9]{4}-(0?[1-9]|1[0-2])\\z"
STAGES = {"bronze": "ingested_at", "gold": "built_at", "publish": "published_at"}


def period_runs(runs: DataFrame) -> DataFrame:
    """run_id, job, submitted_at and each period (year, month) that a run names, once.

    Only runs whose whole ``months_arg`` is well formed count: pieces between commas, trimmed of spaces, empty ones dropped.
    """
    pieces = F.filter(F.transform(F.split("months_arg", ","), lambda p: F.trim(p)), lambda p: p != "")
    sound = runs.withColumn("pieces", pieces).where((F.size("pieces") > 0) & F.forall("pieces", lambda p: p.rlike(_PERIOD)))
    period = lambda p: F.struct(F.substring(p, 1, 4).cast("int").alias("year"), F.split(p, "-")[1].cast("int").alias("month"))
    return sound.select("run_id", "job", "submitted_at", F.explode(F.array_distinct(F.transform("pieces", period))).alias("period")).select(
        "run_id", "job", "submitted_at", "period.*"
    )


def rebuild_plan(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per current landing file, the first run of each stage since the stage before it, and the job to run next.

    ``files`` has at most one row per period (year, month, current_file, delivered_at), so it can be
    sent to the run log, of which only the earliest fitting time per period is shuffled.
    """
    checkpoint_dir(runs.sparkSession)
    named = period_runs(runs)
    plan, since = files, "delivered_at"
    for job, reached in STAGES.items():
        after = F.broadcast(plan.select("year", "month", F.col(since).alias("since")))
        fitting = named.where(F.col("job") == job).join(after, ["year", "month"]).where("submitted_at >= since")
        first = fitting.groupBy("year", "month").agg(F.min("submitted_at").alias(reached))
        plan, since = plan.join(first, ["year", "month"], "left").checkpoint(), reached
    due = F.coalesce(*(F.when(F.col(reached).isNull(), job) for job, reached in STAGES.items()), F.lit("none"))
    return plan.select("year", "month", "current_file", "delivered_at", *STAGES.values(), due.alias("next_job"))


def period_rebuild_plan(spark: SparkSession, root: str) -> DataFrame:
    """When each period's current landing file was ingested, built and published, and the job it needs next."""
    wh = Warehouse(spark, root)
    files = current_files(wh.landing()).select("year", "month", F.col(LANDING_FILE).alias("current_file"), "delivered_at")
    return rebuild_plan(files, wh.table("run_requests"))


def served_versions(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Which file of each period the warehouse served, from when to when, and the run that first served it.

    ``files`` has year, month, landing_file and delivered_at of every delivery. A period's deliveries and runs
    are put in order of time (deliveries first, then runs by id; of files delivered together the greater name is
    later). Bronze then holds the latest file so far, gold what bronze held, and the
    warehouse what gold held, each as of the stage's last run: three running values over one sort.
    """
    deliveries = files.select("year", "month", F.col("delivered_at").alias("at"), F.lit(0).alias("rank"), F.col(LANDING_FILE).alias("file"))
    events = deliveries.unionByName(period_runs(runs).select("year", "month", F.col("submitted_at").alias("at"), F.lit(1).alias("rank"), "run_id", "job"), allowMissingColumns=True)
    so_far = Window.partitionBy("year", "month").orderBy("at", "rank", "run_id", "file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("held", F.last("file", ignorenulls=True).over(so_far))
    for job in STAGES:
        events = events.withColumn("held", F.last(F.when(F.col("job") == job, F.col("held")), ignorenulls=True).over(so_far))
    served = events.where("job = 'publish' and held is not null").groupBy("year", "month", F.col("held").alias("served_file"))
    first = served.agg(F.min(F.struct("at", "run_id")).alias("first"))
    following = Window.partitionBy("year", "month").orderBy("first")
    return first.select("year", "month", "served_file", "first.run_id", F.col("first.at").alias("served_from"), F.lead("first.at").over(following).alias("served_until"))


def served_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Which version of each period's landing file the warehouse served, and from when to when."""
    wh = Warehouse(spark, root)
    files = delivered_files(wh.landing().select(LANDING_FILE, FILE_MODIFIED_AT)).where(F.col("month").between(1, 12))
    return served_versions(files, wh.table("run_requests"))


_RUNS_SQL = TOKENS_SQL.replace("WITH runs", "runs", 1) + """,
sound AS (SELECT run_id FROM typed GROUP BY run_id HAVING bool_and(valid) AND max(position) > 0),
named AS (SELECT DISTINCT q.run_id, q.job, q.submitted_at, t.year, t.month
          FROM typed t JOIN sound USING (run_id) JOIN run_requests q USING (run_id))
"""

PERIOD_REBUILD_PLAN_SQL = CURRENT_TRIPS_SQL + "," + _RUNS_SQL + """,
a AS (SELECT f.*, (SELECT min(submitted_at) FROM named n WHERE job = 'bronze' AND n.year = f.year AND n.month = f.month AND submitted_at >= f.delivered_at) AS ingested_at FROM current_files f),
b AS (SELECT a.*, (SELECT min(submitted_at) FROM named n WHERE job = 'gold' AND n.year = a.year AND n.month = a.month AND submitted_at >= a.ingested_at) AS built_at FROM a),
c AS (SELECT b.*, (SELECT min(submitted_at) FROM named n WHERE job = 'publish' AND n.year = b.year AND n.month = b.month AND submitted_at >= b.built_at) AS published_at FROM b)
SELECT year, month, landing_file AS current_file, delivered_at, ingested_at, built_at, published_at,
       CASE WHEN ingested_at IS NULL THEN 'bronze' WHEN built_at IS NULL THEN 'gold' WHEN published_at IS NULL THEN 'publish' ELSE 'none' END AS next_job
FROM c
"""
