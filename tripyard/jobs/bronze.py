"""Bronze ingest: each requested period's current landing delivery, conformed, stamped and partitioned.

Bronze holds the 19 landing columns in the declared schema, the lineage pair
(``ingestion_timestamp``, ``source_file``) and integer ``year`` and ``month``
partitions of the file's period. All requested periods go out in one write;
should that write fail, each period is retried on its own so one bad period
does not stop the others. Re-running replaces only the requested periods.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.stamps import select_periods, stamp_lineage, stamp_period
from tripyard.schema import LANDING_COLUMNS, LANDING_FILE
from tripyard.session import scratch_path
from tripyard.sinks.files import append_report, overwrite_partitions
from tripyard.sources.files import footer_layouts, latest_files, read_by_layout, relative_name, unused_files
from tripyard.sources.landing import current_files, with_file_period
from tripyard.subjects import TRIPS, Subject
from tripyard.tables import Warehouse

log = logging.getLogger(__name__)

STAMPS = ["ingestion_timestamp", "source_file", "year", "month"]
BRONZE_COLUMNS = LANDING_COLUMNS + STAMPS


Period = tuple[int, int]


def _written(write: Callable[[list[Period]], None], periods: list[Period]) -> dict[Period, str]:
    """Write all ``periods`` at once or, should that fail, each on its own; the causes of those that failed."""
    if not periods:
        return {}
    try:
        write(periods)
        return {}
    except Exception:
        log.exception("Ingest of %d periods failed; each is tried on its own", len(periods))
    causes = {}
    for period in periods:
        try:
            write([period])
        except Exception as error:
            log.exception("Ingest of %d-%02d failed", *period)
            causes[period] = f"{type(error).__name__}: {error}"[:1000]
    return causes


def _reported(spark: SparkSession, requested: list[Period], files: dict[Period, tuple[str, int]], causes: dict[Period, str], bronze_path: str) -> DataFrame:
    """One status row per requested period, added to the reports beside bronze; ``files`` has name and rows by period."""
    rows = []
    for period in requested:
        name, count = files.get(period, (None, 0))
        status = "failed" if period in causes else "ingested" if count else "missing"
        if status == "missing":
            log.warning("No landing file with rows for %d-%02d", *period)
        rows.append((*period, name, count, status, causes.get(period)))
    report = spark.createDataFrame(rows, "year int, month int, source_file string, rows bigint, status string, cause string")
    append_report(report, f"{bronze_path.rstrip('/')}_report")
    return report


def ingest_bronze(
    spark: SparkSession,
    landing: DataFrame,
    bronze_path: str,
    periods: list[tuple[int, int]] | None = None,
    started_at: dt.datetime | None = None,
) -> DataFrame:
    """Ingest the current delivery of each requested period into ``bronze_path``.

    ``landing`` is conformed landing rows with ``landing_file`` and
    ``file_modified_at``. ``periods`` defaults to every period delivered.
    Returns one status row per requested period: 'ingested', 'missing' (no
    non-empty file) or 'failed' with the cause, and adds them to the reports in
    ``<bronze_path>_report``. The driver sees one row per period; the scan is
    filtered by the names of the requested periods' files.
    """
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    current = current_files(landing)
    files = {(r["year"], r["month"]): (r[LANDING_FILE], r["rows"]) for r in current.collect()}
    requested = sorted(files if periods is None else {(int(y), int(m)) for y, m in periods})

    def write(chosen: list[Period]) -> None:
        names = [files[p][0] for p in chosen if p in files]
        rows = with_file_period(landing.where(F.col(LANDING_FILE).isin(names)), select_periods(current, chosen))
        overwrite_partitions(_stamped(rows, started_at), bronze_path)

    return _reported(spark, requested, files, _written(write, requested), bronze_path)


def _stamped(rows: DataFrame, started_at: dt.datetime, subject: Subject = TRIPS) -> DataFrame:
    return stamp_lineage(rows, LANDING_FILE, F.lit(started_at).cast("timestamp")).select(*subject.landing.names, *STAMPS)


def ingest_landing_folder(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    periods: list[tuple[int, int]],
    started_at: dt.datetime | None = None,
    rebase_mode: str | None = None,
    subject: Subject = TRIPS,
) -> DataFrame:
    """Ingest the current landing file of each requested period of ``subject`` under ``landing_root`` into ``bronze_path``.

    Only those files are opened, each read with its own layout; ``rebase_mode`` is
    that of ``read_landing``. Returns and reports statuses as ``ingest_bronze``
    does. Empty files and files without a period change nothing; they are logged
    and added to ``<bronze_path>_unused_files``.
    """
    started_at = started_at or dt.datetime.now(dt.timezone.utc)
    requested = sorted({(int(y), int(m)) for y, m in periods})
    found = {(r["year"], r["month"]): r for r in select_periods(latest_files(spark, landing_root, subject.name), requested).collect()}
    files: dict[Period, tuple[str, int]] = {}

    def write(chosen: list[Period]) -> None:
        paths = {found[p]["path"]: p for p in chosen}
        footers = footer_layouts(spark.createDataFrame([(p,) for p in paths], "path string")).collect()
        rows = read_by_layout(spark, [(r["path"], r["layout"]) for r in footers], rebase_mode, subject.landing)
        named = rows.withColumn(LANDING_FILE, relative_name(F.col("_path"), landing_root))
        overwrite_partitions(_stamped(stamp_period(named, subject=subject.name), started_at, subject), bronze_path)
        files.update({paths[r["path"]]: (found[paths[r["path"]]]["source_file"], r["rows"]) for r in footers})

    causes = _written(write, sorted(found))
    files.update({p: (found[p]["source_file"], 0) for p in causes})
    unused = unused_files(spark, landing_root, subject.name)
    append_report(unused, f"{bronze_path.rstrip('/')}_unused_files")
    for row in unused.collect():
        log.warning("Landing file %s is not used: %s", row["path"], row["reason"])
    return _reported(spark, requested, files, causes, bronze_path)


def read_bronze(spark: SparkSession, bronze_path: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Read bronze back; ``year`` and ``month`` come from the partition folders and prune the scan."""
    df = spark.read.parquet(bronze_path)
    if periods is not None:
        df = select_periods(df, periods)
    return df.select(*BRONZE_COLUMNS)


def bronze_ingest(
    spark: SparkSession, root: str, periods: list[tuple[int, int]] | None = None, bronze_path: str | None = None
) -> DataFrame:
    """Ingest the warehouse's landing tables into bronze and return bronze as read back.

    ``bronze_path`` defaults to a new folder under the session's shared
    checkpoint folder.
    """
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    ingest_bronze(spark, Warehouse(spark, root).landing(), bronze_path, periods)
    return read_bronze(spark, bronze_path, periods)
