"""Column expressions over trip rows.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer allows (plain comparisons on
stored columns land in the Parquet reader's pushed filters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400



def period_in_file_name(subject: str = "trips") -> str:
    """Pattern of a landing file's name, ``<subject>_YYYY-MM.parquet``; its period is that YYYY-MM."""
    return subject + r"_(\d{4})-(\d{1,2})\.parquet$"


PERIOD_IN_FILE_NAME = period_in_file_name()


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_trip(distance: str | Column = "trip_distance", total: str | Column = "total_amount") -> Column:
    """Gold cleaning rule: distance and total both above zero.

    NULL fails (the comparison is NULL); NaN passes because Spark orders NaN
    above every number. The result is NULL-free so it can be counted or negated.
    """
    return F.coalesce((_c(distance) > 0) & (_c(total) > 0), F.lit(False))


def is_strict_trip(
    distance: str | Column = "trip_distance",
    total: str | Column = "total_amount",
    passengers: str | Column = "passenger_count",
) -> Column:
    """Profiling rule: the gold rule plus a positive passenger count (NULL fails)."""
    return is_valid_trip(distance, total) & F.coalesce(_c(passengers) > 0, F.lit(False))


def decode_store_flag(flag: str | Column = "store_and_fwd_flag") -> Column:
    """Exact-match decode: 'Y' is true, 'N' is false, anything else (and NULL) is NULL.

    Not ``cast("boolean")``, which would also accept 'y', 'true', '1' and so on.
    """
    flag = _c(flag)
    return F.when(flag == "Y", F.lit(True)).when(flag == "N", F.lit(False))


def elapsed_seconds(
    start: str | Column = "tpep_pickup_datetime", end: str | Column = "tpep_dropoff_datetime"
) -> Column:
    """Signed whole seconds from start to end, fractions truncated toward zero.

    Both ends are wall-clock (TIMESTAMP_NTZ) values, so no time zone or
    daylight-saving shift applies. NULL when either end is NULL.
    """
    return F.timestamp_diff("SECOND", _c(start), _c(end)).cast("bigint")


def clock_text(seconds: str | Column) -> Column:
    """HH:MM:SS of ``abs(seconds) % 86400``: sign and whole days are dropped.

    NULL stays NULL (``format_string`` alone would print the text 'null').
    """
    s = F.abs(_c(seconds)) % SECONDS_PER_DAY
    text = F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))
    return F.when(s.isNotNull(), text)


def travel_time_text(
    start: str | Column = "tpep_pickup_datetime", end: str | Column = "tpep_dropoff_datetime"
) -> Column:
    """The clock text gold stores as ``total_time_travel``."""
    return clock_text(elapsed_seconds(start, end))


def truncate_to_int(col: str | Column, lenient: bool = False) -> Column:
    """Cast a drifted count or code to int, truncating toward zero.

    Strict by default: under ANSI mode a NaN or out-of-range value fails the job.
    ``lenient=True`` turns such values into NULL instead.
    """
    col = _c(col)
    return col.try_cast("int") if lenient else col.cast("int")


def period_year(landing_file: str | Column = "landing_file", subject: str = "trips") -> Column:
    """Year of the period named in a landing file's name (not of any pickup time)."""
    return F.regexp_extract(_c(landing_file), period_in_file_name(subject), 1).try_cast("int")


def period_month(landing_file: str | Column = "landing_file", subject: str = "trips") -> Column:
    """Month of the period named in a landing file's name, as an integer (01 is 1)."""
    return F.regexp_extract(_c(landing_file), period_in_file_name(subject), 2).try_cast("int")


def period_key(year: str | Column = "year", month: str | Column = "month") -> Column:
    """A period as one comparable integer, ``yyyymm``."""
    return _c(year) * 100 + _c(month)
