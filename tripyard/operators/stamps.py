"""Lineage and period stamps added to landing rows on their way into bronze."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import period_key, period_month, period_year


def stamp_lineage(df: DataFrame, source: Column | str, ingested_at: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` and ``source_file``.

    ``ingested_at`` defaults to ``current_timestamp()``, which Spark fixes once
    per query, so every row of a run shares one instant. ``source`` is a column
    (such as the row's landing file) or a literal path.
    """
    source_col = F.col(source) if isinstance(source, str) else source
    return df.withColumns(
        {
            "ingestion_timestamp": ingested_at if ingested_at is not None else F.current_timestamp(),
            "source_file": source_col.cast("string"),
        }
    )


def stamp_period(df: DataFrame, landing_file: str = "landing_file", subject: str = "trips") -> DataFrame:
    """Add integer ``year`` and ``month`` of the period named in each row's landing file.

    The pickup time plays no part: a late or stray row stays in its file's period.
    """
    return df.withColumns({"year": period_year(landing_file, subject), "month": period_month(landing_file, subject)})


def select_periods(df: DataFrame, periods: Iterable[tuple[int, int]]) -> DataFrame:
    """Keep rows whose integer (year, month) is one of ``periods``.

    One ``IN`` predicate over ``year * 100 + month``; on a layer partitioned by
    year and month it prunes partitions before any file is opened.
    """
    keys = sorted({int(y) * 100 + int(m) for y, m in periods})
    if not keys:
        return df.where(F.lit(False))
    return df.where(period_key().isin(keys))


def parse_period(text: str) -> tuple[int, int]:
    """'YYYY-MM' (or 'YYYY-M') to (year, month); months outside 1-12 are refused."""
    year, month = text.strip().split("-")
    y, m = int(year), int(month)
    if not (len(year) == 4 and 1 <= m <= 12):
        raise ValueError(f"not a period: {text!r}")
    return y, m


def month_range(first: str, last: str) -> list[tuple[int, int]]:
    """Every (year, month) from ``first`` to ``last`` inclusive, both 'YYYY-MM'."""
    y, m = parse_period(first)
    end = parse_period(last)
    out = []
    while (y, m) <= end:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
