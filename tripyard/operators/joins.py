"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; beyond it the join shuffles (and AQE
# may still pick a broadcast from runtime statistics).
BROADCAST_MAX_ROWS = 1_000_000
# Catalyst's size estimate of a plan (for file scans: bytes on disk) below
# which a side is small enough without counting it. Kept well under the
# broadcast limit because columnar files expand in memory.
BROADCAST_MAX_ESTIMATE_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when it has none."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` is small enough to broadcast to every task.

    First the optimizer's size estimate (no job is run); if that is not
    conclusive, a count that reads at most ``max_rows + 1`` rows, so the check
    is cheap for the small lookups it is meant for and bounded for anything else.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= BROADCAST_MAX_ESTIMATE_BYTES:
        return True
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_role(
    df: DataFrame, dim: DataFrame, key: str, dim_key: str, columns: dict[str, str], broadcast: bool = False
) -> DataFrame:
    """Left-join ``dim`` to ``df`` on ``df[key] = dim[dim_key]``, adding ``columns`` renamed.

    ``columns`` maps dimension column to output name. A NULL or unknown key
    gives NULLs; no row is dropped, and none repeats when the key is unique in
    ``dim``. ``broadcast`` should be set only for a dimension whose size was checked.
    """
    side = dim.select(F.col(dim_key).alias(f"__{key}_lookup"), *[F.col(c).alias(n) for c, n in columns.items()])
    if broadcast:
        side = F.broadcast(side)
    joined = df.join(side, df[key] == side[f"__{key}_lookup"], "left")
    return joined.drop(f"__{key}_lookup")
