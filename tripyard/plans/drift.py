"""How far each month's values depart from those of the year before, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.schema import AMOUNT_COLUMNS
from tripyard.sources.landing import CURRENT_TRIPS_SQL
from tripyard.tables import Warehouse

MEASURES = ["trip_distance", *AMOUNT_COLUMNS]
CATEGORIES = ["VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type"]
#: A running sum over a column's values is taken in so many ranges of about equal weight.
RANGES = 64


def _value_counts(rows: DataFrame) -> DataFrame:
    """column_name, number, label, period (months since year 0) and n: how often a month holds a value of a column."""
    entry = lambda name, number, label: F.struct(F.lit(name).alias("column_name"), number.cast("double").alias("number"), label.cast("string").alias("label"))
    nothing = F.lit(None)
    entries = [entry(c, F.col(c), nothing) for c in MEASURES] + [entry(c, nothing, F.col(c)) for c in CATEGORIES]
    facts = rows.select((F.col("year") * 12 + F.col("month") - 1).alias("period"), F.explode(F.array(*entries)).alias("e"))
    return facts.groupBy("e.column_name", "e.number", "e.label", "period").agg(F.count("*").alias("n"))


def _against_baseline(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``counts`` with the difference between a value's share of a month and of the twelve months before it.

    A month's count also goes to the twelve months after it, as part of their baseline, so a value gives
    at most thirteen rows per month whatever the number of trips. ``totals`` has one row per month.
    """
    spread = counts.select("column_name", "number", "label", "n", F.col("period").alias("held_in"), F.explode(F.sequence("period", F.col("period") + 12)).alias("period"))
    own = F.col("held_in") == F.col("period")
    met = spread.groupBy("column_name", "number", "label", "period").agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("before"))
    shares = met.join(F.broadcast(totals), "period").where("baseline_rows > 0")
    return shares.withColumn("apart", F.col("n") / F.col("rows") - F.col("before") / F.col("baseline_rows"))


def _greatest_gap(shares: DataFrame) -> DataFrame:
    """The greatest distance between the running shares of a measure's values, NULL first and NaN last.

    Values are summed within ranges first, so a month with very many distinct values is several tasks;
    ranges then pass on their sums.
    """
    bounds = shares.where("number is not null and not isnan(number)").groupBy("column_name").agg(
        F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 1000).alias("bounds")
    )
    placed = shares.join(F.broadcast(bounds), "column_name", "left")
    above = F.size(F.filter(F.coalesce("bounds", F.array().cast("array<double>")), lambda b: b < F.col("number")))
    placed = placed.withColumn("range", F.when(F.col("number").isNull(), -1).otherwise(above))
    inside = Window.partitionBy("column_name", "period", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("running", F.sum("apart").over(inside))
    ranges = running.groupBy("column_name", "period", "range").agg(F.sum("apart").alias("apart"), F.min("running").alias("low"), F.max("running").alias("high"))
    earlier = Window.partitionBy("column_name", "period").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("start", F.coalesce(F.sum("apart").over(earlier), F.lit(0.0)))
    gap = F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))
    return ranges.groupBy("column_name", "period").agg(F.max(gap).alias("drift"))


def value_drift(rows: DataFrame) -> DataFrame:
    """year, month, column_name, rows, baseline_rows and drift for every month of ``rows`` (landing columns, year, month).

    Drift runs from 0 (alike) to 1 and is NULL for a month without rows in the twelve months before it. Of a
    measure it is the greatest difference between the shares of rows at or below a value, of a code half the sum of
    the differences between its values' shares. NULL is a value of its own.
    """
    months = rows.groupBy("year", "month").agg(F.count("*").alias("rows")).withColumn("period", F.col("year") * 12 + F.col("month") - 1)
    year_before = Window.orderBy("period").rangeBetween(-12, -1)
    totals = months.withColumn("baseline_rows", F.coalesce(F.sum("rows").over(year_before), F.lit(0)))

    shares = _against_baseline(_value_counts(rows), totals.select("period", "rows", "baseline_rows"))
    codes = shares.where(F.col("column_name").isin(CATEGORIES)).groupBy("column_name", "period").agg((F.sum(F.abs("apart")) / 2).alias("drift"))
    drift = codes.unionByName(_greatest_gap(shares.where(F.col("column_name").isin(MEASURES))))
    lines = totals.withColumn("column_name", F.explode(F.array(*map(F.lit, MEASURES + CATEGORIES))))
    return lines.join(drift, ["column_name", "period"], "left").select("year", "month", "column_name", "rows", "baseline_rows", "drift")


def period_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every column of each period's current rows against the year before: a broken delivery stands out before it is published."""
    return value_drift(Warehouse(spark, root).current())


_MEASURE_ROWS = " UNION ALL ".join(f"SELECT year * 12 + month AS p, '{c}' AS column_name, {c} AS v FROM current_trips" for c in MEASURES)
_CODE_ROWS = " UNION ALL ".join(f"SELECT year * 12 + month AS p, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM current_trips" for c in CATEGORIES)

PERIOD_DRIFT_REPORT_SQL = CURRENT_TRIPS_SQL + f""",
months AS (SELECT year, month, year * 12 + month AS p, count(*) AS rows FROM current_trips GROUP BY ALL),
totals AS (SELECT m.*, CAST(coalesce((SELECT sum(rows) FROM months b WHERE b.p BETWEEN m.p - 12 AND m.p - 1), 0) AS BIGINT) AS baseline_rows FROM months m),
measures AS (SELECT p, column_name, v, count(*) AS n FROM ({_MEASURE_ROWS}) GROUP BY ALL),
codes AS (SELECT p, column_name, v, count(*) AS n FROM ({_CODE_ROWS}) GROUP BY ALL),
measure_shares AS (
  SELECT t.p, column_name, v, sum(CASE WHEN x.p = t.p THEN n / t.rows ELSE -n / t.baseline_rows END) AS apart
  FROM totals t JOIN measures x ON x.p BETWEEN t.p - 12 AND t.p WHERE baseline_rows > 0 GROUP BY ALL),
code_shares AS (
  SELECT t.p, column_name, v, sum(CASE WHEN x.p = t.p THEN n / t.rows ELSE -n / t.baseline_rows END) AS apart
  FROM totals t JOIN codes x ON x.p BETWEEN t.p - 12 AND t.p WHERE baseline_rows > 0 GROUP BY ALL),
running AS (SELECT p, column_name, sum(apart) OVER (PARTITION BY p, column_name ORDER BY v NULLS FIRST) AS gap FROM measure_shares),
drift AS (
  SELECT p, column_name, max(abs(gap)) AS drift FROM running GROUP BY ALL
  UNION ALL SELECT p, column_name, sum(abs(apart)) / 2 FROM code_shares GROUP BY ALL),
names AS (SELECT unnest({MEASURES + CATEGORIES}) AS column_name)
SELECT year, month, column_name, rows, baseline_rows, drift
FROM totals CROSS JOIN names LEFT JOIN drift USING (p, column_name)
"""
