"""Rejects documents whose text statistics are far from what is usual for their language and source.

Every text becomes a vector of transformed statistics. For each language and source the minimum
covariance determinant estimate gives a centre and a covariance that outliers do not move: the
most central rows are chosen, their mean and covariance found, and rows chosen anew by Mahalanobis
distance. Everything is DataFrame expressions; groups only ever meet as sums and quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import documents, held

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CENTRAL_SHARE = 0.75
STEPS = 3
#: Smaller groups take the estimate of their language, and small languages that of all rows.
LEAST_ROWS = 200
#: Squared distance from which a text is rejected: the 0.9999 quantile of chi-square with five degrees of freedom.
CUTOFF = 25.745
#: Least spread of each statistic, so that one that is mostly zero does not reject every other value.
LEAST_SPREAD = {"length": 0.7, "word_length": 0.12, "symbols": 0.06, "repeated_lines": 0.12, "repeated_words": 0.15}


def text_statistics(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text, beside doc_id, lang and source.

    Words are runs of characters other than space and the control characters 9 to 13. A null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("text"))
    rows = rows.select("*", F.expr(r"split(trim(BOTH ' \t\n\u000b\u000c\r' FROM text), '[ \\t\\n\\x0B\\f\\r]+')").alias("words"))
    n_words = F.when(F.col("words")[0] == "", F.lit(0)).otherwise(F.size("words"))
    rows = rows.withColumn("n_words", n_words.cast("long"))
    # One number per window: 63 - b bits of hash over b bits of place.
    rows = rows.withColumn("place_bits", F.length(F.bin("n_words")))
    windows = F.expr(
        "case when n_words >= 3 then transform(sequence(0, int(n_words) - 3), i -> "
        "shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), place_bits) | i) else array() end"
    )
    rows = rows.withColumn("windows", F.sort_array(windows.cast("array<bigint>")))
    twice = F.expr(
        "filter(transform(windows, (w, k) -> if("
        "shiftright(w, place_bits) = shiftright(get(windows, k + 1), place_bits) or shiftright(w, place_bits) = shiftright(get(windows, k - 1), place_bits), "
        "w & (shiftleft(1L, place_bits) - 1), null)), p -> p is not null)"
    )
    rows = rows.withColumn("repeated", F.sort_array(twice))
    covered = F.expr("aggregate(repeated, named_struct('n', 0L, 'end', 0L), (s, p) -> named_struct('n', s.n + p + 3 - greatest(p, s.end), 'end', p + 3), s -> s.n)")
    lines = F.expr(r"filter(split(text, '\n'), l -> trim(BOTH ' \t\n\u000b\u000c\r' FROM l) <> '')")
    length = F.length("text")
    return rows.withColumn("lines", lines).select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        (F.length(F.translate("text", SPACE, ""))).cast("long").alias("word_chars"),
        (length - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeated_lines": F.sqrt(F.least(F.lit(1.0), 5 * F.col("n_dup_lines") / words)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group: means m_i and the lower triangle l_i_j of the covariance's Cholesky factor."""
    names = list(LEAST_SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("stratum").agg(*(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)), *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
    for i, j in pairs:
        left = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        if i == j:
            sums = sums.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(left, F.lit(0.0)) + LEAST_SPREAD[names[i]] ** 2))
        else:
            sums = sums.withColumn(f"l_{i}_{j}", left / F.col(f"l_{j}_{j}"))
    return held(sums.select("stratum", *(f"m_{i}" for i in range(len(names))), *(f"l_{i}_{j}" for i, j in pairs)), "estimates")


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's centre."""
    names = list(LEAST_SPREAD)
    columns = rows.columns
    rows = rows.join(estimate, "stratum")
    for i, name in enumerate(names):
        left = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"y_{i}", left / F.col(f"l_{i}_{i}"))
    return rows.select(*columns, sum((F.col(f"y_{i}") ** 2 for i in range(len(names))), F.lit(0.0)).alias("distance"))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (stratum, the statistics) with ``distance`` under the minimum covariance determinant estimate of their stratum."""
    names = list(LEAST_SPREAD)
    medians = rows.groupBy("stratum").agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"median_{n}") for n in names))
    away = sum((((F.col(n) - F.col(f"median_{n}")) / LEAST_SPREAD[n]) ** 2 for n in names), F.lit(0.0))
    near = rows.join(held(medians, "medians"), "stratum").select(*rows.columns, away.alias("distance"))
    for _ in range(STEPS):
        reach = near.groupBy("stratum").agg(F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("reach"))
        central = near.join(held(reach, "reach"), "stratum").where("distance <= reach")
        near = _distances(rows, _estimate(central))
    return near


def _strata(rows: DataFrame) -> DataFrame:
    """For each language l and source s of ``rows``: ``own``, the stratum whose estimate judges its rows, and ``strata``, those they help to estimate.

    An estimate comes from all rows of its source, language or table, also from those that have an own one.
    """
    by_source = rows.groupBy("lang", "source").agg(F.count("*").alias("of_source"))
    by_lang = by_source.groupBy(F.col("lang").alias("l")).agg(F.sum("of_source").alias("of_lang"), F.min("of_source").alias("least_source"))
    table = by_lang.agg((F.min("of_lang") < LEAST_ROWS).alias("has_small_lang"))
    of_source, of_lang = F.to_json(F.array("l", "source")), F.to_json(F.array("l"))
    large_source, large_lang = F.col("of_source") >= LEAST_ROWS, F.col("of_lang") >= LEAST_ROWS
    used = F.array(F.when(large_source, of_source), F.when(large_lang & (F.col("least_source") < LEAST_ROWS), of_lang), F.when(F.col("has_small_lang"), F.lit("all")))
    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(table).select(
        "l",
        F.col("source").alias("s"),
        F.when(large_source, of_source).when(large_lang, of_lang).otherwise("all").alias("own"),
        F.array_compact(used).alias("strata"),
    )


def judged_documents(docs: DataFrame) -> DataFrame:
    """Statistics of every row of ``docs`` (doc_id, text, lang, source), base_failed, distance and kept.

    base_failed: under 50 words, or over half of the words in repeated windows. Such rows have no part in the
    estimates and are not kept; the others are kept up to a squared distance of CUTOFF.
    """
    stats = text_statistics(docs).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    stats = held(stats.withColumn("row", F.monotonically_increasing_id()), "text-statistics")
    sound = stats.where("not base_failed").select("row", "lang", "source", *(c.alias(n) for n, c in _vector().items()))
    rows = sound.join(held(_strata(sound), "strata"), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    members = rows.select("row", "own", F.explode("strata").alias("stratum"), *LEAST_SPREAD)
    judged = robust_distances(held(members, "statistic-vectors")).where("stratum = own").select("row", "distance")
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return stats.join(judged, "row", "left").drop("row").withColumn("kept", F.coalesce(kept, F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text statistics and whether the quality rules keep it."""
    judged = judged_documents(documents(spark, root, "doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
