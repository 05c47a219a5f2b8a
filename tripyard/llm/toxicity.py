"""Scores texts for toxicity with a linear classifier over character n-grams.

Every n-gram counts once per text and is scaled by its naive Bayes log-count ratio: how much
more often toxic texts hold it than clean ones. N-grams whose ratio could be chance have no
weight, so a long text is not judged by the sum of its ordinary words. The classifier is
fitted on a bounded sample of labelled texts, and its intercept then set for the shares that the
classes have among all labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import documents, held
from tripyard.llm.words import mix, pieces

SIZES = (3, 4, 5, 6)
SLOTS = 1 << 21
#: At most about so many labelled texts of each class are used to fit the classifier.
SAMPLE_ROWS = 4_000
#: Texts of the rarer class an n-gram must be in, and the smallest log-count ratio, with its error taken off, that counts.
LEAST_TEXTS, LEAST_RATIO = 4, 0.5
THRESHOLD = 0.3
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16


def ngram_slots(text: str, sizes: tuple[int, ...] = SIZES) -> Iterator[np.ndarray]:
    """For each size, the slots of the character n-grams of ``text``: lower case, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    codes[(codes <= 32)] = 32
    total = np.zeros(len(codes), dtype=np.uint64)
    for size in range(1, max(sizes) + 1):
        if size > len(codes):
            return
        total = total[: len(codes) - size + 1] * _BASE + codes[size - 1 :]
        if size in sizes:
            yield ((total * _BASE) >> np.uint64(43)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of this task hold each slot, in blocks."""
    held_by = np.zeros((2, SLOTS), dtype=np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            for slots in ngram_slots(text.as_py() or ""):
                held_by[toxic, np.unique(slots)] += 1
    blocks = [(c, b, held_by[c, b * _BLOCK : (b + 1) * _BLOCK]) for c in (0, 1) for b in range(SLOTS // _BLOCK)]
    filled = [(c, b, part) for c, b, part in blocks if part.any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([c for c, _, _ in filled], pa.int32()), pa.array([b for _, b, _ in filled], pa.int32()), pa.array([p.tobytes() for _, _, p in filled], pa.binary())],
        names=["toxic", "block", "counts"],
    )


def _sum_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), dtype=np.int32) for c in table.column("counts"))
    return pa.table({"toxic": table.column("toxic")[:1], "block": table.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass
class ToxicityModel:
    """Ratios and weights of the n-gram slots that tell the classes apart, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def present(self, text: str) -> np.ndarray:
        """The telling slots that the text holds, each once."""
        hits = [slots[self.ratios[slots] != 0] for slots in ngram_slots(text)]
        return np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64)

    def score(self, text: str) -> float:
        found = self.present(text)
        return float(1 / (1 + np.exp(-(self.intercept + float((self.ratios[found] * self.weights[found]).sum())))))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """Smoothed log ratios of the shares of texts that hold a slot, drawn to zero by twice their standard error."""
    ratio = np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    sure = np.abs(ratio) - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where((toxic + clean >= LEAST_TEXTS) & (sure > LEAST_RATIO), ratio, 0.0)


def fitting_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """text and toxic of at most about SAMPLE_ROWS documents of each class, and how many labelled documents each class has.

    They are chosen by id, so only chosen texts leave the scan.
    """
    known = held(labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {c: min(1.0, SAMPLE_ROWS / n) for c, n in sizes.items()}
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) * 2.0**-53
    chosen = chance < F.when(F.col("toxic") == 1, F.lit(share.get(1, 1.0))).otherwise(F.lit(share.get(0, 1.0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")
    return held(texts.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled"), sizes


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, each once; toxic 0 or 1).

    With one class or none, it scores every text by that class's share.
    """
    sample, sizes = fitting_sample(docs, labels)
    used = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(used) < 2:
        share_toxic = 0.0 if not used.get(1) else 1.0
        return ToxicityModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), -6.0 + 12 * share_toxic)

    counts = np.zeros((2, SLOTS), dtype=np.int64)
    summed = sample.coalesce(8).mapInArrow(_counts, "toxic int, block int, counts binary").groupBy("toxic", "block").applyInArrow(_sum_counts, "toxic int, block int, counts binary")
    for row in summed.toLocalIterator():
        counts[row.toxic, row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.counts, dtype=np.int32)
    ratios = log_count_ratios(counts[1], counts[0], used[1], used[0]).astype(np.float32)
    model = ToxicityModel(ratios, np.zeros(SLOTS, np.float32), 0.0)
    telling = np.flatnonzero(ratios)
    place = np.full(SLOTS, -1, dtype=np.int32)
    place[telling] = np.arange(len(telling))
    shared = sample.sparkSession.sparkContext.broadcast((model, place))

    @F.udf(VectorUDT())
    def scaled(text: str | None) -> SparseVector:
        fitted, places = shared.value
        found = fitted.present(text or "")
        return SparseVector(max(len(telling), 1), places[found].tolist(), fitted.ratios[found].astype(float).tolist())

    rows = sample.coalesce(8).select(scaled("text").alias("features"), F.col("toxic").cast("double").alias("label")).persist()
    fitted = LogisticRegression(maxIter=60, regParam=1e-3, standardization=False).fit(rows)
    rows.unpersist()
    model.weights[telling] = fitted.coefficients.toArray()[: len(telling)]
    # The sample may hold more of one class than the texts do: the odds go back to those of all labelled texts.
    model.intercept = float(fitted.intercept) + float(np.log(sizes[1] / used[1]) - np.log(sizes[0] / used[0]))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row of ``docs`` (doc_id, text); a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                scores = [shared.value.score(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels by doc_id, without the held-out part."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic in (0, 1)").where(~_held_out())
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from labels of three quarters of them."""
    docs = documents(spark, root, "doc_id", "text")
    scores = toxicity_scores(docs, train(docs, _labels(spark, root)))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that score as toxic. Rows that share a doc_id go together; rows without one stay."""
    scores = toxicity_scores(docs, train(docs, _labels(spark, root)))
    toxic = held(scores.where(F.col("score") >= THRESHOLD).select("doc_id").distinct(), "toxic")
    return docs.join(toxic, "doc_id", "left_anti")
