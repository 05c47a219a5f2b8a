"""Turns raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.line_dedup import drop_repeated_lines
from tripyard.llm.ngram_join import drop_near_copies
from tripyard.llm.packing import pack_corpus
from tripyard.llm.passage_dedup import drop_repeated_passages
from tripyard.llm.tables import documents, held
from tripyard.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(spark, docs, sf_dir)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one repeats or nearly repeats."""
    return drop_repeated_lines(spark, docs, sf_dir)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(spark, docs, sf_dir)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return drop_repeated_passages(spark, docs, sf_dir)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, placed in sequences of 2048 tokens."""
    return pack_corpus(spark, docs, sf_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = held(stage(spark, docs, sf_dir), name)
    return docs
