"""Prepares a corpus for training: from a folder of tables to token files.

The documents pass through the stages in order. Each stage gets what the one
before it kept, and its result is stored before the next one starts, so that
the loss of executors never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm import decontaminate, mixing, ngram_join, quality, tokens
from cabflow.llm.store import read, stored


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    model = quality.fit_quality(docs, quality.training_labels(read(spark, root, "labels"), "quality", 4, 2))
    return quality.keep_good(docs, model)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    return ngram_join.one_of_each(docs, 5, 80)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, read(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixing.emit_mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the token files and lists the documents in them."""
    return tokens.tokenize(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("decontamination", no_benchmark_passages),
    ("mixing", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the table ``documents`` and returns the list of documents in the token files."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
