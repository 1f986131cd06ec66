"""From raw documents to a training corpus, in training order.

Each stage works on everything the stage before it kept. Between stages the documents are
written as Parquet to the shared checkpoint folder and read back, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from candlewick.llm.common import documents, stored
from candlewick.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.of_good_quality(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts that differ in white space at most."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources by their target weights and sort the documents by training time."""
    return mixing.in_training_order(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_in_training_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents of one data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
