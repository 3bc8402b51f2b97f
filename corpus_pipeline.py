"""Turns raw documents into token files for training, in five stages.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet and read again as the documents of the next one.  All stages but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelserve.llm import decontamination, mixing, quality_rules, simhash
from modelserve.llm.queries import default_tokenizer, read_table, token_digests
from modelserve.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, shingle_words=3, radius=3)


def benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_matches(docs, read_table(spark, data_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for, in the order of the mix."""
    return mixing.in_mix_order(mixing.mixed(docs))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents as mixed, with a row per document on what they hold."""
    return token_digests(docs, default_tokenizer(), by_id=False)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark items", benchmark_items),
    ("source weights", source_weights),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
