"""From raw documents to training tokens in five steps.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return documents with their original columns.  :func:`run` applies
them in order and writes every stage's result to the cluster's shared folder,
so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import bpe, kneser_ney, mixing, rules, simhash
from shoplens.llm.common import saved
from shoplens.llm.jobs import read, word_bpe_path


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are far less fluent than trusted ones of their language."""
    return kneser_ney.keep_fluent(docs, read(spark, data_dir, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules learned from the labels."""
    learned = rules.fit_rules(docs, read(spark, data_dir, "labels"))
    return rules.keep_passing(docs, learned)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source's target share."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``(id, ids)``."""
    return bpe.encode(docs, word_bpe_path())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of the data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
