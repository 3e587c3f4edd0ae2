"""The text operators applied to a data folder with production parameters.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds Parquet tables such as
``documents.parquet`` and ``pages.parquet``.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (alignment, bpe, collocations, kneser_ney, licences, mixing, nearest,
                          rules, scoring, shards, simhash, sketches, warc)
from shoplens.plans.session import configure, shared_dir
from shoplens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of the data folder, in Arrow batches small enough for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(table_path(data_dir, name))


def word_bpe_path() -> str:
    """Vocabulary with end-of-word tokens, in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read(spark, data_dir, "documents"), word_bpe_path())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group (4-word
    shingles, at most 4 differing bits)."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"),
                                         shingle=4, distance=4)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted documents, and
    whether it passes its language's threshold."""
    return kneser_ney.classify(read(spark, data_dir, "documents"),
                               read(spark, data_dir, "labels"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and its verdict under rules learned from the labels."""
    docs = read(spark, data_dir, "documents")
    return rules.judge(docs, rules.fit_rules(docs, read(spark, data_dir, "labels")))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bottom-k fingerprint, compared with an edited copy and
    with the next document."""
    return sketches.edit_resemblance(read(spark, data_dir, "documents"))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mix that lifts small sources (weights by the
    square root of their size)."""
    docs = read(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", F.length("text").alias("n_chars"))
    placed = mixing.schedule(sizes, mixing.tempered_weights(docs), size=sizes["n_chars"])
    return placed.selectExpr("row.doc_id", "source", "size as n_chars", "start", "block", "slot")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.scan(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to WARC files in the cluster's shared folder and
    report what reading them back finds."""
    path = shared_dir(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), path)
    return warc.read_pages(spark, path)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token sequences to the cluster's shared
    folder; the result lists the files with their slots and checksums."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return shards.write_shards(read(spark, data_dir, "documents"), ranks,
                               shared_dir(spark, "token-shards"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six sevenths
    of them."""
    return scoring.score(read(spark, data_dir, "documents"), word_bpe_path(), language="lang")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align(read(spark, data_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def collocations_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.mine(read(spark, data_dir, "documents"))
