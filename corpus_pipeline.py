"""Prepare the documents of a folder for training, stage by stage.

Junk goes, one of each group of near copies stays, credentials are blanked
out, documents are repeated until languages have their shares of all tokens,
and the texts are encoded.  Each stage's result is written as Parquet in the
session's checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptally.llm import bpe, jaccard_join, mixing, quality, secret_spans
from snaptally.llm.jobs import LANGUAGE_SHARES, read_table, vocabulary_path
from snaptally.plans.output import new_version_path, write_table
from snaptally.session import ship_package


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles."""
    ship_package(spark)
    return jaccard_join.one_of_each(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    ship_package(spark)
    return secret_spans.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until languages have their shares; none is dropped."""
    ship_package(spark)
    return mixing.mix(docs, LANGUAGE_SHARES, vocabulary_path(), least=1.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text."""
    ship_package(spark)
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("secrets", blank_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns (doc_id, ids)."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir),
                           new_version_path(spark, "corpus_" + name.replace(" ", "_")))
    return docs
