"""Jobs of (spark, folder): read a corpus table, run an operator on all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snaptally.llm import (bpe, jaccard_join, mixing, neighbours, page_text, quality,
                           resampling, secret_spans, warc)
from snaptally.session import ship_package


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table of the folder; workers can import this package from then on."""
    ship_package(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


#: Wanted shares of all tokens for each language of the corpus.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.16, "es": 0.17, "fr": 0.17}


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near copies, to keep one of each."""
    return jaccard_join.similar_documents(read_table(spark, base, "documents"))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, and digests that prove ids and round trip."""
    return bpe.round_trip_digests(read_table(spark, base, "documents"), vocabulary_path())


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones."""
    return quality.classify(read_table(spark, base, "documents"),
                            read_table(spark, base, "labels"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """The credentials in every document, to redact them before training."""
    return secret_spans.scan(read_table(spark, base, "documents"))


def language_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often to use each document so that languages get their shares of tokens."""
    return mixing.domain_rates(read_table(spark, base, "documents"), LANGUAGE_SHARES,
                               vocabulary_path())


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), "id % 20 = 0")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the archives."""
    return warc.archived_pages(read_table(spark, base, "pages"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    return page_text.main_text(read_table(spark, base, "pages"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of all documents, drawn so that their words resemble the benchmark's."""
    return resampling.draw(read_table(spark, base, "documents"),
                           read_table(spark, base, "benchmark"))
