"""From raw documents to packed training sequences.

Five stages, each over all that the one before kept: documents that break a
quality rule go, one document of each near-duplicate group stays, passages
repeated across documents stay where they occur first, sources are mixed to
their target weights, and the result is packed into sequences of tokens.
Between stages the documents are written as Parquet in the shared checkpoint
folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from imobi.llm import minhash_dedup, packing, passage_dedup, quality_rules, source_mix
from imobi.llm.tables import read_corpus_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.passing_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return minhash_dedup.distinct_documents(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passage_dedup.without_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_pieces(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents stored in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
