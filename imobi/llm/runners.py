"""Runs each corpus operator over a whole stored table.

Every function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imobi.llm import (embedding_links, filter_audit, host_trust, html_text, minhash_dedup, packing, passage_dedup, quality_rules,
                       shared_strings, source_divergence, source_mix, word_model)
from imobi.llm.tables import read_corpus_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one kept."""
    return minhash_dedup.near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict on every document."""
    ledger = quality_rules.rule_ledger(read_corpus_table(spark, data_dir, "documents"))
    return (quality_rules.apply_policy(ledger, quality_rules.CORPUS_POLICY)
            .withColumn("base_failed", quality_rules.fails(quality_rules.BASE_POLICY)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    rows = source_mix.mixed_rows(read_corpus_table(spark, data_dir, "documents"))
    return rows.select("row.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document in pieces, and where each lies in the training sequences."""
    return packing.packed_pieces(read_corpus_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the passages that they share with a document of smaller id."""
    return passage_dedup.without_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return embedding_links.embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def page_address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether rules, or the links between hosts, allow each page."""
    return host_trust.page_verdicts(read_corpus_table(spark, data_dir, "pages"))


def visible_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text that a reader of each page sees."""
    return html_text.page_texts(read_corpus_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of the training documents."""
    return word_model.text_scores(read_corpus_table(spark, data_dir, "documents"))


def document_filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document filter removes per source, in every order of the filters."""
    lists = filter_audit.failing_ids(*[read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")])
    return filter_audit.filter_interactions(lists)


def document_source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms typical of each."""
    return source_divergence.source_divergence(read_corpus_table(spark, data_dir, "documents"))


def documents_without_shared_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones hold too, and a digest of the rest."""
    rest = shared_strings.without_shared_strings(read_corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span.end - span.begin)
    return (rest.withColumn("n_removed", removed)
            .select("doc_id", (F.col("n_removed") + F.octet_length("kept")).alias("n_bytes"), "n_removed",
                    F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
