"""Prepare a corpus for training, from raw documents to packed sequences.

Five stages: drop documents that fail the quality rules, keep each repeated
line once, keep one of each group of near copies, mask secrets, and pack what
is left into sequences. Every stage reads all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.llm import jobs, line_dedup, packing, perplexity_rules, secret_scan, simhash
from ringwatch.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and ordinary perplexity for their language."""
    return perplexity_rules.keep_good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, each line that several share kept in the first of them only."""
    return line_dedup.dedup_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return simhash.keep_one_of_each(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with passwords, tokens and keys masked."""
    return secret_scan.mask_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document and its place in a training sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_dir(), keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_deduplication),
    ("simhash_near_dedup", near_duplicates),
    ("secret_scan", secret_masking),
    ("best_fit_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written as Parquet and read by the next."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
