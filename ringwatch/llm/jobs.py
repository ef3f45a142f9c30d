"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

``documents`` has doc_id and text; ``embeddings`` has vec_id, embedding and label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.llm import clustering, fill_in_middle, licenses, line_dedup, lm_scoring, mixing, packing, perplexity_rules, piece_transducer, secret_scan, simhash, substring_dedup, vector_dedup


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_dir() -> str:
    """The folder of public tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_dir())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its lines, how many went as repeats, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its words, how many went as repeated passages, and a digest of the rest."""
    kept = substring_dedup.repeated_passages_removed(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors that point nearly the same way."""
    return vector_dedup.linked_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, its bits per character, and whether it is kept."""
    judged = perplexity_rules.judged_documents(read_documents(spark, folder))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits")
    return judged.select("doc_id", *measures)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, each with its licence and likeness to the template."""
    return licenses.find_licenses(read_documents(spark, folder))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.scan_secrets(read_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] != "model")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and the text decoded from them."""
    model = os.path.join(tokenizer_dir(), "piece_bpe_32k.model")
    return piece_transducer.encoded_documents(read_documents(spark, folder), model)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model trained on nine tenths of them."""
    return lm_scoring.scored_documents(read_documents(spark, folder), tokenizer_dir())


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, its distance to the centroid, and a digest of the centroid."""
    found = clustering.clustered_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(read_documents(spark, folder))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a training mix that weighs sources 3, 1, 2 in turn."""
    return mixing.mixed_documents(read_documents(spark, folder)).drop("source")
