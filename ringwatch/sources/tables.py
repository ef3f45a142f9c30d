"""Readers for the input tables, each with a declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch import schemas


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered payment, repeats included."""
    return spark.read.schema(schemas.PAYMENTS).parquet(_path(root, "payments"))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per account node."""
    return spark.read.schema(schemas.ACCOUNTS).parquet(_path(root, "accounts"))


def read_payment_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract pages, every payment value as text."""
    return spark.read.schema(schemas.PAYMENT_PAGES).parquet(_path(root, "payment_pages"))


def read_signal_weights(spark: SparkSession, root: str) -> DataFrame:
    """The eight fraud signals with their flag columns and score weights."""
    return spark.read.schema(schemas.SIGNAL_WEIGHTS).parquet(_path(root, "signal_weights"))


def read_payment_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per investigator's review of a payment, open ones included."""
    return spark.read.schema(schemas.PAYMENT_REVIEWS).parquet(_path(root, "payment_reviews"))


def versions(spark: SparkSession, root: str) -> tuple:
    """Size and time of the last change of each input table, which tell whether new data has arrived."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in ("payments", "accounts", "payment_pages", "signal_weights"):
        path = jvm.org.apache.hadoop.fs.Path(_path(root, name))
        files = path.getFileSystem(conf)
        if files.exists(path):
            found.append((name, files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(found)
