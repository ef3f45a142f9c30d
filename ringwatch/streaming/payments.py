"""Structured Streaming over arriving payments and extract pages.

Ingest jobs live here, alerts and reports beside them:

* Ingest jobs append clean rows to a table (``foreachBatch``). A replayed batch
  after a restart, or a copy arriving days later, never counts twice. Progress
  is kept in the stream's checkpoint.
* Alerts on single payments and pairs of payments live in
  ``ringwatch.streaming.alerts``; per-hour reports, written when an hour closes,
  in ``ringwatch.streaming.closing``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringwatch import schemas
from ringwatch.sources.pages import load_payment_pages

# Files a micro-batch reads at most, so that a backlog takes few batches.
FILES_PER_BATCH = 1000


def payment_stream(spark: SparkSession, root: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Payments read as a stream from the ``payments`` table under ``root``, one file or a folder of files."""
    return (
        spark.readStream.schema(schemas.PAYMENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{root.rstrip('/')}/payments*.parquet")
    )


def page_stream(spark: SparkSession, root: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Raw extract pages read as a stream, with the declared all-text schema."""
    return (
        spark.readStream.schema(schemas.PAYMENT_PAGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{root.rstrip('/')}/payment_pages*.parquet")
    )


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- ingest

# The clean payment table: payments plus the load-date folder they are filed under.
CLEAN_PAYMENTS = T.StructType([*schemas.PAYMENTS.fields, T.StructField("load_date", T.DateType())])


def ingest_payments_batch(batch: DataFrame, target: str) -> None:
    """Append one micro-batch to the clean payment table, one row per tx_id.

    Copies of a payment are identical, ``loaded_at`` included, so only stored
    rows loaded within the batch's own ``loaded_at`` range can be copies. The
    table is partitioned by load date, and that range prunes what is read back.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["tx_id"])
    existing = _read_or_none(spark, target, CLEAN_PAYMENTS)
    if existing is not None:
        lo, hi = fresh.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        if lo is None:
            return
        window = existing.where(
            F.col("load_date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
            & F.col("loaded_at").between(F.lit(lo), F.lit(hi))
        )
        fresh = fresh.join(window.select("tx_id"), "tx_id", "left_anti")
    (
        fresh.withColumn("load_date", F.to_date("loaded_at"))
        .write.mode("append")
        .partitionBy("load_date")
        .parquet(target)
    )


def start_payment_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start appending deduplicated payments from a stream to ``target``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _: ingest_payments_batch(df, target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_payments(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_PAYMENTS).parquet(target).drop("load_date")


PAGE_TABLE = (
    "cursor string, extracted_at timestamp, nameOrig string, nameDest string, step int, type string, "
    "amount double, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, newbalanceDest double"
)


def load_pages_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Type one micro-batch of pages and file it in a folder of its own, which a replayed batch replaces.

    A cursor may arrive in several batches, its earliest extraction last.
    ``read_loaded_pages`` picks the earliest, so a batch never has to read or
    rewrite what is stored.
    """
    load_payment_pages(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def start_page_load(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start loading typed extract rows from a page stream into ``target``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: load_pages_batch(df, i, target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded_pages(spark: SparkSession, target: str) -> DataFrame:
    """The loaded payments: one row per cursor, as its earliest extraction had it."""
    values = T.StructType.fromDDL(PAGE_TABLE).names[1:]
    rows = spark.read.schema(PAGE_TABLE).parquet(target)
    first = rows.groupBy("cursor").agg(F.min_by(F.struct(*values), "extracted_at").alias("first"))
    return first.select("cursor", "first.*")


def run_to_table(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming DataFrame over everything available into a Parquet table, then stop."""
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )
    q.awaitTermination()
