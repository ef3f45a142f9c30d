"""Parquet sinks and readers for the exported star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringwatch import schemas
from ringwatch.plans.star import Star


def write_table(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write Snappy-compressed Parquet, replacing (``overwrite``) or adding to (``append``) a folder.

    ``single_file`` gathers a small table into one file; use it only for
    dimensions whose size is bounded, never for the fact.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("compression", "snappy").parquet(path)


def write_fact_partitioned(fact: DataFrame, path: str) -> None:
    """Overwrite the fact folder with one subfolder per date.

    The ``rebalance`` hint shuffles rows by date and lets adaptive execution
    split a large day over several tasks and files, so one busy day never lands
    in a single task, while a quiet day is not scattered over every task.
    """
    (
        fact.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy("date")
        .parquet(path)
    )


def rows_per_date(spark: SparkSession, path: str) -> DataFrame:
    """Rows under each date folder of a written fact, read back by partition discovery."""
    fact = spark.read.schema(schemas.FACT_TRANSACTIONS).parquet(path)
    return fact.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the four exported folders with explicit schemas.

    The fact's ``date`` comes back from its folder names, typed by the declared
    schema. An export of no payments reads back as empty tables.
    """
    base = root.rstrip("/")
    return Star(
        dim_account=spark.read.schema(schemas.DIM_ACCOUNT).parquet(f"{base}/dim_account"),
        dim_transaction_type=spark.read.schema(schemas.DIM_TRANSACTION_TYPE).parquet(f"{base}/dim_transaction_type"),
        dim_date=spark.read.schema(schemas.DIM_DATE).parquet(f"{base}/dim_date"),
        fact_transactions=spark.read.schema(schemas.FACT_TRANSACTIONS).parquet(f"{base}/fact_transactions"),
    )


def export_star(star: Star, root: str) -> DataFrame:
    """Write the four star tables under ``root`` and report each table's row count.

    Earlier exports are overwritten. The two small dimensions are written as one
    file each; the fact is partitioned by date. Counts are gathered while
    writing (``observe``), not by reading the data again. Nothing is staged.
    """
    spark = star.fact_transactions.sparkSession
    base = root.rstrip("/")
    counts = []
    for name, df, single in (
        ("dim_account", star.dim_account, False),
        ("dim_transaction_type", star.dim_transaction_type, True),
        ("dim_date", star.dim_date, True),
        ("fact_transactions", star.fact_transactions, False),
    ):
        obs = Observation(name)
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if name == "fact_transactions":
            write_fact_partitioned(observed, f"{base}/{name}")
        else:
            write_table(observed, f"{base}/{name}", "overwrite", single_file=single)
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table string, rows bigint")
