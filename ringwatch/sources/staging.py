"""The whole extract staged page by page, so that a stop loses and repeats nothing.

A staging folder holds ``rows``, the typed payments in one folder per page, and
``log``, one row per finished page. A page is logged after its rows are
written. A run that starts again continues after the last logged cursor, and
writes anew, in place, whatever page the earlier run left unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwatch.session import materialize, stage_scope

PAGE_LOG = "page bigint, first_cursor string, last_cursor string, rows bigint, max_step int, types array<string>"
# Pages written by one job, and pages whose running totals are worked out together.
PAGES_PER_WRITE = 50
LOG_BLOCK = 1000


def in_pages(typed: DataFrame, page_size: int, done: int = 0) -> DataFrame:
    """Add ``page``: rows in cursor order, cut into pages of ``page_size``, counted on from ``done``.

    Rows are dealt by ranges of cursors and numbered within their range; the
    rows of all ranges before are added. No task ever sorts the whole extract.
    """
    dealt = materialize(typed.repartitionByRange("cursor").withColumn("part", F.spark_partition_id()))
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("part").orderBy("cursor")) + F.col("before")
    page = F.floor((place - 1) / page_size) + done + 1
    return dealt.join(sizes.select("part", before.alias("before")), "part").withColumn("page", page.cast("bigint")).drop("part", "before")


def stage_pages(typed: DataFrame, path: str, page_size: int = 25_000, fresh: bool = False, most_pages: int | None = None) -> None:
    """Stage the pages that ``path`` does not hold yet, at most ``most_pages`` of them.

    ``typed`` has one row per cursor. ``fresh`` replaces an earlier staging
    table instead of continuing it.
    """
    spark = typed.sparkSession
    spark.createDataFrame([], PAGE_LOG).write.mode("overwrite" if fresh else "append").parquet(f"{path}/log")
    nothing = typed.limit(0).withColumn("page", F.lit(0).cast("bigint"))
    nothing.write.mode("overwrite" if fresh else "append").partitionBy("page").parquet(f"{path}/rows")
    last = read_log(spark, path).agg(F.max("last_cursor"), F.max("page")).first()
    done = last[1] or 0
    with stage_scope(spark):
        rest = materialize(in_pages(typed.where(F.col("cursor") > last[0]) if done else typed, page_size, done))
        top = rest.agg(F.max("page")).first()[0] or done
        top = min(top, done + most_pages) if most_pages is not None else top
        for first in range(done + 1, top + 1, PAGES_PER_WRITE):
            pages = rest.where(F.col("page").between(first, min(first + PAGES_PER_WRITE - 1, top)))
            rows = pages.hint("rebalance", "page").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            rows.partitionBy("page").parquet(f"{path}/rows")
            entries = pages.groupBy("page").agg(
                F.min("cursor").alias("first_cursor"),
                F.max("cursor").alias("last_cursor"),
                F.count(F.lit(1)).alias("rows"),
                F.max("step").alias("max_step"),
                F.collect_set(F.when(F.col("type") != "", F.col("type"))).alias("types"),
            )
            # One file, so that these pages are logged together or not at all.
            entries.coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_LOG).parquet(f"{path}/log")


def read_staged(spark: SparkSession, path: str, columns: DataFrame) -> DataFrame:
    """The rows of all finished pages, with the columns of ``columns``."""
    rows = spark.read.schema(columns.withColumn("page", F.lit(0).cast("bigint")).schema).parquet(f"{path}/rows")
    return rows.join(read_log(spark, path).select("page"), "page", "left_semi").select(*columns.columns)


def page_report(log: DataFrame) -> DataFrame:
    """One row per finished page with what is staged up to and including it.

    Running totals are taken within blocks of pages, on top of the totals of all
    blocks before.
    """
    joined = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c))))
    log = log.withColumn("block", F.floor((F.col("page") - 1) / LOG_BLOCK))
    blocks = log.groupBy("block").agg(F.sum("rows").alias("r"), F.max("max_step").alias("s"), joined("types").alias("t"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "block", F.sum("r").over(earlier).alias("rows_before"), F.max("s").over(earlier).alias("step_before"), F.flatten(F.collect_set("t").over(earlier)).alias("types_before")
    )
    so_far = Window.partitionBy("block").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    types = F.concat("types_before", F.flatten(F.collect_set("types").over(so_far)))
    return log.join(before, "block").select(
        "page",
        "first_cursor",
        "last_cursor",
        "rows",
        (F.sum("rows").over(so_far) + F.coalesce("rows_before", F.lit(0))).alias("total_rows"),
        F.greatest(F.max("max_step").over(so_far), F.col("step_before"), F.lit(0)).alias("max_step"),
        F.array_sort(F.array_distinct(types)).alias("types"),
    )
