"""Extract loading and data-quality jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.plans import quality
from ringwatch.session import scratch_path
from ringwatch.sources import pages, tables
from ringwatch.sources import staging as staged
from ringwatch.sources.parquet import write_table


def load_payment_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment rows from raw extract pages, one per cursor, written as a table and read back."""
    typed = pages.load_payment_pages(tables.read_payment_pages(spark, root))
    path = scratch_path(spark, "typed_pages")
    write_table(typed, path, "overwrite")
    return spark.read.schema(typed.schema).parquet(path)


def resume_extract_after_cursor(
    spark: SparkSession, root: str, last_cursor: str = "", page_size: int = 25_000, staging: str | None = None
) -> DataFrame:
    """The next page of typed extract rows after the last loaded cursor, appended to a staging table.

    ``staging`` continues an earlier table from its last cursor; by default a
    new one starts after ``last_cursor``.
    """
    typed = pages.load_payment_pages(tables.read_payment_pages(spark, root))
    path = staging or scratch_path(spark, "staged_pages")
    page = pages.resume_extract_after_cursor(typed, last_cursor, page_size)
    page.limit(0).write.mode("append").parquet(path)
    stored = spark.read.schema(page.schema).parquet(path)
    last = stored.agg(F.max("cursor")).first()[0]
    if last is not None:
        page = pages.resume_extract_after_cursor(typed, last, page_size)
    page.write.mode("append").parquet(path)
    return spark.read.schema(page.schema).parquet(path).where(F.col("cursor") > F.lit(last or last_cursor))


def staged_page_load(spark: SparkSession, root: str, page_size: int = 25_000, staging: str | None = None) -> DataFrame:
    """The whole extract staged page by page, and what each page added; ``staging`` continues a stopped run."""
    path = staging or scratch_path(spark, "staged_extract")
    staged.stage_pages(pages.load_payment_pages(tables.read_payment_pages(spark, root)), path, page_size, fresh=staging is None)
    return staged.page_report(staged.read_log(spark, path))


def validate_payment_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract rows counted by data problem."""
    return quality.validate_payment_pages(tables.read_payment_pages(spark, root), tables.read_accounts(spark, root))


def validate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Loaded payments counted by data problem."""
    return quality.validate_payments(tables.read_payments(spark, root), tables.read_accounts(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late payments reach the table, per calendar day of their step."""
    return quality.late_arrival_report(tables.read_payments(spark, root))
