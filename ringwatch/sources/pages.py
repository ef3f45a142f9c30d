"""Incremental payment extract: raw text pages typed into payment rows.

An extract delivers payments page by page in cursor order, every value as
text. A stopped extract is re-run from its last cursor, so pages can arrive
more than once; the cursor identifies a payment across re-runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.functions.columns import parse_int_text, parse_number_text

TEXT_COLUMNS = ("nameOrig", "nameDest", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TYPED_COLUMNS = ("cursor", "extracted_at", "nameOrig", "nameDest", "step", "type", "amount", *BALANCES)


def distinct_cursors(pages: DataFrame, with_copies: bool = False) -> DataFrame:
    """One raw row per cursor: the values of its earliest extraction.

    A re-extracted page should repeat its values, but nothing guarantees it, so
    the earliest extraction wins; rows sharing cursor and extraction time are
    exact copies, which makes the choice deterministic. ``with_copies`` adds
    the number of raw rows seen for the cursor.
    """
    first = F.min_by(F.struct(*TEXT_COLUMNS), "extracted_at")
    aggs = [F.min("extracted_at").alias("extracted_at"), first.alias("v")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = pages.groupBy("cursor").agg(*aggs)
    return out.select("cursor", "extracted_at", *[F.col(f"v.{c}").alias(c) for c in TEXT_COLUMNS], *(["copies"] if with_copies else []))


def type_pages(raw: DataFrame) -> DataFrame:
    """Lenient typing with defaults.

    Names and type: text as stored, null becomes ''. Step: an integer text
    (spaces trimmed) or 0. Amount: a finite decimal or scientific number or
    0.0. Balances: the same number rule, null when unreadable. Cursor text is
    kept exactly.
    """
    return raw.select(
        "cursor",
        "extracted_at",
        F.coalesce(F.col("nameOrig"), F.lit("")).alias("nameOrig"),
        F.coalesce(F.col("nameDest"), F.lit("")).alias("nameDest"),
        F.coalesce(parse_int_text("step"), F.lit(0)).alias("step"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.coalesce(parse_number_text("amount"), F.lit(0.0)).alias("amount"),
        *[parse_number_text(c).alias(c) for c in BALANCES],
    )


def load_payment_pages(pages: DataFrame) -> DataFrame:
    """Typed payment rows, one per cursor, whatever number of times a page was extracted."""
    return type_pages(distinct_cursors(pages))


def resume_extract_after_cursor(typed: DataFrame, last_cursor: str = "", page_size: int = 25_000) -> DataFrame:
    """The next page of typed rows strictly after ``last_cursor`` in plain string order.

    ``seq`` numbers the rows of the page from 1. The page size is the feature
    here: the next call passes the greatest cursor returned. The sort keeps
    only ``page_size`` rows per task before the final merge.
    """
    page = typed.where(F.col("cursor") > F.lit(last_cursor)).orderBy("cursor").limit(page_size)
    return page.select(
        F.row_number().over(Window.orderBy("cursor")).cast("int").alias("seq"),
        "cursor",
        "nameOrig",
        "nameDest",
        "step",
        "type",
        "amount",
        *BALANCES,
    )

