"""The exported star schema: one payment fact and three dimensions.

The calendar dimension is generated from step numbers, so every calendar
attribute of a payment is also a pure function of its step. The fact therefore
gets its date from an expression instead of a join, and payments are never
shuffled to meet a calendar table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.config import BALANCE_COLUMNS, FLAG_COLUMNS, START_DATE
from ringwatch.functions.columns import step_hour_ntz


def conform_accounts(scored: DataFrame) -> DataFrame:
    """Strict export types: text community ('' when none), 0 for null degrees and flags, 0.0 score."""
    return scored.select(
        F.col("account_id").cast("string").alias("account_id"),
        F.coalesce(F.col("community_id").cast("string"), F.lit("")).alias("community_id"),
        F.coalesce(F.col("indegree").cast("int"), F.lit(0)).alias("indegree"),
        F.coalesce(F.col("outdegree").cast("int"), F.lit(0)).alias("outdegree"),
        *[F.coalesce(F.col(f).cast("int"), F.lit(0)).alias(f) for f in FLAG_COLUMNS],
        F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)).alias("risk_score"),
    )


def conform_transactions(graph: DataFrame) -> DataFrame:
    """Export types for graph payments: '' for missing names and type, step 0, amount 0.0.

    Text is otherwise unchanged (no trimming or case change); balances stay nullable.
    """
    return graph.select(
        "tx_id",
        F.coalesce(F.col("nameOrig"), F.lit("")).alias("nameOrig"),
        F.coalesce(F.col("nameDest"), F.lit("")).alias("nameDest"),
        F.coalesce(F.col("step"), F.lit(0)).alias("step"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.coalesce(F.when(~F.isnan("amount"), F.col("amount")), F.lit(0.0)).alias("amount"),
        *BALANCE_COLUMNS,
    )


def dim_account(scored: DataFrame) -> DataFrame:
    """The account dimension: scored accounts conformed after detection."""
    return conform_accounts(scored)


def dim_transaction_type(conformed: DataFrame) -> DataFrame:
    """Each non-empty type once, exactly as stored, numbered from 1 in code-point order.

    Types are few: they are reduced with a distinct before the one ordered window.
    """
    types = conformed.select(F.col("type").alias("type_name")).where(F.col("type_name") != "").distinct()
    return types.select(
        F.row_number().over(Window.orderBy("type_name")).cast("int").alias("type_key"), "type_name"
    )


def calendar_columns(step: str = "step", start_date: str = START_DATE) -> list:
    """datetime, date, hour and day_of_week of a step's hour on the artificial calendar."""
    ts = step_hour_ntz(step, start_date)
    return [
        F.date_format(ts, "yyyy-MM-dd HH:00:00").alias("datetime"),
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.date_format(ts, "EEEE").alias("day_of_week"),
    ]


def dim_date(conformed: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """One row per step from 1 to the largest step (null steps count as 0); none if below 1."""
    top = conformed.agg(F.max(F.coalesce(F.col("step"), F.lit(0))).alias("m"))
    keys = top.select(
        F.explode(F.when(F.col("m") >= 1, F.sequence(F.lit(1), F.col("m"))).otherwise(F.array().cast("array<int>"))).alias(
            "date_key"
        )
    )
    cal = calendar_columns("date_key", start_date)
    return keys.select(F.col("date_key").cast("int").alias("date_key"), *cal)


def fact_transactions(conformed: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """Conformed payments on steps the calendar covers, with their calendar date; no tx_id.

    The calendar runs from 1 to the largest step, so "has a calendar row" is
    exactly ``step >= 1``, and the date is computed from the step.
    """
    return conformed.where(F.col("step") >= 1).select(
        "step",
        "nameOrig",
        "nameDest",
        "type",
        "amount",
        *BALANCE_COLUMNS,
        F.to_date(step_hour_ntz("step", start_date)).alias("date"),
    )


@dataclass(frozen=True)
class Star:
    """The four exported tables, as DataFrames or as read back from folders."""

    dim_account: DataFrame
    dim_transaction_type: DataFrame
    dim_date: DataFrame
    fact_transactions: DataFrame


def build_star(scored: DataFrame, graph: DataFrame, start_date: str = START_DATE) -> Star:
    conformed = conform_transactions(graph)
    return Star(
        dim_account=dim_account(scored),
        dim_transaction_type=dim_transaction_type(conformed),
        dim_date=dim_date(conformed, start_date),
        fact_transactions=fact_transactions(conformed, start_date),
    )


def star_join(star: Star, role: str = "origin") -> DataFrame:
    """The wide fact: each fact row with calendar attributes, type key and one account's attributes.

    Every join is a left join to a dimension keyed uniquely, so no fact row is
    dropped or repeated. ``role`` picks the account side: ``origin`` joins on
    ``nameOrig``, ``recipient`` on ``nameDest``. Calendar attributes come from
    the step itself. Adaptive execution broadcasts a dimension whose measured size
    is small and splits the hot keys of the others.
    """
    if role not in ("origin", "recipient"):
        raise ValueError("role must be 'origin' or 'recipient'")
    key = "nameOrig" if role == "origin" else "nameDest"
    fact = star.fact_transactions
    types = star.dim_transaction_type.select(F.col("type_name").alias("type"), "type_key")
    acct = star.dim_account.select(
        F.col("account_id").alias(key),
        F.col("community_id").alias("orig_community"),
        F.col("risk_score").alias("orig_risk_score"),
        F.col("dense_community_flag").alias("orig_dense_flag"),
    )
    datetime, _, hour, day_of_week = calendar_columns("step")
    wide = (
        fact.select("step", "nameOrig", "nameDest", "type", "amount", "date", datetime, hour, day_of_week)
        .join(types, "type", "left")
        .join(acct, key, "left")
    )
    return wide.select(
        "step",
        "nameOrig",
        "nameDest",
        "type",
        "amount",
        "date",
        "datetime",
        "hour",
        "day_of_week",
        "type_key",
        "orig_community",
        "orig_risk_score",
        "orig_dense_flag",
    )
