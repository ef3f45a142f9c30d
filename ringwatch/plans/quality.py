"""Data-quality reports over loaded payments and raw extract pages.

Each report is a single pass: one aggregation with a conditional count per
problem, unpivoted to one row per problem so every problem always appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import KNOWN_TYPES, START_DATE
from ringwatch.functions.columns import event_hour_end, hours_between, parse_int_text, parse_number_text, step_hour_ntz
from ringwatch.sources.pages import BALANCES, distinct_cursors

PAYMENT_PROBLEMS = (
    "repeated_row",
    "step_missing",
    "step_below_1",
    "type_missing",
    "type_other",
    "amount_missing",
    "amount_zero",
    "amount_negative",
    "self_payment",
    "unknown_sender",
    "unknown_recipient",
)

PAGE_PROBLEMS = (
    "repeated_cursor",
    "step_unreadable",
    "step_below_1",
    "amount_unreadable",
    "amount_not_positive",
    "type_empty",
    "name_empty",
    "balance_unreadable",
    "unknown_account",
)


def _known(accounts: DataFrame, key: str, marker: str) -> DataFrame:
    return accounts.select(F.col("id").alias(key), F.lit(1).alias(marker))


def _empty(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def _as_rows(one_row: DataFrame, problems: tuple[str, ...]) -> DataFrame:
    return one_row.unpivot([], list(problems), "problem", "rows").select(
        "problem", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def validate_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Loaded payments counted by data problem, eleven rows.

    Copies are counted while deduplicating (one aggregation per tx_id gives both
    the distinct row and its number of copies); the other problems are counted
    over one row per tx_id. A row may count under several problems.
    """
    per_id = payments.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("nameOrig", "nameDest", "step", "type", "amount")],
    )
    marked = per_id.join(_known(accounts, "nameOrig", "orig_known"), "nameOrig", "left").join(
        _known(accounts, "nameDest", "dest_known"), "nameDest", "left"
    )
    step, typ, amt = F.col("step"), F.col("type"), F.col("amount")
    row = marked.agg(
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        F.count_if(step.isNull()).alias("step_missing"),
        F.count_if(step < 1).alias("step_below_1"),
        F.count_if(typ.isNull() | (typ == "")).alias("type_missing"),
        F.count_if((typ != "") & ~typ.isin(list(KNOWN_TYPES))).alias("type_other"),
        F.count_if(amt.isNull() | F.isnan(amt)).alias("amount_missing"),
        F.count_if(amt == 0).alias("amount_zero"),
        F.count_if(amt < 0).alias("amount_negative"),
        F.count_if(F.col("nameOrig") == F.col("nameDest")).alias("self_payment"),
        F.count_if(F.col("orig_known").isNull()).alias("unknown_sender"),
        F.count_if(F.col("dest_known").isNull()).alias("unknown_recipient"),
    )
    return _as_rows(row, PAYMENT_PROBLEMS)


def validate_payment_pages(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw extract rows counted by data problem, nine rows, before defaults hide bad values."""
    per_cursor = distinct_cursors(pages, with_copies=True)
    marked = per_cursor.join(_known(accounts, "nameOrig", "orig_known"), "nameOrig", "left").join(
        _known(accounts, "nameDest", "dest_known"), "nameDest", "left"
    )
    step = parse_int_text("step")
    amount = parse_number_text("amount")
    bad_balance = None
    for b in BALANCES:
        term = F.col(b).isNotNull() & parse_number_text(b).isNull()
        bad_balance = term if bad_balance is None else bad_balance | term
    row = marked.agg(
        F.sum(F.col("copies") - 1).alias("repeated_cursor"),
        F.count_if(step.isNull()).alias("step_unreadable"),
        F.count_if(step < 1).alias("step_below_1"),
        F.count_if(amount.isNull()).alias("amount_unreadable"),
        F.count_if(amount <= 0).alias("amount_not_positive"),
        F.count_if(_empty("type")).alias("type_empty"),
        F.count_if(_empty("nameOrig") | _empty("nameDest")).alias("name_empty"),
        F.count_if(bad_balance).alias("balance_unreadable"),
        F.count_if(F.col("orig_known").isNull() | F.col("dest_known").isNull()).alias("unknown_account"),
    )
    return _as_rows(row, PAGE_PROBLEMS)


def late_arrival_report(payments: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """How late payments arrive, per calendar date of their step's hour.

    Delay is ``loaded_at`` minus the end of the payment's step hour, in hours
    (negative while the hour is still open). Over one row per tx_id with step >= 1.
    """
    rows = payments.where(F.col("step") >= 1).dropDuplicates(["tx_id"])
    delay = hours_between(F.col("loaded_at"), event_hour_end("step", start_date))
    return (
        rows.select(F.to_date(step_hour_ntz("step", start_date)).alias("date"), delay.alias("delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > 1).alias("late_1h"),
            F.count_if(F.col("delay") > 24).alias("late_24h"),
            F.count_if(F.col("delay") > 72).alias("late_72h"),
            F.max("delay").alias("max_delay_hours"),
        )
    )
