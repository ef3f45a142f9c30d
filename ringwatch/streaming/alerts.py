"""Alerts on arriving payments: pairs of payments, and payments of high-risk accounts.

Payments may be read in any order: each micro-batch files its new payments by
day and pairs them with everything filed on the steps around them, so a pair
is found when the second of its payments is read, whichever that is. As in
``closing``, each write replaces a ``batch=<id>`` folder, so that a replayed
batch adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.functions.columns import event_hour_end, nan_to_null
from ringwatch.operators.chains import drain_pairs, transfer_cashout_pairs
from ringwatch.session import materialize
from ringwatch.sources.graph import between_accounts, one_per_tx_id, payments_of, unknown_accounts
from ringwatch.streaming.closing import batch_folder, file_by_day, read_state, rows_of_steps

FILED = "tx_id long, step int, nameOrig string, nameDest string, type string, amount double, newbalanceOrig double"
HIGH_RISK = "tx_id long, step int, nameOrig string, nameDest string, type string, amount double, risk_score double"


@dataclass(frozen=True)
class PairRule:
    """How to find pairs in a payment graph, how many steps apart they may be, and what an alert holds."""

    find: Callable[[DataFrame], DataFrame]
    max_gap: int
    first: str
    second: str
    columns: str


DRAIN = PairRule(drain_pairs, 2, "in_tx_id", "out_tx_id", "account_id string, in_tx_id long, out_tx_id long")
TRANSFER_CASHOUT = PairRule(
    transfer_cashout_pairs,
    4,
    "t1_tx_id",
    "t2_tx_id",
    "orig_id string, mid_id string, dest_id string, t1_tx_id long, t2_tx_id long",
)


def counted_payments(payments: DataFrame, accounts: DataFrame, lateness_hours: int = 72) -> DataFrame:
    """Payments that count for alerts: known step, both endpoints accounts, loaded soon enough after their hour."""
    in_time = payments.where(F.col("loaded_at") <= event_hour_end("step") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    return between_accounts(in_time, unknown_accounts(in_time, accounts))


def pair_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, rule: PairRule, base: str) -> None:
    """File the batch's new payments and write every pair that one of them completes."""
    spark = batch.sparkSession
    amounts = {c: nan_to_null(c) for c in ("amount", "newbalanceOrig")}
    new = counted_payments(batch, accounts).withColumns(amounts)
    new = one_per_tx_id(new.select("tx_id", "step", "nameOrig", "nameDest", "type", "amount", "newbalanceOrig"))
    filed = read_state(spark, base, "payments", f"{FILED}, day int")
    if filed is not None:
        # Repeated deliveries are copies, so they lie on the same steps.
        known = rows_of_steps(filed.where(F.col("batch") != batch_id), new.select("step").distinct())
        new = new.join(known.select("tx_id"), "tx_id", "left_anti")
    file_by_day(new, batch_folder(base, "payments", batch_id))
    filed = read_state(spark, base, "payments", f"{FILED}, day int")
    new = filed.where(F.col("batch") == batch_id)
    around = F.explode(F.sequence(F.col("step") - rule.max_gap, F.col("step") + rule.max_gap))
    near = rows_of_steps(filed, new.select("step").distinct().select(around.alias("step")).distinct())
    names = [column.split()[0] for column in rule.columns.split(", ")]
    pairs = materialize(rule.find(near).select(*names))
    # Pairs are few, so the new payments among theirs are picked out before the two meet.
    paired = pairs.select(F.explode(F.array(rule.first, rule.second)).alias("tx_id"))
    new = materialize(payments_of(new.select("tx_id"), paired, "tx_id"))
    is_new = lambda side: new.select(F.col("tx_id").alias(side), F.lit(True).alias(f"new_{side}"))
    pairs = pairs.join(is_new(rule.first), rule.first, "left").join(is_new(rule.second), rule.second, "left")
    found = pairs.where(F.coalesce(f"new_{rule.first}", f"new_{rule.second}"))
    found.select(*names).write.mode("overwrite").parquet(batch_folder(base, "alerts", batch_id))


def read_pairs(spark: SparkSession, rule: PairRule, base: str) -> DataFrame:
    return _alerts(spark, base, rule.columns)


def high_risk_batch(batch: DataFrame, batch_id: int, dim_account: DataFrame, base: str, threshold: float = 10.0) -> None:
    """Write the batch's payments whose sender scores above ``threshold``, unless an earlier batch did.

    Copies are dropped before scores are looked up, and only the columns of an
    alert are read, so a busy sender's payments are sorted once and in short rows.
    """
    spark = batch.sparkSession
    risky = dim_account.where(F.col("risk_score") > threshold).select(F.col("account_id").alias("nameOrig"), "risk_score")
    new = one_per_tx_id(batch.select("tx_id", "step", "nameOrig", "nameDest", "type", "amount"))
    found = new.join(risky, "nameOrig")
    earlier = read_state(spark, base, "alerts", HIGH_RISK)
    if earlier is not None:
        found = found.join(earlier.where(F.col("batch") != batch_id).select("tx_id"), "tx_id", "left_anti")
    columns = ("tx_id", "step", "nameOrig", "nameDest", "type", nan_to_null("amount").alias("amount"), "risk_score")
    found.select(*columns).write.mode("overwrite").parquet(batch_folder(base, "alerts", batch_id))


def read_high_risk(spark: SparkSession, base: str) -> DataFrame:
    return _alerts(spark, base, HIGH_RISK)


def _alerts(spark: SparkSession, base: str, columns: str) -> DataFrame:
    found = read_state(spark, base, "alerts", columns)
    return spark.createDataFrame([], columns) if found is None else found.drop("batch")
