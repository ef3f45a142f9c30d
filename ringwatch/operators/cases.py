"""Fraud cases: suspicious payments that belong together, as one scheme.

A hit is the set of payments that makes a detector fire. Hits that share a
payment belong to one case. Every hit links its payments to the first of them,
so a hit of a million payments costs a million links and not their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import DetectionConfig
from ringwatch.functions.columns import money_total
from ringwatch.operators import chains, communities, fan
from ringwatch.operators.components import connected_components
from ringwatch.session import materialize

HIT = ("signal", "place", "step", "part")


def detector_hits(graph: DataFrame, accounts: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """One row per payment of each hit: ``signal, place, step, part`` name the hit, ``tx_id`` the payment.

    Pairs that share a payment come as one hit already, see ``chains.drain_hits``.
    Crowded groups and members of dense communities are few; they are written
    first, so that their size shows and payments need no shuffle to meet them.
    """
    crowded = materialize(fan.crowded_groups(graph, config.fan_in_threshold).select("account_id", "step"))
    bursts = graph.select("tx_id", F.col("nameDest").alias("account_id"), "step").join(
        crowded, ["account_id", "step"], "left_semi"
    )
    rings = communities.dense_communities(
        graph, accounts, config.dense_min_ratio, config.dense_min_members, config.dense_max_members, config.money_scale
    )
    members = materialize(accounts.join(rings, "community_id", "left_semi").select("id", "community_id"))
    inside = graph.join(members.toDF("nameOrig", "ring"), "nameOrig").join(members.toDF("nameDest", "ring"), ["nameDest", "ring"])
    found = {
        "fan_in": bursts,
        "drain": chains.drain_hits(graph, config.drain_max_gap, config.drain_residual),
        "transfer_cashout": chains.transfer_cashout_hits(graph, config.cashout_max_gap, config.cashout_tolerance),
        "dense_community": inside.select("tx_id", F.col("ring").cast("string").alias("account_id"), F.lit(0).alias("step")),
    }
    hits = None
    for signal, rows in found.items():
        part = F.col("part") if "part" in rows.columns else F.lit(0)
        rows = rows.select(F.lit(signal).alias("signal"), F.col("account_id").alias("place"), "step", part.alias("part"), "tx_id")
        hits = rows if hits is None else hits.union(rows)
    return hits


def case_payments(hits: DataFrame) -> DataFrame:
    """``case_id, tx_id, signal``: the case of each payment of each hit, named by its smallest tx_id."""
    hits = materialize(hits)
    first = hits.groupBy(*HIT).agg(F.min("tx_id").alias("first"))
    links = hits.join(first, list(HIT)).select(F.col("tx_id").alias("a"), F.col("first").alias("b"))
    cases = connected_components(links).select(F.col("node").alias("tx_id"), "component")
    # A hit of a single payment has no link; it is a case of its own.
    return hits.select("tx_id", "signal").distinct().join(cases, "tx_id", "left").select(
        F.coalesce("component", "tx_id").alias("case_id"), "tx_id", "signal"
    )


def case_tables(graph: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The payments of each case, once each with all their signals, and the accounts that sent or received them.

    The payments are written first, for the accounts are read from them.
    """
    signals = members.groupBy("case_id", "tx_id").agg(F.array_sort(F.collect_set("signal")).alias("signals"))
    payments = materialize(signals.join(graph.select("tx_id", "nameOrig", "nameDest", "step", "type", "amount"), "tx_id"))
    ends = payments.select("case_id", F.explode(F.array("nameOrig", "nameDest")).alias("account_id")).distinct()
    return payments, ends


def fraud_cases(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per case from its tables: how much money, how many payments and accounts, when, and which signals."""
    sums = payments.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("payments"),
        money_total("amount").alias("amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    people = accounts.groupBy("case_id").agg(F.count(F.lit(1)).alias("accounts"))
    signals = payments.select("case_id", F.explode("signals").alias("signal")).groupBy("case_id").agg(F.array_sort(F.collect_set("signal")).alias("signals"))
    return sums.join(people, "case_id").join(signals, "case_id").select(
        "case_id", "payments", "accounts", "amount", "first_step", "last_step", "signals"
    )
