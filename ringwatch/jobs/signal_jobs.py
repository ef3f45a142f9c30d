"""Fraud-signal jobs over a folder of input tables: rankings, pairs and flagged account sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.config import ASSOCIATION_SEED_FLAGS
from ringwatch.operators import cases, chains, communities, fan, habits, layering, thresholds
from ringwatch.plans.run import PaymentRun
from ringwatch.plans.scoring import first_pass
from ringwatch.session import scratch_path
from ringwatch.sources.parquet import write_table


def fan_in_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 500 (step, recipient) groups with the most distinct senders."""
    return fan.fan_in_ranking(PaymentRun.open(spark, root).graph, 500)


def fan_in_flag(spark: SparkSession, root: str) -> DataFrame:
    """Accounts paid by more than 22 distinct senders within one step."""
    return PaymentRun.open(spark, root).signal("fan_in_flag")


def approx_fan_in_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders for every (step, recipient) group, from mergeable sketches."""
    return fan.approx_fan_in_counts(PaymentRun.open(spark, root).graph)


def fan_in_burst_steps(spark: SparkSession, root: str) -> DataFrame:
    """Per step, the recipients hit by more than 22 distinct senders and the largest count."""
    run = PaymentRun.open(spark, root)
    return fan.fan_in_burst_steps(run.graph, run.config.fan_in_threshold)


def threshold_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Jumps among the 500 largest distinct fan-in counts."""
    counts = fan.fan_in_counts(PaymentRun.open(spark, root).graph)
    return thresholds.threshold_gaps(counts, "stepcounter", 500)


def dense_ratio_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Jumps among the 500 largest distinct community in/out ratios."""
    run = PaymentRun.open(spark, root)
    qualifying = communities.qualifying_communities(
        run.graph, run.accounts, run.config.dense_min_members, run.config.dense_max_members, run.config.money_scale
    )
    gaps = thresholds.threshold_gaps(qualifying, "inoutratio", 500)
    return gaps.withColumnRenamed("rows_at_or_above", "communities_at_or_above")


def fan_out_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 500 (step, sender) groups with the most payments."""
    return fan.fan_out_ranking(PaymentRun.open(spark, root).graph, 500)


def drain_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that received money and within two steps paid out leaving under a tenth of it."""
    run = PaymentRun.open(spark, root)
    if run.config.drain_scope == "middle":
        return run.signal("drain_flag")
    return chains.drain_accounts(run.graph, run.config.drain_max_gap, run.config.drain_residual)


def drain_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every payment-in / payment-out pair that makes an account a drain."""
    run = PaymentRun.open(spark, root)
    pairs = chains.drain_pairs(run.graph, run.config.drain_max_gap, run.config.drain_residual)
    return pairs.select("account_id", "in_tx_id", "out_tx_id", "in_step", "out_step", "in_amount", "balance_after")


def drain_involved_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Sender, middle and recipient accounts of every drain pair."""
    run = PaymentRun.open(spark, root)
    return chains.drain_involved_accounts(run.graph, run.config.drain_max_gap, run.config.drain_residual)


def transfer_cashout_pairs(spark: SparkSession, root: str) -> DataFrame:
    """A transfer into an account followed within four steps by a similar cash-out from it."""
    run = PaymentRun.open(spark, root)
    return chains.transfer_cashout_pairs(run.graph, run.config.cashout_max_gap, run.config.cashout_tolerance)


def transfer_cashout_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every account of a transfer-then-cash-out pair."""
    return PaymentRun.open(spark, root).signal("transfer_cashout_flag")


def community_outflow_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Communities ranked by money sent to other communities (ratio kept as the rule writes it)."""
    run = PaymentRun.open(spark, root)
    return communities.community_outflow_ranking(run.graph, run.accounts, 500, run.config.money_scale)


def community_flow_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Communities of 3 to 15 paying members ranked by money kept inside per unit sent out."""
    run = PaymentRun.open(spark, root)
    c = run.config
    return communities.community_flow_ranking(
        run.graph, run.accounts, c.dense_min_members, c.dense_max_members, 500, c.money_scale
    )


def dense_community_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every account of a dense community."""
    return PaymentRun.open(spark, root).signal("dense_community_flag")


def community_flow_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, the money each dense community kept inside and sent out, to see rings form or fade."""
    run = PaymentRun.open(spark, root)
    c = run.config
    rings = communities.dense_communities(
        run.graph, run.accounts, c.dense_min_ratio, c.dense_min_members, c.dense_max_members, c.money_scale
    )
    return communities.weekly_community_flows(run.graph, run.accounts, rings, scale=c.money_scale)


def _seed_ids(run: PaymentRun) -> DataFrame:
    """Accounts with a first-pass flag that counts for association, from those signals alone."""
    return reduce(DataFrame.union, [run.signal(flag) for flag in ASSOCIATION_SEED_FLAGS]).distinct()


def association_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Unflagged accounts that paid at least one first-pass-flagged account, with how many."""
    run = PaymentRun.open(spark, root)
    return communities.association_accounts(run.graph, _seed_ids(run), 1)


def association_flag(spark: SparkSession, root: str) -> DataFrame:
    """Association at the stricter threshold of two distinct flagged recipients."""
    run = PaymentRun.open(spark, root)
    return communities.association_accounts(run.graph, _seed_ids(run), 2).select("account_id")


def _dense_ids(run: PaymentRun) -> DataFrame:
    return run.signal("dense_community_flag")


def ring_to_ring_flows(spark: SparkSession, root: str) -> DataFrame:
    """Money sent directly between two different dense communities, per directed pair."""
    run = PaymentRun.open(spark, root)
    return communities.ring_to_ring_flows(run.graph, run.accounts, _dense_ids(run), run.config.money_scale)


def ringtoring_flag(spark: SparkSession, root: str) -> DataFrame:
    """Both endpoints of every payment between two different dense communities."""
    run = PaymentRun.open(spark, root)
    return communities.ringtoring_flag(run.graph, run.accounts, _dense_ids(run))


def apply_flags(spark: SparkSession, root: str) -> DataFrame:
    """Reset accounts with the five first-pass signals written on (fan-out stays off)."""
    run = PaymentRun.open(spark, root)
    return first_pass(run.graph, run.accounts, run.config, run.signals)


def layering_chains(spark: SparkSession, root: str) -> DataFrame:
    """Where money ends up that is passed on within four steps, three times or more, in similar amounts."""
    run = PaymentRun.open(spark, root)
    return layering.layering_chains(run.graph, run.config.cashout_max_gap, run.config.cashout_tolerance)


def fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious payments grouped into cases; the payments and accounts of each case are written as tables."""
    run = PaymentRun.open(spark, root)
    members = cases.case_payments(cases.detector_hits(run.graph, run.accounts, run.config))
    path, stored = scratch_path(spark, "fraud_cases"), []
    for name, table in zip(("payments", "accounts"), cases.case_tables(run.graph, members), strict=True):
        write_table(table, f"{path}/{name}")
        stored.append(spark.read.schema(table.schema).parquet(f"{path}/{name}"))
    return cases.fraud_cases(*stored)


def pass_through_accounts(spark: SparkSession, root: str) -> DataFrame:
    """How much of the money each account receives it pays out again, and how soon."""
    return habits.pass_through_accounts(PaymentRun.open(spark, root).graph)


def unusual_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments far larger than anything their sender paid before."""
    return habits.unusual_payments(PaymentRun.open(spark, root).graph)
