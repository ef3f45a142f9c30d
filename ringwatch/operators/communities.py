"""Community money flows: dense communities ("rings") and flows between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import START_DATE
from ringwatch.functions.columns import money_total, step_hour_ntz
from ringwatch.session import materialize
from ringwatch.sources.graph import account_nodes, payments_of


def _sender_flows(graph: DataFrame, accounts: DataFrame, scale: int) -> DataFrame:
    """Money per (sender, sender community, recipient community), payments pre-summed.

    The recipient's community is attached first and payments are summed per
    (sender, recipient community) before the sender's community is looked up.
    A payout account paying a million customers in a few thousand communities
    then joins a few thousand rows, not a million. Amounts stay decimal so the
    final sums are exact.
    """
    nodes = account_nodes(accounts)
    dest = nodes.select(F.col("account_id").alias("nameDest"), F.col("community_id").alias("dest_community"))
    orig = nodes.select(F.col("account_id").alias("nameOrig"), F.col("community_id").alias("orig_community"))
    per_sender = (
        graph.select("nameOrig", "nameDest", "amount")
        .join(dest, "nameDest", "left")
        .groupBy("nameOrig", "dest_community")
        .agg(
            F.sum(F.col("amount").try_cast(f"decimal(38,{scale})")).alias("amount"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_sender.join(orig, "nameOrig", "inner")


def community_flows(graph: DataFrame, accounts: DataFrame, scale: int = 6) -> DataFrame:
    """Internal and outgoing money per sender community, before any filter.

    ``intotal``: payments to the same community. ``outtotal``: payments to a
    different, labelled community. A null label on either end adds to neither.
    ``members``: distinct senders of the community that paid anything.
    """
    f = _sender_flows(graph, accounts, scale).where(F.col("orig_community").isNotNull())
    same = F.col("dest_community") == F.col("orig_community")
    other = F.col("dest_community") != F.col("orig_community")
    zero = F.lit(0).cast(f"decimal(38,{scale})")
    return f.groupBy(F.col("orig_community").alias("community_id")).agg(
        F.count_distinct("nameOrig").alias("members"),
        F.coalesce(F.sum(F.when(same, F.col("amount"))), zero).cast("double").alias("intotal"),
        F.coalesce(F.sum(F.when(other, F.col("amount"))), zero).cast("double").alias("outtotal"),
    )


def qualifying_communities(
    graph: DataFrame, accounts: DataFrame, min_members: int = 3, max_members: int = 15, scale: int = 6
) -> DataFrame:
    """Communities with money kept inside and 3 to 15 paying members, with their in/out ratio.

    ``inoutratio = round(intotal / (outtotal + 1), 4)``, rounded half up.
    """
    return (
        community_flows(graph, accounts, scale)
        .where((F.col("intotal") > 0) & F.col("members").between(min_members, max_members))
        .withColumn("inoutratio", F.round(F.col("intotal") / (F.col("outtotal") + F.lit(1.0)), 4))
        .select("community_id", "members", "intotal", "outtotal", "inoutratio")
    )


def community_flow_ranking(
    graph: DataFrame, accounts: DataFrame, min_members: int = 3, max_members: int = 15, limit: int = 500, scale: int = 6
) -> DataFrame:
    """The qualifying communities with the highest in/out ratio."""
    return (
        qualifying_communities(graph, accounts, min_members, max_members, scale)
        .orderBy(F.col("inoutratio").desc(), F.col("intotal").desc(), "community_id")
        .limit(limit)
    )


def dense_communities(
    graph: DataFrame,
    accounts: DataFrame,
    min_ratio: float = 95_000_000.0,
    min_members: int = 3,
    max_members: int = 15,
    scale: int = 6,
) -> DataFrame:
    """Communities ("rings") whose rounded in/out ratio reaches ``min_ratio``."""
    return (
        qualifying_communities(graph, accounts, min_members, max_members, scale)
        .where(F.col("inoutratio") >= F.lit(min_ratio))
        .select("community_id")
    )


def dense_community_flag(graph: DataFrame, accounts: DataFrame, **kw) -> DataFrame:
    """Every account of a dense community, including members that never paid."""
    rings = dense_communities(graph, accounts, **kw)
    return account_nodes(accounts).join(rings, "community_id", "left_semi").select("account_id")


def week_start(step: str, start_date: str = START_DATE):
    """The Monday that begins the calendar week of a step's hour."""
    d = F.to_date(step_hour_ntz(step, start_date))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_community_flows(
    graph: DataFrame, accounts: DataFrame, community_ids: DataFrame, start_date: str = START_DATE, scale: int = 6
) -> DataFrame:
    """Per chosen community and calendar week, money its members kept inside and sent out.

    ``community_ids`` names the communities to follow (the dense ones, say).
    Payments are first cut to those communities' senders, so only ring
    payments reach the recipient lookup and the weekly aggregate. A row is one
    (community, Monday-started week) with at least one payment from a member to
    a labelled account; ``senders`` counts the members paying that week and
    ``inoutratio`` is ``round(intotal / (outtotal + 1), 4)`` for the week.
    """
    nodes = account_nodes(accounts)
    members = nodes.join(community_ids.select("community_id"), "community_id", "left_semi").select(
        F.col("account_id").alias("nameOrig"), F.col("community_id").alias("orig_community")
    )
    dest = nodes.select(F.col("account_id").alias("nameDest"), F.col("community_id").alias("dest_community"))
    pay = (
        graph.select("nameOrig", "nameDest", "amount", "step")
        .join(members, "nameOrig")
        .join(dest, "nameDest")
        .where(F.col("dest_community").isNotNull())
        .withColumn("week_start", week_start("step", start_date))
        .withColumn("amount", F.col("amount").try_cast(f"decimal(38,{scale})"))
    )
    same = F.col("dest_community") == F.col("orig_community")
    zero = F.lit(0).cast(f"decimal(38,{scale})")
    return (
        pay.groupBy(F.col("orig_community").alias("community_id"), "week_start")
        .agg(
            F.count_distinct("nameOrig").alias("senders"),
            F.coalesce(F.sum(F.when(same, F.col("amount"))), zero).cast("double").alias("intotal"),
            F.coalesce(F.sum(F.when(~same, F.col("amount"))), zero).cast("double").alias("outtotal"),
        )
        .withColumn("inoutratio", F.round(F.col("intotal") / (F.col("outtotal") + F.lit(1.0)), 4))
        .orderBy("community_id", "week_start")
    )


def community_outflow_ranking(graph: DataFrame, accounts: DataFrame, limit: int = 500, scale: int = 6) -> DataFrame:
    """Communities ranked by money sent to other communities, with the ratio as written.

    ``members`` is the number of such payments plus one and ``outratio`` the
    mean payment plus one (``total / count + 1``), kept as the rule states it.
    """
    f = _sender_flows(graph, accounts, scale).where(
        F.col("orig_community").isNotNull()
        & F.col("dest_community").isNotNull()
        & (F.col("orig_community") != F.col("dest_community"))
    )
    g = f.groupBy(F.col("orig_community").alias("community")).agg(
        F.sum("amount").cast("double").alias("total"), F.sum("n").alias("n")
    )
    return (
        g.select(
            "community",
            F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
            (F.col("n") + 1).alias("members"),
            (F.coalesce(F.col("total"), F.lit(0.0)) / F.col("n") + F.lit(1.0)).alias("outratio"),
        )
        .orderBy(F.col("outratio").desc(), F.col("total").desc(), F.col("members").desc(), "community")
        .limit(limit)
    )


def ring_to_ring_payments(graph: DataFrame, accounts: DataFrame, dense_ids: DataFrame) -> DataFrame:
    """Payments from a dense-flagged account to a dense-flagged account of another community."""
    # Few accounts are in dense communities; once written, their size shows and payments need no shuffle to meet them.
    nodes = materialize(account_nodes(accounts).join(dense_ids, "account_id", "left_semi"))
    orig = nodes.select(F.col("account_id").alias("nameOrig"), F.col("community_id").alias("orig_community"))
    dest = nodes.select(F.col("account_id").alias("nameDest"), F.col("community_id").alias("dest_community"))
    return (
        graph.select("nameOrig", "nameDest", "amount")
        .join(orig, "nameOrig")
        .join(dest, "nameDest")
        .where(
            F.col("orig_community").isNotNull()
            & F.col("dest_community").isNotNull()
            & (F.col("orig_community") != F.col("dest_community"))
        )
    )


def ring_to_ring_flows(graph: DataFrame, accounts: DataFrame, dense_ids: DataFrame, scale: int = 6) -> DataFrame:
    """Money per directed pair of different dense communities, largest volume first."""
    return (
        ring_to_ring_payments(graph, accounts, dense_ids)
        .groupBy("orig_community", "dest_community")
        .agg(money_total("amount", scale).alias("volume"), F.count(F.lit(1)).alias("tx_count"))
        .orderBy(F.col("volume").desc(), "orig_community", "dest_community")
    )


def ringtoring_flag(graph: DataFrame, accounts: DataFrame, dense_ids: DataFrame) -> DataFrame:
    """Both endpoints of every payment between two different dense communities."""
    p = ring_to_ring_payments(graph, accounts, dense_ids)
    return p.select(F.explode(F.array("nameOrig", "nameDest")).alias("account_id")).distinct()


def association_accounts(graph: DataFrame, seed_ids: DataFrame, min_neighbors: int = 1) -> DataFrame:
    """Unflagged accounts that paid at least ``min_neighbors`` distinct flagged accounts.

    ``seed_ids`` holds the accounts carrying a first-pass flag. One hop, run once.
    """
    seeds = materialize(seed_ids.select("account_id").distinct())
    pairs = (
        payments_of(graph.select("nameOrig", "nameDest"), seeds, "nameDest")
        .join(seeds.withColumnRenamed("account_id", "nameDest"), "nameDest", "left_semi")
        .join(seeds.withColumnRenamed("account_id", "nameOrig"), "nameOrig", "left_anti")
        .distinct()
    )
    return (
        pairs.groupBy(F.col("nameOrig").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("bad_neighbors"))
        .where(F.col("bad_neighbors") >= min_neighbors)
    )

