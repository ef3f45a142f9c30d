"""Fan-in and fan-out: many counterparties within one hour step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.session import materialize


def fan_in_counts(graph: DataFrame) -> DataFrame:
    """Distinct senders per (step, recipient), over every group; null steps left out.

    Counted in two aggregations: distinct (step, recipient, sender) triples first,
    combined map-side, then a count per group. A hot recipient is spread over
    its steps and never collects its payments in one place.
    """
    triples = graph.where(F.col("step").isNotNull()).select("step", "nameDest", "nameOrig").distinct()
    return triples.groupBy("step", F.col("nameDest").alias("account_id")).agg(
        F.count(F.lit(1)).alias("stepcounter")
    )


def fan_in_ranking(graph: DataFrame, limit: int = 500) -> DataFrame:
    """The groups with the most distinct senders in one step, highest first."""
    return fan_in_counts(graph).orderBy(F.col("stepcounter").desc(), "step", "account_id").limit(limit)


def crowded_groups(graph: DataFrame, threshold: int = 22) -> DataFrame:
    """The (step, recipient) groups of ``fan_in_counts`` with more than ``threshold`` distinct senders.

    So many senders make at least as many payments. Payments are counted first,
    by a hash of recipient and step, which leaves few groups whose senders need
    to be told apart. Two groups with the same hash only let more through.
    """
    group = F.xxhash64("step", "nameDest")
    payments = graph.where(F.col("step").isNotNull()).groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    busy = materialize(payments.where(F.col("n") > threshold).select("group"))
    crowded = graph.withColumn("group", group).join(busy, "group", "left_semi")
    return fan_in_counts(crowded).where(F.col("stepcounter") > threshold)


def fan_in_flag(graph: DataFrame, threshold: int = 22) -> DataFrame:
    """Recipients with more than ``threshold`` distinct senders in some step."""
    return crowded_groups(graph, threshold).select("account_id").distinct()


def approx_fan_in_counts(graph: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct senders per (step, recipient) with a HyperLogLog sketch.

    A sketch lists its few senders exactly until a group is large, so small
    groups stay small in the shuffle. With 2^14 registers estimates of large
    groups lie well within 5% of the exact count.
    """
    return (
        graph.where(F.col("step").isNotNull())
        .groupBy("step", F.col("nameDest").alias("account_id"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("nameOrig", log2_size)).cast("double").alias("senders_estimate"))
    )


def fan_in_burst_steps(graph: DataFrame, threshold: int = 22) -> DataFrame:
    """Per step, how many recipients had more than ``threshold`` distinct senders."""
    return (
        fan_in_counts(graph)
        .where(F.col("stepcounter") > threshold)
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("flagged_recipients"), F.max("stepcounter").alias("max_senders"))
    )


def fan_out_counts(graph: DataFrame) -> DataFrame:
    """Payments and distinct recipients per (step, sender); null steps left out."""
    pairs = (
        graph.where(F.col("step").isNotNull())
        .groupBy("step", "nameOrig", "nameDest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("step", F.col("nameOrig").alias("account_id")).agg(
        F.sum("n").alias("tx_count"), F.count(F.lit(1)).alias("recipients")
    )


def fan_out_ranking(graph: DataFrame, limit: int = 500) -> DataFrame:
    """Senders with the most payments in one step, highest first."""
    return (
        fan_out_counts(graph)
        .orderBy(F.col("tx_count").desc(), F.col("recipients").desc(), "step", "account_id")
        .limit(limit)
    )
