"""The tables behind the dashboard visuals and the analyst's drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.config import FLAG_COLUMNS
from ringwatch.functions.columns import money_total
from ringwatch.plans.measures import per_account
from ringwatch.plans.star import Star


def _flag_marker(star: Star, condition, name: str = "hit") -> DataFrame:
    return star.dim_account.where(condition).select("account_id", F.lit(1).alias(name))


def risk_histogram(star: Star, bin_width: float = 10.0) -> DataFrame:
    """Accounts per score bin; a bin starts at ``floor(score / width) * width``."""
    start = (F.floor(F.col("risk_score") / F.lit(bin_width)) * F.lit(bin_width)).cast("double")
    return star.dim_account.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("accounts"))


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 1. The limit runs before the window."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risk_accounts(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` highest scores; ties broken by account id, not widened."""
    ranked = _top(star.dim_account.select("account_id", "risk_score"), [F.col("risk_score").desc(), "account_id"], n)
    return ranked.select("rank", "account_id", "risk_score")


def account_detail(star: Star) -> DataFrame:
    """Every account with score, community, degrees and flags, riskiest first."""
    return star.dim_account.select(
        "account_id", "risk_score", "community_id", "indegree", "outdegree", *FLAG_COLUMNS
    ).orderBy(F.col("risk_score").desc(), "account_id")


def flagged_volume_over_time(star: Star) -> DataFrame:
    """Per (date, type) of the fact: amount and count sent by accounts scoring above 0.

    Payments are first summed per (date, type, sender); only those sums meet
    the account dimension.
    """
    pre = per_account(star.fact_transactions, "nameOrig", ("date", "type"))
    marked = pre.join(_flag_marker(star, F.col("risk_score") > 0), "account_id", "left")
    hit = F.col("hit") == 1
    return marked.groupBy("date", "type").agg(
        F.coalesce(F.sum(F.when(hit, F.col("amt"))).cast("double"), F.lit(0.0)).alias("flagged_volume"),
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("long").alias("flagged_count"),
    )


def flagged_rate_by_type(star: Star) -> DataFrame:
    """Per type of the type dimension: payments, those from flagged senders, and their share."""
    pre = per_account(star.fact_transactions, "nameOrig", ("type",))
    marked = pre.join(_flag_marker(star, F.col("risk_score") > 0), "account_id", "left")
    by_type = marked.groupBy("type").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("hit") == 1, F.col("n"))).alias("flagged")
    )
    types = star.dim_transaction_type.select(F.col("type_name").alias("type"))
    out = types.join(by_type, "type", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    flagged = F.coalesce(F.col("flagged"), F.lit(0)).cast("long")
    return out.select(
        F.col("type").alias("type_name"),
        total.alias("total_transactions"),
        flagged.alias("flagged_origin_count"),
        F.try_divide(flagged.cast("double"), F.when(total > 0, total.cast("double"))).alias("flagged_origin_rate"),
    )


def top_rings(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` dense communities whose members sent the most money."""
    pre = per_account(star.fact_transactions)
    dense = star.dim_account.where(F.col("dense_community_flag") == 1).select("account_id", "community_id")
    by_ring = pre.join(dense, "account_id").groupBy("community_id").agg(
        F.sum("amt").cast("double").alias("total_amount"), F.sum("n").cast("long").alias("tx_count")
    )
    ranked = _top(by_ring, [F.col("total_amount").desc(), "community_id"], n)
    return ranked.select("rank", "community_id", "total_amount", "tx_count")


def volume_over_time(star: Star) -> DataFrame:
    """Payments and amount per calendar date, 0 for dates without payments."""
    by_date = star.fact_transactions.groupBy("date").agg(
        F.count(F.lit(1)).alias("tx_count"), money_total("amount").alias("total_amount")
    )
    dates = star.dim_date.select("date").distinct()
    return dates.join(by_date, "date", "left").select(
        "date",
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
    )


def totals_by_type(star: Star) -> DataFrame:
    """Payments and amount per stored type, the empty type included."""
    return star.fact_transactions.groupBy("type").agg(
        F.count(F.lit(1)).alias("tx_count"), money_total("amount").alias("total_amount")
    )


def activity_by_hour(star: Star) -> DataFrame:
    """Payments and amount per (weekday, hour) pair of the calendar.

    The fact is reduced to one row per step first (a few hundred rows), then
    matched with the calendar.
    """
    by_step = star.fact_transactions.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").try_cast("decimal(38,2)")).alias("amt")
    )
    cal = star.dim_date.select(F.col("date_key").alias("step"), "day_of_week", "hour")
    return (
        cal.join(by_step, "step", "left")
        .groupBy("day_of_week", "hour")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tx_count"),
            F.coalesce(F.sum("amt").cast("double"), F.lit(0.0)).alias("total_amount"),
        )
    )


def flag_counts(star: Star, weights: DataFrame) -> DataFrame:
    """Flagged accounts per signal of the signal table, 0 when none."""
    sums = star.dim_account.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in FLAG_COLUMNS])
    long = sums.unpivot([], list(FLAG_COLUMNS), "flag_column", "flagged")
    return weights.select("signal", "flag_column").join(long, "flag_column", "left").select(
        "signal", F.coalesce(F.col("flagged"), F.lit(0)).cast("long").alias("flagged")
    )


def community_summary(star: Star) -> DataFrame:
    """Per labelled community: size, flagged members, ring or not, top and mean score."""
    return (
        star.dim_account.where(F.col("community_id") != "")
        .groupBy("community_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("risk_score") > 0).alias("flagged"),
            F.max(F.col("dense_community_flag")).cast("int").alias("dense"),
            F.max("risk_score").alias("top_score"),
            F.avg("risk_score").alias("mean_score"),
        )
    )


def account_drillthrough(star: Star, ids: list[str]) -> DataFrame:
    """Each payment in or out of the chosen accounts, with the counterparty and its score."""
    fact = star.fact_transactions
    out = fact.where(F.col("nameOrig").isin(ids)).select(
        F.col("nameOrig").alias("account_id"),
        F.lit("out").alias("direction"),
        F.col("nameDest").alias("counterparty"),
        "step",
        "date",
        "type",
        "amount",
    )
    inn = fact.where(F.col("nameDest").isin(ids)).select(
        F.col("nameDest").alias("account_id"),
        F.lit("in").alias("direction"),
        F.col("nameOrig").alias("counterparty"),
        "step",
        "date",
        "type",
        "amount",
    )
    risk = star.dim_account.select(F.col("account_id").alias("counterparty"), F.col("risk_score").alias("counterparty_risk"))
    return out.unionByName(inn).join(risk, "counterparty", "left").select(
        "account_id", "direction", "counterparty", "step", "date", "type", "amount", "counterparty_risk"
    )


def signal_overlap(star: Star, weights: DataFrame) -> DataFrame:
    """Accounts carrying both flags, for every pair of signals (a signal with itself is its own count).

    One pass over the account dimension with a conditional count per pair, then
    one row per pair named by the signal table.
    """
    pairs = [(a, b) for i, a in enumerate(FLAG_COLUMNS) for b in FLAG_COLUMNS[i:]]
    counts = star.dim_account.agg(
        *[F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}__{b}") for a, b in pairs]
    )
    long = counts.unpivot([], [f"{a}__{b}" for a, b in pairs], "pair", "accounts").select(
        F.split("pair", "__")[0].alias("flag_a"), F.split("pair", "__")[1].alias("flag_b"), "accounts"
    )
    names = weights.select("signal", "flag_column")
    return (
        long.join(names.select(F.col("flag_column").alias("flag_a"), F.col("signal").alias("signal_a")), "flag_a")
        .join(names.select(F.col("flag_column").alias("flag_b"), F.col("signal").alias("signal_b")), "flag_b")
        .select("signal_a", "signal_b", F.col("accounts").cast("long").alias("accounts"))
    )
