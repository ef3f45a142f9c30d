"""Dashboard measures over the star schema, each a one-row DataFrame.

Sender-side measures first reduce the fact to one row per sender and then meet
the account dimension. The join then carries one row per sender instead of one
per payment, and a payout account that sends a third of all payments becomes a
single row before any shuffle on the account key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.columns import money_total
from ringwatch.plans.star import Star


def per_account(fact: DataFrame, key: str = "nameOrig", by: tuple[str, ...] = (), scale: int = 6) -> DataFrame:
    """Fact rows and amount per account on one side (and optional grouping columns).

    The amount stays an exact decimal so later sums over accounts are exact too.
    """
    return fact.groupBy(F.col(key).alias("account_id"), *by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("amount").try_cast(f"decimal(38,{scale})")).alias("amt"),
    )


def accounts_where(star: Star, condition) -> DataFrame:
    return star.dim_account.where(condition).select("account_id")


def flagged_side(star: Star, key: str = "nameOrig", by: tuple[str, ...] = (), threshold: float = 0.0) -> DataFrame:
    """Per-account fact totals, restricted to accounts scoring above ``threshold``."""
    return per_account(star.fact_transactions, key, by).join(
        accounts_where(star, F.col("risk_score") > threshold), "account_id", "left_semi"
    )


def _dec_total(c: str = "amt") -> F.Column:
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def total_transactions(star: Star) -> DataFrame:
    return star.fact_transactions.agg(F.count(F.lit(1)).alias("value"))


def total_amount(star: Star, scale: int = 6) -> DataFrame:
    return star.fact_transactions.agg(money_total("amount", scale).alias("value"))


def total_accounts(star: Star) -> DataFrame:
    """Distinct accounts; the dimension holds one row per account, so a row count is exact."""
    return star.dim_account.agg(F.count("account_id").alias("value"))


def flagged_accounts(star: Star) -> DataFrame:
    return star.dim_account.agg(F.count_if(F.col("risk_score") > 0).alias("value"))


def high_risk_accounts(star: Star, threshold: float = 10.0) -> DataFrame:
    return star.dim_account.agg(F.count_if(F.col("risk_score") > threshold).alias("value"))


def rings_detected(star: Star) -> DataFrame:
    return (
        star.dim_account.where((F.col("dense_community_flag") == 1) & (F.col("community_id") != ""))
        .agg(F.count_distinct("community_id").alias("value"))
    )


def flagged_origin_count(star: Star) -> DataFrame:
    return flagged_side(star).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("value"))


def flagged_origin_volume(star: Star) -> DataFrame:
    return flagged_side(star).agg(_dec_total().alias("value"))


def flagged_origin_rate(star: Star) -> DataFrame:
    """Flagged-origin payments over all payments: a share of the count; null for no payments."""
    flagged = flagged_origin_count(star).scalar()
    total = total_transactions(star).scalar()
    return total_transactions(star).select(F.try_divide(flagged.cast("double"), total.cast("double")).alias("value"))


def recipient_measures(star: Star) -> DataFrame:
    """The flagged-origin measures taken through the recipient instead."""
    side = flagged_side(star, key="nameDest").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("flagged_dest_count"),
        _dec_total().alias("flagged_dest_volume"),
    )
    total = total_transactions(star).scalar()
    return side.select(
        "flagged_dest_count",
        "flagged_dest_volume",
        F.try_divide(F.col("flagged_dest_count").cast("double"), total.cast("double")).alias("flagged_dest_rate"),
    )


KPI_COLUMNS = (
    "total_transactions",
    "total_amount",
    "total_accounts",
    "flagged_accounts",
    "high_risk_accounts",
    "rings_detected",
    "flagged_origin_volume",
)


def _kpi_row(star: Star, fact: DataFrame, high_risk: float = 10.0) -> DataFrame:
    sliced = Star(star.dim_account, star.dim_transaction_type, star.dim_date, fact)
    acct = star.dim_account.agg(
        F.count("account_id").alias("total_accounts"),
        F.count_if(F.col("risk_score") > 0).alias("flagged_accounts"),
        F.count_if(F.col("risk_score") > high_risk).alias("high_risk_accounts"),
    )
    rings = rings_detected(star).scalar()
    volume = flagged_origin_volume(sliced).scalar()
    facts = fact.agg(F.count(F.lit(1)).alias("total_transactions"), money_total("amount").alias("total_amount"))
    return facts.select(
        "total_transactions",
        "total_amount",
        acct.select("total_accounts").scalar().alias("total_accounts"),
        acct.select("flagged_accounts").scalar().alias("flagged_accounts"),
        acct.select("high_risk_accounts").scalar().alias("high_risk_accounts"),
        rings.alias("rings_detected"),
        volume.alias("flagged_origin_volume"),
    )


def dashboard_kpis(star: Star) -> DataFrame:
    """The seven headline figures in one row. Each is its own aggregate, read as a scalar."""
    return _kpi_row(star, star.fact_transactions)


def sliced_kpis(star: Star, date_from=None, date_to=None, types=None) -> DataFrame:
    """The KPI row under date and type slicers, with dashboard filter semantics.

    Slicers on the date and type dimensions filter the fact only; filters do
    not flow back from the fact to the account dimension, so the account
    measures keep their unsliced values. The date slicer is a predicate on the
    fact's own ``date`` column, which prunes date folders of an exported fact.
    """
    fact = star.fact_transactions
    if date_from is not None:
        fact = fact.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        fact = fact.where(F.col("date") <= F.lit(date_to).cast("date"))
    if types is not None:
        # Every non-empty type of the fact is in the type dimension, so the names can be compared in the scan.
        fact = fact.where(F.col("type").isin([t for t in types if t]))
    return _kpi_row(star, fact)


def score_sliced_kpis(star: Star, low: float = 10.0, high: float = 30.0) -> DataFrame:
    """The KPI row under a risk-score slider.

    The slider filters accounts, and fact rows through their sender. Measures
    that carry their own score condition (flagged, high risk, flagged-origin
    volume and count) replace the slider with it, so they ignore the slider and
    the flagged-origin rate may exceed 1.
    """
    in_range = F.col("risk_score").between(low, high)
    acct = star.dim_account
    senders = per_account(star.fact_transactions).join(acct.where(in_range).select("account_id"), "account_id", "left_semi")
    facts = senders.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
        _dec_total().alias("total_amount"),
    )
    ranged = acct.where(in_range).agg(F.count("account_id").alias("n")).scalar()
    rings = (
        acct.where(in_range & (F.col("dense_community_flag") == 1) & (F.col("community_id") != ""))
        .agg(F.count_distinct("community_id"))
        .scalar()
    )
    flagged = flagged_accounts(star).scalar()
    high_risk = high_risk_accounts(star).scalar()
    volume = flagged_origin_volume(star).scalar()
    count = flagged_origin_count(star).scalar()
    return facts.select(
        "total_transactions",
        "total_amount",
        ranged.alias("total_accounts"),
        flagged.alias("flagged_accounts"),
        high_risk.alias("high_risk_accounts"),
        rings.alias("rings_detected"),
        volume.alias("flagged_origin_volume"),
        F.try_divide(count.cast("double"), F.col("total_transactions").cast("double")).alias("flagged_origin_rate"),
    )
