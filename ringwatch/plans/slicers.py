"""All dashboard measures under every single choice of every slicer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.plans.measures import per_account
from ringwatch.plans.star import Star
from ringwatch.session import materialize

OVERALL = "overall"


def _slices(**values) -> F.Column:
    """One row per slicer with the row's value in it, and one more for the sums over all rows."""
    rows = [F.struct(F.lit(s).alias("slicer"), v.alias("value")) for s, v in values.items()]
    return F.inline(F.array(*rows, F.struct(F.lit(OVERALL).alias("slicer"), F.lit("").alias("value"))))


def kpis_by_slicer(star: Star, high_risk: float = 10.0) -> DataFrame:
    """One row per slicer (date, type_name, risk_score, community_id) and value, with all nine measures.

    A date or type narrows payments only, so the account measures keep their
    overall values. A score or community narrows accounts, and payments through
    their sender. Measures with a score condition of their own put it in the
    place of a chosen score, so they keep their overall values there.

    The fact is read once: it is summed per sender, date and type, meets the
    account dimension in that form, and is then added up for all slicers together.
    """
    score = F.col("risk_score").cast("bigint").cast("string")
    accounts = star.dim_account.select("account_id", "risk_score", "community_id", "dense_community_flag")
    sums = per_account(star.fact_transactions, by=("date", "type")).join(accounts, "account_id", "left")
    flagged = F.col("risk_score") > 0
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    facts = materialize(
        sums.select(
            "n", "amt", flagged.alias("flagged"),
            _slices(date=F.col("date").cast("string"), type_name=F.col("type"), risk_score=score, community_id=F.col("community_id")),
        )
        .groupBy("slicer", "value")
        .agg(
            total("n", "bigint").alias("total_transactions"),
            total("amt", "double").alias("total_amount"),
            total(F.when(F.col("flagged"), F.col("n")), "bigint").alias("flagged_origin_count"),
            total(F.when(F.col("flagged"), F.col("amt")), "double").alias("flagged_origin_volume"),
        )
    )
    ring = F.when((F.col("dense_community_flag") == 1) & (F.col("community_id") != ""), F.col("community_id"))
    people = materialize(
        accounts.select(flagged.alias("flagged"), (F.col("risk_score") > high_risk).alias("high"), ring.alias("ring"), _slices(risk_score=score, community_id=F.col("community_id")))
        .groupBy("slicer", "value")
        .agg(
            F.count(F.lit(1)).alias("total_accounts"),
            F.count_if("flagged").alias("flagged_accounts"),
            F.count_if("high").alias("high_risk_accounts"),
            F.count_distinct("ring").alias("rings_detected"),
        )
    )

    choices = (
        star.dim_date.select(F.lit("date").alias("slicer"), F.col("date").cast("string").alias("value")).distinct()
        .union(star.dim_transaction_type.select(F.lit("type_name"), "type_name"))
        .union(people.where((F.col("slicer") != OVERALL) & (F.col("value") != "")).select("slicer", "value"))
    )
    keeps = {
        "total_accounts": ("date", "type_name"),
        "flagged_accounts": ("date", "type_name", "risk_score"),
        "high_risk_accounts": ("date", "type_name", "risk_score"),
        "rings_detected": ("date", "type_name"),
        "flagged_origin_count": ("risk_score",),
        "flagged_origin_volume": ("risk_score",),
    }

    def measure(name: str, table: DataFrame) -> F.Column:
        whole = table.where(F.col("slicer") == OVERALL).select(name).scalar()
        own = F.col(name)
        return F.coalesce(F.when(F.col("slicer").isin(*keeps[name]), whole).otherwise(own) if name in keeps else own, F.lit(0)).alias(name)

    shown = choices.join(facts, ["slicer", "value"], "left").join(people, ["slicer", "value"], "left").select(
        "slicer",
        "value",
        measure("total_transactions", facts),
        measure("total_amount", facts),
        *(measure(m, people) for m in ("total_accounts", "flagged_accounts", "high_risk_accounts", "rings_detected")),
        measure("flagged_origin_count", facts),
        measure("flagged_origin_volume", facts),
    )
    rate = F.try_divide(F.col("flagged_origin_count").cast("double"), F.col("total_transactions").cast("double"))
    return shown.withColumn("flagged_origin_rate", rate)
