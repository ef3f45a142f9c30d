"""Account degrees and the out-degree distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99, 0.999)


def _pct_name(p: float) -> str:
    return "p" + f"{p:.3f}".split(".")[1].rstrip("0").ljust(2, "0")


def _degree(graph: DataFrame, accounts: DataFrame, side: str, name: str) -> DataFrame:
    # Map-side partial counts make a hot account cost one row per task, not one per payment.
    counts = graph.groupBy(F.col(side).alias("account_id")).agg(F.count(F.lit(1)).alias("n"))
    ids = accounts.select(F.col("id").alias("account_id"))
    return ids.join(counts, "account_id", "left").select(
        "account_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias(name)
    )


def out_degree(graph: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments sent per account; parallel payments each count, 0 when none."""
    return _degree(graph, accounts, "nameOrig", "outdegree")


def in_degree(graph: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments received per account; parallel payments each count, 0 when none."""
    return _degree(graph, accounts, "nameDest", "indegree")


def degree_distribution(degrees: DataFrame, column: str = "outdegree") -> DataFrame:
    """One row: min, mean, max and exact percentiles of a degree over all accounts.

    pNN is the smallest degree v with at least a fraction p of accounts at or
    below v. Degrees are few distinct small integers, so the exact answer comes
    from a histogram (degree -> accounts) and a running total over it, rather
    than sorting every account. The histogram has one row per distinct degree,
    and k distinct degrees need at least k * (k - 1) / 2 payments, so it stays
    small enough for the single ordered window even at a trillion payments.
    """
    hist = degrees.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("k"))
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = hist.withColumn("cum", F.sum("k").over(running)).withColumn("n", F.sum("k").over(Window.partitionBy()))
    aggs = [
        F.min("v").cast("int").alias("min_degree"),
        (F.sum(F.col("v").cast("long") * F.col("k")) / F.sum("k")).alias("mean_degree"),
        F.max("v").cast("int").alias("max_degree"),
    ]
    for p in PERCENTILES:
        # Smallest v whose running count reaches ceil(p * n).
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("n")), F.col("v"))).cast("int").alias(_pct_name(p)))
    return w.agg(*aggs)


def approx_degree_distribution(degrees: DataFrame, column: str = "outdegree", accuracy: int = 10_000) -> DataFrame:
    """The same summary in one pass with ``percentile_approx`` (a mergeable quantile sketch).

    Extremes and mean are exact. Each percentile is a value present in the data
    whose rank is within ``1 / accuracy`` of the requested rank.
    """
    c = F.col(column)
    pct = F.percentile_approx(c, list(PERCENTILES), accuracy)
    row = degrees.agg(
        F.min(c).cast("int").alias("min_degree"),
        F.avg(c.cast("double")).alias("mean_degree"),
        F.max(c).cast("int").alias("max_degree"),
        pct.alias("pct"),
    )
    return row.select(
        "min_degree",
        "mean_degree",
        "max_degree",
        *[F.col("pct")[i].cast("int").alias(_pct_name(p)) for i, p in enumerate(PERCENTILES)],
    )


def degree_outliers(graph: DataFrame, degrees: DataFrame, distribution: DataFrame, percentile: str = "p999") -> DataFrame:
    """Every payment whose sender's out-degree is strictly above a percentile.

    The percentile is a one-row aggregate, evaluated once as a scalar subquery
    and compared in place; the outlier accounts are then joined back to their
    payments.
    """
    outliers = degrees.where(F.col("outdegree") > distribution.select(percentile).scalar()).select(
        F.col("account_id").alias("nameOrig"), "outdegree"
    )
    return (
        graph.select("step", "nameOrig")
        .join(outliers, "nameOrig", "inner")
        .select("step", F.col("nameOrig").alias("account_id"), "outdegree")
        .orderBy(F.col("step").asc_nulls_last(), F.col("outdegree").desc(), F.col("account_id"))
    )


def outlier_accounts(degrees: DataFrame, distribution: DataFrame, percentile: str = "p999") -> DataFrame:
    """Accounts whose out-degree is strictly above the percentile."""
    return degrees.where(F.col("outdegree") > distribution.select(percentile).scalar()).select("account_id")
