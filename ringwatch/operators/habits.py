"""What accounts usually do with money: how they pass it on, and which payments break their habits.

Payments are first summed per account and step. An account then has at most one
row per hour of the period, however many payments it makes, so running totals
over its steps are cheap for the busiest account too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def _usable(graph: DataFrame) -> DataFrame:
    return graph.where((F.col("step") >= 1) & (F.col("amount") > 0) & (F.col("amount") < float("inf")))


def pass_through_accounts(graph: DataFrame, soon: int = 24) -> DataFrame:
    """How much of the money each account receives it pays out again, and after how many hours.

    Received money waits in the account, and payments use up what has waited
    longest; within a step receipts come first. What an account pays beyond
    that is its own money and does not count.

    With ``inflow`` the money received up to a step and ``used`` the part of it
    paid out, the money at place x of the queue came in when ``inflow`` passed x
    and leaves when ``used`` passes it. Waiting times are therefore differences
    of two running totals, and no receipt is ever matched with a payment.
    """
    moved = _usable(graph).where("nameOrig <> nameDest").withColumn("money", F.col("amount").cast(MONEY))
    ends = F.inline(
        F.array(
            F.struct(F.col("nameDest").alias("account_id"), F.col("money").alias("into"), F.lit(0).cast(MONEY).alias("out")),
            F.struct(F.col("nameOrig").alias("account_id"), F.lit(0).cast(MONEY).alias("into"), F.col("money").alias("out")),
        )
    )
    exact = lambda c: c.cast(MONEY)
    steps = moved.select("step", ends).groupBy("account_id", "step").agg(exact(F.sum("into")).alias("into"), exact(F.sum("out")).alias("out"))
    by_step = Window.partitionBy("account_id").orderBy("step")
    so_far = by_step.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    long_ago = by_step.rangeBetween(Window.unboundedPreceding, -soon - 1)
    nothing = F.lit(0).cast(MONEY)
    queue = (
        steps.withColumn("inflow", exact(F.sum("into").over(so_far)))
        .withColumn("balance", exact(F.sum(F.col("into") - F.col("out")).over(so_far)))
        # Own money fills every gap, so what waits is the balance above its lowest point.
        .withColumn("lowest", F.least(F.min("balance").over(so_far), nothing))
        .withColumn("used", exact(F.col("inflow") - F.col("balance") + F.col("lowest")))
        .withColumn("used_before", F.coalesce(F.lag("used").over(by_step), nothing))
        .withColumn("old", F.coalesce(exact(F.sum("into").over(long_ago)), nothing))
        .withColumn("all_used", F.max("used").over(Window.partitionBy("account_id")))
    )
    left_in = F.greatest(F.least(F.col("inflow"), F.col("all_used")) - F.least(F.col("inflow") - F.col("into"), F.col("all_used")), nothing)
    totals = queue.groupBy("account_id").agg(
        F.sum("into").cast("double").alias("received"),
        F.max("used").cast("double").alias("passed_on"),
        F.sum(F.greatest(F.col("used") - F.greatest("used_before", "old"), nothing)).cast("double").alias("soon"),
        F.sum(((F.col("used") - F.col("used_before")) - left_in).cast("double") * F.col("step")).alias("waited"),
    )
    shown = lambda c: F.when(F.col(c) < 0.005, 0.0).otherwise(F.col(c)).alias(c)
    return totals.where("received > 0").select("account_id", shown("received"), shown("passed_on"), shown("soon"), "waited").select(
        "account_id",
        "received",
        "passed_on",
        F.col("soon").alias(f"passed_{soon}h"),
        F.when(F.col("passed_on") > 0, F.col("waited") / F.col("passed_on")).alias("mean_hours"),
    )


def unusual_payments(graph: DataFrame, least_history: int = 5, least_score: float = 3.0, least_spread: float = 0.1) -> DataFrame:
    """Payments larger than anything their sender paid in earlier steps, and far from what is usual for it.

    The score counts standard deviations of the logarithm of the amount, at
    least ``least_spread`` each. ``new_recipient`` is 1 if the sender never paid
    this recipient before. Later payments never change a row.
    """
    paid = _usable(graph).select("tx_id", "nameOrig", "nameDest", "step", "amount", F.ln("amount").alias("log"))
    steps = paid.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log").alias("sum"), F.sum(F.col("log") * F.col("log")).alias("squares"), F.max("amount").alias("top")
    )
    earlier = Window.partitionBy("nameOrig").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.col("sum") / F.col("n")
    variance = F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0))
    history = (
        steps.select("nameOrig", "step", *(f(c).over(earlier).alias(c) for c, f in (("n", F.sum), ("sum", F.sum), ("squares", F.sum), ("top", F.max))))
        .where(F.col("n") >= least_history)
        .select("nameOrig", "step", "top", mean.alias("mean"), F.greatest(F.sqrt(variance), F.lit(least_spread)).alias("spread"))
    )
    score = (F.col("log") - F.col("mean")) / F.col("spread")
    found = paid.join(history, ["nameOrig", "step"]).where((F.col("amount") > F.col("top")) & (score > least_score))
    # Only pairs of found payments are looked up among all payments.
    pairs = found.select("nameOrig", "nameDest").distinct()
    met = paid.join(pairs, ["nameOrig", "nameDest"], "left_semi").groupBy("nameOrig", "nameDest").agg(F.min("step").alias("first"))
    return found.join(met, ["nameOrig", "nameDest"]).select(
        "tx_id",
        F.col("nameOrig").alias("account_id"),
        "step",
        "amount",
        F.exp("mean").alias("usual_amount"),
        score.alias("score"),
        (F.col("first") >= F.col("step")).cast("int").alias("new_recipient"),
    )
