"""Layering: money passed on quickly through several accounts in similar amounts.

The longest chain from a payment is found backwards. A payment that starts a
chain of k + 1 payments is continued by one that starts a chain of k, so each
round keeps the payments of the last one that still have a continuation, with
the best last payment of their chains. Chains are never listed, and rounds are
as many as the longest chain has payments.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.operators.chains import amount_limits, later_steps, similar
from ringwatch.session import materialize, stage_scope

PAYMENT = ("tx_id", "nameOrig", "nameDest", "step", "amount")


def continued(level: DataFrame, max_gap: int, tolerance: float) -> DataFrame:
    """The payments of ``level`` that another one continues, with the smallest ``end`` among those.

    Comparing all payments into an account with all payments out of it would be
    quadratic for a busy one. Instead amounts are cut into bands a little
    narrower than the range that counts as similar, so every such range reaches
    over the border of a band: it is the upper part of one band, the lower part
    of a higher one, and at times a whole band between. The smallest end of
    each part is a running minimum over the amounts in order.
    """
    band = lambda c: F.floor(F.ln(c) / F.lit(0.9 * math.log((1 + tolerance) / (1 - tolerance))))
    low, high, high_counts = amount_limits("amount", tolerance)
    entry = lambda side, at, edge, turn: F.struct(
        F.lit(side).alias("side"), at.alias("band"), edge.cast("double").alias("edge"), turn.cast("int").alias("turn")
    )
    # Upwards (side 1) by amount, downwards (side -1) by negative amount. At equal
    # amounts, turn 0 comes before the payments on offer (1), turn 2 after them.
    parts = [
        entry(-1, band(low), -low, F.lit(0)),
        entry(1, band(high), high, F.when(high_counts, 2).otherwise(0)),
        F.when(band(high) - band(low) == 2, entry(1, band(low) + 1, F.lit(math.inf), F.lit(2))),
    ]
    offers = level.select(F.col("nameOrig").alias("account"), later_steps("step", max_gap, -1).alias("at"), "amount", "end")
    asks = level.select(*PAYMENT, F.col("nameDest").alias("account"), F.col("step").alias("at"))
    met = ["account", "at"]
    offered = offers.join(asks.select(met).distinct(), met, "left_semi").select(
        *met, "end", F.inline(F.array(entry(1, band("amount"), F.col("amount"), F.lit(1)), entry(-1, band("amount"), -F.col("amount"), F.lit(1))))
    )
    asked = asks.join(offers.select(met).distinct(), met, "left_semi").select(*met, *PAYMENT, F.inline(F.array_compact(F.array(*parts))))
    so_far = Window.partitionBy(*met, "side", "band").orderBy("edge", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = offered.unionByName(asked, allowMissingColumns=True).withColumn("best", F.min("end").over(so_far))
    return best.where("tx_id IS NOT NULL AND best IS NOT NULL").groupBy(*PAYMENT).agg(F.min("best").alias("end"))


def layering_chains(graph: DataFrame, max_gap: int = 4, tolerance: float = 0.5, least: int = 3) -> DataFrame:
    """The longest chain from every payment that starts one of at least ``least`` payments.

    A payment continues another if it leaves the account that the other reached,
    1 to ``max_gap`` steps later, with ``abs(first - second) / first <
    tolerance``. Payments that continue another one start no chain. Of several
    longest chains the one whose last payment has the smallest step, then the
    smallest tx_id, counts. Payments without a step or a positive amount take no part.
    """
    with stage_scope(graph.sparkSession):
        live = graph.where("step IS NOT NULL AND amount > 0").select(*PAYMENT)
        level = live.withColumn("end", F.struct("step", "tx_id", "nameDest"))
        length, found = 1, []
        while length < least or found[-1].head(1):
            level = materialize(continued(level, max_gap, tolerance))
            length += 1
            if length >= least:
                found.append(level.withColumn("length", F.lit(length)))
        chains = found[0]
        for more in found[1:]:
            chains = chains.unionByName(more)
        longest = chains.groupBy(*PAYMENT).agg(F.max("length").alias("length"), F.max_by("end", "length").alias("end"))
        before = live.select(F.col("nameDest").alias("into"), later_steps("step", max_gap).alias("at"), F.col("amount").alias("first"))
        continues = (F.col("nameOrig") == F.col("into")) & (F.col("step") == F.col("at")) & similar("first", "amount", tolerance)
        starts = longest.join(before, continues, "left_anti").select(
            "tx_id",
            F.col("nameOrig").alias("account_id"),
            F.col("step").alias("start_step"),
            "amount",
            "length",
            F.col("end.tx_id").alias("end_tx_id"),
            F.col("end.nameDest").alias("end_account"),
            F.col("end.step").alias("end_step"),
        )
        return materialize(starts, keep=True)
