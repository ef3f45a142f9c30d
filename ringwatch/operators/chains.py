"""Two-hop payment chains a -> b -> c inside a short step window: drain and transfer-cashout.

Both rules pair a payment into account b (t1) with a later payment out of b
(t2) at most a few steps after it. Joining on b alone would compare every
payment in with every payment out of a busy account. Instead t1 is repeated
once per allowed gap and joined on (b, step): the key spreads a hot account
over its steps, and the gap test becomes exact equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.session import materialize


# Steps of one account that are looked at together for drains.
STRETCH = 8

# Up to so many places where payments meet (16 bytes each on every executor) are told by their hashes.
FEW_PLACES = 2_000_000


def meeting(ins: DataFrame, outs: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides whose ``keys`` the other side has as well.

    Few payments in are followed by a payment out within so few steps. Only a
    hash of each row's keys is shuffled to find where both sides meet; two
    places with the same hash only let more through. Where they meet in many
    places, both sides are returned whole, for the join that follows to decide.
    """
    place = F.xxhash64(*keys)
    sides = ins.select(place.alias("place"), F.lit(1).alias("side")).union(outs.select(place, F.lit(2)))
    shared = materialize(sides.groupBy("place").agg(F.bit_or("side").alias("sides")).where("sides = 3").select("place"))
    if shared.count() > FEW_PLACES:
        return ins, outs
    kept = lambda rows: rows.withColumn("place", place).join(F.broadcast(shared), "place", "left_semi").drop("place")
    return kept(ins), kept(outs)


def later_steps(step: str, max_gap: int, way: int = 1) -> Column:
    """One row per step 1..max_gap after ``step`` (before it if ``way`` is -1): where a following payment may fall."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(max_gap)), lambda g: F.col(step) + g * way))


def similar(first: str | Column, second: str | Column, tolerance: float) -> Column:
    """Whether two amounts differ by less than ``tolerance`` times the first; false or null where that is 0."""
    first, second = (F.col(c) if isinstance(c, str) else c for c in (first, second))
    return F.try_divide(F.abs(first - second), first) < F.lit(tolerance)


def amount_limits(first: str, tolerance: float) -> tuple[Column, Column, Column]:
    """Between which amounts a second payment is similar to a first one above 0.

    Returns the lower limit, the upper limit, and whether the upper limit itself
    is similar: 1.5 times an amount may round down to a number just inside.
    """
    high = F.col(first) * F.lit(1 + tolerance)
    return F.col(first) * F.lit(1 - tolerance), high, similar(first, high, tolerance)


def drain_accounts(graph: DataFrame, max_gap: int = 2, residual: float = 0.1) -> DataFrame:
    """Accounts b that received t1 and within 1..max_gap steps sent t2 with
    ``t2.newbalanceOrig < t1.amount * residual``.

    Only the largest amount in during the steps before decides whether a payment
    out is part of some pair, so no pair is built. Payments are dealt out by
    account and stretch of ``STRETCH`` steps, which spreads a busy account; a
    payment in belongs to each stretch in which a payment out may follow it.
    """
    stretch = lambda step: F.floor(step / F.lit(STRETCH))
    ins = graph.where(F.col("step").isNotNull() & F.col("amount").isNotNull()).select(
        F.col("nameDest").alias("b"),
        "step",
        F.explode(F.sequence(stretch(F.col("step") + 1), stretch(F.col("step") + max_gap))).alias("stretch"),
        F.col("amount").alias("paid_in"),
        F.lit(None).cast("double").alias("left"),
    )
    outs = graph.where(F.col("step").isNotNull() & F.col("newbalanceOrig").isNotNull()).select(
        F.col("nameOrig").alias("b"),
        "step",
        stretch(F.col("step")).alias("stretch"),
        F.lit(None).cast("double").alias("paid_in"),
        F.col("newbalanceOrig").alias("left"),
    )
    ins, outs = meeting(ins, outs, "b", "stretch")
    before = Window.partitionBy("b", "stretch").orderBy("step").rangeBetween(-max_gap, -1)
    return (
        ins.unionByName(outs)
        .withColumn("max_in", F.max("paid_in").over(before))
        .where(F.col("left") < F.col("max_in") * F.lit(residual))
        .select(F.col("b").alias("account_id"))
        .distinct()
    )


def _drain_sides(graph: DataFrame, max_gap: int, residual: float) -> tuple[DataFrame, DataFrame]:
    """Payments in and payments out that take part in at least one drain pair.

    Each side is tested against the other's per-(account, step) extreme, so no pair is built.
    """
    t1 = graph.where(F.col("step").isNotNull() & F.col("amount").isNotNull()).select(
        F.col("nameOrig").alias("a"),
        F.col("nameDest").alias("b"),
        F.col("tx_id").alias("in_tx_id"),
        F.col("step").alias("in_step"),
        F.col("amount").alias("in_amount"),
    )
    t2 = graph.where(F.col("step").isNotNull() & F.col("newbalanceOrig").isNotNull()).select(
        F.col("nameOrig").alias("b"),
        F.col("nameDest").alias("c"),
        F.col("tx_id").alias("out_tx_id"),
        F.col("step").alias("out_step"),
        F.col("newbalanceOrig").alias("balance_after"),
    )
    t1, t2 = meeting(t1.withColumn("step", later_steps("in_step", max_gap)), t2.withColumn("step", F.col("out_step")), "b", "step")
    min_left = t2.groupBy("b", "step").agg(F.min("balance_after").alias("min_left"))
    max_in = t1.groupBy("b", "step").agg(F.max("in_amount").alias("max_in"))

    t1_live = t1.join(min_left, ["b", "step"]).where(F.col("min_left") < F.col("in_amount") * F.lit(residual))
    t2_live = t2.join(max_in, ["b", "step"]).where(F.col("balance_after") < F.col("max_in") * F.lit(residual))
    t2_live = t2_live.select("b", "step", "c", "out_tx_id", "out_step", "balance_after")

    return t1_live, t2_live


def drain_pairs(graph: DataFrame, max_gap: int = 2, residual: float = 0.1) -> DataFrame:
    """Every (t1, t2) pair that makes an account a drain.

    Only payments that pair with something are joined.
    """
    t1_live, t2_live = _drain_sides(graph, max_gap, residual)
    return (
        t1_live.select("a", "b", "step", "in_tx_id", "in_step", "in_amount")
        .join(t2_live, ["b", "step"])
        .where(F.col("balance_after") < F.col("in_amount") * F.lit(residual))
        .select(
            F.col("b").alias("account_id"),
            "in_tx_id",
            "out_tx_id",
            "in_step",
            "out_step",
            "in_amount",
            "balance_after",
            F.col("a").alias("orig_id"),
            F.col("c").alias("dest_id"),
        )
    )


def drain_involved_accounts(graph: DataFrame, max_gap: int = 2, residual: float = 0.1) -> DataFrame:
    """The widened drain signal: sender, middle and recipient of every drain pair."""
    t1_live, t2_live = _drain_sides(graph, max_gap, residual)
    ends = t1_live.select(F.array("a", "b").alias("ids")).union(t2_live.select(F.array("b", "c")))
    return ends.select(F.explode("ids").alias("account_id")).distinct()


def _transfers_and_cashouts(graph: DataFrame, max_gap: int) -> tuple[DataFrame, DataFrame]:
    """TRANSFERs, once for each step a cash-out may follow in, and CASH_OUTs, where both meet."""
    t1 = graph.where(
        (F.col("type") == "TRANSFER") & F.col("step").isNotNull() & F.col("amount").isNotNull()
    ).select(
        F.col("nameOrig").alias("orig_id"),
        F.col("nameDest").alias("mid_id"),
        F.col("tx_id").alias("t1_tx_id"),
        F.col("step").alias("t1_step"),
        F.col("amount").alias("t1_amount"),
        later_steps("step", max_gap).alias("step"),
    )
    t2 = graph.where(
        (F.col("type") == "CASH_OUT") & F.col("step").isNotNull() & F.col("amount").isNotNull()
    ).select(
        F.col("nameOrig").alias("mid_id"),
        F.col("nameDest").alias("dest_id"),
        F.col("tx_id").alias("t2_tx_id"),
        F.col("step").alias("t2_step"),
        F.col("amount").alias("t2_amount"),
        F.col("step").alias("step"),
    )
    return meeting(t1, t2, "mid_id", "step")


def transfer_cashout_pairs(graph: DataFrame, max_gap: int = 4, tolerance: float = 0.5) -> DataFrame:
    """A TRANSFER into b followed 1..max_gap steps later by a CASH_OUT from b of a similar amount.

    Similar means ``abs(t1.amount - t2.amount) / t1.amount < tolerance``; a zero
    or null t1 amount gives no quotient and so never matches. Types compare exactly.
    """
    t1, t2 = _transfers_and_cashouts(graph, max_gap)
    return (
        t1.join(t2, ["mid_id", "step"])
        .where(similar("t1_amount", "t2_amount", tolerance))
        .select("orig_id", "mid_id", "dest_id", "t1_tx_id", "t2_tx_id", "t1_step", "t2_step", "t1_amount", "t2_amount")
    )


def transfer_cashout_flag(graph: DataFrame, max_gap: int = 4, tolerance: float = 0.5) -> DataFrame:
    """Every account of every transfer-cashout pair: sender, middle and recipient."""
    t1, t2 = _transfers_and_cashouts(graph, max_gap)
    meets = (F.col("in.mid_id") == F.col("out.mid_id")) & (F.col("in.step") == F.col("out.step")) & similar("t1_amount", "t2_amount", tolerance)
    paid_in = t1.alias("in").join(t2.alias("out"), meets, "left_semi").select(F.array("orig_id", "mid_id").alias("ids"))
    paid_out = t2.alias("out").join(t1.alias("in"), meets, "left_semi").select(F.array("mid_id", "dest_id").alias("ids"))
    return paid_in.union(paid_out).select(F.explode("ids").alias("account_id")).distinct()


def drain_hits(graph: DataFrame, max_gap: int = 2, residual: float = 0.1) -> DataFrame:
    """The payments of all drain pairs, grouped so that pairs sharing a payment share a group.

    Returns ``tx_id, account_id, step`` (the step of the payment out). Within one
    account and step, the largest payment in pairs with every paired payment
    out, and the payment out that leaves least pairs with every paired payment
    in, so all of them belong together and no pair needs to be built.
    """
    t1, t2 = _drain_sides(graph, max_gap, residual)
    sides = t1.select(F.col("in_tx_id").alias("tx_id"), "b", "step").union(t2.select("out_tx_id", "b", "step").distinct())
    return sides.withColumnRenamed("b", "account_id")


def transfer_cashout_hits(graph: DataFrame, max_gap: int = 4, tolerance: float = 0.5) -> DataFrame:
    """The payments of all transfer-cashout pairs, grouped so that pairs sharing a payment share a group.

    Returns ``tx_id, account_id, step, part``. Within one account and step of
    cash-outs, every transfer covers a range of amounts. Two neighbouring
    cash-outs belong together if one range covers both, so groups are found by
    passing over the amounts in order, without building pairs. A transfer of
    less than 0 is similar to every amount, as in ``transfer_cashout_pairs``.
    """
    t1, t2 = _transfers_and_cashouts(graph, max_gap)
    low, high, high_counts = amount_limits("t1_amount", tolerance)
    below = F.col("t1_amount") < 0
    reach = F.struct(
        F.when(below, F.lit(float("inf"))).otherwise(high).alias("high"), F.when(below, True).otherwise(high_counts).alias("counts")
    )
    # At equal amounts a cash-out comes first: a range does not cover its lower limit.
    ranges = t1.where("t1_amount <> 0").select(
        F.col("t1_tx_id").alias("tx_id"), "mid_id", "step", F.when(below, F.lit(float("-inf"))).otherwise(low).alias("edge"), F.lit(1).alias("turn"), reach.alias("reach")
    )
    outs = t2.select(F.col("t2_tx_id").alias("tx_id"), "mid_id", "step", F.col("t2_amount").alias("edge"), F.lit(0).alias("turn"), F.col("t2_amount").alias("paid"))
    both = ranges.unionByName(outs, allowMissingColumns=True)

    upward = Window.partitionBy("mid_id", "step").orderBy("edge", "turn", "tx_id")
    so_far, before = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow), upward.rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("mid_id", "step").orderBy(F.desc("edge"), F.desc("turn"), F.desc("tx_id")).rowsBetween(Window.unboundedPreceding, -1)
    covers = lambda reach, paid: F.coalesce(
        (F.col(f"{reach}.high") > F.col(paid)) | ((F.col(f"{reach}.high") == F.col(paid)) & F.col(f"{reach}.counts")), F.lit(False)
    )
    is_out = F.col("paid").isNotNull()
    numbered = (
        both.withColumn("widest", F.max("reach").over(so_far))
        .withColumn("widest_before", F.last(F.when(is_out, F.col("widest")), ignorenulls=True).over(before))
        .withColumn("part", F.sum((is_out & ~covers("widest_before", "paid")).cast("int")).over(so_far))
        .withColumn("next", F.last(F.when(is_out, F.struct("paid", "part")), ignorenulls=True).over(above))
        .withColumn("next_paid", F.col("next.paid"))
    )
    paired = F.when(is_out, covers("widest", "paid")).otherwise(covers("reach", "next_paid"))
    part = F.when(is_out, F.col("part")).otherwise(F.col("next.part"))
    return numbered.where(paired).select("tx_id", F.col("mid_id").alias("account_id"), "step", part.cast("int").alias("part"))
