"""Reading payments and accounts as a directed multigraph.

Accounts are nodes and payments are edges. Everything downstream reads "the
payment graph" produced by ``scan_transactions``: one row per payment id whose
two endpoints are both known accounts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import BALANCE_COLUMNS, EDGE_COLUMNS, FLAG_COLUMNS
from ringwatch.functions.columns import nan_to_null
from ringwatch.session import materialize


# Up to so many repeated rows (16 bytes each on every executor) are told by their hashes.
FEW_COPIES = 2_000_000

# Up to so many ids are told by their hashes, at the same cost.
FEW_IDS = 2_000_000


def _once(rows: DataFrame, columns: list[str], once: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``once(rows)``, which leaves one of the rows that are equal in ``columns``, run on few rows only.

    Few rows come twice, so only a hash of each row's columns is shuffled to
    find those that may, and whole rows are grouped for them alone. Where copies
    are many, all rows are grouped.
    """
    row = F.xxhash64(*columns)
    counts = rows.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    repeated = materialize(counts.where("n > 1").select("row"))
    if repeated.count() > FEW_COPIES:
        return once(rows)
    hashed, repeated = rows.withColumn("row", row), F.broadcast(repeated)
    single = hashed.join(repeated, "row", "left_anti").drop("row")
    return single.unionByName(once(hashed.join(repeated, "row", "left_semi").drop("row")))


def dedupe_payments(payments: DataFrame, earliest: str | None = None) -> DataFrame:
    """One row per tx_id. Repeated deliveries are exact copies of the whole row.

    Nothing else is cleaned. Because copies are identical, removing identical
    rows is the same as keeping one row per tx_id; nulls and NaNs count as
    equal, as copies need. ``earliest`` names a column that copies may differ
    in; its smallest value is kept.
    """
    columns = [c for c in payments.columns if c != earliest]
    once = lambda rows: rows.groupBy(*columns).agg(F.min(earliest).alias(earliest)) if earliest else rows.distinct()
    return _once(payments, columns, once)


def one_per_tx_id(payments: DataFrame) -> DataFrame:
    """One row per tx_id, whatever its copies hold."""
    return _once(payments, ["tx_id"], lambda rows: rows.dropDuplicates(["tx_id"]))


def unknown_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """The few ids in ``payments`` that are no account (``account_id``), written to a small table."""
    return materialize(derive_accounts(payments).join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_anti"))


def between_accounts(payments: DataFrame, unknown: DataFrame) -> DataFrame:
    """The payments whose both ends are named and not among the ``unknown`` ids."""
    named = payments.where("nameOrig IS NOT NULL AND nameDest IS NOT NULL")
    return named.join(unknown.toDF("nameOrig"), "nameOrig", "left_anti").join(unknown.toDF("nameDest"), "nameDest", "left_anti")


def payments_of(payments: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """The payments that may have one of ``ids`` (one column) in each of ``columns``, found without a shuffle.

    Few ids are told by a broadcast of their hashes, which may let a stray
    payment through; the exact join that follows then meets few payments. Where
    ids are many, all payments are returned.
    """
    hashes = materialize(ids.select(F.xxhash64(ids.columns[0]).alias("hash")).distinct())
    if hashes.count() > FEW_IDS:
        return payments
    for c in columns:
        payments = payments.withColumn("hash", F.xxhash64(c)).join(F.broadcast(hashes), "hash", "left_semi").drop("hash")
    return payments


def account_nodes(accounts: DataFrame) -> DataFrame:
    """Accounts as ``account_id, community_id`` (community kept as a number, nulls kept)."""
    return accounts.select(F.col("id").alias("account_id"), "community_id")


def scan_transactions(payments: DataFrame, accounts: DataFrame | None = None, earliest: str | None = None) -> DataFrame:
    """The payment graph: distinct payments with both endpoints among the accounts.

    A NaN amount or balance becomes null; every other value is kept as stored.
    Nearly all payments are between known accounts. The few unknown ids are
    found among the distinct ids of both sides and written to a small table,
    whose payments then drop out; Spark broadcasts it while its size allows, so
    whole payments are shuffled only if they come twice. ``earliest`` names one
    more column to carry, such as ``loaded_at``, with its smallest value among copies.
    """
    more = [earliest] if earliest else []
    g = dedupe_payments(payments.select(*EDGE_COLUMNS, *more), earliest).select(
        "tx_id",
        "nameOrig",
        "nameDest",
        "step",
        "type",
        nan_to_null("amount").alias("amount"),
        *[nan_to_null(c).alias(c) for c in BALANCE_COLUMNS],
        *more,
    )
    if accounts is not None:
        g = between_accounts(g, unknown_accounts(payments, accounts))
    return g.select(*EDGE_COLUMNS, *more)


def derive_accounts(payments: DataFrame) -> DataFrame:
    """Every account id seen as a sender or recipient, for when no account table exists.

    Each side is reduced to distinct ids before the union, so the shuffle carries
    ids rather than payments.
    """
    senders = payments.select(F.col("nameOrig").alias("account_id")).distinct()
    recipients = payments.select(F.col("nameDest").alias("account_id")).distinct()
    return senders.union(recipients).where(F.col("account_id").isNotNull()).distinct()


def scan_accounts(accounts: DataFrame) -> DataFrame:
    """Account nodes in the thirteen-column account layout.

    ``id`` becomes ``account_id`` and the community its decimal text. The nodes
    carry no degrees yet, so those are null; absent flags default to 0 and the
    score to 0.0.
    """
    return accounts.select(
        F.col("id").alias("account_id"),
        F.col("community_id").cast("string").alias("community_id"),
        F.lit(None).cast("int").alias("indegree"),
        F.lit(None).cast("int").alias("outdegree"),
        *[F.lit(0).alias(f) for f in FLAG_COLUMNS],
        F.lit(0.0).alias("risk_score"),
    )


def edges_with_accounts(graph: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each graph payment with the community labels of its sender and recipient."""
    nodes = account_nodes(accounts)
    orig = nodes.select(F.col("account_id").alias("nameOrig"), F.col("community_id").alias("orig_community"))
    dest = nodes.select(F.col("account_id").alias("nameDest"), F.col("community_id").alias("dest_community"))
    return (
        graph.select("tx_id", "nameOrig", "nameDest", "step", "type", "amount")
        .join(orig, "nameOrig", "left")
        .join(dest, "nameDest", "left")
        .select("tx_id", "nameOrig", "nameDest", "step", "type", "amount", "orig_community", "dest_community")
    )
