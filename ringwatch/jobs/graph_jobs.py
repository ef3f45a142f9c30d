"""Graph reading and structure jobs over a folder of input tables.

Every job takes a SparkSession and the folder holding ``payments``,
``accounts``, ``payment_pages`` and ``signal_weights`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.operators import cycles, degrees, labelprop
from ringwatch.plans.run import PaymentRun
from ringwatch.session import scratch_path
from ringwatch.sources import graph as graph_source
from ringwatch.sources import tables
from ringwatch.sources.parquet import write_table


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The payment graph: distinct payments whose both endpoints are accounts."""
    return PaymentRun.open(spark, root).graph


def scan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account nodes in the thirteen-column account layout, with default flags and score."""
    return graph_source.scan_accounts(tables.read_accounts(spark, root))


def dedupe_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with repeated deliveries removed, written as a clean table and read back."""
    clean = graph_source.dedupe_payments(tables.read_payments(spark, root))
    path = scratch_path(spark, "clean_payments")
    write_table(clean, path, "overwrite")
    return spark.read.schema(clean.schema).parquet(path)


def derive_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account id seen as a sender or recipient of any payment."""
    return graph_source.derive_accounts(tables.read_payments(spark, root))


def edges_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each graph payment with its sender's and recipient's community labels."""
    run = PaymentRun.open(spark, root)
    return graph_source.edges_with_accounts(run.graph, run.accounts)


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    """Payments sent per account, 0 for accounts that sent none."""
    run = PaymentRun.open(spark, root)
    return degrees.out_degree(run.graph, run.accounts)


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    """Payments received per account, 0 for accounts that received none."""
    run = PaymentRun.open(spark, root)
    return degrees.in_degree(run.graph, run.accounts)


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, mean, max and upper percentiles of the out-degree over all accounts."""
    return degrees.degree_distribution(out_degree(spark, root))


def approx_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The out-degree summary with one-pass approximate percentiles."""
    return degrees.approx_degree_distribution(out_degree(spark, root))


def degree_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every payment sent by an account whose out-degree is above the 99.9th percentile."""
    run = PaymentRun.open(spark, root)
    outdeg = degrees.out_degree(run.graph, run.accounts)
    return degrees.degree_outliers(run.graph, outdeg, degrees.degree_distribution(outdeg))


def assign_communities(spark: SparkSession, root: str) -> DataFrame:
    """Community labels from ten rounds of label propagation over the payment graph."""
    run = PaymentRun.open(spark, root)
    return labelprop.assign_communities(run.graph, run.accounts, rounds=10)


def cycle_paths(spark: SparkSession, root: str) -> DataFrame:
    """The first 25 closed payment paths of 1 to 8 payments, by length then payment ids."""
    run = PaymentRun.open(spark, root)
    return cycles.cycle_paths(run.graph, run.signal("cycles_flag"), run.config.cycle_max_len, 25)


def cycles_flag(spark: SparkSession, root: str) -> DataFrame:
    """Accounts on a closed chain of 1 to 8 payments."""
    return PaymentRun.open(spark, root).signal("cycles_flag")


def cycle_accounts_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Each account on a closed chain of 1 to 8 payments, with the fewest payments that close one.

    Lets analysts weigh an account in a two-payment loop apart from one in an
    eight-payment ring. The accounts are exactly those of ``cycles_flag``.
    """
    run = PaymentRun.open(spark, root)
    accounts = graph_source.account_nodes(run.accounts)
    return cycles.shortest_cycles(run.graph, run.config.cycle_max_len, run.config.cycle_hub_degree, accounts)


def fan_out_flag(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose out-degree is above the 99.9th percentile (the percentile mode of fan-out)."""
    outdeg = out_degree(spark, root)
    return degrees.outlier_accounts(outdeg, degrees.degree_distribution(outdeg), "p999")

