"""Scoring, star-schema export and dashboard jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch import schemas
from ringwatch.plans import history, measures, reports, reviews, scoring, slicers, star
from ringwatch.plans.run import PaymentRun
from ringwatch.session import materialize, scratch_path, stage_scope
from ringwatch.sources import parquet, tables
from ringwatch.sources import pages as page_source
from ringwatch.sources.graph import scan_transactions


def score_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The whole detection run: degrees, eight flags and the weighted risk score per account."""
    return PaymentRun.open(spark, root).scored


def init_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every account with all eight flags reset to 0."""
    return scoring.init_flags(PaymentRun.open(spark, root).accounts)


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Each account's weighted sum of its flags, weights read from the signal table."""
    return PaymentRun.open(spark, root).scored.select("account_id", "risk_score")


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accounts above 0 and 10, the top score and how many accounts hold it."""
    return scoring.risk_summary(PaymentRun.open(spark, root).scored)


def accounts_with_flag(spark: SparkSession, root: str, flag: str = "drain_flag") -> DataFrame:
    """The exported rows of accounts carrying one flag (drain by default)."""
    return scoring.accounts_with_flag(PaymentRun.open(spark, root).star.dim_account, flag)


def conform_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Scored accounts in the export's strict types."""
    return star.conform_accounts(PaymentRun.open(spark, root).scored)


def conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Graph payments in the export's types, with defaults for missing values."""
    return star.conform_transactions(PaymentRun.open(spark, root).graph)


def rescore_after_new_payments(spark: SparkSession, root: str) -> DataFrame:
    """Scores after folding newly extracted payments into the graph.

    The extract rows are typed, kept when both endpoints are accounts, and
    unioned with the graph as payments of their own. Every signal depends on
    the whole neighbourhood of an account (communities, cycles, second-pass
    flags), so the run recomputes all accounts over the union; that is the
    one answer equal to a full recomputation whichever accounts changed. The
    result is merged into the stored account table, which holds the scores
    before the new payments.
    """
    run = PaymentRun.open(spark, root)
    typed = page_source.load_payment_pages(run.pages)
    ids = run.accounts.select("id")
    new = (
        typed.join(ids.withColumnRenamed("id", "nameOrig"), "nameOrig", "left_semi")
        .join(ids.withColumnRenamed("id", "nameDest"), "nameDest", "left_semi")
        .select(
            F.xxhash64("cursor").alias("tx_id"),
            "nameOrig",
            "nameDest",
            "step",
            "type",
            "amount",
            *schemas.PAYMENTS.fieldNames()[6:10],
        )
    )
    merged = materialize(run.graph.unionByName(new))
    table = scratch_path(spark, "scored_accounts")
    history.merge_scores(run.scored, table)
    history.merge_scores(scoring.score_accounts(merged, run.accounts, run.weights, run.config), table)
    return history.read_scores(spark, table, run.scored)


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged accounts per fraud signal, eight rows."""
    run = PaymentRun.open(spark, root)
    return reports.flag_counts(run.star, run.weights)


def signal_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying both flags, for every pair of fraud signals."""
    run = PaymentRun.open(spark, root)
    return reports.signal_overlap(run.star, run.weights)


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """The exported account dimension, written to its folder and read back."""
    return _exported(spark, root, "dim_account")


def dim_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """The exported type dimension, written as one file and read back."""
    return _exported(spark, root, "dim_transaction_type")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The exported step calendar, written as one file and read back."""
    return _exported(spark, root, "dim_date")


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The exported payment fact, written partitioned by date and read back."""
    return _exported(spark, root, "fact_transactions")


def _exported(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write one star table to a fresh folder and read it back."""
    table, path = getattr(PaymentRun.open(spark, root).star, name), scratch_path(spark, name)
    if name == "fact_transactions":
        parquet.write_fact_partitioned(table, path)
    else:
        parquet.write_table(table, path, single_file=name != "dim_account")
    return spark.read.schema(getattr(schemas, name.upper())).parquet(path)


def export_star(spark: SparkSession, root: str) -> DataFrame:
    """Write the four star tables to a fresh folder and report rows written per table."""
    run = PaymentRun.open(spark, root)
    return parquet.export_star(run.star, scratch_path(spark, "star"))


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """Export the star, read its folders back and return the fact with its date restored."""
    path = scratch_path(spark, "star")
    parquet.export_star(PaymentRun.open(spark, root).star, path)
    return parquet.read_star(spark, path).fact_transactions


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the account dimension as Snappy Parquet (overwrite) and read it back."""
    run = PaymentRun.open(spark, root)
    path = scratch_path(spark, "dim_account")
    parquet.write_table(run.star.dim_account, path, "overwrite")
    return spark.read.schema(schemas.DIM_ACCOUNT).parquet(path)


def write_fact_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact one folder per date and report the rows under each folder."""
    run = PaymentRun.open(spark, root)
    path = scratch_path(spark, "fact_transactions")
    parquet.write_fact_partitioned(run.star.fact_transactions, path)
    return parquet.rows_per_date(spark, path)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each exported payment with calendar attributes, type key and its sender's community and risk."""
    return star.star_join(PaymentRun.open(spark, root).star, "origin")


def _star(spark: SparkSession, root: str) -> star.Star:
    return PaymentRun.open(spark, root).star


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's seven headline figures in one row."""
    return measures.dashboard_kpis(_star(spark, root))


def total_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Number of exported payments."""
    return measures.total_transactions(_star(spark, root))


def total_amount(spark: SparkSession, root: str) -> DataFrame:
    """Sum of exported payment amounts."""
    return measures.total_amount(_star(spark, root))


def total_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Number of accounts in the account dimension, which has a row for every account; no detector runs."""
    return PaymentRun.open(spark, root).accounts.agg(F.count("id").alias("value"))


def flagged_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a risk score above zero."""
    return measures.flagged_accounts(_star(spark, root))


def high_risk_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a risk score above ten."""
    return measures.high_risk_accounts(_star(spark, root), 10.0)


def rings_detected(spark: SparkSession, root: str) -> DataFrame:
    """Distinct communities among dense-flagged accounts."""
    return measures.rings_detected(_star(spark, root))


def flagged_origin_count(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose sender scores above zero."""
    return measures.flagged_origin_count(_star(spark, root))


def flagged_origin_volume(spark: SparkSession, root: str) -> DataFrame:
    """Amount of payments whose sender scores above zero."""
    return measures.flagged_origin_volume(_star(spark, root))


def flagged_origin_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of payments sent by accounts scoring above zero."""
    return measures.flagged_origin_rate(_star(spark, root))


def recipient_measures(spark: SparkSession, root: str) -> DataFrame:
    """Payments received by flagged accounts: count, volume and share."""
    return measures.recipient_measures(_star(spark, root))


def sliced_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row for the first week of March and transfer / cash-out payments."""
    return measures.sliced_kpis(_star(spark, root), "2026-03-01", "2026-03-07", ["TRANSFER", "CASH_OUT"])


def score_sliced_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row under a risk-score slider from 10 to 30."""
    return measures.score_sliced_kpis(_star(spark, root), 10.0, 30.0)


def risk_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per risk-score bin of width 10."""
    return reports.risk_histogram(_star(spark, root), 10.0)


def top_risk_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-scoring accounts."""
    return reports.top_risk_accounts(_star(spark, root), 10)


def flagged_volume_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Amount and count sent by flagged accounts per date and payment type."""
    return reports.flagged_volume_over_time(_star(spark, root))


def flagged_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type, the share of payments sent by flagged accounts."""
    return reports.flagged_rate_by_type(_star(spark, root))


def top_rings(spark: SparkSession, root: str) -> DataFrame:
    """The ten dense communities whose members sent the most money."""
    return reports.top_rings(_star(spark, root), 10)


def account_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every account with score, community, degrees and flags, riskiest first."""
    return reports.account_detail(_star(spark, root))


def volume_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and amount per calendar date."""
    return reports.volume_over_time(_star(spark, root))


def totals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and amount per stored payment type."""
    return reports.totals_by_type(_star(spark, root))


def community_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per community: size, flagged members, ring or not, top and mean score."""
    return reports.community_summary(_star(spark, root))


def account_drillthrough(spark: SparkSession, root: str, ids: tuple[str, ...] = ("C1999000007", "M1999000003")) -> DataFrame:
    """Payments in and out of chosen accounts with counterparty risk (the two busiest by default)."""
    return reports.account_drillthrough(_star(spark, root), list(ids))


def activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and amount by weekday and hour of day."""
    return reports.activity_by_hour(_star(spark, root))



def kpis_by_slicer(spark: SparkSession, root: str) -> DataFrame:
    """All nine measures under every single date, payment type, risk score and community."""
    return slicers.kpis_by_slicer(_star(spark, root))


WEEKLY_RUNS = ("2026-03-09", "2026-03-16", "2026-03-23", "2026-03-30", "2026-04-06")


def _utc(day: str):
    return F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")) * 86_400)


def account_score_history(spark: SparkSession, root: str, run_dates: tuple[str, ...] = WEEKLY_RUNS) -> DataFrame:
    """How each account's signals and score changed over scoring runs, each knowing only what was loaded by its date.

    The payment graph is built once, with the time each payment was first loaded; every run reads its part.
    """
    run, path = PaymentRun.open(spark, root), scratch_path(spark, "score_history")
    loaded = materialize(scan_transactions(run.payments, run.accounts, earliest="loaded_at"))
    for day in run_dates:
        with stage_scope(spark):
            graph = loaded.where(F.col("loaded_at") < _utc(day)).drop("loaded_at")
            history.record_scores(scoring.score_accounts(graph, run.accounts, run.weights, run.config), day, path)
    return history.score_history(history.read_changes(spark, path))


def refresh_fact_dates(spark: SparkSession, root: str, since: str = "2026-03-25") -> DataFrame:
    """An exported fact brought up to date with the payments loaded since a day, one row per date that gained some."""
    payments, accounts = tables.read_payments(spark, root), tables.read_accounts(spark, root)
    path = scratch_path(spark, "fact_transactions")
    standing = scan_transactions(payments.where(F.col("loaded_at") < _utc(since)), accounts)
    parquet.write_fact_partitioned(star.fact_transactions(star.conform_transactions(standing)), path)
    return history.refresh_fact_dates(payments, accounts, path, _utc(since))


def signal_precision(spark: SparkSession, root: str) -> DataFrame:
    """Each signal and score threshold against investigators' verdicts."""
    run = PaymentRun.open(spark, root)
    labelled = reviews.labelled_accounts(run.graph, tables.read_payment_reviews(spark, root))
    return reviews.signal_precision(run.scored, labelled, run.weights)


def fit_signal_weights(spark: SparkSession, root: str) -> DataFrame:
    """Signal weights fitted to investigators' verdicts, beside those in use."""
    run = PaymentRun.open(spark, root)
    labelled = reviews.labelled_accounts(run.graph, tables.read_payment_reviews(spark, root))
    return reviews.fit_signal_weights(run.scored, labelled, run.weights)
