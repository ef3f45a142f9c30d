"""Streaming jobs over a folder of input tables.

Each job runs its stream over every file available now (``availableNow``),
into a table under the session's checkpoint folder with its own stream
checkpoint, and returns that table as read back: the content the stream has
produced once all input has arrived. Run continuously, the same functions
keep the table current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.plans.run import PaymentRun
from ringwatch.session import scratch_path
from ringwatch.sources import tables
from ringwatch.streaming import alerts, closing
from ringwatch.streaming import payments as streams


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_payment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Arriving payments appended once per tx_id to a clean payment table."""
    target, checkpoint = _folders(spark, "clean_payments_stream")
    q = streams.start_payment_ingest(streams.payment_stream(spark, root), target, checkpoint)
    q.awaitTermination()
    return streams.read_clean_payments(spark, target)


def stream_page_load(spark: SparkSession, root: str) -> DataFrame:
    """Extract pages typed and loaded once per cursor as they land."""
    target, checkpoint = _folders(spark, "typed_pages_stream")
    q = streams.start_page_load(streams.page_stream(spark, root), target, checkpoint)
    q.awaitTermination()
    return streams.read_loaded_pages(spark, target)


def stream_fan_in_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Fan-in alerts raised once each step has closed."""
    state, checkpoint = _folders(spark, "fan_in_alerts")
    accounts = tables.read_accounts(spark, root)
    q = closing.start(
        streams.payment_stream(spark, root), lambda df, i: closing.fan_in_batch(df, i, accounts, state), checkpoint
    )
    q.awaitTermination()
    closing.close_fan_in(spark, state)
    return closing.read_fan_in_alerts(spark, state)


def _pair_alerts(spark: SparkSession, root: str, name: str, rule: alerts.PairRule) -> DataFrame:
    state, checkpoint = _folders(spark, name)
    accounts = tables.read_accounts(spark, root)
    payments = streams.payment_stream(spark, root)
    closing.start(payments, lambda df, i: alerts.pair_batch(df, i, accounts, rule, state), checkpoint).awaitTermination()
    return alerts.read_pairs(spark, rule, state)


def stream_drain_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Drain pairs detected among arriving payments."""
    return _pair_alerts(spark, root, "drain_alerts", alerts.DRAIN)


def stream_transfer_cashout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transfer-then-cash-out pairs detected among arriving payments."""
    return _pair_alerts(spark, root, "transfer_cashout_alerts", alerts.TRANSFER_CASHOUT)


def stream_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per step: on-time payments and amount, closed a day after the hour, and late rows apart."""
    state, checkpoint = _folders(spark, "hourly_volume")
    q = closing.start(
        streams.payment_stream(spark, root), lambda df, i: closing.hourly_volume_batch(df, i, state), checkpoint
    )
    q.awaitTermination()
    closing.close_hours(spark, state)
    return closing.read_hourly_volume(spark, state)


def stream_high_risk_payments(spark: SparkSession, root: str) -> DataFrame:
    """Arriving payments from accounts that score above 10 in the latest scores."""
    dim_account = PaymentRun.open(spark, root).star.dim_account
    state, checkpoint = _folders(spark, "high_risk_payments")
    payments = streams.payment_stream(spark, root)
    closing.start(payments, lambda df, i: alerts.high_risk_batch(df, i, dim_account, state), checkpoint).awaitTermination()
    return alerts.read_high_risk(spark, state)
