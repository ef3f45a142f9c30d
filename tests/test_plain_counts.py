"""Jobs that only count payments must not run detectors or read the signal weights."""

from __future__ import annotations

import pytest
from compare import data_dir

from ringwatch.jobs import scoring_jobs, signal_jobs
from ringwatch.plans.run import PaymentRun
from ringwatch.sources import tables
from ringwatch.streaming.payments import payment_stream, run_to_table


@pytest.fixture()
def no_scoring(monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a plain count started the scoring run")

    monkeypatch.setattr(PaymentRun, "_open", {})
    monkeypatch.setattr("ringwatch.plans.run.score_accounts", refuse)
    monkeypatch.setattr(tables, "read_signal_weights", refuse)


def test_counts_and_association_need_no_scores(spark, no_scoring):
    folder = data_dir("sf0.001")
    assert scoring_jobs.total_transactions(spark, folder).first()[0] > 0
    assert scoring_jobs.dim_date(spark, folder).count() > 0
    assert scoring_jobs.volume_over_time(spark, folder).count() > 0
    assert signal_jobs.ring_to_ring_flows(spark, folder).count() >= 0


def test_stream_reads_a_table_folder(spark, scratch):
    payments = tables.read_payments(spark, data_dir("sf0.001"))
    payments.repartition(3).write.parquet(f"{scratch}/payments.parquet")
    run_to_table(payment_stream(spark, scratch), f"{scratch}/out", f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/out").count() == payments.count()
