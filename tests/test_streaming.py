"""Streams split over several files and batches, stopped and restarted, give the batch answers."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import data_dir, duckdb_rows, same_rows
from pyspark.sql import functions as F

from ringwatch import schemas
from ringwatch.jobs import reference_sql
from ringwatch.sources import tables
from ringwatch.sources.graph import dedupe_payments
from ringwatch.sources.pages import load_payment_pages
from ringwatch.streaming import alerts, closing
from ringwatch.streaming import payments as streams


def _split(src: str, dest_dir: str, name: str, parts: int, order_by: list | None = None, only=None) -> None:
    """Copy one Parquet table into ``parts`` files in arrival order (optionally sorted first)."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        if only is None or i in only:
            pq.write_table(table.slice(i * step, step), os.path.join(dest_dir, f"{name}-{i:03d}.parquet"))


def test_ingest_survives_restart(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    target, ck = os.path.join(scratch, "clean"), os.path.join(scratch, "ck")
    # The first three files arrive and the stream stops.
    _split(f"{root}/payments.parquet", src, "payments", 6, only={0, 1, 2})
    streams.start_payment_ingest(streams.payment_stream(spark, src), target, ck).awaitTermination()
    # The rest arrive, with the whole table delivered once more, and the stream resumes.
    _split(f"{root}/payments.parquet", src, "payments", 6, only={3, 4, 5})
    _split(f"{root}/payments.parquet", src, "payments-again", 1)
    streams.start_payment_ingest(streams.payment_stream(spark, src), target, ck).awaitTermination()
    got = streams.read_clean_payments(spark, target)
    want = dedupe_payments(tables.read_payments(spark, root))
    assert got.count() == want.count()
    assert same_rows(got.collect(), want.collect())


def test_ingest_replay_does_not_duplicate(spark, scratch):
    root = data_dir("sf0.001")
    batch = tables.read_payments(spark, root)
    target = os.path.join(scratch, "clean")
    streams.ingest_payments_batch(batch, target)
    streams.ingest_payments_batch(batch, target)
    got = streams.read_clean_payments(spark, target)
    assert got.count() == got.select("tx_id").distinct().count() == batch.select("tx_id").distinct().count()


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_page_load_in_any_order(spark, scratch, order):
    root = data_dir("odd")
    src = os.path.join(scratch, "pages")
    os.makedirs(src)
    target, ck = os.path.join(scratch, "typed"), os.path.join(scratch, "ck")
    by_time = [("extracted_at", order)]
    _split(f"{root}/payment_pages.parquet", src, "payment_pages", 4, by_time, only={0, 1})
    streams.start_page_load(streams.page_stream(spark, src, 1), target, ck).awaitTermination()
    _split(f"{root}/payment_pages.parquet", src, "payment_pages", 4, by_time, only={2, 3})
    streams.start_page_load(streams.page_stream(spark, src, 1), target, ck).awaitTermination()
    want = load_payment_pages(tables.read_payment_pages(spark, root))
    assert same_rows(streams.read_loaded_pages(spark, target).collect(), want.collect())


def test_fan_in_alerts_over_batches(spark, scratch):
    root = data_dir("sf0.01")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split(f"{root}/payments.parquet", src, "payments", 3)
    accounts = tables.read_accounts(spark, root)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")

    def handler(df, batch_id):
        closing.fan_in_batch(df, batch_id, accounts, state)

    closing.start(streams.payment_stream(spark, src, files_per_trigger=1), handler, ck).awaitTermination()
    got = sorted(tuple(r) for r in closing.read_fan_in_alerts(spark, state).collect())
    p = tables.read_payments(spark, root)
    ids = tables.read_accounts(spark, root).select("id")
    end = F.timestamp_seconds(F.lit(1772323200) + (F.col("step") + 72) * 3600)
    counted = (
        p.where(F.col("step").isNotNull() & (F.col("loaded_at") <= end))
        .join(ids.withColumnRenamed("id", "nameOrig"), "nameOrig", "left_semi")
        .join(ids.withColumnRenamed("id", "nameDest"), "nameDest", "left_semi")
    )
    want = (
        counted.groupBy("step", F.col("nameDest").alias("account_id"))
        .agg(F.count_distinct("nameOrig").alias("stepcounter"))
        .where("stepcounter > 22")
    )
    assert got == sorted(tuple(r) for r in want.collect())


def test_hourly_volume_over_batches_and_restart(spark, scratch):
    root = data_dir("sf0.01")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")

    def handler(df, batch_id):
        closing.hourly_volume_batch(df, batch_id, state)

    # Half the files arrive, the stream stops; the rest arrive and it resumes.
    _split(f"{root}/payments.parquet", src, "payments", 4, only={0, 1})
    closing.start(streams.payment_stream(spark, src, files_per_trigger=1), handler, ck).awaitTermination()
    _split(f"{root}/payments.parquet", src, "payments", 4, only={2, 3})
    closing.start(streams.payment_stream(spark, src, files_per_trigger=1), handler, ck).awaitTermination()
    got = [tuple(r) for r in closing.read_hourly_volume(spark, state).collect()]
    _, want = duckdb_rows(root, reference_sql()["stream_hourly_volume"])
    assert same_rows(got, want)


def _shuffled_parts(name: str, scratch: str) -> str:
    """A payments table as a folder of four part files whose rows are in no order."""
    folder = os.path.join(scratch, "in")
    os.makedirs(f"{folder}/payments.parquet")
    table = pq.read_table(f"{data_dir(name)}/payments.parquet")
    table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    for i in range(4):
        pq.write_table(table.slice(i * (table.num_rows // 4 + 1), table.num_rows // 4 + 1), f"{folder}/payments.parquet/part-{i}.parquet")
    return folder


def _expected(name: str, query: str) -> list:
    return duckdb_rows(data_dir(name), reference_sql()[query])[1]


def test_high_risk_payments_in_any_order(spark, scratch):
    folder, state = _shuffled_parts("odd", scratch), f"{scratch}/state"
    payments = streams.payment_stream(spark, folder, files_per_trigger=1)
    known = dedupe_payments(tables.read_payments(spark, data_dir("odd")))
    scores = known.select(F.col("nameOrig").alias("account_id")).distinct().withColumn("risk_score", F.length("account_id") + F.lit(0.5))
    closing.start(payments, lambda df, i: alerts.high_risk_batch(df, i, scores, state), f"{scratch}/ck").awaitTermination()
    want = known.where(F.length("nameOrig") + F.lit(0.5) > 10).select("tx_id").collect()
    assert want and same_rows(alerts.read_high_risk(spark, state).select("tx_id").collect(), want)


def test_reports_follow_rows_that_arrive_after_the_end(spark, scratch):
    folder, state = _shuffled_parts("odd", scratch), f"{scratch}/state"
    batches = [spark.read.schema(schemas.PAYMENTS).parquet(f"{folder}/payments.parquet/part-{i}.parquet") for i in range(4)]
    for i, batch in enumerate([*batches, batches[3]]):
        closing.hourly_volume_batch(batch, min(i, 3), state)  # the last batch is replayed
        closing.close_hours(spark, state)
    assert same_rows(closing.read_hourly_volume(spark, state).collect(), _expected("odd", "stream_hourly_volume"))
