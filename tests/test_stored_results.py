"""Stored tables after stops, restarts and repeated runs."""

from __future__ import annotations

import datetime as dt
import os

import fixture
import pytest
from compare import data_dir, same_rows
from pyspark.sql import functions as F
from ringwatch.config import FLAG_COLUMNS
from ringwatch.plans.star import conform_transactions, fact_transactions
from ringwatch.sources import parquet, staging, tables
from ringwatch.sources.graph import scan_transactions
from ringwatch.sources.pages import load_payment_pages


def files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("page_size", [70, 100_000])
def test_staging_survives_a_stop_within_a_page(spark, scratch, monkeypatch, page_size):
    monkeypatch.setattr(staging, "PAGES_PER_WRITE", 3)
    monkeypatch.setattr(staging, "LOG_BLOCK", 4)
    typed = load_payment_pages(tables.read_payment_pages(spark, data_dir("odd")))
    path = f"{scratch}/staged"
    staging.stage_pages(typed, path, page_size, most_pages=5)
    # The next page was being written when the run stopped: some of its rows are there, its log entry is not.
    staging.in_pages(typed, page_size).where("page = 6").limit(20).write.mode("append").partitionBy("page").parquet(f"{path}/rows")
    staging.stage_pages(typed, path, page_size)
    staging.stage_pages(typed, path, page_size)

    rows = sorted(typed.collect(), key=lambda r: r.cursor)
    assert same_rows(staging.read_staged(spark, path, typed).collect(), rows)
    want, steps, types = [], [0], set()
    for i in range(0, len(rows), page_size):
        page = rows[i : i + page_size]
        steps += [r.step for r in page]
        types |= {r.type for r in page if r.type}
        want.append((i // page_size + 1, page[0].cursor, page[-1].cursor, len(page), i + len(page), max(steps), sorted(types)))
    assert sorted(map(tuple, staging.page_report(staging.read_log(spark, path)).collect())) == want
    staging.stage_pages(typed.limit(0), path, page_size, fresh=True)
    assert staging.read_log(spark, path).count() == staging.read_staged(spark, path, typed).count() == 0


def test_copies_count_from_their_first_delivery(spark):
    first, accounts = fixture.payments(spark), fixture.accounts(spark)
    again = first.where("tx_id <= 5").withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 20 DAYS"))
    graph = scan_transactions(again.union(first), accounts, earliest="loaded_at")
    assert same_rows(graph.drop("loaded_at").collect(), scan_transactions(first, accounts).collect())
    assert graph.select("loaded_at").distinct().collect() == first.select("loaded_at").distinct().collect()


def scores(spark, raised: dict):
    rows = [(a, *(int(f.removesuffix("_flag") in s) for f in FLAG_COLUMNS), 10.0 * len(s)) for a, s in raised.items()]
    return spark.createDataFrame(rows, "account_id string, " + ", ".join(f"{f} int" for f in FLAG_COLUMNS) + ", risk_score double")
