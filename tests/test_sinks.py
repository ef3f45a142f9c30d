"""Parquet sinks: overwrite and append, the partitioned fact, the star round trip, empty exports."""

from __future__ import annotations

from compare import same_rows
import os

import fixture
from pyspark.sql import functions as F

from ringwatch import schemas
from ringwatch.plans import scoring
from ringwatch.plans.star import build_star
from ringwatch.sources import parquet
from ringwatch.sources.graph import scan_transactions


def _star(spark, rows=fixture.ROWS):
    acc = fixture.accounts(spark, rows)
    g = scan_transactions(fixture.payments(spark, rows), acc)
    return build_star(scoring.score_accounts(g, acc), g)


def test_write_table_modes(spark, scratch):
    star = _star(spark)
    path = os.path.join(scratch, "dim_account")
    parquet.write_table(star.dim_account, path, "overwrite")
    parquet.write_table(star.dim_account, path, "overwrite")
    back = spark.read.schema(schemas.DIM_ACCOUNT).parquet(path)
    assert same_rows(back.collect(), star.dim_account.collect())
    parquet.write_table(star.dim_account, path, "append")
    again = spark.read.schema(schemas.DIM_ACCOUNT).parquet(path)
    assert again.count() == 2 * star.dim_account.count()
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert all(".snappy." in f for f in files)


def test_single_file_dimension(spark, scratch):
    star = _star(spark)
    path = os.path.join(scratch, "dim_date")
    parquet.write_table(star.dim_date, path, "overwrite", single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_star_round_trip(spark, scratch):
    star = _star(spark)
    counts = {r.table: r.rows for r in parquet.export_star(star, scratch).collect()}
    assert counts == {"dim_account": 51, "dim_transaction_type": 3, "dim_date": 201, "fact_transactions": 72}
    back = parquet.read_star(spark, scratch)
    assert same_rows(back.fact_transactions.collect(), star.fact_transactions.collect())
    assert same_rows(back.dim_date.collect(), star.dim_date.collect())
    dates = sorted(d for d in os.listdir(os.path.join(scratch, "fact_transactions")) if d.startswith("date="))
    assert dates[0] == "date=2026-03-01"


def test_partition_counts(spark, scratch):
    star = _star(spark)
    path = os.path.join(scratch, "fact")
    parquet.write_fact_partitioned(star.fact_transactions, path)
    got = {r.date.isoformat(): r.rows for r in parquet.rows_per_date(spark, path).collect()}
    want = {r.date.isoformat(): r.n for r in star.fact_transactions.groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_calendar_edges(spark):
    star = _star(spark)
    cal = {r.date_key: r for r in star.dim_date.where("date_key in (1, 24, 25)").collect()}
    assert (cal[1].datetime, cal[1].day_of_week, cal[1].hour) == ("2026-03-01 00:00:00", "Sunday", 0)
    assert (cal[24].datetime, cal[24].day_of_week, cal[24].hour) == ("2026-03-01 23:00:00", "Sunday", 23)
    assert (cal[25].datetime, cal[25].day_of_week) == ("2026-03-02 00:00:00", "Monday")
