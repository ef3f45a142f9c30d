"""Lenient typing of text values: what reads as a number and what takes the default."""

from __future__ import annotations

from pyspark.sql import functions as F

from ringwatch.functions.columns import parse_int_text, parse_number_text
from ringwatch.sources.pages import load_payment_pages


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.x for r in df.select(fn(F.col("v")).alias("x")).collect()]


def test_integer_text(spark):
    values = ["7", " 7 ", "3.7", "x", None, "12.0", "", "+4", "-2", "99999999999"]
    assert _one(spark, values, parse_int_text) == [7, 7, None, None, None, None, None, 4, -2, None]


def test_number_text(spark):
    values = ["1e3", "x", None, "NaN", "Infinity", "1_000", "2810,28", "null", " 12.5 ", ".5", "-3", "1e999", ""]
    assert _one(spark, values, parse_number_text) == [1000.0, None, None, None, None, None, None, None, 12.5, 0.5, -3.0, None, None]


def test_page_defaults_and_earliest_extraction(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 4, 3, 0, 0), dt.datetime(2026, 4, 3, 1, 0)
    # Made-up extract rows: the same cursor extracted twice with different values, and a row of junk.
    rows = [
        ("c1", 0, t1, "C1", "C2", "5", "TRANSFER", "10.5", "1", "null", None, "x"),
        ("c1", 0, t0, "C1", "C3", "5", "TRANSFER", "10.5", "1", "null", None, "x"),
        ("c2", 1, t0, None, "", "3.7", None, "1_000", "", " 2 ", "NaN", "7"),
    ]
    schema = (
        "cursor string, page_no int, extracted_at timestamp, nameOrig string, nameDest string, step string, "
        "type string, amount string, oldbalanceOrg string, newbalanceOrig string, oldbalanceDest string, newbalanceDest string"
    )
    typed = {r.cursor: r for r in load_payment_pages(spark.createDataFrame(rows, schema)).collect()}
    assert typed["c1"].extracted_at == t0 and typed["c1"].nameDest == "C3"
    assert (typed["c1"].step, typed["c1"].amount, typed["c1"].oldbalanceOrg, typed["c1"].newbalanceOrig) == (5, 10.5, 1.0, None)
    c2 = typed["c2"]
    assert (c2.nameOrig, c2.nameDest, c2.step, c2.type, c2.amount) == ("", "", 0, "", 0.0)
    assert (c2.oldbalanceOrg, c2.newbalanceOrig, c2.oldbalanceDest, c2.newbalanceDest) == (None, 2.0, None, 7.0)
