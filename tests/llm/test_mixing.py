"""Sources give their share of words, and no document gives too much."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ringwatch.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, key int, target int"


def shares(sizes: dict) -> dict:
    """Deal words by weight, cap, and deal the excess again until nobody is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, rest, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while rest > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - 2 * sizes[s]) for s in free)
        free = {s for s in free if target[s] < 2 * sizes[s]}
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    return target


def documents(spark):
    """Made-up documents: source "a" holds most rows, one source has no words, some rows have no source."""
    rows = [(i, "word  " * (i % 40) + "\n", "a", "", 1, 1) for i in range(3000)]
    rows += [(5000 + i, "x y z" * 9, "bcé𝄞"[i % 4], "", 1, 1) for i in range(90)]
    rows += [(6000 + i, "one two three", None, "", 1, 1) for i in range(50)] + [(7000, None, "empty", "", 1, 1), (7001, "  \t", "empty", "", 1, 1)]
    rows += [(8000, "w " * 30000, "b", "", 1, 1)] + [(None, "no id here", "c", "", 1, 1)] * 2
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_words_taken(spark):
    rows, df = documents(spark)
    mixed = mixing.mixed_documents(df).collect()
    assert len(mixed) == len(rows)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes: dict = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    want, taken, texts = shares(sizes), dict.fromkeys(sizes, 0), {r[0]: r[1] for r in rows}
    for r in mixed:
        assert r["size"] == count(texts[r.doc_id]) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        epochs = r.target // r.source_size if r.source_size else 0
        assert epochs * r["size"] <= r.taken <= min(epochs + 1, 2) * r["size"]
        taken[r.source] += r.taken
    for source, total in taken.items():
        assert abs(total - want[source]) <= 1
    again = mixing.mixed_documents(df.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_better_documents_come_first(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.lit("s").alias("source"))
    good = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    mixed = mixing.mixed_documents(df, share=0.3, quality=good).groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()
    taken = dict(map(tuple, mixed))
    assert taken[0] + taken[1] == 4800 and taken[0] > 5 * taken[1]


def test_no_documents(spark, nothing):
    assert mixing.mixed_documents(nothing.withColumn("source", F.lit("a"))).count() == 0
