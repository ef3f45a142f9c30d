"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from ringwatch.jobs import graph_jobs, signal_jobs
from ringwatch.operators import fan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    degrees = sorted(r.outdegree for r in graph_jobs.out_degree(spark, root).collect())
    n = len(degrees)
    approx = graph_jobs.approx_degree_distribution(spark, root).first()
    exact = graph_jobs.degree_distribution(spark, root).first()
    assert (approx.min_degree, approx.max_degree) == (exact.min_degree, exact.max_degree)
    assert approx.mean_degree == pytest.approx(exact.mean_degree, rel=1e-12)
    for p, name in [(0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99"), (0.999, "p999")]:
        v = getattr(approx, name)
        assert v in degrees
        target = math.ceil(p * n)
        # Ranks (1-based) that hold value v in the sorted degrees.
        first = degrees.index(v) + 1
        last = n - degrees[::-1].index(v)
        gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert gap <= 0.001 * n, (name, v, first, last, target)


def test_approx_fan_in_within_five_percent(spark):
    root = data_dir("sf0.01")
    graph = graph_jobs.scan_transactions(spark, root)
    exact = fan.fan_in_counts(graph)
    approx = signal_jobs.approx_fan_in_counts(spark, root)
    joined = exact.join(approx, ["step", "account_id"], "full")
    assert joined.where(F.col("stepcounter").isNull() | F.col("senders_estimate").isNull()).count() == 0
    worst = joined.select(
        F.max(F.abs(F.col("senders_estimate") - F.col("stepcounter")) / F.col("stepcounter")).alias("err")
    ).first().err
    assert worst <= 0.05
