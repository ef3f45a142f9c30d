"""Plan checks: no Python in the batch detectors, no cartesian products, pruning reaches the scan."""

from __future__ import annotations

import fixture
from compare import data_dir
from pyspark.sql import functions as F

from ringwatch.operators import cases, chains, communities, cycles, fan
from ringwatch.plans import measures, reports, scoring
from ringwatch.plans.star import build_star
from ringwatch.sources import parquet, tables
from ringwatch.sources.graph import dedupe_payments, one_per_tx_id, payments_of, scan_transactions
from ringwatch.streaming import alerts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detectors_stay_in_the_jvm(spark):
    acc = tables.read_accounts(spark, data_dir("sf0.01"))
    g = scan_transactions(tables.read_payments(spark, data_dir("sf0.01")), acc)
    for df in (
        fan.fan_in_flag(g),
        chains.drain_accounts(g),
        chains.drain_pairs(g),
        chains.transfer_cashout_pairs(g),
        communities.community_flow_ranking(g, acc),
        communities.association_accounts(g, chains.drain_accounts(g)),
    ):
        text = plan(df)
        assert not any(n in text for n in PYTHON_NODES), text
        assert not any(n in text for n in PAIR_NODES), text


def test_payments_are_dealt_out_once(spark):
    g = fixture.payments(spark)
    # A payment that comes once drops out of the grouping by a broadcast of the repeated rows.
    assert "LeftAnti, BuildRight" in plan(dedupe_payments(g))
    # One shuffle finds drains, a second one makes their accounts distinct.
    assert plan(chains.drain_accounts(g)).count("Exchange hashpartitioning") == 2
    # Senders are told apart only in groups with enough payments.
    assert "LeftSemi" in plan(fan.fan_in_flag(g))


def test_only_payments_that_meet_are_dealt_out(spark):
    g = fixture.payments(spark)
    for df in (chains.drain_accounts(g), chains.drain_pairs(g), chains.transfer_cashout_flag(g), chains.transfer_cashout_hits(g)):
        assert "[place#" in plan(df) and "LeftSemi, BuildRight" in plan(df)


def test_cycle_searches_find_counterparties_dealt_out(spark, monkeypatch):
    """Each step of a search needs the counterparties by account; they are not shuffled for it."""
    steps, search = [], cycles._search

    def watched(edges, *args, **kwargs):
        steps.append(plan(edges.groupBy("src").count()).split("InMemoryTableScan")[0])
        return search(edges, *args, **kwargs)

    monkeypatch.setattr(cycles, "_search", watched)
    assert cycles.cycles_flag(fixture.payments(spark), hub_degree=1).count() == 4
    assert len(steps) == 2 and not any("Exchange hashpartitioning" in step for step in steps)


def test_payments_of_few_accounts_are_picked_out_by_broadcast(spark):
    g, acc = fixture.payments(spark), fixture.accounts(spark)
    seeds = spark.createDataFrame([("B1",), ("R4",)], "account_id string")
    picked = payments_of(g, seeds, "nameDest")
    assert "Exchange hashpartitioning" not in plan(picked)
    assert sorted(r.tx_id for r in picked.collect()) == [1, 16, 24, 25]
    assert "[hash#" in plan(communities.association_accounts(g, seeds))
    # Payments meet the few ids that are no account, not all accounts.
    assert "LeftSemi" not in plan(alerts.counted_payments(g, acc))


def test_one_payment_per_tx_id(spark):
    g = fixture.payments(spark)
    once = one_per_tx_id(g.union(g.where("tx_id < 4").withColumn("amount", F.lit(1.0))))
    assert "LeftAnti, BuildRight" in plan(once)
    assert sorted(r.tx_id for r in once.collect()) == sorted(r.tx_id for r in g.collect())


def test_few_hits_meet_payments_by_broadcast(spark):
    """Dense members and case payments are written before they are joined, so no plan computes them again."""
    g, acc = fixture.payments(spark), fixture.accounts(spark)
    rings = communities.ring_to_ring_payments(g, acc, communities.dense_community_flag(g, acc))
    assert plan(rings).count("BroadcastHashJoin") == 2 and "LeftSemi" not in plan(rings)
    _, people = cases.case_tables(g, cases.case_payments(cases.detector_hits(g, acc)))
    assert "Join" not in plan(people)


def test_reports_have_no_pair_joins(spark):
    acc = fixture.accounts(spark)
    g = scan_transactions(fixture.payments(spark), acc)
    star = build_star(scoring.score_accounts(g, acc), g)
    for df in (
        measures.dashboard_kpis(star),
        measures.score_sliced_kpis(star),
        reports.flagged_rate_by_type(star),
        reports.top_rings(star),
    ):
        text = plan(df)
        assert not any(n in text for n in PAIR_NODES + PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark):
    p = tables.read_payments(spark, data_dir("sf0.01")).where(F.col("step") > 5).select("nameOrig", "step")
    text = plan(p)
    assert "ReadSchema: struct<nameOrig:string,step:int>" in text
    assert "PushedFilters: [IsNotNull(step), GreaterThan(step,5)]" in text


def test_date_slicer_prunes_fact_folders(spark, scratch):
    acc = fixture.accounts(spark)
    g = scan_transactions(fixture.payments(spark), acc)
    parquet.export_star(build_star(scoring.score_accounts(g, acc), g), scratch)
    star = parquet.read_star(spark, scratch)
    sliced = star.fact_transactions.where(F.col("date") <= F.lit("2026-03-02").cast("date"))
    assert "PartitionFilters: [isnotnull(date" in plan(sliced)
