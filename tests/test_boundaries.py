"""Detectors, score and star on a small graph built to sit on each threshold."""

from __future__ import annotations

import fixture
import pytest
from pyspark.sql import functions as F

from ringwatch.operators import chains, communities, cycles, fan
from ringwatch.plans import measures, scoring
from ringwatch.plans.star import build_star
from ringwatch.sources.graph import scan_transactions


@pytest.fixture(scope="module")
def graph(spark):
    return scan_transactions(fixture.payments(spark), fixture.accounts(spark)).cache()


@pytest.fixture(scope="module")
def accts(spark):
    return fixture.accounts(spark).cache()


def ids(df):
    return sorted(r.account_id for r in df.collect())


def test_fan_in_counts_parallel_payments_once(graph):
    assert ids(fan.fan_in_flag(graph, 22)) == ["H1"]


def test_drain_boundaries(graph):
    assert ids(chains.drain_accounts(graph)) == ["B1"]
    pairs = chains.drain_pairs(graph).collect()
    assert [(p.in_tx_id, p.out_tx_id) for p in pairs] == [(1, 2)]
    assert ids(chains.drain_involved_accounts(graph)) == ["A1", "B1", "C1"]


def test_transfer_cashout_boundaries(graph):
    pairs = chains.transfer_cashout_pairs(graph).collect()
    assert [(p.t1_tx_id, p.t2_tx_id) for p in pairs] == [(8, 9)]
    assert ids(chains.transfer_cashout_flag(graph)) == ["T1", "T2", "T3"]


def test_community_flow_and_dense(graph, accts):
    rows = {r.community_id: r for r in communities.community_flow_ranking(graph, accts).collect()}
    assert set(rows) == {1, 2}
    assert (rows[2].members, rows[2].intotal, rows[2].outtotal, rows[2].inoutratio) == (3, 120e6, 0.0, 120e6)
    assert (rows[1].members, rows[1].intotal, rows[1].outtotal, rows[1].inoutratio) == (3, 190e6, 1.0, 95e6)
    assert ids(communities.dense_community_flag(graph, accts)) == ["R1", "R2", "R3", "R4", "S1", "S2", "S3", "S4"]


def test_cycles(graph):
    assert ids(cycles.cycles_flag(graph, 8)) == ["L1", "R1", "R2", "R3"]


def test_cycle_paths_rotations(graph):
    on = cycles.cycles_flag(graph, 8)
    paths = [(r.length, list(r.tx_ids), list(r.accounts)) for r in cycles.cycle_paths(graph, on, 8, 25).collect()]
    assert paths == [
        (1, [23], ["L1", "L1"]),
        (3, [13, 14, 15], ["R1", "R2", "R3", "R1"]),
        (3, [14, 15, 13], ["R2", "R3", "R1", "R2"]),
        (3, [15, 13, 14], ["R3", "R1", "R2", "R3"]),
    ]


def test_association_thresholds(graph, accts):
    flagged = scoring.first_pass(graph, accts)
    seeds = flagged.where(F.greatest("fan_in_flag", "drain_flag", "transfer_cashout_flag", "dense_community_flag") > 0)
    seeds = seeds.select("account_id")
    one = ids(communities.association_accounts(graph, seeds, 1))
    assert one == sorted(["A1", "T5", "X1", *[f"F{i:02d}" for i in range(1, 24)]])
    assert ids(communities.association_accounts(graph, seeds, 2)) == ["X1"]


def test_ring_to_ring(graph, accts):
    dense = communities.dense_community_flag(graph, accts)
    flows = communities.ring_to_ring_flows(graph, accts, dense).collect()
    assert [(r.orig_community, r.dest_community, r.volume, r.tx_count) for r in flows] == [(1, 2, 1.0, 1)]
    assert ids(communities.ringtoring_flag(graph, accts, dense)) == ["R1", "S1"]


def test_scores(graph, accts):
    scored = scoring.score_accounts(graph, accts)
    got = {}
    for r in scored.collect():
        got.setdefault(r.risk_score, []).append(r.account_id)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in fixture.EXPECTED_SCORES.items()}


def test_fact_totals(graph, accts):
    star = build_star(scoring.score_accounts(graph, accts), graph)
    assert measures.total_transactions(star).first().value == 72
    assert measures.total_amount(star).first().value == 510_011_051.0
    assert measures.flagged_origin_count(star).first().value == 65
    assert measures.flagged_origin_volume(star).first().value == 310_006_351.0
    types = [r.type_name for r in star.dim_transaction_type.orderBy("type_key").collect()]
    assert types == ["CASH_OUT", "PAYMENT", "TRANSFER"]


def test_weekly_community_flows_split_on_mondays(spark):
    import datetime as dt

    acc = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 1), ("x", 2), ("y", 2), ("n", None)],
        "id string, community_id bigint",
    )
    g = spark.createDataFrame(
        [
            ("a", "b", 10.0, 24),  # Sunday 1 March, 23:00: week of 23 February
            ("a", "b", 5.0, 25),  # Monday 2 March, 00:00: next week
            ("b", "x", 3.0, 25),  # out of the community
            ("c", "n", 99.0, 25),  # unlabelled recipient adds to neither
            ("c", "a", None, 26),  # no amount: a sender, no money
            ("x", "y", 7.0, 25),  # community 2 is not followed
        ],
        "nameOrig string, nameDest string, amount double, step int",
    )
    chosen = spark.createDataFrame([(1,)], "community_id bigint")
    rows = [tuple(r) for r in communities.weekly_community_flows(g, acc, chosen).collect()]
    assert rows == [
        (1, dt.date(2026, 2, 23), 1, 10.0, 0.0, 10.0),
        (1, dt.date(2026, 3, 2), 3, 5.0, 3.0, 1.25),
    ]
