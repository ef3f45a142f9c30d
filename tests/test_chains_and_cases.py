"""Layering chains and fraud cases against plain searches over random payments, ties and odd amounts included."""

from __future__ import annotations

import random
from collections import defaultdict

import fixture
import pytest

from ringwatch.operators import cases, chains, layering
from ringwatch.operators.components import connected_components
from ringwatch.sources.graph import scan_transactions

AMOUNTS = (100.0, 150.0, 50.0, 99.99, 149.99, 0.1, 0.15, 0.05, 33.33, 66.66, 22.22, 1e9, 0.0, -5.0, None)


def random_payments(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    names = [f"N{i}" for i in range(12)]
    kinds = ("TRANSFER", "CASH_OUT", "PAYMENT")
    return [
        (i, rng.choice(names), rng.choice(names), rng.choice([None, *range(-2, 30)]), rng.choice(kinds), rng.choice(AMOUNTS), rng.choice([0.0, 4.0, 60.0, None]))
        for i in range(count)
    ]


def graph_of(spark, rows):
    return scan_transactions(fixture.payments(spark, rows), fixture.accounts(spark, rows)).repartition(4)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_longest_chains(spark, seed):
    rows = [r for r in random_payments(seed) if r[3] is not None and r[5] is not None]
    follows = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[2] == b[1] and 0 < b[3] - a[3] <= 4 and a[5] > 0 and abs(a[5] - b[5]) / a[5] < 0.5:
                follows[a[0]].append(b)
    best = {}
    for a in sorted(rows, key=lambda r: -r[3]):
        ends = [(-1, a[3], a[0], a[2])] + [(best[b[0]][0] - 1, *best[b[0]][1:]) for b in follows[a[0]]]
        best[a[0]] = min(ends)
    later = {b[0] for found in follows.values() for b in found}
    want = {(a[0], a[1], a[3], a[5], -best[a[0]][0], best[a[0]][2], best[a[0]][3], best[a[0]][1]) for a in rows if best[a[0]][0] <= -3 and a[0] not in later}
    got = layering.layering_chains(graph_of(spark, random_payments(seed))).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def groups(links) -> set[frozenset]:
    home: dict = {}

    def top(x):
        while home.setdefault(x, x) != x:
            x = home[x]
        return x

    for a, b in links:
        home[top(a)] = top(b)
    found = defaultdict(set)
    for x in list(home):
        found[top(x)].add(x)
    return {frozenset(g) for g in found.values()}


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_hits_join_what_pairs_join(spark, seed):
    graph = graph_of(spark, random_payments(seed))
    for pairs, hits, ids in (
        (chains.drain_pairs(graph), chains.drain_hits(graph), ("in_tx_id", "out_tx_id")),
        (chains.transfer_cashout_pairs(graph), chains.transfer_cashout_hits(graph), ("t1_tx_id", "t2_tx_id")),
    ):
        want = groups({(r[ids[0]], r[ids[1]]) for r in pairs.collect()})
        named = [(r.tx_id, tuple(v for c, v in r.asDict().items() if c != "tx_id")) for r in hits.collect()]
        got = {frozenset(x for x in g if not isinstance(x, tuple)) for g in groups(named)}
        assert want and got == want


def test_every_payment_of_a_hit_is_in_one_case(spark):
    graph, accounts = fixture.payments(spark), fixture.accounts(spark)
    graph = scan_transactions(graph, accounts)
    members = cases.case_payments(cases.detector_hits(graph, accounts)).collect()
    by_case = defaultdict(set)
    for r in members:
        by_case[r.case_id].add(r.tx_id)
    # Drain; transfer then cash-out; the rings of R and of S; the burst into H1.
    assert sorted(map(sorted, by_case.values())) == [[1, 2], [8, 9], [13, 14, 15, 16], [18, 19, 20], list(range(27, 50))]
    assert all(case == min(txs) for case, txs in by_case.items())
    tables = cases.case_tables(graph, cases.case_payments(cases.detector_hits(graph, accounts)))
    got = {r.case_id: (r.payments, r.accounts, r.amount, r.first_step, r.last_step, r.signals) for r in cases.fraud_cases(*tables).collect()}
    assert got[1] == (2, 3, 1950.0, 1, 3, ["drain"]) and got[27] == (23, 24, 230.0, 200, 200, ["fan_in"])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(5, i) for i in range(1000, 1500)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {i: 5 for i in [5, *range(1000, 1500)]}
