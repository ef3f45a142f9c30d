"""Graph jobs against brute force on random small multigraphs, and invariants of the scores."""

from __future__ import annotations

from compare import same_rows
import itertools
import random

import fixture
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringwatch.operators import cycles, degrees, labelprop
from ringwatch.plans import scoring
from ringwatch.sources.graph import scan_transactions


def _graph(spark, edges):
    rows = [(i + 1, f"A{u}", f"A{v}", 1, "PAYMENT", 1.0, 1.0) for i, (u, v) in enumerate(edges)]
    return fixture.payments(spark, rows)


def brute_cycle_accounts(edges, max_len):
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
    out = set()
    for s in adj:
        frontier, seen = {s}, set()
        for _ in range(max_len):
            nxt = set()
            for u in frontier:
                nxt |= adj.get(u, set())
            if s in nxt:
                out.add(s)
                break
            frontier = nxt - seen
            seen |= nxt
    return sorted(f"A{a}" for a in out)


def brute_shortest_cycles(edges, max_len):
    """Account -> fewest payments on a closed chain through it, for chains of at most max_len."""
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
    out = {}
    for s in adj:
        frontier, seen = {s}, set()
        for k in range(1, max_len + 1):
            nxt = set()
            for u in frontier:
                nxt |= adj.get(u, set())
            if s in nxt:
                out[f"A{s}"] = k
                break
            frontier = nxt - seen
            seen |= nxt
    return sorted(out.items())


def brute_paths(edges, max_len, limit):
    """Every closed path of distinct payments, ordered by (length, tx ids)."""
    tx = [(i + 1, u, v) for i, (u, v) in enumerate(edges)]
    found = []
    for k in range(1, max_len + 1):
        for combo in itertools.permutations(tx, k):
            ok = all(combo[i][2] == combo[(i + 1) % k][1] for i in range(k))
            if ok:
                found.append((k, [t[0] for t in combo]))
        if len(found) >= limit:
            break
    return sorted(found)[:limit]


edge_lists = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=14)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=edge_lists, hub=st.sampled_from([1, 3, 200]))
def test_cycles_flag_matches_brute_force(spark, edges, hub):
    g = _graph(spark, edges)
    got = sorted(r.account_id for r in cycles.cycles_flag(g, 4, hub_degree=hub).collect())
    assert got == brute_cycle_accounts(edges, 4)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=edge_lists, hub=st.sampled_from([1, 2, 200]))
def test_shortest_cycles_match_brute_force(spark, edges, hub):
    g = _graph(spark, edges)
    got = sorted((r.account_id, r.cycle_length) for r in cycles.shortest_cycles(g, 4, hub_degree=hub).collect())
    assert got == brute_shortest_cycles(edges, 4)


@pytest.mark.parametrize("hub", [1, 200])
def test_hub_on_cycle_of_exactly_max_len(spark, hub):
    # A0 has two counterparties; its shortest cycle has exactly four payments, a second one five.
    edges = [(0, 1), (1, 2), (2, 3), (3, 0), (0, 4), (4, 5), (5, 6), (6, 7), (7, 0)]
    g = _graph(spark, edges)
    got = sorted(r.account_id for r in cycles.cycles_flag(g, 4, hub_degree=hub).collect())
    assert got == ["A0", "A1", "A2", "A3"]
    lengths = dict((r.account_id, r.cycle_length) for r in cycles.shortest_cycles(g, 5, hub_degree=hub).collect())
    assert lengths == {f"A{i}": (4 if i < 4 else 5) for i in range(8)}


def test_cycle_of_eight_flagged_nine_not(spark):
    ring8 = [(i, (i + 1) % 8) for i in range(8)]
    ring9 = [(10 + i, 10 + (i + 1) % 9) for i in range(9)]
    g = _graph(spark, ring8 + ring9)
    got = sorted(r.account_id for r in cycles.cycles_flag(g, 8).collect())
    assert got == sorted(f"A{i}" for i in range(8))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=6))
def test_cycle_paths_match_brute_force(spark, edges):
    g = _graph(spark, edges)
    on = cycles.cycles_flag(g, 4)
    got = [(r.length, list(r.tx_ids)) for r in cycles.cycle_paths(g, on, 4, 5).collect()]
    assert got == brute_paths(edges, 4, 5)


def test_degrees_sum_to_payments(spark):
    g = scan_transactions(fixture.payments(spark), fixture.accounts(spark))
    acc = fixture.accounts(spark)
    n = g.count()
    assert degrees.out_degree(g, acc).agg(F.sum("outdegree")).first()[0] == n
    assert degrees.in_degree(g, acc).agg(F.sum("indegree")).first()[0] == n


def test_apply_flags_is_idempotent(spark):
    acc = fixture.accounts(spark)
    sets = {"drain_flag": spark.createDataFrame([("B1",), ("NOT_AN_ACCOUNT",)], "account_id string")}
    once = scoring.apply_flags(scoring.init_flags(acc), sets)
    twice = scoring.apply_flags(once, sets)
    assert same_rows(once.collect(), twice.collect())
    assert once.count() == acc.count()
    assert [r.account_id for r in once.where("drain_flag = 1").collect()] == ["B1"]


def test_association_is_disjoint_from_its_seeds(spark):
    acc = fixture.accounts(spark)
    scored = scoring.score_accounts(scan_transactions(fixture.payments(spark), acc), acc)
    seeded = scored.where(
        (F.col("association_flag") == 1)
        & (F.greatest("fan_in_flag", "drain_flag", "transfer_cashout_flag", "dense_community_flag") > 0)
    )
    assert seeded.count() == 0


def test_scores_do_not_depend_on_partitioning(spark):
    rows = list(fixture.ROWS)
    random.Random(7).shuffle(rows)
    acc = fixture.accounts(spark)
    a = scoring.score_accounts(scan_transactions(fixture.payments(spark), acc), acc)
    shuffled = fixture.payments(spark, rows).repartition(5)
    b = scoring.score_accounts(scan_transactions(shuffled, acc.repartition(3)), acc.repartition(3))
    assert same_rows(a.collect(), b.collect())


def test_label_propagation_is_order_free(spark):
    acc = fixture.accounts(spark)
    g = scan_transactions(fixture.payments(spark), acc)
    a = labelprop.assign_communities(g, acc, rounds=10)
    b = labelprop.assign_communities(g.repartition(7), acc.repartition(2), rounds=10)
    assert same_rows(a.collect(), b.collect())
    labels = dict((r.account_id, r.community_id) for r in a.collect())
    assert labels["Z1"] == "Z1"


def test_label_rounds_join_numbers(spark, monkeypatch):
    written, write = [], labelprop.materialize

    def watched(df, **kwargs):
        written.append(dict(df.dtypes))
        return write(df, **kwargs)

    monkeypatch.setattr(labelprop, "materialize", watched)
    # A10 comes before A9 as text: the pair agrees on A10, whatever order the accounts come in.
    g = _graph(spark, [(9, 10), (10, 9), (9, 9)])
    acc = spark.createDataFrame([("A9",), ("A10",), ("A2",)], "id string")
    assert sorted(map(tuple, labelprop.assign_communities(g, acc, rounds=1).collect())) == [("A10", "A10"), ("A2", "A2"), ("A9", "A10")]
    assert [w["label"] for w in written if "label" in w] == ["bigint"]


@pytest.mark.parametrize("hub", [2, 200])
def test_hub_split_keeps_cycles_through_hubs(spark, hub):
    # A star hub H0 on two cycles and a long spoke that is on none.
    edges = [(0, 1), (1, 0), (0, 2), (2, 3), (3, 0), (0, 4), (4, 5)]
    g = _graph(spark, edges)
    got = sorted(r.account_id for r in cycles.cycles_flag(g, 8, hub_degree=hub).collect())
    assert got == ["A0", "A1", "A2", "A3"]


def test_cycle_paths_in_small_batches_match_brute_force(spark):
    # Two 3-cycles, a 2-cycle with a parallel payment and a dead-end branch; no self-payments.
    edges = [(0, 1), (1, 2), (2, 0), (3, 4), (4, 3), (3, 4), (2, 5), (5, 6), (6, 2), (1, 7)]
    g = _graph(spark, edges)
    on = cycles.cycles_flag(g, 4)
    got = [(r.length, list(r.tx_ids)) for r in cycles.cycle_paths(g, on, 4, 7, first_batch=1).collect()]
    assert got == brute_paths(edges, 4, 7)


def test_cycle_searches_join_numbers(spark, monkeypatch):
    joined, search = set(), cycles._search

    def watched(edges, *args, **kwargs):
        joined.add(edges.schema["src"].dataType.simpleString())
        return search(edges, *args, **kwargs)

    monkeypatch.setattr(cycles, "_search", watched)
    found = cycles.shortest_cycles(_graph(spark, [(1, 2), (2, 3), (3, 1), (4, 4), (3, 5)]), 3)
    assert sorted(map(tuple, found.collect())) == [("A1", 3), ("A2", 3), ("A3", 3), ("A4", 1)]
    assert joined == {"bigint"}
