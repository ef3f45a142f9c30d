"""Money passed on, against a queue of single receipts; new payments seen within one session."""

from __future__ import annotations

import os
import random
import shutil
from collections import defaultdict, deque

import fixture
import pytest
from compare import data_dir

from ringwatch.jobs import graph_jobs
from ringwatch.operators import habits


def queued(rows, soon=24):
    """Receipts wait in a queue for the payments that use them up."""
    steps = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for _, sender, recipient, step, _, amount, _ in rows:
        if step and step >= 1 and amount and amount > 0 and sender != recipient:
            steps[recipient][step][0] += amount
            steps[sender][step][1] += amount
    out = {}
    for account, own in steps.items():
        waiting, received, passed, quick, hours = deque(), 0.0, 0.0, 0.0, 0.0
        for step in sorted(own):
            money, due = own[step]
            received += money
            waiting.append([step, money])
            while due > 1e-9 and waiting:
                part = min(due, waiting[0][1])
                passed, due, hours = passed + part, due - part, hours + part * (step - waiting[0][0])
                quick += part if step - waiting[0][0] <= soon else 0
                waiting[0][1] -= part
                if waiting[0][1] <= 1e-9:
                    waiting.popleft()
        if received:
            out[account] = (received, passed, quick, hours / passed if passed else None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passed_on_money_matches_a_queue(spark, seed):
    rng = random.Random(seed)
    names = [f"N{i}" for i in range(8)]
    rows = [(i, rng.choice(names), rng.choice(names), rng.choice([None, 0, *range(1, 200)]), "PAYMENT", rng.choice([None, -3.0, 0.0, 0.25, 10.0, 99.5, 1000.0]), None) for i in range(400)]
    rows += [(900, "start", "end", 5, "PAYMENT", 7.0, None)]
    got = {r[0]: tuple(r)[1:] for r in habits.pass_through_accounts(fixture.payments(spark, rows)).collect()}
    want = queued(rows)
    assert got.keys() == want.keys() and "start" not in got and got["end"] == (7.0, 0.0, 0.0, None)
    for account, values in want.items():
        assert got[account] == pytest.approx(values, abs=1e-6)


def test_new_payments_are_seen(spark, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # the copy of a read-only folder is read-only too
    count = lambda: graph_jobs.scan_transactions(spark, folder).count()
    before = count()
    fixture.payments(spark, [(1, *spark.read.parquet(f"{folder}/accounts.parquet").limit(1).select("id", "id").first(), 3, "PAYMENT", 1.0, 1.0)]).write.parquet(f"{folder}/more")
    more = spark.read.parquet(f"{folder}/payments.parquet").unionByName(spark.read.parquet(f"{folder}/more"))
    more.write.parquet(f"{folder}/both")
    shutil.move(f"{folder}/payments.parquet", f"{folder}/earlier")
    shutil.move(f"{folder}/both", f"{folder}/payments.parquet")
    assert count() == before + 1
