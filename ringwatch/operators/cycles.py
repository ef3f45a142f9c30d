"""Short payment cycles: which accounts lie on one, and a sample of the cycles themselves.

An account lies on a closed chain of at most L payments exactly when it lies
on a directed cycle of at most L distinct accounts: the shortest closed walk
through an account never repeats another account.

Searching from every account at once pairs each start with everything it
reaches, and one busy hub makes that quadratic. The search is arranged so that
work stops as early as the answer is known:

* Accounts are numbered by a hash of their ids, so payments get the numbers
  without meeting a table, and all searches join, compare and shuffle numbers.
* Every account's counterparties are dealt out by account once and kept so.
  Each step of a search brings the accounts it has reached to them; payments
  are not shuffled again.
* Self-payments and pairs of accounts that pay each other settle their accounts
  at once, and accounts with nothing in or nothing out start no search.
* Accounts with more distinct counterparties than ``hub_degree`` are hubs.
  Each hub is searched from on its own, forward and backward; an account
  whose two distances add up to at most L is on a cycle through the hub, and
  so is settled. Rows: hubs x reachable accounts.
* Cycles that avoid every hub live in the graph with hubs removed, where each
  account has few counterparties. A breadth-first search runs from every
  unsettled account for L/2 steps, along and against the payments at once, and
  drops a start the moment its search comes back to it.
* Where the two searches of a start meet, they close a longer cycle.

Every step is a DataFrame join, an anti-join against pairs already seen and a
checkpoint between levels. A search ends early once nothing new is reached.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.session import materialize, stage_scope
from ringwatch.sources.graph import derive_accounts, payments_of

# The two ways a search may go, as bits: along the payments and against them.
ALONG, AGAINST = 1, 2


def _numbered(ids: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """The accounts' numbers (account_id, number), and how to get the number from a column of ids.

    A number is a hash of the id. No two accounts share one: should that
    happen, which is all but impossible, all are numbered anew with another salt.
    """
    ids = ids.select("account_id").distinct()
    for salt in count():
        number = lambda c, salt=salt: F.xxhash64(F.lit(salt), F.col(c))
        numbers = materialize(ids.select("account_id", number("account_id").alias("number")))
        if numbers.count() == numbers.select("number").distinct().count():
            return numbers, number


def _neighbours(ends: DataFrame) -> DataFrame:
    """Each account's distinct counterparties: rows (src, dst, ways), dealt out by ``src`` and kept on disk.

    ``ways`` has the bit ``ALONG`` if src paid dst and ``AGAINST`` if dst paid src.
    """
    way = lambda a, b, bit: F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.lit(bit).alias("ways"))
    both = ends.select(F.inline(F.array(way("src", "dst", ALONG), way("dst", "src", AGAINST))))
    dealt = both.repartition(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src")
    pairs = dealt.groupBy("src", "dst").agg(F.bit_or("ways").alias("ways"))
    return pairs.sortWithinPartitions("src").persist(StorageLevel.DISK_ONLY)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _search(edges: DataFrame, roots: DataFrame, depth: int, stop_on_return: bool) -> tuple[DataFrame, DataFrame]:
    """Breadth-first search from every (root, way): shortest distances 1..depth.

    ``edges`` has the columns of ``_neighbours`` and ``roots`` has ``root`` and
    ``way``, so forward and backward searches share every job. Returns ``(reached,
    closed)``: rows (root, way, node, d) for nodes first reached at distance d,
    and rows (root, way, d) for searches that came back to their root, d the
    first return. With
    ``stop_on_return`` such a search is not expanded further. Each level is
    one join, anti-joins against earlier levels, and one stage table.
    """
    keys = ["root", "way"]
    frontier = roots.select("root", "way", F.col("root").alias("node"))
    levels: list[DataFrame] = []
    closed: list[DataFrame] = []
    done = None
    for d in range(1, depth + 1):
        step = (
            frontier.select("root", "way", F.col("node").alias("src"))
            .join(edges, "src")
            .where(F.col("ways").bitwiseAND(F.col("way")) != 0)
            .select("root", "way", F.col("dst").alias("node"))
            .distinct()
        )
        if done is not None:
            step = step.join(done, keys, "left_anti")
        if levels:
            seen = _union([lv.select("root", "way", "node") for lv in levels])
            step = step.join(seen, ["root", "way", "node"], "left_anti")
        level = materialize(step.withColumn("d", F.lit(d)))
        back = level.where(F.col("node") == F.col("root")).select(*keys, "d")
        closed.append(back)
        reached = level.where(F.col("node") != F.col("root"))
        levels.append(reached)
        if stop_on_return:
            done = back.select(*keys) if done is None else done.unionByName(back.select(*keys))
            frontier = reached.join(back, keys, "left_anti")
        else:
            frontier = reached
        if frontier.isEmpty():
            break
    return _union(levels), _union(closed).groupBy(*keys).agg(F.min("d").alias("d"))


def cycles_flag(graph: DataFrame, max_len: int = 8, hub_degree: int = 200, accounts: DataFrame | None = None) -> DataFrame:
    """Accounts on a closed chain of 1 to ``max_len`` payments (steps and amounts ignored).

    ``accounts`` may give the ids of all accounts in the graph (``account_id``),
    which are gathered from the payments otherwise. The result is written once;
    the stage tables of the searches are removed.
    """
    return _searched(graph, accounts, max_len, hub_degree, False, lambda found: found.select("account_id").distinct())


def shortest_cycles(graph: DataFrame, max_len: int = 8, hub_degree: int = 200, accounts: DataFrame | None = None) -> DataFrame:
    """Each account on a closed chain of at most ``max_len`` payments, with the fewest payments that close one.

    Columns ``account_id`` and ``cycle_length``. Same searches as
    :func:`cycles_flag`, except that the search avoiding hubs starts from every
    account, also those already known to sit on a longer cycle through a hub.
    """
    shortest = lambda found: found.groupBy("account_id").agg(F.min("length").alias("cycle_length"))
    return _searched(graph, accounts, max_len, hub_degree, True, shortest)


def _searched(
    graph: DataFrame, accounts: DataFrame | None, max_len: int, hub_degree: int, every_start: bool, result: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``result`` of the cycle lengths found, written before the counterparties and stage tables are dropped."""
    self_loops = (
        graph.where(F.col("nameOrig") == F.col("nameDest"))
        .select(F.col("nameOrig").alias("account_id"), F.lit(1).alias("length"))
        .distinct()
    )
    with stage_scope(graph.sparkSession):
        if max_len < 2:
            return materialize(result(self_loops), keep=True)
        numbers, number = _numbered(derive_accounts(graph) if accounts is None else accounts)
        others = graph.where(F.col("nameOrig") != F.col("nameDest"))
        edges = _neighbours(others.select(number("nameOrig").alias("src"), number("nameDest").alias("dst")))
        try:
            looped = self_loops.select(number("account_id").alias("account_id"), "length")
            shortest = _cycle_lengths(edges, looped, max_len, hub_degree, every_start)
            named = shortest.withColumnRenamed("account_id", "number").join(numbers, "number").select("account_id", "length")
            return materialize(result(named), keep=True)
        finally:
            edges.unpersist()


def _cycle_lengths(edges: DataFrame, self_loops: DataFrame, max_len: int, hub_degree: int, every_start: bool) -> DataFrame:
    """Rows (account_id, length), by number: closed walks through the account of that many payments, at most ``max_len``.

    The smallest length per account is its shortest cycle. With ``every_start``
    false, accounts already settled through a hub are not searched again, so
    their smallest length may be too large; only the account set is exact.
    """
    paid, got = (F.count_if(F.col("ways").bitwiseAND(F.lit(way)) != 0) for way in (ALONG, AGAINST))
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        paid.alias("paid"), got.alias("got"), F.max(F.col("ways") == ALONG + AGAINST).alias("paired")
    )
    nodes = materialize(nodes.where("paid > 0 AND got > 0"))
    hubs = materialize(nodes.where(F.greatest("paid", "got") > hub_degree).select("node"))
    pairs = nodes.where("paired").select(F.col("node").alias("account_id"), F.lit(2).alias("length"))
    settled = [pairs, self_loops]

    if not hubs.isEmpty():
        starts = hubs.select(F.col("node").alias("root"), F.explode(F.array(F.lit(ALONG), F.lit(AGAINST))).alias("way"))
        reached, _ = _search(edges, starts, max_len - 1, stop_on_return=False)
        fwd = reached.where(F.col("way") == ALONG).select("root", "node", F.col("d").alias("df"))
        bwd = reached.where(F.col("way") == AGAINST).select("root", "node", F.col("d").alias("db"))
        walks = materialize(
            fwd.join(bwd, ["root", "node"])
            .where(F.col("df") + F.col("db") <= max_len)
            .select("root", "node", (F.col("df") + F.col("db")).alias("length"))
        )
        # A node on a short closed walk through the hub puts both on a cycle of
        # at most that length; for the hub the next node on its shortest cycle
        # gives the exact length, including a cycle of exactly max_len.
        through_hub = walks.select(F.col("node").alias("account_id"), "length")
        hub_itself = walks.groupBy(F.col("root").alias("account_id")).agg(F.min("length").alias("length"))
        settled += [through_hub, hub_itself]
        edges = edges.join(hubs.toDF("src"), "src", "left_anti").join(hubs.toDF("dst"), "dst", "left_anti")

    # No cycle is shorter than a pair but a self-payment, so pairs are settled in any case.
    known = settled if not every_start else [pairs]
    known = _union([f.select("account_id") for f in known]).union(hubs).distinct()
    roots = materialize(nodes.select(F.col("node").alias("root")).join(known.toDF("root"), "root", "left_anti"))
    starts = roots.select("root", F.explode(F.array(F.lit(ALONG), F.lit(AGAINST))).alias("way"))
    reached, closed = _search(edges, starts, (max_len + 1) // 2, stop_on_return=True)
    settled.append(closed.select(F.col("root").alias("account_id"), F.col("d").alias("length")))
    ahead = reached.where(F.col("way") == ALONG).select("root", "node", F.col("d").alias("df"))
    behind = reached.where(F.col("way") == AGAINST).select("root", "node", F.col("d").alias("db"))
    meet = ahead.join(behind, ["root", "node"]).where(F.col("df") + F.col("db") <= max_len)
    settled.append(meet.groupBy(F.col("root").alias("account_id")).agg(F.min(F.col("df") + F.col("db")).alias("length")))
    return _union(settled).groupBy("account_id").agg(F.min("length").alias("length"))


def _closed_paths(payments: DataFrame, edges: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """Closed paths of exactly ``length`` payments whose first payment is one of ``firsts``.

    Open paths are extended one payment at a time and kept only while their
    current account can still get back to the start in the payments left:
    a backward search from the start accounts gives that distance, so paths
    that cannot close are dropped as soon as they stray.
    """
    paths = firsts.select(
        F.col("src").alias("start"),
        F.col("dst").alias("cur"),
        F.array("tx_id").alias("tx_ids"),
        F.array("src", "dst").alias("accounts"),
    )
    if length > 1:
        roots = firsts.select(F.col("src").alias("root"), F.lit(AGAINST).alias("way")).distinct()
        back, _ = _search(edges, roots, length - 1, stop_on_return=False)
        back = back.select(F.col("root").alias("start"), F.col("node").alias("cur"), "d")
    for j in range(1, length + 1):
        if j > 1:
            paths = (
                paths.join(payments.select(F.col("src").alias("cur"), "tx_id", "dst"), "cur")
                .where(~F.array_contains("tx_ids", F.col("tx_id")))
                .select(
                    "start",
                    F.col("dst").alias("cur"),
                    F.array_append("tx_ids", F.col("tx_id")).alias("tx_ids"),
                    F.array_append("accounts", F.col("dst")).alias("accounts"),
                )
            )
        left = length - j
        if left == 0:
            paths = paths.where(F.col("cur") == F.col("start"))
        else:
            near = back.where(F.col("d") <= left).select("start", "cur")
            home = paths.where(F.col("cur") == F.col("start"))
            paths = home.unionByName(paths.join(near, ["start", "cur"], "left_semi"))
        paths = materialize(paths)
    return paths.select(F.col("start").alias("account_id"), F.lit(length).alias("length"), "tx_ids", "accounts")


def cycle_paths(
    graph: DataFrame, cycle_accounts: DataFrame, max_len: int = 8, limit: int = 25, first_batch: int = 256
) -> DataFrame:
    """The first ``limit`` closed payment paths in order of length, then payment ids.

    A path is 1 to ``max_len`` distinct payments, each paying the next one's
    sender, the last paying the first one's sender; accounts may repeat and
    every rotation is its own path. Only payments between accounts on some
    short cycle can be on one, so the search runs on those. They are told by
    hashes of the accounts, where a stray payment let through does no harm.
    Where very many accounts are on cycles, the first paths are soon found
    among all payments.

    Paths compare by their payment ids element by element, so for one length
    every path starting with a smaller payment id comes first. Lengths are
    taken in order, and within a length the first payments are taken in
    ascending id batches (growing fourfold); a batch's paths all precede the
    next batch's, so the search stops as soon as ``limit`` paths are in hand.
    """
    with stage_scope(graph.sparkSession):
        return materialize(_first_cycle_paths(graph, cycle_accounts, max_len, limit, first_batch), keep=True)


def _first_cycle_paths(
    graph: DataFrame, cycle_accounts: DataFrame, max_len: int, limit: int, first_batch: int
) -> DataFrame:
    spark = graph.sparkSession
    p = graph.select("tx_id", F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL")
    p = materialize(payments_of(p, cycle_accounts, "src", "dst"))
    edges = p.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(AGAINST).alias("ways"))
    results = []
    need = limit
    for k in range(1, max_len + 1):
        after = None
        size = first_batch
        while need > 0:
            pool = p if after is None else p.where(F.col("tx_id") > F.lit(after))
            left = pool.count()
            if not left:
                break
            # A range of ids with about ``size`` payments, cut off where a sketch of all ids says.
            last = pool.agg(F.percentile_approx("tx_id", min(1.0, size / left))).first()[0]
            firsts = materialize(pool.where(F.col("tx_id") <= last))
            top = materialize(_closed_paths(p, edges, firsts, k).orderBy("tx_ids").limit(need))
            got = top.count()
            if got:
                results.append(top)
                need -= got
            after, size = last, size * 4
        if need <= 0:
            break
    if not results:
        return spark.createDataFrame([], "account_id string, length int, tx_ids array<bigint>, accounts array<string>")
    return _union(results).orderBy("length", "tx_ids")
