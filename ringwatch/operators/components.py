"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.session import materialize, stage_scope


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b bigint), the smallest node it is linked to, itself included.

    Random contraction: every round each node joins the neighbour with the
    smallest hash under that round's seed (or stays), links are renamed and
    repeats dropped. A constant share of the nodes disappears per round,
    whatever the shape of the graph, so rounds grow with the logarithm of the
    longest component. All steps are joins and aggregates that combine before
    the shuffle; a node with very many links costs one row per task.
    Returns ``node``, ``component``; an empty table of links gives no rows.
    """
    with stage_scope(links.sparkSession):
        edges = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        moves, seed = [], 0
        while edges.head(1):
            seed += 1
            both = edges.union(edges.select("b", "a")).toDF("node", "other")
            order = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("h"), F.col(c).alias("id"))
            best = both.groupBy("node").agg(F.min(order("other")).alias("o")).select(
                "node", F.least(order("node"), F.col("o")).getField("id").alias("to")
            )
            move = materialize(best)
            moves.append(move)
            renamed = edges.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b").where("x <> y")
            edges = materialize(renamed.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if not moves:
            return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
        last = moves[-1]
        for move in reversed(moves[:-1]):
            later = last.select(F.col("node").alias("to"), F.col("to").alias("end"))
            last = move.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        smallest = last.groupBy("to").agg(F.min(F.least("node", "to")).alias("component"))
        return materialize(last.join(smallest, "to").select("node", "component"), keep=True)
