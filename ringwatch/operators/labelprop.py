"""Community labels by synchronous label propagation, for graphs supplied without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.session import materialize, stage_scope


def neighbour_pairs(graph: DataFrame) -> DataFrame:
    """Distinct neighbours as rows (a, b), each pair of accounts once, a before b.

    Self-payments and repeated payments between the same two accounts add nothing.
    """
    e = graph.where(F.col("nameOrig") != F.col("nameDest"))
    return e.select(F.least("nameOrig", "nameDest").alias("a"), F.greatest("nameOrig", "nameDest").alias("b")).distinct()


def assign_communities(graph: DataFrame, accounts: DataFrame, rounds: int = 10) -> DataFrame:
    """Label every account by ``rounds`` synchronous rounds of label propagation.

    Each account starts with its own id. In every round it takes the label seen
    most often among its neighbours' current labels plus one vote for its own;
    ties go to the smallest label. The own vote and the fixed tie rule keep the
    plain method from oscillating on pairs and stars and make the result the
    same for any input order or partitioning. Isolated accounts keep their id.

    Accounts are numbered in the order of their ids, so all rounds join, compare
    and shuffle numbers, and the smallest number is the smallest label.

    Each round is one join and two aggregations; votes are counted per
    (account, label) with map-side combining, so an account with a million
    neighbours is merged from partial counts. Labels are checkpointed every
    round so the plan does not grow with the number of rounds; the rounds are
    removed once the result is written.
    """
    with stage_scope(graph.sparkSession):
        ids = accounts.select(F.col("id").alias("account_id")).orderBy("account_id")
        numbers = materialize(ids.select("account_id", F.monotonically_increasing_id().alias("number")))
        pairs = neighbour_pairs(graph).join(numbers.toDF("a", "x"), "a").join(numbers.toDF("b", "y"), "b")
        pairs = materialize(pairs.select(F.col("x").alias("a"), F.col("y").alias("b")))
        pairs = pairs.union(pairs.select("b", "a"))
        labels = numbers.select("number", F.col("number").alias("label"))
        for _ in range(rounds):
            votes = pairs.join(labels.toDF("b", "label"), "b").select(F.col("a").alias("number"), "label")
            tally = votes.union(labels).groupBy("number", "label").agg(F.count(F.lit(1)).alias("votes"))
            best = F.min_by("label", F.struct((-F.col("votes")).alias("v"), F.col("label").alias("l")))
            labels = materialize(tally.groupBy("number").agg(best.alias("label")))
        named = labels.join(numbers, "number").join(numbers.toDF("community_id", "label"), "label")
        return materialize(named.select("account_id", "community_id"), keep=True)
