"""Flag write-back and the weighted risk score.

Accounts are immutable DataFrames: detectors return sets of account ids, and
``apply_flags`` merges any number of such sets into the account table with a
single aggregation and one join, however many flags are set at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import ASSOCIATION_SEED_FLAGS, DEFAULT_WEIGHTS, FLAG_COLUMNS, DetectionConfig
from ringwatch.operators import chains, communities, cycles, degrees, fan
from ringwatch.session import materialize
from ringwatch.sources.graph import account_nodes


def init_flags(accounts: DataFrame) -> DataFrame:
    """Every account with its community and all eight flags reset to 0."""
    return account_nodes(accounts).select("account_id", "community_id", *[F.lit(0).alias(f) for f in FLAG_COLUMNS])


def apply_flags(flagged: DataFrame, flag_sets: dict[str, DataFrame]) -> DataFrame:
    """Set the named flags to 1 for the ids in each set; leave every other value.

    The id sets are unioned into (account_id, one column per flag) rows and
    reduced with ``max`` per account, then merged with one left join. Ids that
    are not accounts are dropped by the join. Applying the same sets again
    changes nothing.
    """
    if not flag_sets:
        return flagged
    names = list(flag_sets)
    parts = []
    for name in names:
        ids = flag_sets[name].select("account_id")
        parts.append(ids.select("account_id", *[F.lit(1 if n == name else 0).alias(n) for n in names]))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    hits = hits.groupBy("account_id").agg(*[F.max(n).alias(f"_hit_{n}") for n in names])
    merged = flagged.join(hits, "account_id", "left")
    out = []
    for c in flagged.columns:
        if c in flag_sets:
            out.append(F.when(F.col(f"_hit_{c}") == 1, F.lit(1)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def weight_of(weights: DataFrame | None, flag: str) -> F.Column:
    """The weight of one flag column: a scalar subquery over the signal table.

    The signal table has one row per signal and never grows, so each weight is
    read once as a constant rather than joined to every account.
    """
    if weights is None:
        return F.lit(DEFAULT_WEIGHTS[flag.removesuffix("_flag")])
    return F.coalesce(weights.where(F.col("flag_column") == flag).agg(F.max("weight")).scalar(), F.lit(0))


def risk_score(flagged: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Add ``risk_score``: the sum of weight x flag over the eight flags, as a double.

    A null flag counts as 0. The score runs from 0 to 110 and is not capped.
    """
    total = None
    for f in FLAG_COLUMNS:
        term = F.coalesce(F.col(f), F.lit(0)) * weight_of(weights, f)
        total = term if total is None else total + term
    return flagged.withColumn("risk_score", total.cast("double"))


def first_pass_builders(
    graph: DataFrame, accounts: DataFrame, config: DetectionConfig
) -> dict[str, Callable[[], DataFrame]]:
    """How to compute each first-pass signal as an id set, keyed by flag column.

    Builders rather than DataFrames: the cycle search runs its levels while it
    is planned, so a signal is built only when it is asked for.
    """
    builders: dict[str, Callable[[], DataFrame]] = {
        "fan_in_flag": lambda: fan.fan_in_flag(graph, config.fan_in_threshold),
        "transfer_cashout_flag": lambda: chains.transfer_cashout_flag(
            graph, config.cashout_max_gap, config.cashout_tolerance
        ),
        "dense_community_flag": lambda: communities.dense_community_flag(
            graph,
            accounts,
            min_ratio=config.dense_min_ratio,
            min_members=config.dense_min_members,
            max_members=config.dense_max_members,
            scale=config.money_scale,
        ),
        "cycles_flag": lambda: cycles.cycles_flag(
            graph, config.cycle_max_len, config.cycle_hub_degree, account_nodes(accounts)
        ),
    }
    if config.drain_scope == "all":
        builders["drain_flag"] = lambda: chains.drain_involved_accounts(
            graph, config.drain_max_gap, config.drain_residual
        )
    else:
        builders["drain_flag"] = lambda: chains.drain_accounts(graph, config.drain_max_gap, config.drain_residual)
    if config.fan_out_mode == "percentile":
        name = "p" + f"{config.fan_out_percentile:.3f}".split(".")[1].rstrip("0").ljust(2, "0")

        def fan_out() -> DataFrame:
            outdeg = degrees.out_degree(graph, accounts)
            return degrees.outlier_accounts(outdeg, degrees.degree_distribution(outdeg), name)

        builders["fan_out_flag"] = fan_out
    return builders


def first_pass_sets(graph: DataFrame, accounts: DataFrame, config: DetectionConfig) -> dict[str, DataFrame]:
    """The first-pass signals as id sets, keyed by flag column."""
    return {flag: build() for flag, build in first_pass_builders(graph, accounts, config).items()}


def first_pass(
    graph: DataFrame,
    accounts: DataFrame,
    config: DetectionConfig = DetectionConfig(),
    sets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Reset flags, then apply the first-pass signals (fan-out only if switched on).

    ``sets`` may carry the signal id sets already computed for this graph.
    """
    if sets is None:
        sets = first_pass_sets(graph, accounts, config)
    return apply_flags(init_flags(accounts), sets)


def second_pass_sets(
    graph: DataFrame, accounts: DataFrame, flagged: DataFrame, config: DetectionConfig
) -> dict[str, DataFrame]:
    """Association and ring-to-ring, which read the first-pass flags."""
    seed = F.greatest(*[F.col(f) for f in ASSOCIATION_SEED_FLAGS]) > 0
    seeds = flagged.where(seed).select("account_id")
    dense_ids = flagged.where(F.col("dense_community_flag") == 1).select("account_id")
    return {
        "association_flag": communities.association_accounts(graph, seeds, config.association_min_neighbors),
        "ringtoring_flag": communities.ringtoring_flag(graph, accounts, dense_ids),
    }


def score_accounts(
    graph: DataFrame,
    accounts: DataFrame,
    weights: DataFrame | None = None,
    config: DetectionConfig = DetectionConfig(),
    sets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The whole detection run for every account.

    Degrees, the first pass, then the second pass that reads first-pass flags,
    then the weighted score. The first-pass result is checkpointed because the
    second pass reads it twice and the score reads it again; the scored table
    is checkpointed for the reports that follow.
    """
    flagged = materialize(first_pass(graph, accounts, config, sets))
    flagged = apply_flags(flagged, second_pass_sets(graph, accounts, flagged, config))
    indeg = degrees.in_degree(graph, accounts)
    outdeg = degrees.out_degree(graph, accounts)
    scored = (
        flagged.join(indeg, "account_id", "left")
        .join(outdeg, "account_id", "left")
        .select("account_id", "community_id", "indegree", "outdegree", *FLAG_COLUMNS)
    )
    return materialize(risk_score(scored, weights))


def risk_summary(scored: DataFrame) -> DataFrame:
    """Accounts above 0 and above 10, the top score and how many accounts hold it."""
    hist = scored.groupBy("risk_score").agg(F.count(F.lit(1)).alias("n"))
    return hist.agg(
        F.coalesce(F.sum(F.when(F.col("risk_score") > 0, F.col("n"))), F.lit(0)).cast("long").alias("above_0"),
        F.coalesce(F.sum(F.when(F.col("risk_score") > 10, F.col("n"))), F.lit(0)).cast("long").alias("above_10"),
        F.coalesce(F.max("risk_score"), F.lit(0.0)).alias("top_score"),
        F.coalesce(F.max_by("n", "risk_score"), F.lit(0)).cast("long").alias("at_top"),
    )


def accounts_with_flag(scored: DataFrame, flag: str) -> DataFrame:
    """The full rows of accounts carrying one flag."""
    if flag not in FLAG_COLUMNS:
        raise ValueError(f"unknown flag column {flag!r}; expected one of {FLAG_COLUMNS}")
    return scored.where(F.col(flag) == 1)
