"""The fraud signals judged by investigators' verdicts on single payments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.config import FLAG_COLUMNS


def payment_labels(reviews: DataFrame) -> DataFrame:
    """``tx_id, fraud``: the latest finished verdict on each payment, where it says fraud or legitimate.

    Ties go to the greatest review_id. Case and surrounding spaces do not matter.
    """
    done = reviews.where("decided_at IS NOT NULL AND verdict IS NOT NULL")
    latest = done.groupBy("tx_id").agg(F.max_by(F.lower(F.trim("verdict")), F.struct("decided_at", "review_id")).alias("verdict"))
    return latest.where(F.col("verdict").isin("fraud", "legitimate")).select("tx_id", (F.col("verdict") == "fraud").cast("int").alias("fraud"))


def labelled_accounts(graph: DataFrame, reviews: DataFrame) -> DataFrame:
    """``account_id, fraud``: accounts with a labelled payment of the graph; 1 if any of these is fraud."""
    labelled = graph.select("tx_id", "nameOrig", "nameDest").join(payment_labels(reviews), "tx_id")
    ends = labelled.select(F.explode(F.array("nameOrig", "nameDest")).alias("account_id"), "fraud")
    return ends.groupBy("account_id").agg(F.max("fraud").alias("fraud"))


def signal_precision(scored: DataFrame, labelled: DataFrame, weights: DataFrame) -> DataFrame:
    """How well each signal, and a score above 0 and above 10, finds fraudulent accounts.

    One row per rule: accounts it picks, how many of them are labelled and
    fraudulent, the share of fraudulent among labelled ones (precision) and
    among all fraudulent accounts (recall). All rules are counted in one pass.
    """
    rules = {f: F.col(f) == 1 for f in FLAG_COLUMNS}
    rules |= {"score_above_0": F.col("risk_score") > 0, "score_above_10": F.col("risk_score") > 10}
    judged = scored.join(labelled, "account_id", "left")
    counts = judged.agg(
        F.count_if(F.col("fraud") == 1).alias("all_fraud"),
        *(
            F.struct(
                F.lit(name).alias("name"),
                F.count_if(picked).alias("flagged"),
                F.count_if(picked & F.col("fraud").isNotNull()).alias("labelled"),
                F.count_if(picked & (F.col("fraud") == 1)).alias("fraudulent"),
            ).alias(name)
            for name, picked in rules.items()
        ),
    )
    rows = counts.select("all_fraud", F.inline(F.array(*rules)))
    signals = weights.select(F.col("flag_column").alias("name"), F.col("signal").alias("rule"))
    return rows.join(signals, "name", "left").where(F.col("rule").isNotNull() | F.col("name").startswith("score")).select(
        F.coalesce("rule", "name").alias("rule"),
        "flagged",
        "labelled",
        "fraudulent",
        F.try_divide(F.col("fraudulent").cast("double"), F.col("labelled")).alias("precision"),
        F.try_divide(F.col("fraudulent").cast("double"), F.col("all_fraud")).alias("recall"),
    )


def fitted_weights(flags: np.ndarray, honest: np.ndarray, fraud: np.ndarray, penalty: float = 0.001) -> np.ndarray:
    """One weight per column of ``flags`` by penalised logistic regression; the intercept is not penalised.

    Each row of ``flags`` is one pattern of raised flags, with how many honest
    and fraudulent accounts carry it. Newton steps, halved while they do not
    improve the fit, end at the only minimum.
    """
    total = honest.sum() + fraud.sum()
    if not honest.sum() or not fraud.sum():
        return np.zeros(flags.shape[1])
    x = np.column_stack([np.ones(len(flags)), flags])
    ridge = np.diag([0.0] + [penalty] * flags.shape[1])

    def loss(w):
        z = x @ w
        return (honest @ np.logaddexp(0, z) + fraud @ np.logaddexp(0, -z)) / total + w @ ridge @ w

    w = np.zeros(x.shape[1])
    w[0] = np.log(fraud.sum() / honest.sum())
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ ((honest + fraud) * p - fraud) / total + 2 * ridge @ w
        bend = (x.T * ((honest + fraud) * p * (1 - p))) @ x / total + 2 * ridge
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        if np.abs(step).max() < 1e-10:
            break
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
    return np.where(np.abs(w[1:]) < 1e-9, 0.0, w[1:])


def fit_signal_weights(scored: DataFrame, labelled: DataFrame, weights: DataFrame, most: float = 110.0) -> DataFrame:
    """Weights of the signals fitted to the verdicts, and as points that add up to ``most``.

    Accounts are counted per pattern of flags, 256 at most, so the fit itself
    works on a small table whatever the number of accounts. With no labelled
    account, or only one kind, all weights are 0.
    """
    judged = scored.join(labelled, "account_id").groupBy(*FLAG_COLUMNS).agg(F.count_if(F.col("fraud") == 0).alias("honest"), F.sum("fraud").alias("fraud"))
    rows = np.array([tuple(r) for r in judged.collect()], float).reshape(-1, len(FLAG_COLUMNS) + 2)
    fitted = fitted_weights(rows[:, :-2], rows[:, -2], rows[:, -1])
    positive = float(fitted[fitted > 0].sum())
    points = [most * w / positive if w > 0 else 0.0 for w in fitted.tolist()]
    table = scored.sparkSession.createDataFrame(
        list(zip(FLAG_COLUMNS, fitted.tolist(), points, strict=True)), "flag_column string, fitted_weight double, points double"
    )
    return weights.select("signal", "flag_column", F.col("weight").alias("current_weight")).join(table, "flag_column").select(
        "signal", "current_weight", "fitted_weight", "points"
    )
