"""Finding jumps in a ranked metric, the way detection thresholds are picked by eye."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def threshold_gaps(df: DataFrame, metric: str, top: int = 500) -> DataFrame:
    """For the ``top`` largest distinct values of ``metric``: the next lower value,
    the gap to it, and how many rows have at least that value.

    The metric is reduced to a histogram of distinct values, and only the
    ``top + 1`` largest values go on to the ordered window: the extra one is the
    next lower value of the last row shown. Rows at or above a value only
    involve larger values, so the running count over the kept values is exact.
    """
    hist = df.where(F.col(metric).isNotNull()).groupBy(F.col(metric).alias("value")).agg(F.count(F.lit(1)).alias("k"))
    kept = hist.orderBy(F.col("value").desc()).limit(top + 1)
    w = Window.orderBy(F.col("value").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = kept.select(
        "value",
        F.lead("value").over(w).alias("next_lower"),
        F.sum("k").over(running).alias("rows_at_or_above"),
        F.row_number().over(w).alias("pos"),
    )
    return ranked.where(F.col("pos") <= top).select(
        "value",
        "next_lower",
        (F.col("value") - F.col("next_lower")).alias("gap"),
        F.col("rows_at_or_above").cast("long").alias("rows_at_or_above"),
    )
