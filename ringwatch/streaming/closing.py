"""Per-hour streaming reports that emit each step when the step closes.

A step closes on the arrival clock: once payments loaded later than
``end of hour + lateness`` have been seen, no payment still to be loaded can
count. Each micro-batch, inside ``foreachBatch``:

1. records the latest ``loaded_at`` it saw (the arrival clock),
2. files the rows that count into a state table partitioned by day,
3. finds the steps the clock has now passed, and the closed steps that got more rows,
4. aggregates just those steps, reading only their days' folders, and writes
   their report rows.

With payments in the order they were loaded, every step is written once. A
payment that counts but is read after its step closed, as happens with a
backlog whose files are in no order, leads to a corrected row; readers take
the latest row of each step. When the input ends, ``close_*`` writes the steps
still open.

Every write goes to a ``batch=<id>`` folder of its table and overwrites it, so
a batch replayed after a failure replaces its own output instead of adding to
it. All the work is Spark SQL on the batch and on pruned partitions of the
state tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.functions.columns import event_hour_end, money_total, nan_to_null
from ringwatch.session import materialize

# The folder of what is written when the input ends; every later batch overrides it.
AT_END = -1


def batch_folder(base: str, table: str, batch_id: int) -> str:
    return f"{base}/{table}/batch={batch_id}"


def _day(step: str = "step"):
    """The calendar day a step falls on (day 0 holds steps 1-24); the state tables' folder key."""
    return F.floor((F.col(step) - 1) / 24).cast("int")


def file_by_day(rows: DataFrame, path: str) -> None:
    """Write state rows one folder per day; Spark splits a busy day, or a busy hour, over several tasks."""
    rows.withColumn("day", _day()).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def rows_of_steps(filed: DataFrame, steps: DataFrame) -> DataFrame:
    """The filed rows of the given steps, reading only the day folders they fall in.

    Steps are few; once written, their size shows and the rows need no shuffle to meet them.
    """
    steps = materialize(steps.select("step").distinct())
    days = steps.select(_day().alias("day")).distinct()
    return filed.join(days, "day", "left_semi").join(steps, "step", "left_semi")


def read_state(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, batch long").parquet(f"{base}/{table}")
    except AnalysisException:
        return None


def _tick_clock(batch: DataFrame, base: str, batch_id: int):
    """Record this batch's latest arrival and return the clock over all batches so far."""
    spark = batch.sparkSession
    batch.agg(F.max("loaded_at").alias("seen")).write.mode("overwrite").parquet(batch_folder(base, "clock", batch_id))
    return read_state(spark, base, "clock", "seen timestamp").agg(F.max("seen")).first()[0]


def _due(spark: SparkSession, base: str, batch_id: int, state: str, passed: Column) -> DataFrame:
    """Steps to report now: open steps that have ``passed``, and closed steps with new rows; marks them closed.

    The marks are only trusted once a later batch runs, so they may be written first.
    """
    if batch_id != AT_END:
        filed = spark.read.schema("step int").parquet(batch_folder(base, state, batch_id))
        filed.distinct().write.mode("overwrite").parquet(batch_folder(base, "steps", batch_id))
    steps = read_state(spark, base, "steps", "step int")
    if steps is None:
        return spark.createDataFrame([], "step int")
    steps = steps.groupBy("step").agg(F.max(F.col("batch") == batch_id).alias("fresh"))
    closed = read_state(spark, base, "closed", "step int")
    if closed is None:
        due = steps.where(passed)
    else:
        before = closed.where(F.col("batch") != batch_id).select("step", F.lit(True).alias("closed")).distinct()
        due = steps.join(before, "step", "left").where(F.when(F.col("closed"), F.col("fresh")).otherwise(passed))
    rows = due.select("step").persist()
    rows.write.mode("overwrite").parquet(batch_folder(base, "closed", batch_id))
    return rows


def _passed(clock, hours: int) -> Column:
    """Whether the arrival clock is more than ``hours`` past the end of a step."""
    return event_hour_end("step") + F.expr(f"INTERVAL {hours} HOURS") < F.lit(clock).cast("timestamp")


# ---------------------------------------------------------------- fan-in


def fan_in_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, base: str,
                 threshold: int = 22, lateness_hours: int = 72) -> None:
    """One micro-batch of fan-in alerting.

    State: distinct (step, recipient, sender) of counted payments. A repeated
    delivery repeats its sender, so copies need no separate handling. When a
    step closes, its senders are counted per recipient and recipients above
    ``threshold`` are written as alerts.
    """
    spark = batch.sparkSession
    clock = _tick_clock(batch, base, batch_id)
    ids = accounts.select("id")
    counted = (
        batch.where(F.col("step").isNotNull())
        .where(F.col("loaded_at") <= event_hour_end("step") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
        .join(ids.withColumnRenamed("id", "nameOrig"), "nameOrig", "left_semi")
        .join(ids.withColumnRenamed("id", "nameDest"), "nameDest", "left_semi")
        .select("step", F.col("nameDest").alias("account_id"), "nameOrig")
        .distinct()
    )
    file_by_day(counted, batch_folder(base, "senders", batch_id))
    _raise_fan_in(spark, batch_id, base, _passed(clock, lateness_hours), threshold)


def _raise_fan_in(spark: SparkSession, batch_id: int, base: str, passed: Column, threshold: int) -> None:
    due = _due(spark, base, batch_id, "senders", passed)
    senders = read_state(spark, base, "senders", "step int, account_id string, nameOrig string, day int")
    if senders is None:
        return
    alerts = (
        rows_of_steps(senders, due)
        .select("step", "account_id", "nameOrig")
        .distinct()
        .groupBy("step", "account_id")
        .agg(F.count(F.lit(1)).alias("stepcounter"))
        .where(F.col("stepcounter") > threshold)
    )
    alerts.write.mode("overwrite").parquet(batch_folder(base, "alerts", batch_id))
    due.unpersist()


def close_fan_in(spark: SparkSession, base: str, threshold: int = 22) -> None:
    """Raise the alerts of steps still open, once no more payments will come."""
    _raise_fan_in(spark, AT_END, base, F.lit(True), threshold)


def read_fan_in_alerts(spark: SparkSession, base: str) -> DataFrame:
    alerts = read_state(spark, base, "alerts", "step int, account_id string, stepcounter long")
    if alerts is None:
        return spark.createDataFrame([], "step int, account_id string, stepcounter long")
    return alerts.groupBy("step", "account_id").agg(F.max("stepcounter").alias("stepcounter"))


# ---------------------------------------------------------------- hourly volume


def hourly_volume_batch(batch: DataFrame, batch_id: int, base: str, on_time_hours: int = 24) -> None:
    """One micro-batch of the hourly volume report.

    On-time rows (arrived at most ``on_time_hours`` after their hour ended) are
    filed by step; rows arriving later are filed apart as late rows rather than
    dropped. A closing step's row counts its distinct payments and sums their
    amounts exactly.
    """
    spark = batch.sparkSession
    clock = _tick_clock(batch, base, batch_id)
    rows = batch.where(F.col("step") >= 1).withColumn(
        "on_time", F.col("loaded_at") <= event_hour_end("step") + F.expr(f"INTERVAL {on_time_hours} HOURS")
    )
    on_time = rows.where("on_time").select(
        "step", "tx_id", nan_to_null("amount").alias("amount"))
    file_by_day(on_time.distinct(), batch_folder(base, "on_time", batch_id))
    (
        rows.where(~F.col("on_time"))
        .select("step", "tx_id")
        .distinct()
        .write.mode("overwrite")
        .parquet(batch_folder(base, "late", batch_id))
    )
    _report_hours(spark, batch_id, base, _passed(clock, on_time_hours))


def _report_hours(spark: SparkSession, batch_id: int, base: str, passed: Column) -> None:
    due = _due(spark, base, batch_id, "on_time", passed)
    filed = read_state(spark, base, "on_time", "step int, tx_id long, amount double, day int")
    if filed is None:
        return
    totals = (
        rows_of_steps(filed, due)
        .select("step", "tx_id", "amount")
        .distinct()
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("tx_count"), money_total("amount").alias("total_amount"))
    )
    totals.write.mode("overwrite").parquet(batch_folder(base, "hours", batch_id))
    due.unpersist()


def close_hours(spark: SparkSession, base: str) -> None:
    """Report the hours still open, once no more payments will come."""
    _report_hours(spark, AT_END, base, F.lit(True))


def read_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Closed hours with their late rows counted apart: one row per step having any row."""
    hours = read_state(spark, base, "hours", "step int, tx_count long, total_amount double")
    late = read_state(spark, base, "late", "step int, tx_id long")
    if hours is None:
        hours = spark.createDataFrame([], "step int, tx_count long, total_amount double, batch long")
    if late is None:
        late = spark.createDataFrame([], "step int, tx_id long, batch long")
    late_counts = late.select("step", "tx_id").distinct().groupBy("step").agg(F.count(F.lit(1)).alias("late_rows"))
    latest = hours.groupBy("step").agg(F.max_by(F.struct("tx_count", "total_amount"), "batch").alias("hour"))
    return latest.select("step", "hour.*").join(late_counts, "step", "full").select(
        "step",
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``handler(batch, batch_id)`` over a stream with its progress kept in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
