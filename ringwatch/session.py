"""Session-level helpers: materialising intermediate results and shared folders."""

from __future__ import annotations

import logging
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Session settings the jobs are planned around on a large cluster. Adaptive
# execution splits the partitions of hot accounts in shuffle joins (a payout
# account may hold a third of all payments), coalesces small shuffle
# partitions and turns joins into broadcasts only once a side's measured size
# is known to be small. Partition sizes keep tasks within executor memory.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.session.timeZone": "UTC",
}


def with_scale_conf(builder):
    """Apply ``SCALE_CONF`` to a ``SparkSession.builder`` (settings given later still win)."""
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None if unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes for itself.

    The checkpoint folder is the one location a cluster promises every executor
    can reach, so staging tables and stream state live there too.
    """
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return f"{base.rstrip('/')}/ringwatch/{name}-{uuid.uuid4().hex}"


# Stage tables written inside each open ``stage_scope``, innermost last.
_SCOPES: list[list[str]] = []


@contextmanager
def stage_scope(spark: SparkSession):
    """Delete the stage tables written inside the block when it ends.

    For iterative jobs: every level or round writes a stage table that only
    the next one reads. Write the job's result with ``materialize(df,
    keep=True)`` inside the block; it survives, the rest are removed. Only
    folders this process created in this block are ever deleted.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.pop()
        for path in made:
            _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize(df: DataFrame, keep: bool = False, rows_per_file: int = 0) -> DataFrame:
    """Compute a DataFrame once and cut its lineage, for results read many times.

    The rows are written as a Parquet table in the session's checkpoint folder
    and read back, so later stages start from files that survive lost
    executors. One job computes and writes the rows; a reliable ``checkpoint()``
    would compute them twice unless they were also cached. Inside a
    ``stage_scope`` the table is removed when the scope ends, unless ``keep``
    hands it to the enclosing scope (or to the session). Parquet is read
    thousands of rows at a time but never across files, so ``rows_per_file``
    bounds the memory that very long rows take. Without a checkpoint folder it falls back to a disk-backed persist, which Spark
    recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        path = scratch_path(spark, "stage")
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
        owners = _SCOPES[:-1] if keep else _SCOPES
        if owners:
            owners[-1].append(path)
        return spark.read.schema(df.schema).parquet(path)
    log.warning("no checkpoint folder set; persisting instead of writing a stage table")
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
