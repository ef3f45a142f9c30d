"""Near-duplicate vectors by Euclidean locality-sensitive hashing with exact cosine checks.

Vectors are scaled to length one, so a cosine of c is a distance of
sqrt(2 - 2c). Each table projects them on random Gaussian directions, shifts,
divides by the cell width and rounds down; vectors with the same cells share a
bucket. Pairs in a bucket are compared by their exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.components import connected_components
from ringwatch.llm.simhash import _forest
from ringwatch.session import materialize

LEAST_COSINE = 0.93
# Chance that a pair exactly at the cosine limit shares a bucket: 0.26 for one
# table (each of 4 projections: 0.71) and 0.98 for all 14. Closer pairs: more.
TABLES = 14
PROJECTIONS = 4
CELL = 1.0
BLOCK = 1024
ROWS_PER_GROUP = 20_000


def _cells(unit: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit bucket number of each unit vector in each table."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor(unit @ directions / CELL + rng.random(TABLES * PROJECTIONS)).astype(np.int64)
    weights = rng.integers(1, 1 << 62, PROJECTIONS) | 1
    return (cells.reshape(len(unit), TABLES, PROJECTIONS) * weights).sum(2)


def _prepared(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector in double precision, and whether the row can link at all.

    It can with a label and a vector that is not zero and has no null or non-finite parts.
    """
    vector = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    return rows.withColumn("usable", F.coalesce(fine, F.lit(False)))


def distinct_vectors(prepared: DataFrame) -> DataFrame:
    """One row for each label and distinct usable vector: its smallest id, its copies and its buckets."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v) for v in batch["vector"].to_pylist()]
            cells: list = [None] * len(rows)
            for width in {len(v) for v in rows}:
                at = [k for k, v in enumerate(rows) if len(v) == width]
                unit = np.array([rows[k] for k in at])
                unit /= np.abs(unit).max(1, keepdims=True)
                for k, own in zip(at, _cells(unit / np.linalg.norm(unit, axis=1, keepdims=True), 7), strict=True):
                    cells[k] = own
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    grouped = (
        prepared.where("usable")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    return grouped.mapInArrow(hashed, "label string, vector array<double>, first bigint, copies bigint, cells array<bigint>")


def bucket_links(distinct: DataFrame) -> DataFrame:
    """Exact links found in the buckets: ``a`` and ``b`` connect (n = 0), or a has ``n`` near vectors.

    Crowded buckets are split into blocks that meet pair by pair. A pair that
    already shares a bucket of an earlier table is left to that table, so
    every link counts once and no pair leaves its task.
    """
    place = distinct.select(
        "label", "vector", "first", "copies", "cells", F.posexplode("cells").alias("table", "cell")
    )
    sizes = place.groupBy("label", "table", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = materialize(sizes.select("label", "table", "cell", "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    filed = place.join(sizes, ["label", "table", "cell"])
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    meet = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sent = filed.withColumn("own", own).withColumn("other", meet).select(
        "label", "table", "cell", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "vector", "first", "copies", "cells"
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        vectors, cells = np.empty(len(pdf), object), np.array(pdf["cells"].tolist())
        vectors[:] = pdf["vector"].to_list()
        own, first, copies = (pdf[c].to_numpy() for c in ("own", "first", "copies"))
        out = []
        for (_, _, table, _, x, y), at in pdf.groupby([pdf["vector"].map(len), *key]).indices.items():
            left, right = at[own[at] == x], at[own[at] == y]
            if len(left) and len(right):
                sides = [(np.array(vectors[k].tolist()), cells[k], first[k], copies[k]) for k in (left, right)]
                out += _linked(*sides, int(table), x == y)
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("a", "b", "n"), columns, strict=True)))

    key = ["label", "table", "cell", "x", "y"]
    # A vector is sent once for each block of each of its buckets.
    groups = 1 + (sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // ROWS_PER_GROUP
    return sent.groupBy(F.pmod(F.xxhash64(*key), F.lit(groups))).applyInPandas(compare, "a bigint, b bigint, n bigint")


def _linked(left: tuple, right: tuple, table: int, same: bool) -> list[tuple[np.ndarray, ...]]:
    """Links (a, b, 0) that connect what is near, and counts (a, 0, n) of near vectors, copies included."""
    (u, cells_a, id_a, copies_a), (v, cells_b, id_b, copies_b) = left, right
    u, v = (m / np.abs(m).max(1, keepdims=True) for m in (u, v))
    near = (u / np.linalg.norm(u, axis=1, keepdims=True)) @ (v / np.linalg.norm(v, axis=1, keepdims=True)).T >= LEAST_COSINE
    if same:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    fresh = (cells_a[i, :table] != cells_b[j, :table]).all(1)
    i, j = i[fresh], j[fresh]
    if not len(i):
        return []
    x, y = _forest(id_a[i], id_b[j])
    out = [(x, y, np.zeros(len(x), np.int64))]
    for ids, n in [(id_a, np.bincount(i, copies_b[j], len(id_a)))] + [(id_b, np.bincount(j, copies_a[i], len(id_b)))] * (not same):
        out.append((ids[n > 0], np.zeros((n > 0).sum(), np.int64), n[n > 0].astype(np.int64)))
    return out


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    Links join rows with equal, non-null labels and a cosine of at least 0.93.
    Null, zero or non-finite vectors have no links and are their own component.
    Repeated rows are separate vectors that link like any other.
    """
    rows = _prepared(vectors)
    distinct = materialize(distinct_vectors(rows))
    found = materialize(bucket_links(distinct))
    counts = found.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("n = 0").select("a", "b")).withColumnRenamed("node", "first")
    classes = (
        distinct.select("label", "vector", "first", "copies")
        .join(counts, "first", "left")
        .join(groups, "first", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = rows.where("usable").join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    single = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
