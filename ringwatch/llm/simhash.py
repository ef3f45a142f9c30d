"""Near-duplicate documents by SimHash, compared exactly tile by tile.

Distinct fingerprints are filed in tiles by the number of bits set in each of
their four quarters. Two fingerprints within a radius of r bits differ by at
most r in these counts taken together, so all other pairs of tiles are
skipped. What is left is compared with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ringwatch.operators.components import connected_components
from ringwatch.llm.texts import chunks
from ringwatch.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BLOCK = 1024

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half of the shingles' hashes; 0 without words."""
    own = text.encode().lower().split()
    if not own:
        return 0
    runs = zip(*(own[k:] for k in range(words)), strict=False) if len(own) > words else [own]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every whole text; null counts as empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            made = np.array([fingerprint(text or "", words) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(prints, "doc_id bigint, fingerprint bigint")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep connected what the links a-b connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new[root]


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of the four bit counts to the tiles at or after a tile that can hold a match."""
    near = product(range(-radius, radius + 1), repeat=4)
    return [d for d in near if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all within ``radius`` bits of each other.

    ``distinct`` has one column ``fingerprint``. A tile is split into blocks of
    bounded size, so a crowded tile becomes many tasks' work. Each pair of
    blocks returns a spanning forest of its matches and never all pairs.
    """
    quarters = [F.bit_count(F.expr(f"shiftrightunsigned(fingerprint, {16 * k}) & 65535")) for k in range(4)]
    tile = sum((q * 32**k for k, q in enumerate(quarters)), F.lit(0)).cast("int")
    filed = distinct.select("fingerprint", tile.alias("tile"))
    sizes = materialize(filed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int")
    blocks = materialize(
        filed.join(sizes, "tile").groupBy("tile", block.alias("block")).agg(F.collect_list("fingerprint").alias("prints"))
    )
    steps = [(int(sum(v * 32**k for k, v in enumerate(d))), d == (0, 0, 0, 0)) for d in _steps(radius)]
    step = F.explode(F.array(*(F.struct(F.lit(s).alias("by"), F.lit(same).alias("same")) for s, same in steps)))
    left = blocks.select("tile", "block", "prints", step.alias("step")).select(
        (F.col("tile") + F.col("step.by")).alias("other"), F.col("step.same").alias("same"), F.col("block").alias("x"), F.col("prints").alias("left")
    )
    # Each pair of blocks has a key of its own, so a crowded tile is no hot key.
    meets = F.explode(F.sequence(F.when(F.col("same"), F.col("x")).otherwise(0), F.col("n") - 1)).alias("y")
    left = left.join(sizes.withColumnRenamed("tile", "other"), "other").select("other", meets, "left")
    right = blocks.select(F.col("tile").alias("other"), F.col("block").alias("y"), F.col("prints").alias("right"))
    pairs = left.join(right, ["other", "y"]).select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            lefts, rights = batch["left"], batch["right"]
            for k in range(batch.num_rows):
                a = lefts[k].values.to_numpy().view(np.uint64)
                b = rights[k].values.to_numpy().view(np.uint64)
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                real = a[i] != b[j]
                if real.any():
                    u, v = _forest(a[i[real]], b[j[real]])
                    found_a.append(u)
                    found_b.append(v)
            if found_a:
                yield pa.record_batch([pa.array(np.concatenate(f).view(np.int64)) for f in (found_a, found_b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest document within reach of ``radius``-bit steps.

    Texts without words share fingerprint zero and are linked like any other.
    A null doc_id gets the component of its fingerprint and never names one.
    """
    prints = materialize(fingerprints(docs, words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(fingerprint_links(first.select("fingerprint"), radius))
    classes = first.join(found.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(classes.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller doc_id.

    Rows without a doc_id stay. Rows that repeat a doc_id stay or go together.
    """
    copies = near_duplicates(docs, words, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
