"""Reversible deduplication of lines across documents.

A line's key is the line without white space at its ends and with A-Z in lower
case. A key of at least ten characters that two or more documents hold is kept
only in the document with the smallest id.

The index has three layers. ``refs`` names each document that holds a key.
``counts`` has, for each key, the exact number of documents and the smallest
one. Sharded cuckoo filters hold the keys that at least two documents share;
they let a scan skip the exact tables for nearly all lines, and they take back
a key when deletions leave it with one document. Inserting and then deleting
documents restores the earlier index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ringwatch.llm.texts import WHITE, chunks, packed, unpacked
from ringwatch.session import materialize

SHORTEST_KEY = 10
KEYS_PER_SHARD = 1 << 18
SLOTS = 4
MAX_KICKS = 500
# References that meet a copy of their shard's filter in one task.
REFS_PER_TASK = 1 << 18

_WHITE = WHITE.encode()


def line_key(line: bytes) -> bytes | None:
    """128-bit key of one line; None if it is too short to count as repeated."""
    key = line.strip(_WHITE).lower()
    if len(key) < SHORTEST_KEY or len(key) < 4 * SHORTEST_KEY and len(key.decode()) < SHORTEST_KEY:
        return None
    return xxh3_128_digest(key)


class CuckooFilter:
    """Set of 128-bit keys as 16-bit fingerprints, four to a bucket, with deletion."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and the two possible buckets of keys given as rows of two 64-bit numbers."""
        prints = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1
        first = ((keys[:, 0] >> np.uint64(16)) % np.uint64(len(self.table))).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, a, b = self._places(keys)
        return (self.table[a] == prints[:, None]).any(1) | (self.table[b] == prints[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the table is too full and must be built anew, larger."""
        rng = np.random.default_rng(len(keys))
        for print_, *buckets in zip(*self._places(keys), strict=True):
            for bucket in buckets:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = print_
                    break
            else:
                bucket = buckets[rng.integers(2)]
                for _ in range(MAX_KICKS):
                    slot = rng.integers(SLOTS)
                    print_, self.table[bucket, slot] = self.table[bucket, slot], print_
                    bucket = self._other(bucket, print_)
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = print_
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for print_, *buckets in zip(*self._places(keys), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == print_)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def _numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


@dataclass
class LineIndex:
    """Which documents hold which line; see the module's text for the three layers."""

    refs: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_refs(docs: DataFrame) -> DataFrame:
    """One row (key, doc_id) for each document and distinct line key in it.

    Rows without a doc_id hold no references. Rows that repeat a doc_id count as one document.
    """

    def refs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = {line_key(line) for line in (text or "").encode().split(b"\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(refs, "key binary, doc_id bigint")


def _counted(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc")
    )


def _filters(counts: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter for each shard over the keys that several documents share."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, size = _numbers(pdf["key"]), len(pdf)
        while not (made := CuckooFilter.sized(size)).insert(keys):
            size *= 2
        return pd.DataFrame({"shard": [int(pdf["shard"].iloc[0])], "filter": [made.table.tobytes()]})

    shared = counts.where("n_docs > 1").select(_shard(shards).alias("shard"), "key")
    return shared.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def build_index(docs: DataFrame) -> LineIndex:
    """Index of the lines of whole documents."""
    return _indexed(materialize(line_refs(docs).distinct()))


def _indexed(refs: DataFrame) -> LineIndex:
    counts = materialize(_counted(refs).where("n_docs > 1"))
    shards = max(1, -(-counts.count() // KEYS_PER_SHARD))
    return LineIndex(refs, counts, materialize(_filters(counts, shards)), shards)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; a document that it has already gains its new lines."""
    return _changed(index, line_refs(docs).distinct().join(index.refs, ["key", "doc_id"], "left_anti"), 1)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents named in ``doc_ids`` (column doc_id); unknown ids change nothing."""
    return _changed(index, index.refs.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi").select("key", "doc_id"), -1)


def _changed(index: LineIndex, rows: DataFrame, sign: int) -> LineIndex:
    """Apply added or removed references: recount the keys they touch, then edit those shards' filters."""
    rows = materialize(rows)
    refs = index.refs.unionByName(rows) if sign > 0 else index.refs.join(rows, ["key", "doc_id"], "left_anti")
    refs = materialize(refs)
    touched = rows.select("key").distinct()
    now = _counted(refs.join(touched, "key", "left_semi")).where("n_docs > 1")
    counts = materialize(index.counts.join(touched, "key", "left_anti").unionByName(now))
    shard = _shard(index.shards).alias("shard")
    gained = counts.join(index.counts, "key", "left_anti").select(shard, "key", F.lit(True).alias("add"))
    lost = index.counts.join(counts, "key", "left_anti").select(shard, "key", F.lit(False).alias("add"))

    def edit(key, held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        table = held["filter"].iloc[0] if len(held) else None
        made = CuckooFilter(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()) if table else CuckooFilter.sized(KEYS_PER_SHARD)
        if len(changes):
            adds = changes["add"].to_numpy(bool)
            if (~adds).any():
                made.delete(_numbers(changes["key"][~adds]))
            if adds.any() and not made.insert(_numbers(changes["key"][adds])):
                return pd.DataFrame({"shard": [key[0]], "filter": [None]})
        return pd.DataFrame({"shard": [key[0]], "filter": [made.table.tobytes()]})

    edited = materialize(index.filters.groupBy("shard").cogroup(gained.union(lost).groupBy("shard")).applyInPandas(edit, "shard int, filter binary"))
    # A filter without room left is built anew, larger, from the exact counts.
    full = edited.where("filter IS NULL").select("shard")
    anew = _filters(counts.withColumn("shard", shard).join(full, "shard", "left_semi").drop("shard"), index.shards)
    return LineIndex(refs, counts, materialize(edited.where("filter IS NOT NULL").unionByName(anew)), index.shards)


def repeated_lines(index: LineIndex) -> DataFrame:
    """The references (doc_id, key) to drop: shared keys outside the smallest document that holds them.

    References are dealt by shard, a large shard's to several tasks, and each
    task gets its shard's filter. Only keys that the filter may hold are looked
    up in the exact table.
    """
    refs = index.refs.withColumn("shard", _shard(index.shards))
    sizes = refs.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / REFS_PER_TASK).cast("int").alias("tasks"))
    sizes = materialize(sizes)
    dealt = refs.join(sizes, "shard").withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int"))
    copies = index.filters.join(sizes, "shard").select("shard", "filter", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))

    def maybe_shared(held: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.select(["key", "doc_id"])
        if not held.num_rows or not rows.num_rows:
            return rows.slice(0, 0)
        table = np.frombuffer(held["filter"][0].as_py(), np.uint16).reshape(-1, SLOTS)
        return rows.filter(pa.array(CuckooFilter(table).contains(_numbers(rows["key"].to_pylist()))))

    near = copies.groupBy("shard", "task").cogroup(dealt.select("shard", "task", "key", "doc_id").groupBy("shard", "task"))
    found = near.applyInArrow(maybe_shared, "key binary, doc_id bigint")
    return found.join(index.counts, "key").where("doc_id <> first_doc").select("doc_id", "key")


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Without an index, the lines of ``docs`` themselves are indexed. A null or
    empty text is one empty line and comes back as ''. Rows without a doc_id
    stay as they are. All columns of ``docs`` come back under ``rest``; see
    ``dedup_lines`` for plain columns.
    """
    index = index or build_index(docs)
    drops = repeated_lines(index).groupBy("doc_id").agg(F.collect_list("key").alias("drops"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, lines, dropped, digests = [], [], [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["drops"].to_pylist(), strict=True):
                own = (text or "").encode().split(b"\n")
                gone = set(drop or ())
                kept = [line for line in own if line_key(line) not in gone] if gone else own
                whole = b"\n".join(kept)
                texts.append(whole)
                lines.append(len(own))
                dropped.append(len(own) - len(kept))
                digests.append(hashlib.sha256(whole).hexdigest())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), batch["rest"], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests)],
                ["doc_id", "text", "rest", "n_lines", "n_dropped", "kept_sha256"],
            )

    rows = packed(docs)
    joined = rows.join(drops, "doc_id", "left").select("doc_id", "text", "rest", "drops")
    schema = f"doc_id bigint, text string, rest {rows.schema['rest'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, kept_sha256 string"
    return joined.mapInArrow(rewrite, schema)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, each repeated line kept in one document only."""
    return unpacked(drop_repeated_lines(docs), docs)
