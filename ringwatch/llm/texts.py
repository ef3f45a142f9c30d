"""Shared helpers for text columns: whole rows in and out of Arrow batches, words, hashes.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WHITE = " \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and every other column inside ``rest``, so that no name can clash.

    Whole texts are long rows, so the session passes them to Python a thousand at a time.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    other = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*other) if other else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", rest.alias("rest"))


def unpacked(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``packed``: the columns of ``docs`` in their order and types."""
    return df.select(
        *(
            (F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c)
            for c in docs.columns
        )
    )


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """The words of many texts: a number for each word, and what the numbers stand for."""

    codes: np.ndarray
    counts: np.ndarray
    distinct: list[str]

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words (null: none), each distinct word numbered once."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    ends = lists.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    real = np.fromiter((bool(w) for w in distinct), bool, len(distinct))
    keep = real[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(codes[keep], np.diff(before[ends]), distinct)


def hash_words(distinct: list[str], seed: int = 0) -> np.ndarray:
    """XXH64 of each word's UTF-8."""
    return np.fromiter((xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))


def collected(df: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a small table of numbers and strings as arrays, moved in Arrow's compact form."""
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive values text by text; texts without values get 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
