"""Removal of word passages that repeat across documents, found by recompression.

Every text is shortened in rounds. A round names runs of one symbol (first
round only) and pairs of neighbours whose left symbol falls in one half of the
alphabet and whose right symbol falls in the other. Names are hashes of what
they stand for, so all tasks agree on them without a dictionary, and equal
passages get equal symbols except near their ends.

For each symbol we know how many words around it decide that it appears. A
window of words whose context contains a symbol that only one document has
cannot repeat elsewhere. Such windows drop out after one exchange of symbol
names; the rest is compared exactly by 96-bit hashes of their words. Texts are
kept in blocks, and each exchange sends a block's distinct keys once and gets
one bit back for each, so a very common passage costs one key for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.texts import Words, chunks, hash_words, split_words
from ringwatch.session import materialize

WINDOW = 13
ROUNDS = 4
KEYS_PER_BUCKET = 4_000_000
ANSWER_BROADCAST_BYTES = 64 << 20
# A block is a row of about 2 MB of text, and a reader takes all of a file's rows at once.
BLOCKS_PER_FILE = 8
# A task's files or shuffled rows hold many blocks; Python gets them a few at a time.
BATCH_BYTES = 4 << 20

_FAR = 1 << 60
_UNKNOWN = -(1 << 62)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _next(x: np.ndarray, last) -> np.ndarray:
    return np.append(x[1:], np.array([last], x.dtype))


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols left after the rounds: name, text, and the words [low, high) that decide them.

    ``words`` are word hashes and ``text`` the number of each word's text. A
    symbol at the edge of a text is decided by what might stand beyond it, so
    its context is endless there.
    """
    name, low = words, np.arange(len(words))
    high = low + 1
    for step in range(rounds):
        joined = np.append(text[1:] == text[:-1], False)[: len(text)]
        before = np.concatenate([[False], joined[:-1]])[: len(text)]
        left, right = np.where(before, np.concatenate([[0], low[:-1]]), -_FAR), np.where(joined, _next(high, 0), _FAR)
        if step == 0:
            head = ~(before & (name == np.concatenate([name[:1], name[:-1]])))
            length = np.diff(np.append(np.flatnonzero(head), len(name)))
            last = np.flatnonzero(head) + length - 1
            name = np.where(length > 1, _mix(name[head] + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), name[head])
            low, high, text = left[head], right[last], text[head]
            continue
        opens = (_mix(name + np.uint64(step)) >> np.uint64(63)).astype(bool)
        pair = opens & ~_next(opens, True) & joined
        keep = ~np.concatenate([[False], pair[:-1]])[: len(text)]
        name = np.where(pair, _mix(name * np.uint64(3) + _next(name, 0) * np.uint64(0x9E3779B97F4A7C15)), name)
        low, high = np.where(opens, low, left), np.where(opens, right, high)
        name, low, high, text = name[keep], low[keep], high[keep], text[keep]
    return name, text, low, high


class _Block:
    """The words of one block of texts, and the questions it asks of all others."""

    def __init__(self, doc_ids: np.ndarray, texts: pa.Array):
        self.words: Words = split_words(texts)
        self.doc_ids = doc_ids
        self.hashes = hash_words(self.words.distinct)[self.words.codes]
        self.text = self.words.text_of
        name, text, self.low, self.high = recompress(self.hashes, self.text)
        self.name, self.name_text = name, text
        self.asked_names = name[~pd.Series(name).duplicated().to_numpy()]

    def shared_names(self) -> np.ndarray:
        """Names that two documents of this block have."""
        own = pd.DataFrame({"name": self.name, "doc": self.doc_ids[self.name_text]}).drop_duplicates()["name"]
        return own[own.duplicated()].unique()

    def windows(self, shared: np.ndarray) -> None:
        """Find the windows that may repeat, given which of ``asked_names`` are shared."""
        alone = np.sort(self.asked_names[~shared])
        at = np.searchsorted(alone, self.name).clip(0, max(0, len(alone) - 1))
        rules_out = (alone[at] == self.name if len(alone) else np.zeros(len(self.name), bool)) & (self.high - self.low <= WINDOW)
        n = len(self.hashes)
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.maximum(self.high[rules_out] - WINDOW, 0), 1)
        np.add.at(change, self.low[rules_out] + 1, -1)
        last = n - WINDOW + 1
        start = np.flatnonzero((np.cumsum(change)[: max(0, last)] == 0) & (self.text[WINDOW - 1 :] == self.text[: max(0, last)])) if last > 0 else np.zeros(0, np.int64)
        rng = np.random.default_rng(WINDOW)
        keys = np.zeros((2, len(start)), np.uint64)
        for k in range(WINDOW):
            word = self.hashes[start + k]
            keys += word * (rng.integers(0, 1 << 62, (2, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1))
        self.start, doc = start, self.doc_ids[self.text[start]]
        order = np.lexsort((doc, keys[1], keys[0]))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(keys[0][order]) != 0) | (np.diff(keys[1][order]) != 0)
        group = np.cumsum(new) - 1
        self.group_of = np.empty(len(order), np.int64)
        self.group_of[order] = group
        first = order[new]
        self.smallest = doc[first]
        self.window_order = np.argsort(first)
        self.asked_windows = keys[:, first[self.window_order]]

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Words to remove, given which of ``asked_windows`` start in a smaller document elsewhere."""
        seen = np.zeros(len(self.smallest), bool)
        seen[self.window_order] = earlier
        repeats = seen[self.group_of] | (self.doc_ids[self.text[self.start]] > self.smallest[self.group_of])
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, self.start[repeats], 1)
        np.add.at(change, self.start[repeats] + WINDOW, -1)
        return np.cumsum(change)[:-1] > 0


def _deal(block: int, keys: np.ndarray, asked: int, buckets: int, payload: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket with the keys that fall there and how many of them want an answer."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, order[cuts[b] : cuts[b + 1]]) for b in range(buckets) if cuts[b + 1] > cuts[b]]
    columns = [pa.array([b for b, _ in rows], pa.int32()), pa.array([block] * len(rows), pa.int64()), pa.array([int((at < asked).sum()) for _, at in rows], pa.int32())]
    columns += [pa.array([p[at].tobytes() for _, at in rows], pa.binary()) for p in payload]
    return pa.record_batch(columns, ["bucket", "block", "asked", *(f"p{k}" for k in range(len(payload)))])


def _answers(bits: list[dict] | None, keys: np.ndarray, buckets: int) -> np.ndarray:
    """Put the answers that came from every bucket back in the order of the questions."""
    out = np.zeros(len(keys), bool)
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for row in bits or ():
        b = row["bucket"]
        at = order[cuts[b] : cuts[b + 1]]
        out[at] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=len(at)).astype(bool)
    return out


def _replies(pdf: pd.DataFrame, answer: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    ends = np.cumsum(counts)
    bits = [np.packbits(answer[e - c : e - c + a]).tobytes() for e, c, a in zip(ends, counts, pdf["asked"], strict=True)]
    return pd.DataFrame({"block": pdf["block"], "bucket": pdf["bucket"], "bits": bits})


def _shared_names(pdf: pd.DataFrame) -> pd.DataFrame:
    parts = [np.frombuffer(p, np.uint32) for p in pdf["p0"]]
    names = np.concatenate(parts)
    order = np.argsort(names, kind="stable")
    equal = np.diff(names[order]) == 0
    shared = np.empty(len(names), bool)
    shared[order] = np.append(equal, False) | np.concatenate([[False], equal])
    return _replies(pdf, shared, np.array([len(p) for p in parts]))


def _earlier_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    one, two, doc = (np.concatenate([np.frombuffer(p, t) for p in pdf[c]]) for c, t in (("p0", np.uint64), ("p1", np.uint32), ("p2", np.int64)))
    order = np.lexsort((doc, two, one))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
    smallest = doc[order][new][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = smallest < doc[order]
    return _replies(pdf, earlier, np.array([len(p) // 8 for p in pdf["p0"]]))


def _by_block(replies: DataFrame, name: str) -> DataFrame:
    """All answers to one block in one row; sent to every task while they are small."""
    rows = materialize(replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)))
    size = rows.agg(F.sum(F.expr(f"aggregate({name}, 0L, (n, x) -> n + 16 + length(x.bits))"))).first()[0] or 0
    return F.broadcast(rows) if size <= ANSWER_BROADCAST_BYTES else rows


def repeated_passages_removed(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, text: each text without words covered by an earlier document's passage.

    A passage is 13 words in a row. It counts as earlier if the same words
    start in a document with a smaller doc_id. Windows are judged on the whole
    input, not on what is left of it. Kept words are joined by one space. A null
    text has no words. Rows without a doc_id keep all their words, and rows
    that repeat a doc_id never remove each other's.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (batch["doc_id"], batch["text"])]
            yield pa.record_batch([*lists, pa.array([batch["text"].nbytes], pa.int64())], ["ids", "texts", "size"])

    blocks = materialize(
        rows.mapInArrow(gather, "ids array<bigint>, texts array<string>, size bigint").withColumn("block", F.monotonically_increasing_id()),
        rows_per_file=BLOCKS_PER_FILE,
    )
    buckets = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // (8 * KEYS_PER_BUCKET)))

    def block_of(batch: pa.RecordBatch, k: int) -> _Block:
        ids, texts = batch["ids"][k].values, batch["texts"][k].values
        if ids.null_count:
            texts = pc.if_else(ids.is_valid(), texts, None)
        return _Block(ids.fill_null(_UNKNOWN).to_numpy(), texts)

    def ask_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = block_of(batch, k)
                keys = np.concatenate([block.asked_names, block.shared_names()])
                yield _deal(batch["block"][k].as_py(), keys, len(block.asked_names), buckets, [keys.astype(np.uint32)])

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = block_of(batch, k)
                block.windows(_answers(batch["shared"][k].as_py(), block.asked_names, buckets))
                one, two = block.asked_windows
                doc = block.smallest[block.window_order]
                yield _deal(batch["block"][k].as_py(), one, len(one), buckets, [one, (two >> np.uint64(32)).astype(np.uint32), doc])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = block_of(batch, k)
                block.windows(_answers(batch["shared"][k].as_py(), block.asked_names, buckets))
                gone = block.removed(_answers(batch["earlier"][k].as_py(), block.asked_windows[0], buckets))
                yield _rewritten(batch["ids"][k].values, batch["texts"][k].values, block, gone)

    names = blocks.select("block", "ids", "texts").mapInArrow(ask_names, "bucket int, block bigint, asked int, p0 binary")
    reply = "block bigint, bucket int, bits binary"
    shared = _by_block(names.groupBy("bucket").applyInPandas(_shared_names, reply), "shared")
    told = blocks.select("block", "ids", "texts").join(shared, "block", "left")
    windows = told.mapInArrow(ask_windows, "bucket int, block bigint, asked int, p0 binary, p1 binary, p2 binary")
    earlier = _by_block(windows.groupBy("bucket").applyInPandas(_earlier_windows, reply), "earlier")
    return told.join(earlier, "block", "left").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, text string, kept_sha256 string"
    )


def _rewritten(ids: pa.Array, texts: pa.Array, block: _Block, gone: np.ndarray) -> pa.RecordBatch:
    """Whole texts again, word by word, without the words to remove."""
    if (block.doc_ids == _UNKNOWN).any():
        every = split_words(texts)
        kept = np.ones(len(every.codes), bool)
        kept[np.isin(every.text_of, np.flatnonzero(block.doc_ids != _UNKNOWN))] = ~gone
        words = every
    else:
        words, kept = block.words, ~gone
    lists = pa.array(words.distinct, pa.string()).take(pa.array(words.codes[kept]))
    ends = np.cumsum(np.concatenate([[0], np.bincount(words.text_of[kept], minlength=len(texts))])).astype(np.int32)
    out = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), lists), " ")
    left = np.diff(ends).astype(np.int64)
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in out.to_pylist()]
    columns = [ids, pa.array(words.counts.astype(np.int64)), pa.array(words.counts - left), out, pa.array(digests)]
    return pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])
