"""Quality rules for documents: word counts, repetition, and perplexity under an n-gram model.

The model predicts each character from the four before it, with modified
Kneser-Ney smoothing and separate statistics for each language. Spark counts
the n-grams of each language's ordinary documents, or of all its documents if
most are tables, code or capitals, and smooths them. Every probability goes
into one sorted table of n-gram hashes, a file that tasks map into memory. A
document is rejected if its bits per character lie outside the band of its
language: far above it for text unlike the language (symbols between words,
capitals throughout), far below it for text that says nearly nothing.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.texts import chunks, hash_words, packed, split_words, sum_by_text
from ringwatch.session import materialize

ORDER = 5
# Text read at a time, and distinct n-grams that a task holds before it passes them on.
CHUNK_BYTES = 1 << 19
HELD_NGRAMS = 200_000

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED = 0.30
SYMBOLS = "#*$%&|<>"

# Band around the median bits per character of a language. The slack for short
# texts shrinks with the root of their length.
BITS_ABOVE = 0.35
BITS_BELOW = 1.0
SHORT_TEXT_BITS = 6.0

_END = 3
_NAMES = [f"c{k}" for k in range(ORDER)]
_FACTORS = np.random.default_rng(ORDER).integers(0, 1 << 62, ORDER).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SYMBOL, _IS_CAPITAL, _IS_SMALL, _IS_SPACE = (np.isin(np.arange(128), [ord(c) for c in s]) for s in (SYMBOLS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", " \n"))


def _language_hash(languages: list[str]) -> np.ndarray:
    return hash_words(languages, seed=ORDER)


def _hash(columns: list[np.ndarray], language: np.ndarray, order: int) -> np.ndarray:
    """Hash of n-grams given as columns of code points, the latest first; None leaves a column out."""
    out = language + np.uint64(order * 0x9E3779B97F4A7C15 % (1 << 64))
    for factor, column in zip(_FACTORS, columns, strict=False):
        if column is not None:
            out = out + column.astype(np.uint64) * factor
    return out


class _Characters:
    """Code points of many texts in one array, each text led by padding and closed by an end mark."""

    def __init__(self, batch: pa.RecordBatch):
        texts = [text or "" for text in batch["text"].to_pylist()]
        pad, end = "\0" * (ORDER - 1), chr(_END)
        self.codes = np.frombuffer("".join(pad + t + end for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER
        self.language = _language_hash([lang or "" for lang in batch["lang"].to_pylist()])

    def count(self, kind: np.ndarray) -> np.ndarray:
        return sum_by_text(kind[np.minimum(self.codes, 127)], self.counts)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The place of each predicted character and the hash of its n-gram."""
        starts = np.cumsum(self.counts) - self.counts
        predicted = np.ones(len(self.codes), bool)
        predicted[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
        at = np.flatnonzero(predicted)
        language = np.repeat(self.language, self.counts - ORDER + 1)
        return at, _hash([self.codes[at - k] for k in range(ORDER)], language, ORDER)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Hash of the language, five code points (c0 the latest) and count over the texts of ``docs`` that teach the model.

    Ordinary texts have at most one symbol for ten spaces and no more capitals than small letters.
    The others would make symbols between words look usual, so they count by the cube of their
    share in a language: hardly at all beside much prose, fully where there is nothing else.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chunks(batches, CHUNK_BYTES):
            chars = _Characters(batch)
            plain = (10 * chars.count(_IS_SYMBOL) <= chars.count(_IS_SPACE)) & (chars.count(_IS_CAPITAL) <= chars.count(_IS_SMALL))
            at, grams = chars.grams()
            grams = grams + np.repeat(plain, chars.counts - ORDER + 1)
            coded = pa.array(grams).dictionary_encode()
            codes = coded.indices.to_numpy()
            first = np.empty(len(coded.dictionary), np.int64)
            first[codes[::-1]] = at[::-1]
            new = pd.DataFrame({f"c{k}": chars.codes[first - k].astype(np.int32) for k in range(ORDER)}, index=coded.dictionary.to_numpy())
            text = np.searchsorted(np.cumsum(chars.counts), first, side="right")
            new["language"], new["plain"] = chars.language[text].view(np.int64), plain[text]
            new["n"] = np.bincount(codes)
            if held is None:
                held = new
                continue
            both = held.index.get_indexer(new.index)
            held.iloc[both[both >= 0], -1] += new["n"].to_numpy()[both >= 0]
            held = pd.concat([held, new[both < 0]])
            if len(held) > HELD_NGRAMS:
                yield pa.RecordBatch.from_pandas(held, preserve_index=False)
                held = None
        if held is not None:
            yield pa.RecordBatch.from_pandas(held, preserve_index=False)

    columns = ", ".join(f"{c} int" for c in _NAMES)
    counts = docs.select("text", "lang").mapInArrow(count, f"{columns}, language bigint, plain boolean, n bigint")
    counts = materialize(counts.groupBy("language", "plain", *_NAMES).agg(F.sum("n").alias("n")))
    # Each text has one end mark, so these count texts.
    texts = counts.where(F.col("c0") == _END).groupBy("language").agg((F.sum(F.when(F.col("plain"), 0).otherwise(F.col("n"))) / F.sum("n")).alias("odd"))
    weight = F.when(F.col("plain"), 1.0).otherwise(F.pow("odd", F.lit(3.0)))
    taught = counts.join(F.broadcast(texts), "language").groupBy("language", *_NAMES).agg(F.floor(F.sum(F.col("n") * weight)).alias("n"))
    return taught.where("n > 0")


@dataclass
class NgramModel:
    """log2 probabilities of n-grams and log2 back-off weights of contexts, in files that every task can read."""

    name: str

    def bits(self, columns: list[np.ndarray], language: np.ndarray) -> np.ndarray:
        """-log2 of the probability of each n-gram's latest character given the others."""
        total = np.zeros(len(language))
        left = np.arange(len(language))
        for order in range(ORDER, 0, -1):
            own, lang = [c[left] for c in columns[:order]], language[left]
            value, found = self._look_up(_hash(own, lang, order))
            total[left] -= value
            left, own, lang = left[~found], [c[~found] for c in own], lang[~found]
            weight, _ = self._look_up(_context_hash(own, lang, order))
            total[left] -= weight
        return total

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held, values = _table(self.name)
        if not len(held):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        keys = keys.view(np.int64)
        at = np.searchsorted(held, keys).clip(0, len(held) - 1)
        found = held[at] == keys
        return np.where(found, values[at], 0.0), found


def _context_hash(columns: list[np.ndarray], language: np.ndarray, order: int) -> np.ndarray:
    """Hash of what stands before the latest character, apart from the hashes of all n-grams."""
    return _hash([None, *columns[1:]], language, ORDER + order)


@functools.lru_cache(maxsize=1)
def _table(name: str) -> tuple[np.ndarray, np.ndarray]:
    files = [(SparkFiles.get(f"{name}.{part}"), kind) for part, kind in (("keys", np.int64), ("values", np.float32))]
    return tuple(np.asarray(np.memmap(path, kind, "r")) if os.path.getsize(path) else np.zeros(0, kind) for path, kind in files)


def fit_model(counts: DataFrame) -> NgramModel:
    """Modified Kneser-Ney probabilities from ``count_ngrams``.

    A shorter n-gram counts as often as different characters stand before it.
    """
    levels = {ORDER: materialize(counts)}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = materialize(levels[order + 1].groupBy("language", *_NAMES[:order]).agg(F.count(F.lit(1)).alias("n")))
    seen = [level.groupBy(F.lit(order).alias("level"), F.least("n", F.lit(5)).alias("n")).agg(F.count(F.lit(1)).alias("grams")) for order, level in levels.items()]
    grams = {(r["level"], r["n"]): r["grams"] for r in functools.reduce(DataFrame.union, seen).collect()}
    lower, parts = None, []
    for order in range(1, ORDER + 1):
        one, two, more = _discounts([grams.get((order, k), 0) for k in (1, 2, 3, 4)])
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        before, shorter = ["language", *_NAMES[1:order]], ["language", *_NAMES[: order - 1]]
        spare = F.sum(discount) / F.sum("n") / (F.count(F.lit(1)) + 1 if order == 1 else 1)
        contexts = materialize(levels[order].groupBy(*before).agg(F.sum("n").alias("total"), spare.alias("spare")))
        rows = levels[order].join(contexts, before)
        rows = rows.withColumn("lower", F.lit(1.0)) if lower is None else rows.join(lower.withColumnRenamed("chance", "lower"), shorter)
        chance = (F.col("n") - discount) / F.col("total") + F.col("spare") * F.col("lower")
        lower = materialize(rows.select("language", *_NAMES[:order], chance.alias("chance")))
        parts += [_keyed(lower, F.log2("chance"), order, _hash), _keyed(contexts, F.log2("spare"), order, _context_hash)]
    return _stored(functools.reduce(DataFrame.union, parts))


def _keyed(rows: DataFrame, value: Column, order: int, key: Callable) -> DataFrame:
    """key, value: the hash of each n-gram or context of one length, and what the model holds for it."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_numpy() if c in batch.schema.names else None for c in _NAMES[:order]]
            keys = key(columns, batch["language"].to_numpy().view(np.uint64), order)
            yield pa.record_batch([pa.array(keys.view(np.int64)), batch["value"]], ["key", "value"])

    held = [c for c in _NAMES[:order] if c in rows.columns]
    return rows.select("language", *held, value.cast("float").alias("value")).mapInArrow(name, "key bigint, value float")


def _stored(table: DataFrame) -> NgramModel:
    """Write the table in the order of its keys, a partition at a time, and send the files to all machines.

    They lie in the session's own folder of files, which Spark removes when it stops.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            whole = pa.Table.from_batches(held)
            yield pa.record_batch([pa.array([whole[c].to_numpy().tobytes()], pa.binary()) for c in ("key", "value")], ["keys", "values"])

    model = NgramModel(f"ngrams-{uuid.uuid4().hex}")
    paths = [os.path.join(SparkFiles.getRootDirectory(), f"{model.name}.{part}") for part in ("keys", "values")]
    with open(paths[0], "wb") as keys, open(paths[1], "wb") as values:
        for some_keys, some_values in table.orderBy("key").mapInArrow(pack, "keys binary, values binary").toLocalIterator(prefetchPartitions=True):
            keys.write(some_keys)
            values.write(some_values)
    for path in paths:
        table.sparkSession.sparkContext.addFile(path)
    return model


def _discounts(grams: list[int]) -> list[float]:
    """What n-grams seen 1, 2 and 3 or more times give up, from how many were seen 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(1, n) for n in grams)
    share = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.1, [0.9, 1.8, 2.7]).tolist()


def _measures(batch: pa.RecordBatch, chars: _Characters) -> dict[str, np.ndarray]:
    words = split_words(batch["text"])
    size = np.fromiter(map(len, words.distinct), np.int64, len(words.distinct))
    value = hash_words(words.distinct)[words.codes]
    n, text = len(value), words.text_of
    repeated = np.zeros(n + 1, np.int64)
    if n >= REPEAT_WINDOW:
        window = text[: n - REPEAT_WINDOW + 1].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        factors = np.random.default_rng(REPEAT_WINDOW).integers(0, 1 << 62, REPEAT_WINDOW).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        for k in range(REPEAT_WINDOW):
            window = window + value[k : n - REPEAT_WINDOW + 1 + k] * factors[k]
        start = np.flatnonzero(text[REPEAT_WINDOW - 1 :] == text[: n - REPEAT_WINDOW + 1])
        start = start[pd.Series(window[start]).duplicated(keep=False).to_numpy()]
        np.add.at(repeated, start, 1)
        np.add.at(repeated, start + REPEAT_WINDOW, -1)
    lines = []
    for own in batch["text"].to_pylist():
        worded = [line for line in (own or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
        lines.append(len(worded) - len(set(worded)))
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": sum_by_text(size[words.codes], words.counts),
        "n_symbols": chars.count(_IS_SYMBOL),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": sum_by_text((np.cumsum(repeated)[:-1] > 0).astype(np.int64), words.counts),
    }


def judged_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words lie in
    8-word passages that the text repeats. ``kept``: not base_failed, and the
    bits per character lie within the band of the language. A null text has no
    words. A null language is a language of its own; so is a missing column.
    """
    rows = packed(docs)
    lang = F.coalesce(F.col("rest.lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = rows.withColumn("lang", lang)
    model = fit_model(count_ngrams(rows))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, CHUNK_BYTES):
            chars = _Characters(batch)
            at, grams = chars.grams()
            coded = pa.array(grams).dictionary_encode()
            codes = coded.indices.to_numpy()
            first = np.empty(len(coded.dictionary), np.int64)
            first[codes] = at
            language = chars.language[np.searchsorted(np.cumsum(chars.counts), first, side="right")]
            bits = model.bits([chars.codes[first - k] for k in range(ORDER)], language)
            length = chars.counts - ORDER + 1
            out = {**_measures(batch, chars), "n_predicted": length, "bits": sum_by_text(bits[codes], length) / length}
            yield pa.record_batch([batch["doc_id"], batch["lang"], *map(pa.array, out.values())], ["doc_id", "lang", *out])

    schema = "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_predicted bigint, bits double"
    measured = materialize(rows.select("doc_id", "lang", "text").mapInArrow(judge, schema))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    bands = measured.where("not base_failed").groupBy("lang").agg(F.percentile_approx("bits", 0.5, 10_000).alias("usual"))
    slack = SHORT_TEXT_BITS / F.sqrt("n_predicted")
    inside = F.col("bits").between(F.col("usual") - BITS_BELOW - slack, F.col("usual") + BITS_ABOVE + slack)
    return measured.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & inside)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject.

    Rows without a doc_id stay. Rows that repeat a doc_id are one document: all go if one is rejected.
    """
    rejected = judged_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
