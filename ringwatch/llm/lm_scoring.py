"""Scores of whole texts under a language model trained on the same table.

One document in ten is held out by the checksum of its id; the others teach
the model. Spark counts their words and pairs of subword ids, and cuts all their
text into passages. Passages are dealt over shards that train attention weights
side by side from shared weights and are averaged. Each passage is read once; a
small table's passages are read again until there are enough steps.

For comparison each text also gets the score of single words by their smoothed
frequency in the training documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.attention_model import BLOCK, OTHER, SYMBOLS, AttentionModel, PairChances, Trainer, initial_weights
from ringwatch.llm.subwords import word_encoder
from ringwatch.llm.texts import chunks, collected, hash_words, split_words, sum_by_text
from ringwatch.session import materialize

SUBWORDS = 50_257
SEPARATOR = SUBWORDS  # stands before and after every text
PASSAGE = 256 * BLOCK
TOGETHER = 256  # blocks scored at a time, few enough for the processor's cache
PASSAGES_PER_SHARD = 2_000
LEAST_STEPS = 1_500  # a small table's passages are read again until there are so many steps, 30 times at most
RATES = (0.004, 0.0015)  # learning rate of each round; the rounds share the passages
ADDED = 0.1
# Words with at least this share of all tokens are sent to every task: five
# million at the very most. The counts of all others reach their texts by a join.
FREQUENT_SHARE = 2e-7

WORD, PAIR, PASSAGES = 0, 1, 2


def held_out(doc_ids: list) -> np.ndarray:
    """Whether each document tests the model instead of teaching it; a missing id does."""
    return np.fromiter((zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0 for i in doc_ids), bool, len(doc_ids))


class _Subwords:
    """Lower-case words of a few texts and the subword ids of each distinct word.

    One number past the words stands for the separator, which has its own id.
    """

    def __init__(self, texts: pa.Array, tokenizer_dir: str):
        self.words = split_words(texts, lower=True)
        self.hashes = hash_words(self.words.distinct)
        ids, counts = word_encoder(tokenizer_dir).encode(self.words.distinct)
        self.pieces = np.append(ids, np.uint16(SEPARATOR))
        self.sizes = np.append(counts, 1)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """Subword ids of words given by number, one after another."""
        ends = pa.array(np.append(self.starts, len(self.pieces)).astype(np.int32))
        return pa.ListArray.from_arrays(ends, pa.array(self.pieces)).take(pa.array(codes)).flatten().to_numpy()

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts in whole blocks, each after a block of separators; starts and lengths (with the end) of the texts."""
        codes, counts = self.words.codes, self.words.counts
        size = sum_by_text(self.sizes[codes], counts)
        length = size + 1
        room = BLOCK + -(-length // BLOCK) * BLOCK
        start = np.cumsum(room) - room + BLOCK
        out = np.full(int(room.sum()) + 1, SEPARATOR)
        out[np.arange(int(size.sum())) + np.repeat(start + 1 - (np.cumsum(size) - size), size)] = self.ids(codes)
        return out, start, length

    def sequence(self) -> np.ndarray:
        """Words by number, with a separator before the first text and after each."""
        counts = self.words.counts
        out = np.full(len(self.words.codes) + len(counts) + 1, len(self.hashes))
        out[np.arange(len(self.words.codes)) + np.repeat(np.arange(1, len(counts) + 1), counts)] = self.words.codes
        return out

    def pairs(self, sequence: np.ndarray, times: np.ndarray) -> pd.Series:
        """How often each id follows each other id: once per word met inside words, and between neighbours."""
        first, last = self.pieces[self.starts].astype(np.int64), self.pieces[self.starts + self.sizes - 1].astype(np.int64)
        between = pa.array(last[sequence[:-1]] * (SUBWORDS + 1) + first[sequence[1:]]).value_counts()
        inside = np.ones(len(self.pieces), bool)
        inside[self.starts] = False
        at = np.flatnonzero(inside)
        within = self.pieces[at - 1].astype(np.int64) * (SUBWORDS + 1) + self.pieces[at]
        keys = np.concatenate([between.field("values").to_numpy(), within])
        counts = np.concatenate([between.field("counts").to_numpy(), np.repeat(times, self.sizes[:-1] - 1)])
        return _merged([pd.Series(counts, index=keys)])

    def passages(self, sequence: np.ndarray) -> list[bytes]:
        """Ids in passages that cover the whole sequence, each with a block before it; a short sequence is repeated."""
        whole, ids = PASSAGE + BLOCK + 1, self.ids(sequence)
        if len(ids) < whole:
            return [np.resize(ids, whole).tobytes()]
        last = len(ids) - whole
        return [ids[at : at + whole].tobytes() for at in (*range(0, last, PASSAGE), last)]


def training_statistics(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """kind, key, n, ids: counts of word hashes and subword pairs by task, and numbered passages."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, cut = [], [], 0
        for batch in chunks(batches):
            teaches = ~held_out(batch["doc_id"].to_pylist())
            batch = batch.filter(pa.array(teaches))
            if not batch.num_rows:
                continue
            own = _Subwords(batch["text"], tokenizer_dir)
            times, sequence = np.bincount(own.words.codes, minlength=len(own.hashes)), own.sequence()
            words.append(pd.Series(times, index=own.hashes))
            pairs.append(own.pairs(sequence, times))
            if len(words) == 8:
                words, pairs = [_merged(words)], [_merged(pairs)]
            passages = own.passages(sequence)
            yield _statistics(PASSAGES, np.arange(cut, cut + len(passages)), np.ones(len(passages)), passages)
            cut += len(passages)
        for kind, parts in ((WORD, words), (PAIR, pairs)):
            if parts:
                whole = _merged(parts)
                yield _statistics(kind, whole.index.to_numpy().astype(np.uint64).view(np.int64), whole.to_numpy(), None)

    return docs.select("doc_id", "text").mapInArrow(gather, "kind int, key bigint, n bigint, ids binary")


def _merged(parts: list[pd.Series]) -> pd.Series:
    whole = pd.concat(parts) if len(parts) > 1 else parts[0]
    whole = whole[whole > 0]
    return whole.groupby(level=0, sort=False).sum()


def _statistics(kind: int, keys: np.ndarray, counts: np.ndarray, ids: list[bytes] | None) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts.astype(np.int64)), pa.array(ids or [None] * len(keys), pa.binary())]
    return pa.record_batch(columns, ["kind", "key", "n", "ids"])


@dataclass
class LanguageModel:
    """Everything a task needs to score texts."""

    attention: AttentionModel
    ranks: np.ndarray
    frequent: np.ndarray
    frequent_score: np.ndarray

    def log10_chances(self, own: _Subwords) -> np.ndarray:
        """log10 of the chance of each text, its end included."""
        stream, start, length = own.blocks()
        ids = self.ranks[stream]
        rows, targets = ids[:-1].reshape(-1, BLOCK), ids[1:].reshape(-1, BLOCK)
        chance = np.zeros(rows.shape)
        for k in range(0, len(rows) - 1, TOGETHER):
            end = k + 1 + TOGETHER
            chance[k + 1 : end] = self.attention.log_chance(rows[k:end], targets[k + 1 : end])
        places = np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)
        return sum_by_text(chance.ravel()[places], length) / np.log(10)


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Number of each subword id in the model: by frequency, with the separator among the ids that have a symbol."""
    order = np.argsort(-counts[:SUBWORDS], kind="stable")
    ranks = np.empty(SUBWORDS + 1, np.int64)
    ranks[np.insert(order, OTHER - 1, SEPARATOR)] = np.arange(SUBWORDS + 1)
    return ranks


def _pair_chances(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray, PairChances]:
    """Count of each subword id, its number in the model, and the chances of pairs of symbols.

    Spark sums the pairs; at most one row for each id, and for each pair of symbols, is collected.
    """
    before, after = F.floor(F.col("key") / (SUBWORDS + 1)).cast("int"), (F.col("key") % (SUBWORDS + 1)).cast("int")
    found = collected(pairs.groupBy(after.alias("id")).agg(F.sum("n").alias("n")))
    counts = np.bincount(found["id"].astype(np.int64), found["n"], SUBWORDS + 1)
    ranks = _ranks(counts)
    symbols = pa.table({"id": np.arange(SUBWORDS + 1, dtype=np.int32), "symbol": np.minimum(ranks, OTHER)})
    symbols = pairs.sparkSession.createDataFrame(symbols)
    first, second = (F.broadcast(symbols.toDF(name, f"{name}_symbol")) for name in ("before", "after"))
    named = pairs.select(before.alias("before"), after.alias("after"), "n").join(first, "before").join(second, "after")
    code = F.col("before_symbol") * SYMBOLS + F.col("after_symbol")
    summed = collected(named.groupBy(code.alias("code")).agg(F.sum("n").alias("n")))
    table = np.bincount(summed["code"].astype(np.int64), summed["n"], SYMBOLS * SYMBOLS).reshape(SYMBOLS, SYMBOLS)
    by_rank = np.empty(SUBWORDS + 1)
    by_rank[ranks] = counts
    return counts, ranks, PairChances.from_counts(table, by_rank[OTHER:])


def _trained(passages: DataFrame, ranks: np.ndarray, pairs: PairChances) -> dict[str, np.ndarray]:
    """Average the weights that shards of passages reach from the same start, round by round."""
    weights = initial_weights()
    shapes = {name: w.shape for name, w in weights.items()}
    context = passages.sparkSession.sparkContext
    count = passages.count()
    shards = max(1, count // PASSAGES_PER_SHARD)
    passes = min(30, max(1, LEAST_STEPS // max(1, count)))
    for k, rate in enumerate(RATES):
        start = context.broadcast((weights, ranks, pairs))
        # Copies of one text have different numbers, so they spread over the shards.
        dealt = passages.where(F.col("key") % len(RATES) == k).repartition(shards, F.xxhash64("key", "ids"))

        def learn(batches: Iterator[pa.RecordBatch], start=start, rate=rate) -> Iterator[pa.RecordBatch]:
            weights, ranks, pairs = start.value
            trainer = Trainer(AttentionModel(pairs, {k: w.copy() for k, w in weights.items()}), rate)
            for batch in batches:
                for _ in range(passes):
                    for ids in batch["ids"].to_pylist():
                        own = ranks[np.frombuffer(ids, np.uint16)]
                        trainer.learn(own[:-1].reshape(-1, BLOCK), own[BLOCK + 1 :].reshape(-1, BLOCK))
            if trainer.step:
                flat = np.concatenate([w.ravel() for w in trainer.model.weights.values()])
                yield pa.record_batch([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat.astype(np.float64))], ["k", "w"])

        found = dealt.select("ids").mapInArrow(learn, "k int, w double").groupBy("k").agg(F.avg("w").alias("w"))
        found = collected(found)
        if len(found["k"]):
            flat = found["w"][np.argsort(found["k"])].astype(np.float32)
            cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
            weights = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(flat, cuts), strict=True)}
    return weights


def scored_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Score every whole text; a null text is empty and holds its end alone.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    occur in training documents), train_tokens, base_score and score, both log10.
    Repeated rows are scored one by one. Without any training document all
    tokens are unseen and the model is as good as untrained.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    context = docs.sparkSession.sparkContext
    gathered = materialize(training_statistics(docs, tokenizer_dir))
    counts, ranks, chances = _pair_chances(gathered.where(F.col("kind") == PAIR))
    words = materialize(gathered.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("n").alias("n")))
    distinct, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = int(counts[SEPARATOR])
    tokens, kinds = total + ends, distinct + (ends > 0)
    below = np.log10(tokens + ADDED * (kinds + 1))
    frequent = collected(words.where(F.col("n") >= max(1, FREQUENT_SHARE * tokens)))
    frequent_hashes = frequent["key"].astype(np.int64).view(np.uint64)
    by_hash = np.argsort(frequent_hashes)
    weights = _trained(gathered.where(F.col("kind") == PASSAGES), ranks, chances)
    model = context.broadcast(
        LanguageModel(
            attention=AttentionModel(chances, weights),
            ranks=ranks,
            frequent=frequent_hashes[by_hash],
            frequent_score=np.log10(frequent["n"][by_hash] + ADDED) - below,
        )
    )
    end_score, end_known = float(np.log10(ends + ADDED) - below), int(ends > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in chunks(batches):
            own = _Subwords(batch["text"], tokenizer_dir)
            at = np.searchsorted(known.frequent, own.hashes).clip(0, max(0, len(known.frequent) - 1))
            met = known.frequent[at] == own.hashes if len(known.frequent) else np.zeros(len(own.hashes), bool)
            value = np.where(met, known.frequent_score[at], 0) if len(known.frequent) else np.zeros(len(own.hashes))
            codes, counts = own.words.codes, own.words.counts
            rare = ~met[codes]
            ends = np.concatenate([[0], np.cumsum(sum_by_text(rare.astype(np.int64), counts))]).astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": pa.array(held_out(batch["doc_id"].to_pylist())),
                "n_tokens": pa.array(counts + 1),
                "n_known": pa.array(sum_by_text((~rare).astype(np.int64), counts) + end_known),
                "base_score": pa.array(sum_by_text(value[codes], counts) + end_score),
                "score": pa.array(known.log10_chances(own)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(own.hashes[codes[rare]].view(np.int64))),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    scored = materialize(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    counted = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    of_rare = F.log10(F.coalesce("n", F.lit(0)) + ADDED) - float(below)
    sums = counted.groupBy("row").agg(F.sum(of_rare).alias("more"), F.count("n").alias("met"))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
