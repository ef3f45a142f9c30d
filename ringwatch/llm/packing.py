"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter
first piece. Full pieces fill a sequence each. The others are dealt over
partitions and packed best-fit decreasing. A lower bound from dual feasible
functions certifies a partition whose number of sequences cannot be beaten.
Partitions above their bound exchange the documents of their unfilled
sequences and are packed again; the better packing stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.subwords import encoder
from ringwatch.llm.texts import chunks
from ringwatch.session import materialize

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
PIECES_PER_PARTITION = 40_000
EXCHANGES = 3


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that could hold the lengths, by dual feasible functions.

    For each threshold k up to half the capacity, lengths above capacity - k
    count as full, those below k as nothing and the rest by their size. For
    each divisor m, lengths count by the share of m + 1 parts they exceed.
    Both maps keep any set that fits within one sequence at one or less.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    k = np.arange(0, capacity // 2 + 1)
    full = number[-1] - number[capacity - k]
    middle = total[capacity - k] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    best = int(np.max(full + -(-middle // capacity)))
    for m in range(1, 21):
        parts = size * (m + 1)
        value = np.where(parts % capacity == 0, size * m, parts // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (m * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each length, longest first, each into the fullest sequence that has room."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    placed = np.empty(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        open_ = rooms >> length
        if open_:
            room = length + (open_ & -open_).bit_length() - 1
            sequence = free[room].pop()
            if not free[room]:
                rooms &= ~(1 << room)
        else:
            room, sequence, used = capacity, used, used + 1
        placed[at] = sequence
        room -= length
        free[room].append(sequence)
        rooms |= 1 << room
    return placed


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, its end marked by one separator.

    A null or empty text is the separator alone. Repeated or missing doc_ids
    are separate documents. Returns doc_id, piece, start, length, ids_crc32
    and, on request, the token ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode
        for batch in chunks(batches):
            rows, tokens = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), SEPARATOR], "<u4")
                stop = len(ids) % length or length
                start = piece = 0
                while start < len(ids):
                    part = ids[start:stop]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                    if keep_ids:
                        tokens.append(part.astype(np.int32))
                    start, stop, piece = stop, stop + length, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens))))
                names.append("ids")
            yield pa.record_batch(columns, names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, schema)


def _pack_groups(items: DataFrame, groups: int, seed: int, length: int) -> DataFrame:
    """Deal items over groups and pack each group; every row carries its group's bound and use."""

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = pdf["length"].to_numpy()
        sequence = best_fit_decreasing(lengths, length)
        filled = np.bincount(sequence, lengths)
        return pd.DataFrame(
            {
                "uid": pdf["uid"],
                "length": lengths,
                "part": pdf["part"],
                "sequence": sequence,
                "filled": filled[sequence].astype(np.int64),
                "gap": len(filled) - lower_bound(lengths, length),
            }
        )

    part = F.pmod(F.xxhash64("uid", F.lit(seed)), F.lit(groups)) + F.lit(seed << 32)
    return (
        items.select("uid", "length", part.alias("part"))
        .groupBy("part")
        .applyInPandas(pack, "uid bigint, length bigint, part bigint, sequence bigint, filled bigint, gap bigint")
    )


def _sequences(packed: DataFrame) -> int:
    return packed.select("part", "sequence").distinct().count()


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a sequence_id and its offset there; sequences have no gaps inside.

    ``pieces`` needs a column ``length`` of at most ``length`` and keeps its other columns.
    """
    pieces = materialize(pieces.withColumn("uid", F.monotonically_increasing_id()))
    small = pieces.where(F.col("length") < length).select("uid", "length")
    groups = max(1, -(-small.count() // PIECES_PER_PARTITION))
    packed = materialize(_pack_groups(small, groups, 0, length))
    for seed in range(1, EXCHANGES + 1):
        loose = (F.col("gap") > 0) & (F.col("filled") < length)
        open_ = packed.where(loose)
        n_parts, n_items = open_.agg(F.countDistinct("part"), F.count(F.lit(1))).first()
        if n_parts < 2:
            break
        again = materialize(_pack_groups(open_, max(1, -(-n_items // PIECES_PER_PARTITION)), seed, length))
        if _sequences(again) >= _sequences(open_):
            break
        packed = materialize(packed.where(~loose).unionByName(again))

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sequence", "uid"])
        ends = pdf.groupby("sequence")["length"].cumsum()
        return pd.DataFrame({"uid": pdf["uid"], "sequence_id": pdf["part"] * (1 << 20) + pdf["sequence"], "offset": ends - pdf["length"]})

    placed = packed.groupBy("part").applyInPandas(place, "uid bigint, sequence_id bigint, offset bigint")
    full = pieces.where(F.col("length") == length).withColumns({"sequence_id": -F.col("uid") - 1, "offset": F.lit(0).cast("bigint")})
    return pieces.join(placed, "uid").unionByName(full).drop("uid")


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents; one row for each piece with its place in a sequence."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_dir, length, keep_ids), length)


def training_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces that kept their ids: sequence_id and its token ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
