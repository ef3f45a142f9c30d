"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two line ends into prefix, middle and suffix, and the
middle moves to the end behind markers. The line ends of a text are held in a
set of containers, one for each 65,536 characters, in whichever of three forms
is smallest: an array of places, a bitmap, or runs of consecutive places. Each
container knows how many line ends lie before it, so the k-th line end is found
by a binary search over containers and a selection inside one of them. Texts
are read one container at a time, so a very long text needs little memory
beside itself.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Places listed one by one, two bytes each."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class BitmapContainer:
    """One bit per place, 8 KiB whatever the number of places."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[places] = 1
        self.bytes = np.packbits(bits)
        self.until = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.until, rank, side="right"))
        before = int(self.until[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[byte : byte + 1]))[rank - before])


class RunContainer:
    """Runs of consecutive places, four bytes each: their first place and length."""

    def __init__(self, places: np.ndarray):
        starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        self.first = places[starts].astype(np.uint16)
        self.until = np.append(starts[1:], len(places))

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.until, rank, side="right"))
        before = int(self.until[run - 1]) if run else 0
        return int(self.first[run]) + rank - before


def container(places: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form for a sorted array of places below 65,536."""
    runs = 1 + int((np.diff(places) != 1).sum())
    if 4 * runs < min(2 * len(places), CONTAINER // 8):
        return RunContainer(places)
    return ArrayContainer(places) if 2 * len(places) <= CONTAINER // 8 else BitmapContainer(places)


class LineEnds:
    """The place of the last character of every line of a text, in code points."""

    def __init__(self, text: str):
        self.keys: list[int] = []
        self.until: list[int] = []
        self.containers: list = []
        size = 0
        for start in range(0, len(text), CONTAINER):
            part = np.frombuffer(text[start : start + CONTAINER].encode("utf-32-le", "surrogatepass"), np.uint32)
            places = np.flatnonzero(part == 10)
            if start + len(part) == len(text) and part[-1] != 10:
                places = np.append(places, len(part) - 1)
            if len(places):
                size += len(places)
                self.keys.append(start)
                self.until.append(size)
                self.containers.append(container(places))
        self.size = size

    def cut_after(self, lines: int) -> int:
        """How many characters the first ``lines`` lines hold."""
        if not lines:
            return 0
        at = bisect_right(self.until, lines - 1)
        before = self.until[at - 1] if at else 0
        return self.keys[at] + self.containers[at].select(lines - 1 - before) + 1


def _cuts(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of lines, and the two places to cut at, for texts and two random numbers each."""
    for texts, one, other in parts:
        rows = []
        for text, a, b in zip(texts, one, other, strict=True):
            ends = LineEnds(text)
            low, high = sorted((int(a) % (ends.size + 1), int(b) % (ends.size + 1)))
            rows.append((ends.size, ends.cut_after(low), ends.cut_after(high)))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a document's output and form."""
    part = lambda text, mark, count: F.substring_index(text, mark, count)
    body = F.substr(output, F.lit(len(PREFIX) + 1))
    psm = F.concat(part(body, SUFFIX, 1), part(body, MIDDLE, -1), part(part(body, SUFFIX, -1), MIDDLE, 1))
    spm = F.concat(part(part(body, PREFIX, -1), MIDDLE, 1), part(body, MIDDLE, -1), part(body, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``percent`` of the documents, ``suffix_first`` percent of these with the suffix in front.

    The random numbers of a document are taken from the SHA-256 of seed and
    doc_id, so reruns agree. Returns ``doc_id``; ``n``, the lines of the text;
    ``form``: ``plain`` (text unchanged), ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix, prefix, middle); ``prefix_chars`` and ``middle_chars``,
    null if plain; and ``output``. A null text counts as empty; empty texts and
    those that contain a marker stay plain. Repeated rows give equal rows, a
    missing doc_id counts as an empty one, other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("digest", 8 * i - 7, 8), 16, 10).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", *(number(i).alias(f"h{i}") for i in (1, 2, 3, 4))
    )
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.pandas_udf(_cuts, "n bigint, first bigint, second bigint")
    cut = drawn.withColumn("cuts", cuts("text", "h1", "h2")).select("doc_id", "text", "cuts.*", form.alias("form"))
    prefix, suffix = F.substr("text", F.lit(1), F.col("first").cast("int")), F.substr("text", (F.col("second") + 1).cast("int"))
    middle = F.substr("text", (F.col("first") + 1).cast("int"), (F.col("second") - F.col("first")).cast("int"))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
    )
