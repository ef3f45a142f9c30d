"""SentencePiece encoding and decoding by a weighted finite-state transducer.

Three machines are compiled from a model file. The normaliser puts a space mark
in front of the text and in place of every space. The piece machine reads a
piece's characters and writes its id. The byte machine spells characters
outside the vocabulary as UTF-8 bytes. The state after a piece is the piece
itself, and an arc to the next piece costs one if merging by score would leave
the two side by side, and is infinite otherwise. Composed with a text, exactly
one path is finite, so the shortest path in the tropical semiring (least sum
of costs) is the encoding that merging would give.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ringwatch.llm.texts import chunks

SPACE = "▁"
INFINITE = float("inf")


class PieceTransducer:
    """The composed machine of one model; see the module's text."""

    KEPT_WORDS = 700_000

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest: dict[str, int] = {}  # by a piece's first two characters
        for piece in self.pieces:
            self.longest[piece[:2]] = max(len(piece), self.longest.get(piece[:2], 1))
        self.spelled = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        # Where no piece has a space mark inside, no path crosses the start of a word.
        self.parts = re.compile(f"{SPACE}+[^{SPACE}]*" if self.by_word else ".+", re.S)
        self._costs: dict[tuple[str, str], float] = {}
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours into the best-scored piece, leftmost first, until none is left to join."""
        parts = list(text)
        while True:
            best = max(((self.score.get(a + b, -INFINITE), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))), default=(-INFINITE, 0))
            if best[0] == -INFINITE:
                return parts
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def cost(self, last: str, piece: str) -> float:
        """Weight of the arc from the state after ``last`` that reads ``piece``."""
        pair = (last, piece)
        known = self._costs.get(pair)
        if known is None:
            if len(self._costs) > 2 * self.KEPT_WORDS:
                self._costs.clear()
            whole = [p for p in pair if p]
            known = self._costs[pair] = 1.0 if self.merged(last + piece) == whole else INFINITE
        return known

    def shortest_path(self, part: str) -> list[str]:
        """Pieces, and single characters outside the vocabulary, on the only finite path through ``part``.

        As no second finite path exists, a search that tries long pieces first
        and steps back from dead ends finds the shortest.
        """
        pieces, costs, longest = self.pieces, self._costs, self.longest
        path, last, at, dead = [], "", 0, set()
        size = longest.get(part[:2], 1)
        while at < len(part):
            while size:
                piece = part[at : at + size]
                if size == 1 or (piece in pieces and len(piece) == size):
                    cost = costs.get((last, piece)) or self.cost(last, piece)
                    if cost < INFINITE and at + size not in dead:
                        break
                size -= 1
            if size:
                path.append(piece)
                at += size
                last, size = piece, longest.get(part[at : at + 2], 1)
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                last, size = path[-1] if path else "", size - 1
        return path

    def _ids(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(part):
            own = self.pieces.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if own is None else [own]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; words met before are remembered."""
        if not text:
            return np.zeros(0, np.int32)
        found, new, old = [], self._new, self._old
        # Words between single spaces are remembered without their space mark.
        single = self.by_word and SPACE not in text and "  " not in text and text[0] != " " != text[-1]
        for part in text.split(" ") if single else self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = new.get(part)
            if ids is None:
                ids = new[part] = old.get(part) or self._ids(SPACE + part if single else part)
            found.append(ids)
        if len(new) > self.KEPT_WORDS:
            self._new, self._old = {}, new
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces and bytes in a row, without the first space mark."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    """One machine for each Python process and model."""
    return PieceTransducer(model_file)


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, ids and decoded: the pieces of whole texts, and the text read back from them.

    A null or empty text has no pieces. The space mark itself (U+2581) reads
    back as a space; every other text comes back unchanged.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for batch in chunks(batches):
            ids = [machine.encode(text or "") for text in batch["text"].to_pylist()]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([machine.decode(own) for own in ids], pa.string())
            yield pa.record_batch([batch["doc_id"], pa.array(counts), lists, decoded], ["doc_id", "n_pieces", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, n_pieces bigint, ids array<int>, decoded string")
