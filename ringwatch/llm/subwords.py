"""Subword ids of a public byte-level BPE vocabulary, read from a tokenizer folder."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
END_OF_TEXT = "<|endoftext|>"

# The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters on whose class (letter, number, space) both libraries certainly agree.
_RARE = re.compile("[^\t\n\r -~¡-ɏ‐-‧]")


class SubwordEncoder:
    """Encodes texts as the ``tokenizers`` library does, by the faster ``tiktoken`` where the two agree."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._file = os.path.join(folder, f"{VOCABULARY}.json")

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_file(self._file)

    def encode(self, text: str) -> list[int]:
        if END_OF_TEXT in text or _RARE.search(text):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word that follows a space, read as plain text."""
        return self._fast.encode_ordinary(f" {word}")


@lru_cache(maxsize=2)
def encoder(folder: str) -> SubwordEncoder:
    """One encoder for each Python process and folder."""
    return SubwordEncoder(folder)


class WordEncoder:
    """Ids of words that follow a space; words met lately are remembered."""

    MOST = 400_000

    def __init__(self, folder: str):
        self._encoder = encoder(folder)
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words one after another, and the number of ids of each word."""
        if len(self._new) > self.MOST:
            self._new, self._old = {}, self._new
        new, old, encode, found = self._new, self._old, self._encoder.encode_word, []
        for word in words:
            ids = new.get(word)
            if ids is None:
                ids = new[word] = old.get(word) or array("H", encode(word)).tobytes()
            found.append(ids)
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 2
        return np.frombuffer(b"".join(found), np.uint16), counts


@lru_cache(maxsize=2)
def word_encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)
