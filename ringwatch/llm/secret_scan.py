"""Secrets in documents: fixed patterns, and a character network for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other long run of key-like characters is a candidate. A small
convolutional network reads each candidate with the text around it. It learns
from labelled findings: those of the patterns against candidates that are
plainly something else: every different one of them, in parts that learn side by
side and are averaged after each round. Its scores are calibrated on findings
held back, and the threshold is the highest one that still finds the wanted
share of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.texts import chunks, packed, unpacked
from ringwatch.session import materialize, stage_scope

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Whole runs only: beside a letter of another script, a run is a piece of a word.
CANDIDATE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}+(?!\w)")
# Numbers, dates, paths and names: whole words and numbers, joined by signs.
HARMLESS = re.compile(r"(?!.*[b-df-hj-np-tv-xz]{6})[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]{1,12}|[0-9]+)(?:[+/_=-]+|$))*")
KINDS = ("assign", "access", "hex", "model")

# All findings are learned from; each task reads about this many before the networks are averaged.
FINDINGS_PER_PART = 10_000
ROUNDS = 6
# Made-up findings of each label that it learns from besides, so that tables with few or none do.
MADE_UP_FINDINGS = 1_000
LEAST_RECALL = 0.98
CONTEXT = 24
INSIDE = 48
MASK = "<secret>"

_WIDTH = 2 * CONTEXT + INSIDE
_IN_KEYS = bytes(104 if chr(b) in "0123456789abcdef" else 107 if chr(b) in "ghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-" else 46 for b in range(256))
_KEY_RUN = re.compile(rb"[hk]{16}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' matches, in code points, by start and then kind."""
    spans = []
    raw = text.encode(errors="surrogatepass")
    low = raw.lower()
    if any(name in low for name in _NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"h" * 24 in raw.translate(_IN_KEYS):
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def other_candidates(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long runs of key-like characters that no pattern has found."""
    if not _KEY_RUN.search(text.encode(errors="surrogatepass").translate(_IN_KEYS)):
        return []
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in runs if not any(a < e and s < b for s, e, _ in spans)]


def window(text: str, start: int, end: int) -> str:
    """What the network reads: the text before, the start of the candidate, and the text after."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return f"{before:>{CONTEXT}}{text[start : min(end, start + INSIDE)]:<{INSIDE}}{after:<{CONTEXT}}"


def windows_of(text: str, start: int, end: int) -> list[str]:
    """One window for every ``INSIDE`` characters of a candidate, each with the text around the whole of it."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    pieces = [text[a : min(end, a + INSIDE)] for a in range(start, end, INSIDE)]
    if len(pieces) > 1:
        pieces[-1] = text[end - INSIDE : end]
    return [window(before + piece + after, len(before), len(before) + len(piece)) for piece in pieces]


def _encoded(windows: list[str]) -> np.ndarray:
    codes = np.array(windows, f"U{_WIDTH}").view(np.uint32).reshape(len(windows), _WIDTH)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0).astype(np.int64)


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the strongest response of each filter by region, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    TAPS = 5
    REGIONS = ((0, CONTEXT), (CONTEXT, CONTEXT + INSIDE - 4), (CONTEXT + INSIDE - 4, _WIDTH - 4))

    @classmethod
    def random(cls, seed: int = 0, width: int = 8, filters: int = 24) -> CharacterNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
        return cls(rng.standard_normal((96, width)) * 0.5, draw(cls.TAPS * width, filters), draw(3 * filters + 1) * 0.5)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        n, seen = len(codes), self.embedding[codes]
        patches = np.lib.stride_tricks.sliding_window_view(seen, self.TAPS, axis=1).transpose(0, 1, 3, 2).reshape(n, _WIDTH - self.TAPS + 1, -1)
        response = np.maximum(patches @ self.filters, 0)
        best = np.stack([a + response[:, a:b].argmax(1) for a, b in self.REGIONS], 1)
        pooled = np.take_along_axis(response, best.reshape(n, -1, self.filters.shape[1]), 1).reshape(n, -1)
        return patches, best, pooled, pooled @ self.output[:-1] + self.output[-1]

    def raw(self, windows: list[str]) -> np.ndarray:
        parts = [self._forward(_encoded(windows[k : k + 512]))[-1] for k in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, windows: list[str]) -> np.ndarray:
        """Calibrated chance that each candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(windows) + self.shift, -30, 30)))

    def train(self, windows: list[str], labels: np.ndarray, epochs: int = ROUNDS, seed: int = 1, share: float | None = None) -> None:
        """Learn from labelled windows; ``share`` is that of secrets among all findings if these are only a part."""
        codes, rng, step = _encoded(windows), np.random.default_rng(seed), 0
        held = [self.embedding, self.filters, self.output]
        first, second = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
        share = labels.mean() if share is None else share
        weight = np.where(labels, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in np.array_split(order, max(1, len(order) // 128)):
                seen = codes[at].copy()
                seen[rng.random(len(at)) < 0.3, :CONTEXT] = 1  # some keys stand without a name before them
                for p, g, m, v in zip(held, self._gradients(seen, labels[at], weight[at]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-8)
                step += 1

    def _gradients(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        patches, best, pooled, raw = self._forward(codes)
        n, filters = len(codes), self.filters.shape[1]
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) * weight / n
        to_pool = (error[:, None] * self.output[:-1] * (pooled > 0)).reshape(n, -1, filters)
        at = np.take_along_axis(patches[:, :, None, :].reshape(n, patches.shape[1], -1), best.reshape(n, -1)[:, :, None], 1)
        flow = to_pool.reshape(n, -1)
        to_filters = np.zeros_like(self.filters.T)
        np.add.at(to_filters, np.tile(np.arange(filters), flow.shape[1] // filters), np.einsum("nk,nkd->kd", flow, at))
        to_patch = flow[:, :, None] * self.filters.T[np.tile(np.arange(filters), flow.shape[1] // filters)]
        to_embedding = np.zeros_like(self.embedding)
        places = best.reshape(n, -1)[:, :, None] + np.arange(self.TAPS)
        read = np.take_along_axis(codes, places.reshape(n, -1), 1)
        np.add.at(to_embedding, read.ravel(), to_patch.reshape(-1, self.embedding.shape[1]))
        return to_embedding, to_filters.T, np.append(error @ pooled, error.sum())

    def calibrate(self, windows: list[str], labels: np.ndarray) -> None:
        """Fit the chances and the threshold to held-out windows."""
        self.calibrate_scores(binned(self.raw(windows)), labels, np.ones(len(windows)))

    def calibrate_scores(self, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Fit a logistic curve to held-out scores, each found ``counts`` times, then set the threshold by the wanted recall."""
        a, b, share = 1.0, 0.0, counts / counts.sum()
        for _ in range(300):
            error = (1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - labels) * share
            a, b = max(0.01, a - 0.05 * (error * raw).sum()), b - 0.05 * error.sum()
        self.scale, self.shift = float(a), float(b)
        order = np.argsort(-raw[labels == 1], kind="stable")
        scores, kept = raw[labels == 1][order], np.cumsum(counts[labels == 1][order])
        lowest = scores[np.searchsorted(kept, LEAST_RECALL * kept[-1])]
        self.threshold = float(1 / (1 + np.exp(-np.clip(a * lowest + b, -30, 30))))


def binned(raw: np.ndarray) -> np.ndarray:
    """Scores rounded down to hundredths, so that any number of findings has a bounded number of scores."""
    return np.floor(np.clip(raw, -100, 100) * 100) / 100


def labelled_findings(docs: DataFrame) -> DataFrame:
    """window and is_secret: what the patterns find, and candidates that are plainly something else.

    Other candidates may be secrets that the patterns miss, so they have no label.
    Each assigned value also stands for a bare key of another form in its place.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            seen, secret = [], []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                others = [(a, b) for a, b in other_candidates(text or "", spans) if HARMLESS.fullmatch(text, a, b)]
                seen += [window(text, *_value(text, span)) for span in spans] + [window(text, *span) for span in others]
                secret += [True] * len(spans) + [False] * len(others)
                bare = [_bare_key(text, span) for span in spans if span[2] == "assign"]
                seen += bare
                secret += [True] * len(bare)
                seen += harmless_words(text or "", spans)
                secret += [False] * (len(seen) - len(secret))
            yield pa.record_batch([pa.array(seen, pa.string()), pa.array(secret, pa.bool_())], ["window", "is_secret"])

    return docs.select("text").mapInArrow(label, "window string, is_secret boolean")


def harmless_words(text: str, spans: list[tuple[int, int, str]]) -> list[str]:
    """For a text with findings, the windows of as many ordinary words beside them."""
    words = []
    for start, end, _ in spans:
        for m in re.finditer(r"\S{4,}", text[end + 1 : end + 200]):
            a, b = end + 1 + m.start(), end + 1 + m.end()
            if not any(a < e and s < b for s, e, _ in spans):
                words.append(window(text, a, b))
                break
    return words


def _bare_key(text: str, span: tuple[int, int, str]) -> str:
    """The window of a made-up key that stands where the setting and its value were."""
    start, end, _ = span
    key = key_like(text[start:end])
    before = text[max(0, start - CONTEXT) : start]
    return window(before + key + text[end : end + CONTEXT], len(before), len(before) + len(key))


def _value(text: str, span: tuple[int, int, str]) -> tuple[int, int]:
    start, end, kind = span
    return (end - len(ASSIGN.match(text, start)[2]), end) if kind == "assign" else (start, end)


def key_like(seed: str) -> str:
    """A made-up key in one of the usual forms: base64, base32, letters only, a service token, part of a web token."""
    digest = hashlib.sha512(seed.encode(errors="surrogatepass")).digest()
    plain = base64.b64encode(digest[1:49]).decode()
    letters = "".join(c for c in plain if c.isalpha())
    forms = (plain[:40], base64.b32encode(digest[1:21]).decode(), letters[:32], f"sk_live_{plain[:24]}".replace("+", "x").replace("/", "y"), f"eyJ{plain[:45]}".replace("+", "-").replace("/", "_"))
    return forms[digest[0] % len(forms)]


def made_up_findings() -> pd.DataFrame:
    """Keys, and numbers, dates and words, among made-up words; the same ones every time."""
    rng = np.random.default_rng(7)
    parts = np.array(["the", "re", "in", "an", "ou", "st", "ma", "lo", "ver", "ti", "ge", "des"])
    word = lambda most=4: "".join(rng.choice(parts, rng.integers(1, most)))
    number = lambda: str(rng.integers(10**15, 10**17))
    harmless = (number, lambda: f"{word()}-{number()}", lambda: f"20{rng.integers(10, 30)}-0{rng.integers(1, 10)}-{rng.integers(10, 29)}_{rng.integers(10**5, 10**6)}", lambda: "".join(rng.choice(parts, 8)), lambda: "/".join(word() for _ in range(5)), lambda: "_".join(word() for _ in range(5)), word)
    rows = []
    for k in range(2 * MADE_UP_FINDINGS):
        value = key_like(str(k)) if k % 2 else harmless[k // 2 % len(harmless)]()
        before, after = (" ".join(word() for _ in range(6)) for _ in range(2))
        rows.append((window(f"{before} {value} {after}", len(before) + 1, len(before) + 1 + len(value)), k % 2 == 1))
    return pd.DataFrame(rows, columns=["window", "is_secret"])


def fit_network(docs: DataFrame) -> CharacterNetwork:
    """Train on every different labelled finding of ``docs``, and on made-up ones.

    In each round all parts of the findings start from the same network, learn
    side by side, and are averaged. One finding in five is held back; all of
    those set the chances and the threshold. A window found as a secret and as
    something else counts as a secret.
    """
    spark = docs.sparkSession
    with stage_scope(spark):
        found = labelled_findings(docs).union(spark.createDataFrame(made_up_findings(), "window string, is_secret boolean"))
        found = found.groupBy("window").agg(F.max("is_secret").alias("is_secret")).withColumn("place", F.xxhash64("window"))
        found = materialize(found)
        held = F.pmod("place", F.lit(5)) == 0
        n, share = found.where(~held).agg(F.count(F.lit(1)), F.avg(F.col("is_secret").cast("double"))).first()
        parts = -(-n // FINDINGS_PER_PART)
        # A number of its own: by their size alone, many parts would be learned one after another in one task.
        learned = found.where(~held).withColumn("part", F.pmod(F.shiftright("place", 8), F.lit(parts))).repartition(parts, "part")
        network = CharacterNetwork.random()
        for step in range(ROUNDS):
            network = _averaged(learned.groupBy("part").applyInPandas(_lesson(network, step, share), LESSON).toPandas())
        scores = found.where(held).select("window", "is_secret").mapInPandas(_scores(network), "score double, is_secret boolean")
        seen = scores.groupBy("score", "is_secret").count().orderBy("score", "is_secret").toPandas()
    network.calibrate_scores(seen["score"].to_numpy(), seen["is_secret"].to_numpy(float), seen["count"].to_numpy(float))
    return network


LESSON = "part bigint, n bigint, embedding array<double>, filters array<double>, output array<double>"


def _lesson(network: CharacterNetwork, step: int, share: float):
    """What one part of the findings makes of the network in one round."""

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["place", "window"])
        own = CharacterNetwork(network.embedding.copy(), network.filters.copy(), network.output.copy())
        own.train(pdf["window"].tolist(), pdf["is_secret"].to_numpy(float), epochs=1, seed=step + 1, share=share)
        return pd.DataFrame([(pdf["part"].iloc[0], len(pdf), own.embedding.ravel(), own.filters.ravel(), own.output)], columns=["part", "n", "embedding", "filters", "output"])

    return learn


def _averaged(lessons: pd.DataFrame) -> CharacterNetwork:
    lessons, like = lessons.sort_values("part"), CharacterNetwork.random()
    mean = lambda name: np.average(np.stack(lessons[name].to_list()), axis=0, weights=lessons["n"]).reshape(getattr(like, name).shape)
    return CharacterNetwork(mean("embedding"), mean("filters"), mean("output"))


def _scores(network: CharacterNetwork):
    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            yield pd.DataFrame({"score": binned(network.raw(pdf["window"].tolist())), "is_secret": pdf["is_secret"]})

    return score


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """Every document in ``packed`` form with ``spans`` (kind, start, end), in code points, end exclusive.

    Sorted by start, then kind. Without a network, one is trained on ``docs``.
    A null or empty text has no spans. Repeated rows are scanned one by one.
    """
    rows = packed(docs)
    sent = rows.sparkSession.sparkContext.broadcast(network or fit_network(rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = sent.value
        for batch in chunks(batches):
            texts = batch["text"].to_pylist()
            spans = [pattern_spans(text or "") for text in texts]
            if network is not None:
                places = [(k, *span) for k, text in enumerate(texts) for span in other_candidates(text or "", spans[k])]
                seen = [windows_of(texts[k], a, b) for k, a, b in places]
                chance = network.probability([w for own in seen for w in own])
                ends = np.cumsum([len(own) for own in seen])
                for (k, a, b), own, end in zip(places, seen, ends, strict=True):
                    # A long run is judged by all of its parts.
                    if chance[end - len(own) : end].mean() >= network.threshold:
                        spans[k].append((a, b, "model"))
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(own, key=lambda s: (s[0], KINDS.index(s[2])))] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "spans"])

    rest = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id bigint, text string, rest {rest}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; texts without secrets stay as they are."""
    scanned = scan_secrets(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for k, spans in enumerate(batch["spans"].to_pylist()):
                if not spans:
                    continue
                parts, done = [], 0
                for span in spans:
                    if span["start"] >= done:
                        parts += [texts[k][done : span["start"]], MASK]
                    done = max(done, span["end"])
                texts[k] = "".join([*parts, texts[k][done:]])
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), batch["rest"]], ["doc_id", "text", "rest"])

    rest = scanned.schema["rest"].dataType.simpleString()
    return unpacked(scanned.mapInArrow(mask, f"doc_id bigint, text string, rest {rest}"), docs)
