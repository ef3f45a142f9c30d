"""Documents made up for the tests, odd rows included, and the package's folder for Spark's workers."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id bigint, text string, lang string, key int, rest string, row int, spans string, node int"


def _sentence(rng: random.Random, words: int) -> str:
    """Invented prose from syllables."""
    parts = ["ta", "re", "mo", "lin", "sa", "ke", "vu", "or", "en", "dip"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def texts() -> dict:
    rng = random.Random(4)
    plain = ["\n".join(_sentence(rng, rng.randint(5, 30)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    shared = _sentence(rng, 40)
    out = dict(enumerate(plain))
    out |= {100 + k: f"{plain[k]}\n{shared}" for k in range(12)}
    out |= {200: plain[3], 201: plain[3], 202: plain[3].upper(), 203: None, 204: "", 205: " \n\t ", 206: "one", 207: "é ü x\n\n\né ü x"}
    out |= {208: "same same same " * 40, 209: "\n".join(_sentence(rng, 20) for _ in range(400)), 210: "short\nshort\nshort", 211: plain[5].replace("ta", "to", 1)}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns named like the operators' own, in several partitions."""
    rows = [(k, t, "en" if k % 3 else None, k, None, 1, "x", None) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def loose(spark):
    """Rows without an id, and rows that repeat an id and a text."""
    text = "the very same line stands here again and again for everyone to read and to keep"
    return spark.createDataFrame([(k, text, "en", 1, "r", 1, "x", 1) for k in (None, None, 7, 7, 9)], SCHEMA)
