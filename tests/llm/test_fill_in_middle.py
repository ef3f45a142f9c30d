"""Cuts fall where a plain split into lines puts them, and texts come back whole."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ringwatch.llm import fill_in_middle as fim

LINE = re.compile(r"[^\n]*\n|[^\n]+")
LONG = {
    "array": "some words in a line\n" * 9000,
    "bitmap": "ab\n" * 60000 + "end",
    "run": "\n" * 150000 + "x" * 70000 + "\n\n",
    "wide characters": "é\n𝄞 ü\n" * 30000,
}


@pytest.mark.parametrize("text", LONG.values(), ids=LONG)
def test_line_ends_of_long_texts(text):
    lines, ends = LINE.findall(text), fim.LineEnds(text)
    assert ends.size == len(lines)
    total, places = 0, [0]
    for line in lines:
        places.append(total := total + len(line))
    for k in [*range(0, len(lines), 997), 1, len(lines) - 1, len(lines)]:
        assert ends.cut_after(k) == places[k]


def test_container_forms():
    forms = {name: {type(c).__name__ for c in fim.LineEnds(text).containers} for name, text in LONG.items()}
    assert forms["array"] == {"ArrayContainer"} and "BitmapContainer" in forms["bitmap"] and "RunContainer" in forms["run"]


def expected(key, text):
    text = text or ""
    h = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    lines = LINE.findall(text)
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    psm = f"<P>{prefix}<S>{suffix}<M>{middle}"
    spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "spm" if h4 % 100 < 50 else "psm", len(prefix), len(middle), spm if h4 % 100 < 50 else psm


def test_documents_match_and_come_back(spark, texts, loose, nothing):
    more = {300: "has <S> in it\nand more", 301: "<", 302: "P>\n<\nS>\n<S\n>M", 303: "\n", **{400 + i: t for i, t in enumerate(LONG.values())}}
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in {**texts, **more}.items()], "doc_id bigint, text string, form string, n int").repartition(3)
    got = fim.fill_in_middle(rows)
    out = got.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(texts) + len(more)
    for r in out:
        text = {**texts, **more}[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.back == (text or "")
    assert fim.fill_in_middle(rows, percent=0).where("form <> 'plain'").count() == 0
    assert fim.fill_in_middle(loose).count() == 5 and fim.fill_in_middle(nothing).count() == 0
