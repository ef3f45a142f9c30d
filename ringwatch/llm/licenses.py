"""Licence notices in documents, found by likeness to licence templates.

Each line, and each block of lines between lines without letters or digits, is
normalised (lower case, letters and digits only) and compared with templates by the Dice
coefficient of their word pairs, repeats included. Two texts can only reach
the limit if they have nearly as many pairs, so every passage meets just the
templates filed under its size. Notices inside longer passages are found as runs
of as many words as the template has, wherever one of its leading pairs stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.session import materialize

LEAST_DICE = 0.8

# Licence notices and short licences, as their publishers word them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
]


def _plain(text: Column) -> Column:
    """Lower case words of letters and digits, each between single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def _pairs(plain: Column) -> Column:
    """All neighbouring word pairs, repeats included, as ' one two '."""
    words = F.split(F.trim(plain), " ")
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(F.lit(" "), a, F.lit(" "), b, F.lit(" ")))


def _with_pairs(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    texts = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in templates))
    return spark.range(1).select(F.inline(texts)).withColumn("wanted", _pairs(_plain(F.col("template"))))


def _common() -> Column:
    """Pairs that ``own`` and ``wanted`` share; one that comes k times in one and m times in the other counts min(k, m) times."""
    times = lambda pairs, pair: F.size(F.filter(pairs, lambda x: x == pair))
    return F.aggregate(F.array_distinct("wanted"), F.lit(0), lambda n, pair: n + F.least(times(F.col("own"), pair), times(F.col("wanted"), pair)))


def templates_by_size(spark: SparkSession, templates: list[tuple[str, str]], least: float = LEAST_DICE) -> DataFrame:
    """Each template once for every number of word pairs that a passage like it can have.

    A passage that is like enough shares all but ``spare`` of the template's
    pairs, so one of the first ``spare + 1`` must be there: ``first``.
    """
    rows = _with_pairs(spark, templates)
    n = F.size("wanted")
    sizes = F.sequence(F.ceil(n * least / (2 - least)).cast("int"), F.floor(n * (2 - least) / least).cast("int"))
    spare = F.floor(n - n * least / (2 - least)).cast("int")
    return rows.select("license", "wanted", F.slice("wanted", 1, spare + 1).alias("first"), F.explode(sizes).alias("size"))


def notices_inside(docs: DataFrame, templates: list[tuple[str, str]], least: float = LEAST_DICE) -> DataFrame:
    """Runs of words anywhere in a text that match a template: doc_id, passage (normalised), license, similarity.

    Of runs of one licence that overlap, the most similar stays.
    """
    n = F.size("wanted")
    spare = F.floor(n * (1 - least) + 1e-9).cast("int")
    leading = _with_pairs(docs.sparkSession, templates).select("license", "wanted", spare.alias("spare"), F.posexplode(F.slice("wanted", 1, spare + 1)).alias("k", "pair"))
    known = leading.select("pair", "k", n.alias("n")).collect()
    before, longest = max(r["k"] for r in known), max(r["n"] for r in known) + 1
    pairs = sorted({r["pair"] for r in known})
    seconds: dict[str, list[str]] = {}
    for one, two in map(str.split, pairs):
        seconds.setdefault(one, []).append(two)
    pattern = " (?:" + "|".join(f"{one} (?:{'|'.join(two)})" for one, two in seconds.items()) + ") "
    texts = docs.select("doc_id", _plain(F.col("text")).alias("plain")).where(F.col("plain").rlike(pattern))
    texts = texts.select("doc_id", F.split(F.trim("plain"), " ").alias("words"), _pairs(F.col("plain")).alias("pairs"))
    met = F.filter(F.transform("pairs", lambda pair, at: F.struct(at.alias("at"), pair.alias("pair"))), lambda x: x["pair"].isin(pairs))
    around = lambda at: F.slice("words", F.greatest(at - before, F.lit(0)) + 1, F.lit(before + longest))
    places = texts.select("doc_id", F.inline(F.transform(met, lambda x: F.struct(x["at"].alias("at"), x["pair"].alias("pair"), around(x["at"]).alias("around")))))
    start = F.greatest(F.col("at") - F.col("k"), F.lit(0))
    run = F.slice("around", start - F.greatest(F.col("at") - before, F.lit(0)) + 1, n + 1)
    runs = places.join(F.broadcast(leading), "pair").select("doc_id", "license", "wanted", "spare", start.alias("start"), F.array_join(run, " ").alias("passage"))
    near = runs.withColumn("own", _pairs(F.col("passage"))).where(F.size(F.array_except("wanted", "own")) <= F.col("spare"))
    scored = near.withColumn("similarity", 2 * _common() / (F.size("own") + n)).where(F.col("similarity") >= least)
    one = F.struct((-F.col("similarity")).alias("unlike"), "start", (F.col("start") + F.size("own")).alias("end"), "passage")
    best = scored.groupBy("doc_id", "license").agg(F.array_sort(F.collect_set(one)).alias("runs"))
    apart = lambda kept, x: F.when(F.exists(kept, lambda y: (x["start"] <= y["end"]) & (y["start"] <= x["end"])), kept).otherwise(F.concat(kept, F.array(x)))
    kept = F.aggregate("runs", F.slice("runs", 1, 1), apart)
    return best.select("doc_id", "license", F.inline(kept)).select("doc_id", "passage", "license", (-F.col("unlike")).alias("similarity"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Passages of ``docs`` that match a licence template with a Dice coefficient of ``least`` or more.

    Returns doc_id, passage, license and similarity; a passage that matches
    several templates of one licence has one row with the best similarity. A
    notice inside a longer passage comes as its normalised words.
    Null and empty texts have no passages; repeated rows and lines count once.
    """
    templates = TEMPLATES if templates is None else templates
    filed = templates_by_size(docs.sparkSession, templates, least)
    blocks = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda b: F.contains(b, F.lit("\n")))
    both = F.transform(F.concat(F.split("text", "\n"), blocks), lambda p: F.struct(p.alias("passage"), _plain(p).alias("plain")))
    passages = docs.select("doc_id", F.inline(both))
    size = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) - 2
    near = (
        passages.withColumn("size", size)
        .join(F.broadcast(filed), "size")
        .where(F.exists("first", lambda pair: F.contains("plain", pair)))
    )
    scored = near.withColumn("own", _pairs(F.col("plain"))).withColumn("similarity", 2 * _common() / (F.col("size") + F.size("wanted")))
    found = scored.where(F.col("similarity") >= least)
    found = materialize(found.groupBy("doc_id", "passage", "license").agg(F.max("similarity").alias("similarity")))
    inside = notices_inside(docs, templates, least).alias("inside")
    run, whole = F.concat(F.lit(" "), F.col("inside.passage"), F.lit(" ")), _plain(F.col("found.passage"))
    same = F.col("inside.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("inside.license") == F.col("found.license"))
    more = inside.join(found.alias("found"), same & (F.contains(whole, run) | F.contains(run, whole)), "left_anti")
    return found.unionByName(more)
