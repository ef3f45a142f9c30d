"""Line, passage, document and vector deduplication against brute force."""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from ringwatch.llm import line_dedup, simhash, substring_dedup, vector_dedup
from ringwatch.operators.components import connected_components
from ringwatch.llm.texts import WHITE

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return [w for w in (text or "").translate(str.maketrans(WHITE, " " * len(WHITE))).split(" ") if w]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines_match_brute_force(docs, texts):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders: dict[str, set] = {}
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(k)
    for row in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_line_index_is_reversible(docs):
    first, more = docs.where("doc_id < 100"), docs.where("doc_id >= 100")
    drops = lambda index: sorted((r.doc_id, bytes(r.key)) for r in line_dedup.repeated_lines(index).collect())
    small, whole = line_dedup.build_index(first), line_dedup.build_index(docs)
    grown = line_dedup.insert_documents(small, more)
    assert drops(grown) == drops(whole) != drops(small)
    assert drops(line_dedup.delete_documents(grown, more.select("doc_id"))) == drops(small)


def test_line_index_outgrows_its_filters(spark, monkeypatch):
    """Many more shared lines than the first filters have room for, in many shards and tasks."""
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 40)
    monkeypatch.setattr(line_dedup, "REFS_PER_TASK", 50)
    made = lambda ids, lines: spark.createDataFrame([(d, "\n".join(f"the shared line number {k}" for k in lines)) for d in ids], "doc_id bigint, text string")
    drops = lambda index: sorted((r.doc_id, bytes(r.key)) for r in line_dedup.repeated_lines(index).collect())
    few, many = made(range(3), range(90)), made(range(3, 6), range(50, 3000))
    grown = line_dedup.insert_documents(line_dedup.build_index(few), many)
    assert drops(grown) == drops(line_dedup.build_index(few.union(many)))
    assert len(drops(line_dedup.delete_documents(grown, many.select("doc_id")))) == 180


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter.sized(4000)
    assert held.insert(keys[:4000])
    assert held.contains(keys[:4000]).all() and held.contains(keys[4000:]).mean() < 0.01
    held.delete(keys[:2000])
    assert held.contains(keys[2000:4000]).all() and held.contains(keys[:2000]).mean() < 0.01


def test_passages_match_brute_force(docs, texts):
    first: dict[tuple, int] = {}
    split = {k: words(t) for k, t in texts.items()}
    for k, w in split.items():
        for i in range(len(w) - 12):
            first[tuple(w[i : i + 13])] = min(k, first.get(tuple(w[i : i + 13]), k))
    removed = 0
    for row in substring_dedup.repeated_passages_removed(docs).collect():
        w = split[row.doc_id]
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < row.doc_id for j in range(i, i + 13)}
        assert (row.n_words, row.n_removed, row.text) == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
        removed += len(gone)
    assert removed > 500


def test_blocks_reach_python_a_few_at_a_time(docs, spark):
    assert substring_dedup.repeated_passages_removed(docs).count() == docs.count()
    size = lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["n"]) for b in batches)
    blocks = spark.range(0, 24, 1, 1).selectExpr("id AS block", "repeat(cast(id AS string), 1000000) AS texts")
    assert max(r.n for r in blocks.mapInArrow(size, "n bigint").collect()) <= substring_dedup.BATCH_BYTES + 3_000_000


def test_near_duplicates_match_brute_force(docs, texts):
    prints = {}
    for k, t in texts.items():
        w = words((t or "").translate(LOWER))
        hashes = [xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {k: k for k in texts}
    for _ in texts:
        group = {k: min(group[j] for j in texts if (prints[k] ^ prints[j]).bit_count() <= 3) for k in texts}
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], group[k]) for k in texts}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(group.values())


def test_components_of_paths_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, 1000 + k) for k in range(200)] + [(2002, 2001), (2001, 2002), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(found[k] == 0 for k in range(301)) and all(found[1000 + k] == 1000 for k in range(200)) and found[2002] == 2001


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    near = [(int(k), (centres[k % 40] + rng.standard_normal(16) * 0.12).tolist(), int(k % 2)) for k in range(400)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, near[0][1], None), (904, near[0][1], 0), (905, [None] * 16, 0), (906, [1.0, 2.0], 0)]
    rows = near + odd
    found = {r.vec_id: r for r in vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[2] is not None and r[0] not in (900, 901, 902, 905, 906)]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    got = np.array([found[r[0]].n_links for r in usable])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 500
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in (900, 901, 902, 903, 905, 906))
    assert len(found) == len(rows)


def test_columns_ids_and_empty_tables(docs, nothing, loose):
    for operator in (line_dedup.dedup_lines, simhash.keep_one_of_each):
        assert operator(docs).dtypes == docs.dtypes
        assert operator(nothing).count() == 0
    assert substring_dedup.repeated_passages_removed(nothing).count() == 0
    lines = [(r.doc_id, bool(r.text)) for r in line_dedup.dedup_lines(loose).collect()]
    assert sorted(lines, key=str) == [(7, True), (7, True), (9, False), (None, True), (None, True)]
    passages = [(r.doc_id, r.n_removed > 0) for r in substring_dedup.repeated_passages_removed(loose).collect()]
    assert sorted(passages, key=str) == [(7, False), (7, False), (9, True), (None, False), (None, False)]
    assert sorted((r.doc_id for r in simhash.keep_one_of_each(loose).collect()), key=str) == [7, 7, None, None]


def test_crowded_blocks_lose_no_links(docs, texts, spark, monkeypatch):
    """Blocks and groups of a few rows, with most rows in one tile and one bucket."""
    groups = lambda: sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str)
    rng = np.random.default_rng(8)
    close = [(k, (np.eye(6)[k % 2] + rng.normal(size=6) * 0.12).tolist(), 1) for k in range(120)]
    vectors = spark.createDataFrame(close, "vec_id bigint, embedding array<double>, label int")
    links = lambda: sorted(map(tuple, vector_dedup.linked_vectors(vectors).collect()))
    whole = groups(), links()
    monkeypatch.setattr(simhash, "BLOCK", 3)
    monkeypatch.setattr(vector_dedup, "BLOCK", 4)
    monkeypatch.setattr(vector_dedup, "ROWS_PER_GROUP", 50)
    assert (groups(), links()) == whole
