"""Hard negatives, similar documents and ranked search against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import hard_negatives, jaccard_join, ranked_search


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    middle = rng.normal(0, 0.3, (4, 6))
    rows = [(i, (middle[i % 4] + rng.normal(0, 0.1 + i % 3 / 10, 6)).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, [0.25] * 6, i % 2) for i in range(40)]  # copies, so many scores tie
    odd = [(400, None, 1), (401, [0.1, None], 1), (402, [math.nan] * 6, 1), (403, [0.5] * 6, None), (None, [0.5] * 6, 1)]
    return [*rows, *odd, (404, [math.inf] * 6, 0), (405, [0.0] * 6, 2), (406, [], 0), (407, [0.9, -0.2], 1), rows[20]]


def _brute_negatives(rows: list[tuple], anchors) -> list[tuple]:
    usable = [
        (i, np.pad(np.floor(256 * np.array(v, dtype=float)), (0, 6 - len(v))), label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out, seen = [], set()
    for i, v, label in usable:
        if not anchors(i) or i in seen:
            continue
        seen.add(i)
        ranked = sorted((-int(v @ w), j, other == label) for j, w, other in usable if j != i)
        for p, j, _ in [r for r in ranked if r[2]][:5]:
            window = [r for r in ranked if not r[2] and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_per_tree", [8192, 50])
def test_hard_negatives(spark, vectors, monkeypatch, rows_per_tree):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", rows_per_tree)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", rows_per_tree)
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").withColumn("low", F.lit("clash"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == _brute_negatives(vectors, lambda i: i % 5 == 0)
    assert got


def test_cover_tree_bounds_and_skips(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    rng = np.random.default_rng(1)
    points = np.floor(np.repeat(rng.normal(0, 200, (20, 5)), 30, axis=0) + rng.normal(0, 5, (600, 5)))
    tree = hard_negatives.CoverTree(np.arange(600), np.zeros(600, dtype=int), points)
    points, query = tree.vectors, points[:1]
    low, high = (side[0] for side in tree.bounds(query))
    scored = 0

    def rows_below(node: int) -> np.ndarray:
        part = tree.parts[node]
        return np.concatenate([rows_below(c) for c in part]) if isinstance(part, list) else part

    for node, part in enumerate(tree.parts):
        scores = points[rows_below(node)] @ query[0]
        assert low[node] <= scores.min() and scores.max() <= high[node]
        scored += 0 if isinstance(part, list) else len(part)
    assert scored == 600
    best = np.sort(points @ query[0])[-5:]
    assert sum(len(rows_below(n)) for n, p in enumerate(tree.parts) if not isinstance(p, list) and high[n] >= best[0]) < 200


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(11)
    words = [f"{w}{i}" for i in range(40) for w in ("Ab", "été", "x", "漢")]
    base = [[rng.choice(words) for _ in range(rng.randint(5, 150))] for _ in range(30)]
    passage = [rng.choice(words) for _ in range(30)]
    out = [None, "", " \t\n", "one", "ONE", "two words", "a b c d", "a b c d e", "A b  c d\te", "same " * 400, "same " * 9]
    for text in base:
        out.append(" ".join(text))
        for _ in range(4):
            near = list(text)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append(" ".join(near + rng.choice([[], passage, ["tail"]])))
    out.append(" ".join(rng.choice(words) for _ in range(20_000)))  # a very long text
    rng.shuffle(out)
    return [*((i * 3, t) for i, t in enumerate(out)), (None, " ".join(base[0])), (3, out[1])]


@pytest.mark.parametrize("cell_sets", [2048, 3])
def test_similar_documents(spark, texts, monkeypatch, cell_sets):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", cell_sets)
    sets = []
    for _, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, texts, strict=True):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    want = [(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(texts, sets, group, strict=True)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("label", F.lit("clash")).repartition(5)
    got = [tuple(r) for r in jaccard_join.similar_documents(table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(set(least.values())) < len(texts) - 40


def _brute_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if c.isascii() else c for c in w) for w in found]

    split = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    df = {}
    for _, words in split:
        for w in set(words):
            df[w] = df.get(w, 0) + 1
    out = []
    for item, text in items:
        found = []
        for i, words in split:
            m = 10 + (90 * len(words) * n) // max(total, 1)
            score = 0
            for w in set(terms(text)):
                tf = words.count(w)
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [1 << 20, 500])
def test_ranked_search(spark, texts, monkeypatch, item_bytes):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(ranked_search, "WIDTH", 7)
    rng = random.Random(2)
    docs = [(i, t) for i, t in texts if i is not None]
    long = [t for _, t in docs if t and len(t) > 60]
    items = [(i, " ".join(rng.choice(long).split()[:20])) for i in range(25)] + [(90, None), (91, "..."), (92, "É été unseen-x1")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("sizes", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame([*items, items[3]], "item_id bigint, text string")
    got = sorted(tuple(r) for r in ranked_search.search(table, asked, 10).collect())
    assert got == _brute_search(docs, items, 10)


def test_interval_search_skips_documents():
    rng = np.random.default_rng(0)
    terms, docs = np.repeat(np.arange(8), 500), np.concatenate([np.sort(rng.choice(4000, 500, replace=False)) for _ in range(8)])
    impacts = np.where(rng.random(4000) < 0.01, 900_000, 1000) + rng.integers(0, 100, 4000)
    block = ranked_search.Block(terms, docs, impacts, 4000)
    weights, best = np.full(8, 3), []
    scored = block.search(np.arange(8), weights, np.arange(4000), best, 10)
    totals = np.bincount(docs, weights=impacts * 3, minlength=4000).astype(int)
    assert sorted(best, reverse=True) == [(totals[i], -i) for i in np.lexsort((np.arange(4000), -totals))[:10].tolist()]
    assert scored < 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    items = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
    assert jaccard_join.similar_documents(docs).count() == 0
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
