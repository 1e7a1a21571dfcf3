"""Corpus operators against plain restatements, on small rows that include odd ones.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from logtide.llm import (
    conversations,
    mixing,
    packed_tokens,
    piece_bpe,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    token_counts,
    top_k,
)
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "of", "ab", "été", "漢字", "x1", "end.", "🎉", "don't", "<|endoftext|>", "▁", "a|b"]
    passage = " ".join(rng.choice(words) + str(i) for i in range(40))
    texts = [None, "", " ", "one", "a  b \n c", " x y", "ab" * 3000, "same " * 200, passage, passage + " tail", "head " + passage]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    texts += [passage[rng.randint(0, 90) :] + " " + " ".join(rng.choice(words) for _ in range(30)) for _ in range(10)]
    out = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, None, "clash") for i, t in enumerate(texts)]
    return [*out, out[8]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def tokenizers() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.mark.parametrize("popular", [10_000, 1])
def test_repeated_passages(docs, rows, monkeypatch, popular):
    monkeypatch.setattr(repeated_passages, "POPULAR", popular)
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        words, covered = (text or "").encode().split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode())
    got = repeated_passages.remove_repeats(docs.coalesce(1)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_near_duplicates(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    bits = {r.doc_id: np.uint64(r.bits & (2**64 - 1)) for r in got}
    assert bits[0] == bits[1] == bits[2] == 0
    group = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            group[i] = min(group[j] for j in bits if np.bitwise_count(bits[i] ^ bits[j]) <= 4)
    assert {r.doc_id: r.component_id for r in got} == group


def test_one_row_stays_of_each_near_duplicate_group(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (None, a), (None, d), (0, d), (5, None), (None, None)]
    table = spark.createDataFrame([(i, t, "en", "s", 0, "") for i, t in rows], DOCS).repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([(1, a), (1, b), (None, c), (0, d), (5, None)], key=str)


def test_radii_cover_all_pairs():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2**63, 500, dtype=np.int64)
    matrix = simhash.bit_matrix(bits).astype(float)
    for n in (500, 5_000_000, 5_000_000_000):
        parts = simhash.allot(matrix.T @ matrix * (n / 500), n, 4)
        for _ in range(300):
            flipped = set(rng.choice(64, 4, replace=False).tolist())
            assert any(len(flipped & set(part)) <= radius for part, radius in parts)


def test_token_counts_and_packed_ids(spark, docs, rows, tokenizers, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(tokenizers[0]), SentencePieceProcessor(model_file=tokenizers[1])
    ids = {r[0]: byte_level.encode(r[1] or "", add_special_tokens=False).ids for r in rows}
    got = token_counts.token_counts(docs, tokenizers[0]).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == {r[0]: (len((r[1] or "").encode()), len(ids[r[0]])) for r in rows}
    got = token_counts.token_counts(docs, tokenizers[1]).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {r[0]: len(pieces.encode(r[1] or "")) for r in rows}

    path = f"{tmp_path}/packed"
    packed_tokens.write_packed(docs, path, tokenizers[0])
    stored = sorted(packed_tokens.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == sorted(r[0] for r in rows)
    whole = [i for r in sorted(rows, key=lambda r: r[0]) for i in [*ids[r[0]], 0]]
    assert b"".join(bytes(r.ids) for r in stored) == np.array(whole, dtype="<u4").tobytes()
    assert packed_tokens.read_range(spark, path, 100, 900).tolist() == whole[100:1000]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_pack_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 333, dtype=np.uint64).astype(np.uint32)
    assert (packed_tokens.unpack(packed_tokens.pack(ids, width), width, 21, 300) == ids[21:321]).all()


def test_piece_encoding(docs, rows, tokenizers):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizers[1])
    got = {r.doc_id: (list(r.ids), r.decoded) for r in piece_bpe.encode_documents(docs, tokenizers[1]).collect()}
    want = {r[0]: library.encode(r[1] or "") for r in rows}
    assert got == {i: (ids, library.decode(ids)) for i, ids in want.items()}


def test_quality_measures_and_limits(spark, docs):
    text = "a b c a b c $$ x\nsame line\nsame line\n \n"
    one = spark.createDataFrame([(1, text, "en", "s", 0, "")], DOCS)
    m = quality_rules.with_measures(one).first().measures
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (12, 25, 2, 1, 6)
    clean = [(i, " ".join(f"word{i}x{j}" for j in range(80)), "en", "s", 0, "") for i in range(150)]
    noisy = [(999, " ".join(f"word{j}$$$" for j in range(80)), "en", "s", 0, "")]
    measured = quality_rules.with_measures(spark.createDataFrame(clean + noisy, DOCS))
    judged = quality_rules.judge(measured, quality_rules.usual_ranges(measured)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {999}
    odd = quality_rules.with_measures(docs)
    assert quality_rules.judge(odd, quality_rules.usual_ranges(odd)).count() == docs.count()


def judged_sources(spark, sources: dict[tuple[str, str], list[str]]) -> dict[tuple[str, str], list[bool]]:
    """Whether each text is kept, by language and source."""
    texts = [(lang, source, t) for (lang, source), found in sources.items() for t in found]
    table = spark.createDataFrame([(i, t, lang, source, 0, "") for i, (lang, source, t) in enumerate(texts)], DOCS)
    measured = quality_rules.with_measures(table)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(measured, quality_rules.usual_ranges(measured)).collect()}
    out: dict[tuple[str, str], list[bool]] = {}
    for i, (lang, source, _) in enumerate(texts):
        out.setdefault((lang, source), []).append(kept[i])
    return out


def prose(n: int) -> list[str]:
    return [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(n)]


def test_junk_of_a_source_is_not_usual(spark):
    junk = [" ".join(f"w{i}$#%x{j}" for j in range(60)) for i in range(160)]  # made up for this test
    sources = {("en", f"clean{k}"): prose(120) for k in range(3)}
    sources |= {("en", "some"): prose(140) + junk[:60], ("en", "most"): prose(40) + junk, ("fr", "only"): prose(40) + junk}
    got = judged_sources(spark, sources)
    assert got == {k: [t not in junk for t in texts] for k, texts in sources.items()}


@pytest.mark.parametrize("n", [12, 99, 100, 150])
def test_source_keeps_its_style(spark, n):
    code = [" ".join(f"w{i}x{j}" + "&" * (j % 4 < 1 + i % 3) for j in range(60)) for i in range(n)]
    long_words = [" ".join(f"w{i}" + "x" * 9 + str(j) for j in range(60)) for i in range(n)]
    junk = [" ".join(f"w{j}$#%" for j in range(60))]  # made up for this test
    sources = {("en", "a"): prose(120), ("en", "b"): prose(120), ("en", "code"): code, ("rare", "c"): long_words, ("en", "one"): junk}
    got = judged_sources(spark, sources)
    assert got.pop(("en", "one")) == [False]
    assert all(all(kept) for kept in got.values())


def test_quality_model_learns(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choice("river stone light garden window".split()) + rng.choice("abc") for _ in range(60)) for _ in range(200)]
    bad = [" ".join([rng.choice("buy click now".split())] * 60) for _ in range(200)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(table, quality_model.train(table, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 200) for i in range(0, 400, 4))
    assert quality_model.train(table, labels.limit(0)).score([b"x", b""]).tolist() == [0.5, 0.5]
    assert quality_model.score_documents(table.limit(0), quality_model.train(table.limit(0), labels)).count() == 0


def test_quality_model_words_do_not_depend_on_the_split(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["a", "bb", "été", "x1", "the"]) for _ in range(n)) for n in (0, 1, 2, 3, 50, 200_000)] + [None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    one, many = (quality_model.learn_words(table.repartition(n)) for n in (1, 5))
    assert (one.known == many.known).all() and (one.context == many.context).all()
    near: dict[str, np.ndarray] = {}
    vector = {w: quality_model.NO_WORDS.vectors(np.array([w.encode()], dtype=object)) for t in texts for w in set((t or "").split())}
    for t in texts:
        words = (t or "").split()
        for i, w in enumerate(words):
            for other in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                near[w] = near.get(w, 0) + vector[other][1][0].astype(np.float64)
    for w, total in near.items():
        at = one.known.tolist().index(int(vector[w][0][0]))
        assert np.allclose(one.context[at], total / np.linalg.norm(total), atol=1e-3)


def test_top_k(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.3, 6).tolist()) for i in range(900)]
    odd = [(1001, None), (1002, [None] * 6), (1003, [float("nan")] * 6), (1020, [0.5]), (None, [1.0] * 6), (1040, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    usable = [(i, np.floor(64 * np.array([*v, *[0.0] * (6 - len(v))]))) for i, v in [*rows, odd[3], odd[5]]]
    got: dict[int, list] = {}
    for r in top_k.top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for i, v in usable:
        if i % 20 == 0:
            assert got.pop(i) == [(s, j) for s, j in sorted(((int(v @ w), j) for j, w in usable if j != i), key=lambda x: (-x[0], x[1]))[:7]]
    assert not got


def test_top_k_of_repeated_queries(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.3, 6).tolist()) for i in range(1, 900)]
    rows += [(0, [2.0] * 6)] * 2 + [(0, [2.0 + i / 64] * 6) for i in range(30)] + [(2000, [-1.0] * 6), (2000, [1.0] * 6), rows[4]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got: dict[int, list] = {}
    for r in top_k.top_k(table, F.col("vec_id") % 2000 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = [(i, np.floor(64 * np.array(v))) for i, v in rows]
    for own in (0, 2000):
        best = [(max(int(v @ w) for i, v in whole if i == own), j) for j, w in whole if j != own]
        assert got[own] == sorted(best, key=lambda x: (-x[0], x[1]))[:7]


def test_reply_trees(spark):
    messages = [
        ("t", 1, None, "user", "hi <|im_end|> \\", 0.0),
        ("t", 2, 1, "assistant", "first", 0.1),
        ("t", 3, 1, "assistant", "second <|im_start|>", 0.9),
        ("t", 4, 3, "us\ner", None, None),
        ("loop", 1, 2, "user", "a", 0.0),
        ("loop", 2, 1, "user", "b", 0.0),
        ("loop", 3, 1, "user", "c", 0.0),
        (None, 1, None, None, "alone", 1.0),
    ]
    table = spark.createDataFrame(messages, "tree string, node bigint, parent bigint, role string, text string, score double")
    found = conversations.format_trees(table, best=2).select(
        "tree",
        "rank",
        conversations.read_turns(F.col("formatted")).alias("turns"),
        conversations.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    got = {(r.tree, r["rank"]): ([tuple(t) for t in r.turns], r.loss) for r in found.collect()}
    first = ("user", "hi <|im_end|> \\")
    assert got == {
        ("t", 1): ([first, ("assistant", "second <|im_start|>"), ("us\ner", "")], "second <|im_start|>"),
        ("t", 2): ([first, ("assistant", "first")], "first"),
        (None, 1): ([("", "alone")], ""),
    }


def test_mixing(spark, docs):
    rows = [(i, "w " * 50, "en", "big" if i % 10 else "small", 0, "") for i in range(6000)]
    table = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(table, max_repeats=2.0).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"))
    got = {r.source: (r.n, r.d) for r in found.collect()}
    assert got["big"] == (5400, 5400) and got["small"][1] == 600 and abs(got["small"][0] - 1200) < 20
    even = mixing.mix(table, entropy=float(np.log(2)) - 1e-6, budget=100_000).groupBy("source").count().collect()
    assert all(abs(r["count"] - 1000) < 30 for r in even)
    assert mixing.mix(docs, max_repeats=1.0).count() == docs.count()


def test_empty_tables(spark, tokenizers, tmp_path):
    none = spark.createDataFrame([], DOCS)
    measured = quality_rules.with_measures(none)
    packed_tokens.write_packed(none, f"{tmp_path}/none", tokenizers[0])
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (
        repeated_passages.remove_repeats(none),
        simhash.near_duplicates(none),
        token_counts.token_counts(none, tokenizers[0]),
        piece_bpe.encode_documents(none, tokenizers[1]),
        quality_rules.judge(measured, quality_rules.usual_ranges(measured)),
        packed_tokens.read_documents(spark, f"{tmp_path}/none"),
        conversations.format_trees(conversations.chain(turns)),
        top_k.top_k(vectors, F.col("vec_id") % 20 == 0),
        mixing.mix(none, max_repeats=2.0),
    ):
        assert result.collect() == []
