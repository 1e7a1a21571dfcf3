"""The corpus stages on odd columns and layouts, and the corpus queries against plain restatements.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from logtide.llm import mixing, queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use inside.
CLASHING = """_block _id _row _source also anchors at bits block counts decoded doc end epoch first ids kept label measures
n_removed n_words others own place places popular rest reads tag tokens whole""".split()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["the", "of", "Ab", "été", "漢字", "x1", "end.", "don't", "<|endoftext|>", "a|b", "so", "on"]

    def some(n: int) -> list[str]:
        return [rng.choice(words) + str(rng.randrange(30)) for _ in range(n)]

    passage = " ".join(some(30))
    texts = [None, "", "one", "a  b \n c", "same " * 200, passage]
    texts += [f"{' '.join(some(70))}\n\n    code {i}\n{passage}\n\tlast{i} {' '.join(some(20))}  \n" for i in range(4)]
    texts += ["\n".join(" ".join(some(12)) for _ in range(rng.randint(5, 15))) for _ in range(40)]
    return [(i, t, "en", f"s{min(i % 9, 2)}", len(t or "")) for i, t in enumerate([*texts, texts[20]])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_pass_any_column_through(spark, rows):
    extra = {c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHING}
    docs = spark.createDataFrame(rows, DOCS).withColumns(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [*DOCS.replace(",", "").split()[::2], *CLASHING]
    found = docs.collect()
    assert len(found) > 20
    assert all(r[c] == f"{c} {r.doc_id}" for r in found for c in CLASHING)


def test_changed_documents_keep_their_layout(spark, rows):
    docs = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, DOCS), "")
    found = {r.doc_id: r for r in docs.collect()}
    passage = rows[5][1]
    assert found[5].text == passage
    for i in range(6, 10):
        assert found[i].text == rows[i][1].replace(passage, "")
        assert found[i].n_chars == len(found[i].text)
    assert found[15].text == rows[15][1]


def test_last_stage_knows_the_order_of_the_mix(spark, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame(rows, DOCS)
    want = mixing.mix(docs, max_repeats=1.5).select("doc_id", "epoch", "place").collect()
    got = corpus_pipeline.encode(spark, corpus_pipeline.mix_sources(spark, docs, ""), "").select("doc_id", "epoch", "place").collect()
    assert sorted(got) == sorted(want)
    assert len(got) > len(rows)


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES[: 5 if os.environ.get("TOKENIZER_DIR") else 4]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_remaining_text(spark, rows, folder):
    seen, want = set(), []
    for doc_id, text, *_ in rows:
        words, gone = _words(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want.append((doc_id, len(words), len(gone), _sha(b" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert sorted(map(tuple, queries.remaining_text(spark, folder).collect())) == want


def test_near_duplicate_groups(spark, rows, folder):
    marks = []
    for _, text, *_ in rows:
        words = [w.lower() for w in _words(text)]
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (marks[i] ^ marks[j]).bit_count() <= 4) for i in range(len(rows))]
    want = [(r[0], f"{m:016x}", g) for r, m, g in zip(rows, marks, group, strict=True)]
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, folder).collect())) == want


def test_token_queries_equal_the_libraries(spark, rows, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_BPE))
    by_piece = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file(queries.PIECE_BPE))
    packed, counted, encoded, start = [], [], [], 0
    for doc_id, text, *_ in rows:
        ids = byte_level.encode(text or "", add_special_tokens=False).ids
        counted.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 512))
        packed.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], dtype="<u4").tobytes())))
        start += len(ids) + 1
        ids = by_piece.encode(text or "")
        encoded.append((doc_id, len(ids), _sha(",".join(map(str, ids))), _sha(by_piece.decode(ids))))
    assert sorted(map(tuple, queries.packed_documents(spark, folder).collect())) == packed
    assert sorted(map(tuple, queries.document_tokens(spark, folder).collect())) == counted
    assert sorted(map(tuple, queries.piece_ids(spark, folder).collect())) == encoded


def test_quality_scores_of_held_out_documents(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("good fine text here words" .split() if i % 2 else ["zz", "qq", "##"]) for _ in range(40))) for i in range(400)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found if r.held_out} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.predicted == r.doc_id % 2 for r in held) > 0.95 * len(held)
