"""Corpus queries over the stored tables, each ``(spark, tables_dir) -> DataFrame``.

They apply an operator of this package to a whole table with production
settings and return one small row per document, with digests in place of
texts. Tokenizer files are looked up in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (
    conversations,
    jaccard_join,
    mixing,
    packed_tokens,
    piece_bpe,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_passages,
    simhash,
    token_counts,
    top_k,
)
from logtide.session import work_dir
from logtide.sources import tables

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
GOOD_SCORE = 0.3

# The 20 largest integer inner products of every twentieth vector with all others.
NEAREST_VECTORS_SQL = """
WITH v AS (
    SELECT row_number() OVER () AS place, vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS e
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
    SELECT q.vec_id AS query_id, c.vec_id, max(list_dot_product(q.e, c.e))::BIGINT AS score
    FROM v q JOIN v c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
    GROUP BY q.vec_id, c.vec_id, c.place
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM s
QUALIFY rank <= 20
"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remaining_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occur earlier are removed."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by a classifier trained on the labels that are not held out."""
    docs = tables.load(spark, folder, "documents")
    labels = tables.load(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_model.score_documents(docs, quality_model.train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return top_k.top_k(tables.load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document, and whether it passes the base and the adaptive rules."""
    docs = tables.load(spark, folder, "documents")
    measured = quality_rules.with_measures(docs).select("doc_id", "lang", "source", "measures")
    measured = spark.read.parquet(_stored(measured, "text-measures"))
    judged = quality_rules.judge(measured, quality_rules.usual_ranges(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "kept")


def _stored(df: DataFrame, name: str) -> str:
    """Write a small interim table to the shared work folder; returns its path."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from bit-packed files."""
    path = work_dir(spark, "packed-tokens")
    packed_tokens.write_packed(tables.load(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE))
    return packed_tokens.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``) and describe what reading the result gives."""
    formatted = conversations.format_trees(conversations.chain(turns))
    read = formatted.select(
        F.col("tree").alias("conv_id"),
        conversations.read_turns(F.col("formatted")).alias("turns"),
        conversations.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to read in which epoch and order, smaller sources up to one and a half times."""
    docs = tables.load(spark, folder, "documents")
    return mixing.mix(docs, max_repeats=1.5).select("doc_id", "source", "epoch", "place")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's sentence-piece ids, and of the text they decode to."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    encoded = piece_bpe.encode_documents(docs, tokenizer_file(PIECE_BPE))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(tables.load(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.token_counts(tables.load(spark, folder, "documents"), tokenizer_file(BYTE_BPE))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of 5-word shingles of each document, and the smallest document that it is similar to."""
    return jaccard_join.similar_documents(tables.load(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.search(tables.load(spark, folder, "documents"), tables.load(spark, folder, "benchmark"))
