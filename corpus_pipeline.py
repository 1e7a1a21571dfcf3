"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run(spark, folder)`` applies the stages to the stored ``documents`` table.
Each stage is written as Parquet and read again by the next one, so a lost
executor costs at most one stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import mixing, piece_bpe, quality_rules, repeated_passages, simhash
from logtide.llm.queries import PIECE_BPE, tokenizer_file
from logtide.session import work_dir
from logtide.sources import tables
from logtide.sources.writes import stage


# Columns that the operators read. All others travel in one column, so their names cannot clash.
READ = ["doc_id", "text", "lang", "source"]


def _packed(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in READ]
    return docs.select(*READ, F.struct(*others, F.lit(0).alias("end")).alias("others"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with the columns of ``docs``."""
    return found.select(*[c if c in READ else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out from their language and source."""
    measured = stage(quality_rules.with_measures(_packed(docs)), work_dir(spark, "text-measures"))  # used twice
    return _unpacked(quality_rules.judge(measured, quality_rules.usual_ranges(measured)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Ids may be null or repeated, so a row is known by its id and a hash of all its columns.
    """
    packed = _packed(docs)
    named = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id")  # the hash tells null from 0
    keyed = packed.select("*", named, F.xxhash64(F.col("doc_id").isNull(), *packed.columns).alias("_row"))
    first = simhash.first_rows(keyed, "_row").select(named, "_row")
    return _unpacked(keyed.join(first, ["_id", "_row"], "left_semi").dropDuplicates(["_id", "_row"]), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 20 or more words that occur earlier; documents with nothing left go.

    The rest of a changed text keeps its spacing and line breaks.
    """
    stripped = repeated_passages.remove_repeats(_packed(docs)).where("n_removed = 0 or n_removed < n_words")
    changed = _unpacked(stripped.withColumn("text", F.coalesce("rest", "text")), docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of smaller sources, up to one and a half times, for a flatter mix."""
    return _unpacked(mixing.mix(_packed(docs), max_repeats=1.5), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    Sorted by ``epoch`` and ``place``, the rows are in the order of the mix.
    """
    ordered = mixing.with_order(docs.select(*READ))
    encoded = piece_bpe.encode_documents(ordered, tokenizer_file(PIECE_BPE))
    return encoded.select("doc_id", "lang", "source", "epoch", "place", "ids", "decoded")


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; the result is read from the last stage's files."""
    docs, path = tables.load(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, apply) in enumerate(STAGES, 1):
        apply(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
