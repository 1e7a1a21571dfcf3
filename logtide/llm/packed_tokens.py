"""Token ids in fixed-width bit-packed files with random access.

``write_packed`` encodes documents in ascending ``doc_id`` order and stores
the ids of each document, closed by an end id, as one continuous stream. An
id takes as many bits as the largest id of the vocabulary needs. The stream
lies in blocks of whole documents; a block says where it starts in its file
and where each of its documents starts, so any document or range of ids is
unpacked on its own, without reading what stands before it.

Layout under the given folder (Parquet, so task retries and remote stores
need no care of ours):

* ``blocks``: ``shard, first, width, doc_ids, offsets, packed``. ``offsets``
  has one more entry than ``doc_ids``; ``packed`` holds the ids as big-endian
  bit fields of ``width`` bits.
* ``shards``: ``shard, start``: the number of ids in all shards before it,
  one row per file.

Null texts count as empty and give just the end id. Documents with a null id
come first; rows that share an id stay apart, in no fixed order among
themselves. An empty table gives a readable store without rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm import pieces
from logtide.llm.text_batches import lists, slices

BLOCK_SCHEMA = (
    "shard int, first bigint, width int, doc_ids array<bigint>, offsets array<bigint>, packed binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"


def bits_for(vocabulary: int) -> int:
    """Bits that the ids 0 to ``vocabulary - 1`` need."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive big-endian fields of ``width`` bits, padded to a whole byte."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, 4 - width // 8 :].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1)[:, 32 - width :]).tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` on, without touching the others."""
    bit = start * width
    part = np.frombuffer(packed, dtype=np.uint8, count=-(-(bit + count * width) // 8) - bit // 8, offset=bit // 8)
    octets = np.zeros((count, 4), dtype=np.uint8)
    if width % 8 == 0:
        octets[:, 4 - width // 8 :] = part.reshape(count, -1)
    else:
        fields = np.unpackbits(part)[bit % 8 : bit % 8 + count * width].reshape(count, width)
        octets = np.packbits(np.pad(fields, ((0, 0), (32 - width, 0))), axis=1)
    return octets.view(">u4").reshape(-1).astype(np.uint32)


def _pack_batches(batches, tokenizer: str, end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    shard, first = TaskContext.get().partitionId(), 0
    memory = pieces.byte_level_ids(tokenizer)
    for batch in slices(batches, "text", 4 << 20):
        ids, lengths = memory.encode_texts(batch.column("text"))
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([shard], pa.int32()),
                pa.array([first], pa.int64()),
                pa.array([width], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                lists(offsets, np.array([len(offsets)]), pa.int64()),
                pa.array([pack(ids, width)], pa.binary()),
            ],
            names=["shard", "first", "width", "doc_ids", "offsets", "packed"],
        )
        first += len(ids)


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with a byte-level tokenizer file into the folder ``path``."""
    width = bits_for(pieces.byte_level_tokenizer(tokenizer).get_vocab_size())
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    convert = functools.partial(_pack_batches, tokenizer=tokenizer, end_id=end_id, width=width)
    ordered.mapInArrow(convert, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts.write.parquet(f"{path}/shards")


def _with_start(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, their place in the whole stream. ``shards`` has one row per file."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shards = spark.read.schema("shard int, start bigint").parquet(f"{path}/shards")
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("first"))


def _read_documents(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            at = np.array(row["offsets"], dtype=np.int64)
            ids = unpack(row["packed"], row["width"], 0, int(at[-1])).astype("<u4").tobytes()
            column = pa.Array.from_buffers(
                pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + at[:-1]), column],
                names=["doc_id", "start", "ids"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it) and ``ids`` with the end id.

    ``ids`` are little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads them.
    """
    return _with_start(spark, path).mapInArrow(_read_documents, DOCUMENT_SCHEMA)


def read_range(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """The ids at positions ``first`` to ``first + count - 1`` of the whole stream.

    Only blocks that overlap the range are read; the ids come to the driver.
    """
    size = F.element_at("offsets", -1)
    near = _with_start(spark, path).where((F.col("start") < first + count) & (F.col("start") + size > first))
    found = []
    for row in near.select("start", "width", "packed", size.alias("n")).orderBy("start").collect():
        lo, hi = max(first, row.start) - row.start, min(first + count, row.start + row.n) - row.start
        found.append(unpack(bytes(row.packed), row.width, lo, hi - lo))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)
