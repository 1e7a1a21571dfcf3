"""Count the tokens of documents without encoding them one by one.

Texts are cut into pieces that the tokenizer never merges across (a word with
the space before it). Each distinct piece is encoded once, its number of
tokens is joined to the frequencies of the piece in the documents, and the
products are summed per document. Token ids are never stored or moved.

* Blocks of documents give one row per distinct piece with the rows it occurs
  in, so a word of many documents is sent once per block, not per occurrence.
* Pieces that are entries of the vocabulary (a table of fixed size, which
  holds the most frequent words) are counted where the text is read; they
  never meet in one task, however hot they are.
* All other pieces are shuffled by piece and counted there; their sums go
  back to the block as one row per task.

Each input row gives one output row, also when ids repeat or are null. A null
text counts as empty: no bytes, no tokens. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import pieces
from logtide.llm.text_batches import slices, texts

BLOCK_ROWS = 1 << 16
BLOCK_BYTES = 32 << 20
# A row is either a piece with the rows of the block it occurs in, or the block's own documents.
FREQUENCY_SCHEMA = "piece string, block bigint, rows binary, n_tokens binary, documents binary"
SUM_SCHEMA = "block bigint, rows binary, n_tokens binary, documents binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
# Partial sums held in a task before they are passed on.
HELD_SUMS = 4_000_000


def _is_sentence_piece(tokenizer: str) -> bool:
    return tokenizer.endswith(".model")


@functools.cache
def _sentence_piece(tokenizer: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=tokenizer)


def split(text: str, tokenizer: str) -> list[str]:
    """Pieces whose token counts add up to that of the text."""
    if not _is_sentence_piece(tokenizer):
        return pieces.byte_level_pieces(text)
    found = pieces.space_mark_pieces(text.replace("▁", " "))  # the same to such a tokenizer
    if len(found) > 1 and not found[-1]:  # a last space belongs to what stands before it
        found[-2:] = [found[-2] + " "]
    return found


def count_tokens(distinct: list[str], tokenizer: str) -> np.ndarray:
    """Tokens of each piece, as the tokenizer's own library gives them."""
    if _is_sentence_piece(tokenizer):
        found = _sentence_piece(tokenizer).encode(distinct, num_threads=1)
    else:
        batch = pieces.byte_level_tokenizer(tokenizer).encode_batch_fast(distinct, add_special_tokens=False)
        return np.fromiter(map(len, batch), dtype=np.int64, count=len(batch))
    return np.fromiter(map(len, found), dtype=np.int64, count=len(found))


@functools.cache
def _vocabulary_counts(tokenizer: str) -> dict[str, int]:
    """Tokens of each vocabulary entry that stands as a piece of its own."""
    if _is_sentence_piece(tokenizer):
        model = _sentence_piece(tokenizer)
        entries = [p[1:] for p in map(model.id_to_piece, range(model.get_piece_size())) if p[:1] == "▁" and p[1:]]
    else:
        model = pieces.byte_level_tokenizer(tokenizer)
        entries = [model.decode([i], skip_special_tokens=False) for i in range(model.get_vocab_size())]
    entries = sorted({e for e in entries if split(e, tokenizer) == [e]})
    return dict(zip(entries, count_tokens(entries, tokenizer).tolist(), strict=True))


def _packed(documents: pa.RecordBatch) -> bytes:
    """``doc_id`` and ``n_bytes`` of a block's documents as one value, which rows of pieces can leave out."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_batch(documents)
    return sink.getvalue().to_pybytes()


def _unpacked(value: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(value).read_next_batch()


def _frequencies(batches, tokenizer: str) -> Iterator[pa.RecordBatch]:
    known, block = _vocabulary_counts(tokenizer), TaskContext.get().partitionId() << 40
    names = ["piece", "block", "rows", "n_tokens", "documents"]
    for batch in slices(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
        index: dict[str, int] = {}
        found = [
            np.array([index.setdefault(p, len(index)) for p in split(t, tokenizer)], dtype=np.int32)
            for t in texts(batch.column("text"))
        ]
        rows, codes = np.repeat(np.arange(len(found), dtype=np.uint16), list(map(len, found))), np.concatenate(found)
        counts = np.array([known.get(p, 0) for p in index], dtype=np.int64)
        sums = np.bincount(rows, weights=counts[codes], minlength=len(found))
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        own = [pa.nulls(1, pa.string()), pa.array([block]), pa.nulls(1, pa.binary()), pa.array([sums.astype("<u4").tobytes()])]
        documents = pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes], names=["doc_id", "n_bytes"])
        yield pa.RecordBatch.from_arrays([*own, pa.array([_packed(documents)], pa.binary())], names=names)
        unknown = np.flatnonzero(counts[codes] == 0)
        if len(unknown):
            order = unknown[np.argsort(codes[unknown], kind="stable")]
            first = np.concatenate([[0], np.flatnonzero(np.diff(codes[order])) + 1])
            words = np.array(list(index), dtype=object)[codes[order[first]]]
            ends = np.concatenate([first, [len(order)]]).astype(np.int32) * 2
            data = rows[order].astype("<u2").tobytes()
            where = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            n, none = len(first), pa.nulls(len(first), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(np.full(n, block)), where, none, none], names=names
            )
        block += BLOCK_ROWS


def _sums(at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sums by document row, one output row per block."""
    blocks, first = np.unique(at // BLOCK_ROWS, return_index=True)
    ends = [*first[1:].tolist(), len(at)]
    rows = [(at[i:j] % BLOCK_ROWS).astype("<u2").tobytes() for i, j in zip(first.tolist(), ends, strict=True)]
    sums = [n[i:j].astype("<u4").tobytes() for i, j in zip(first.tolist(), ends, strict=True)]
    none = pa.nulls(len(blocks), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks * BLOCK_ROWS), pa.array(rows, pa.binary()), pa.array(sums, pa.binary()), none],
        names=["block", "rows", "n_tokens", "documents"],
    )


def _row_numbers(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers per value, all row numbers) of a binary column without nulls."""
    ends = np.frombuffer(rows.buffers()[1], dtype=np.int32)[rows.offset : rows.offset + len(rows) + 1]
    return np.diff(ends) // 2, np.frombuffer(rows.buffers()[2], dtype="<u2")[ends[0] // 2 : ends[-1] // 2]


def _count(batches, tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Count each piece once (equal pieces are neighbours) and add up its share per document row."""
    at, n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    last = (None, 0)
    for batch in batches:
        own = pc.is_null(batch.column("piece"))
        if pc.any(own).as_py():  # the blocks' documents, which come first
            yield batch.filter(own).select(["block", "rows", "n_tokens", "documents"])
            batch = batch.filter(pc.invert(own))
        if not batch.num_rows:
            continue
        coded = batch.column("piece").dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = words[1:] if words[0] == last[0] else words
        counts = np.concatenate([[last[1]] * (len(words) - len(new)), count_tokens(new, tokenizer)]).astype(np.int64)
        last = (words[-1], counts[-1])
        sizes, where = _row_numbers(batch.column("rows"))
        at, back = np.unique(
            np.concatenate([at, np.repeat(batch.column("block").to_numpy(), sizes) + where]), return_inverse=True
        )
        n = np.bincount(back, weights=np.concatenate([n, np.repeat(counts[coded.indices.to_numpy()], sizes)])).astype(np.int64)
        if len(at) > HELD_SUMS:
            yield _sums(at, n)
            at, n = at[:0], n[:0]
    if len(at):
        yield _sums(at, n)


def _total(batches) -> Iterator[pa.RecordBatch]:
    """Add the sums of each block to its documents, which come first."""
    documents, total = None, np.zeros(0, dtype=np.int64)
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("rows", "n_tokens", "documents"))
        for rows, sums, own in zip(*columns, strict=True):
            n = np.frombuffer(sums, dtype="<u4").astype(np.int64)
            if own is None:
                total[np.frombuffer(rows, dtype="<u2")] += n
            else:
                if documents is not None:
                    yield _counted(documents, total)
                documents, total = _unpacked(own), n
    if documents is not None:
        yield _counted(documents, total)


def _counted(documents: pa.RecordBatch, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*documents.columns, pa.array(total)], names=["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is a file for the ``tokenizers`` library (``.json``, byte
    level) or for ``sentencepiece`` (``.model``); counts equal what that
    library gives for the whole text without begin, end or added tokens.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = source.mapInArrow(functools.partial(_frequencies, tokenizer=tokenizer), FREQUENCY_SCHEMA)
    # Both kinds of rows come from one pass; those of the blocks' documents are dealt by block.
    dealt = found.repartition(F.coalesce("piece", F.col("block").cast("string"))).sortWithinPartitions("piece")
    sums = dealt.mapInArrow(functools.partial(_count, tokenizer=tokenizer), SUM_SCHEMA)
    # A null in ``rows`` marks a block's documents and sorts first.
    return sums.repartition("block").sortWithinPartitions("block", "rows").mapInArrow(_total, RESULT_SCHEMA)
