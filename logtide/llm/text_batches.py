"""Arrow batches of documents, cut so that one step of Python work stays small.

Spark hands a Python task batches of a fixed number of rows, whatever their
texts weigh. ``slices`` cuts them by the bytes of a text column, so memory
does not depend on how long the documents are (a single longer text still
comes whole).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of at most ``max_rows`` rows whose texts take about ``max_bytes`` together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group, part = np.cumsum(sizes) // max_bytes, np.arange(len(sizes)) // max_rows
        cuts = np.flatnonzero(np.diff(group) | np.diff(part)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:], strict=False):
            yield batch.slice(lo, hi - lo)


def texts(column: pa.Array) -> list[str]:
    """The texts of a column; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))


def segments(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[starts[i] : starts[i] + lengths[i]]`` for all i."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return values[shift + np.arange(total)]
