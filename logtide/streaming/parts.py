"""Stored results of a stream whose files stay few, however long it runs.

Every micro-batch is stored as a part. Each time ``FAN`` parts of one size are
complete, they are merged into one of the next size, so a stream of n batches
is read from at most ``FAN - 1`` parts per power of ``FAN`` up to n.

``<path>/data/part=<stream>.<first>.<last>.<attempt>`` holds the rows of the
batches ``first`` to ``last``; the part counts from the moment a file of its
name stands in ``<path>/finished``. Readers take the widest finished parts and
skip those that they cover. So a stop at any point leaves a whole table, and a
batch that is run again after a stop is stored once.

A merge deletes what the merge before it had replaced, which gives readers
time to finish, and only parts that the same run wrote. ``replaced_parts``
lists the rest, for whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtide.session import list_names, remove_own_folder, write_marker

FAN = 10


class Part(NamedTuple):
    stream: str
    first: int
    last: int
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(map(str, self))


def _finished(spark: SparkSession, path: str) -> list[Part]:
    split = (name.split(".") for name in list_names(spark, f"{path}/finished"))
    return [Part(stream, int(first), int(last), attempt) for stream, first, last, attempt in split]


def _current(parts: list[Part]) -> list[Part]:
    found: list[Part] = []
    # The widest part from each batch on comes first, so one look back is enough.
    for part in sorted(parts, key=lambda p: (p.stream, p.first, -p.last, p.attempt)):
        if not found or found[-1].stream != part.stream or part.first > found[-1].last:
            found.append(part)
    return found


def current_parts(spark: SparkSession, path: str) -> list[Part]:
    """The parts that make up the table now."""
    return _current(_finished(spark, path))


def replaced_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders that no reader needs any more."""
    parts = _finished(spark, path)
    return [_folder(path, p) for p in sorted(set(parts) - set(_current(parts)))]


def _folder(path: str, part: Part) -> str:
    return f"{path}/data/part={part.name}"


def _read(spark: SparkSession, path: str, parts: list[Part], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(f"{schema}, part string").option("basePath", f"{path}/data")
    return reader.parquet(*[_folder(path, p) for p in parts]).select(*StructType.fromDDL(schema).names)


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows stored under ``path``; empty if there are none yet."""
    return _read(spark, path, current_parts(spark, path), schema)


class PartWriter:
    """Stores the micro-batches of a stream under ``path`` and merges them.

    ``combine`` may shrink the rows of several batches to fewer with the same
    meaning, such as sums of partial counts.
    """

    def __init__(
        self, path: str, schema: str, partition_by: Sequence[str] = (), combine: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.path, self.schema, self.partition_by = path, schema, list(partition_by)
        self.combine = combine or (lambda rows: rows)
        self._own: set[Part] = set()
        self._replaced: list[Part] = []

    def _write(self, rows: DataFrame, stream: str, first: int, last: int) -> None:
        part = Part(stream, first, last, uuid.uuid4().hex[:8])
        rows.write.partitionBy(*self.partition_by).parquet(_folder(self.path, part))
        write_marker(rows.sparkSession, f"{self.path}/finished/{part.name}")
        self._own.add(part)

    def append(self, rows: DataFrame, stream: str, batch: int) -> None:
        """Store a batch, unless it already is, and merge when enough parts are there."""
        spark = rows.sparkSession
        if not any(p.stream == stream and p.first <= batch <= p.last for p in current_parts(spark, self.path)):
            self._write(rows, stream, batch, batch)
        size = FAN
        while (batch + 1) % size == 0:
            self._merge(spark, stream, batch + 1 - size, batch)
            size *= FAN

    def _merge(self, spark: SparkSession, stream: str, first: int, last: int) -> None:
        parts = [p for p in current_parts(spark, self.path) if p.stream == stream and first <= p.first and p.last <= last]
        if len(parts) < 2:
            return
        rows = self.combine(_read(spark, self.path, parts, self.schema))
        self._write(rows.hint("rebalance", *self.partition_by), stream, first, last)
        for part in self._replaced:
            remove_own_folder(spark, f"{self.path}/finished/{part.name}")
            remove_own_folder(spark, _folder(self.path, part))
        self._replaced = [p for p in parts if p in self._own]
        self._own -= set(parts)
