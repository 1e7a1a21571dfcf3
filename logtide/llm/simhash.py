"""SimHash near-duplicates: fingerprints that differ in few bits, found exactly.

``fingerprints`` gives each document 64 bits: a bit is set if it is set in
over half of the XXH64 hashes (seed 42) of the document's word shingles.
``near_duplicates`` links fingerprints within ``max_bits`` differing bits and
labels every document with the smallest ``doc_id`` of its group.

The search uses the general pigeonhole principle. The bits are dealt into
parts; if the radii of the parts add up to ``max_bits - parts + 1``, two
fingerprints within ``max_bits`` bits lie within the radius of at least one
part. Each fingerprint is filed under its value in every part with a radius,
and under all values within that radius; those filed together are compared
in full. Which bits form a part, how many parts there are and which radius
each gets only changes the amount of work:

* Correlated bits share a part, measured over all fingerprints.
* Radii come from dynamic programming over the estimated number of filed rows
  and compared pairs, from the bit frequencies of all fingerprints.

Copies have one fingerprint, so the search sees each fingerprint once. Within
a crowded value no list of all pairs is made: a walk from fingerprint to
fingerprint emits a spanning tree of links, at most one per member, which
joins the same groups.

Defined cases: a document without words (or with a null text) has the
fingerprint zero and is linked like any other; one with fewer words than a
shingle uses its whole word sequence. Rows with equal or null ids each get
their row, the smallest id ignoring nulls. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import components
from logtide.llm.text_batches import raw_texts, slices
from logtide.session import checkpoint_root

BITS = 64
SEED = 42
# Values shared by more fingerprints than this are walked instead of compared pair by pair.
CROWDED = 32
# Work to file and shuffle a row, in comparisons of two fingerprints.
FILED_WORK = 50.0
# Links gathered in a task before they are reduced to stars.
HELD_LINKS = 1_000_000


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[:n].tolist(), last.tolist(), strict=True)]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, n, 1 << 16):
        counts += np.unpackbits(octets[lo : lo + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def _fingerprint_batches(batches, shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [_fingerprint(t, shingle) for t in raw_texts(batch.column("text"))]
        keys = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(found, pa.int64())], names=[*keys, "bits"])


def fingerprints(docs: DataFrame, shingle: int = 4, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The integer columns ``keys`` and ``bits`` for each row of ``docs``; bits as a signed 64-bit integer."""
    source = docs.select(*[F.col(k).cast("long").alias(k) for k in keys], F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"{k} bigint" for k in (*keys, "bits"))
    return source.mapInArrow(functools.partial(_fingerprint_batches, shingle=shingle), schema)


def bit_matrix(bits: np.ndarray) -> np.ndarray:
    """Rows of 64 bits, highest first."""
    return np.unpackbits(bits.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def _together(batches) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        x = bit_matrix(batch.column("bits").to_numpy()).astype(np.float32)
        total += x.T @ x
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays(
        [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel(), pa.float64())],
        names=["i", "j", "n"],
    )


def bits_together(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set: 64 by 64 sums over all rows."""
    sums = distinct.select("bits").mapInArrow(_together, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n"))
    out = np.zeros((BITS, BITS))
    for row in sums.collect():  # one row per pair of bits
        out[row.i, row.j] = row.n
    return out


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from a bit by the strongest correlation to the part."""
    share = together / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    related = np.abs((share - np.outer(p, p)) / spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(related[np.ix_(left, part)].sum(axis=1)))))
        out.append(sorted(part))
    return out


def _costs(part: list[int], p: np.ndarray, n: int, most: int) -> list[float]:
    """Estimated work of a part by radius -1 (not used), 0, 1, ...: rows filed and pairs compared."""
    near = np.zeros(len(part) + 1)
    near[0] = 1.0
    for b in part:  # distribution of the number of differing bits of two fingerprints
        d = 2 * p[b] * (1 - p[b])
        near[1:] = near[1:] * (1 - d) + near[:-1] * d
        near[0] *= 1 - d
    within, costs = np.cumsum(near), [0.0]
    for radius in range(most + 1):
        filed = n * sum(comb(len(part), r) for r in range(radius + 1))
        costs.append(FILED_WORK * filed + n * n * within[min(2 * radius, len(part))] / 2)
    return costs


def allot(together: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts and radii with the least estimated work; parts without a radius are left out."""
    p, best = np.diag(together) / max(n, 1), None
    for parts in range(1, max_bits + 2):
        groups = group_bits(together, n, parts)
        # plan[r]: least work of the parts so far, with radii + 1 adding up to r
        plan: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in groups:
            costs, new = _costs(part, p, n, max_bits), {}
            for (used, (work, radii)), radius in itertools.product(plan.items(), range(-1, max_bits + 1)):
                key, value = used + radius + 1, work + costs[radius + 1]
                if key <= max_bits + 1 and (key not in new or value < new[key][0]):
                    new[key] = (value, [*radii, radius])
            plan = new
        work, radii = plan[max_bits + 1]
        if best is None or work < best[0]:
            best = (work, [(g, r) for g, r in zip(groups, radii, strict=True) if r >= 0])
    return best[1]


def _file(batches, parts: list[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under its own value of every part and all values within the radius."""
    flips = []
    for k, (part, radius) in enumerate(parts):
        masks = [0] + [
            sum(1 << (BITS - 1 - b) for b in c) for r in range(1, radius + 1) for c in itertools.combinations(part, r)
        ]
        flips.append((k, sum(1 << (BITS - 1 - b) for b in part), np.array(masks, dtype=np.uint64)))
    for batch in batches:
        bits = batch.column("bits").to_numpy()
        for lo in range(0, len(bits), 4096):
            some = bits[lo : lo + 4096].view(np.uint64)
            for k, mask, masks in flips:
                values = ((some & np.uint64(mask))[:, None] ^ masks[None, :]).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(values), k, dtype=np.int8)),
                        pa.array(values),
                        pa.array(np.repeat(some, len(masks)).view(np.int64)),
                    ],
                    names=["part", "value", "bits"],
                )


def _walk(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links among ``bits``; found members leave the rest to be searched."""
    rest = bits
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                found = rest[close]
                yield np.full(len(found), at), found
                reached.extend(found)
                rest = rest[~close]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components in which every node links to the smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, label[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
    own = label == np.arange(len(nodes))
    return nodes[~own], nodes[label[~own]]


def _compare(batches, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints filed under one value; equal values are neighbours.

    They leave the task as stars, so that few rounds find the whole groups.
    """
    held, count = [], 0
    for a, b in _links(batches, max_bits):
        held.append((a.view(np.int64), b.view(np.int64)))
        count += len(a)
        if count > HELD_LINKS:
            held = [stars(*(np.concatenate(x) for x in zip(*held, strict=True)))]
            count = 0
    if held:
        a, b = stars(*(np.concatenate(x) for x in zip(*held, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links(batches, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def links(value: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.concatenate([[0], np.flatnonzero((value[1:] != value[:-1]).any(axis=1)) + 1])
        sizes = np.diff(np.concatenate([starts, [len(value)]]))
        group = np.repeat(np.arange(len(starts)), sizes)
        small = np.repeat(sizes <= CROWDED, sizes)
        for step in range(1, min(CROWDED, len(bits))):
            at = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            if not len(at):
                break
            at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
            yield bits[at], bits[at + step]
        for k in np.flatnonzero(sizes > CROWDED):
            yield from _walk(np.unique(bits[starts[k] : starts[k] + sizes[k]]), max_bits)

    held_value, held_bits = np.zeros((0, 2), dtype=np.int64), np.zeros(0, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        value = np.stack([batch.column("part").to_numpy().astype(np.int64), batch.column("value").to_numpy()], axis=1)
        held_value = np.concatenate([held_value, value])
        held_bits = np.concatenate([held_bits, batch.column("bits").to_numpy().view(np.uint64)])
        whole = int(np.flatnonzero((held_value != held_value[-1]).any(axis=1)).max(initial=-1)) + 1
        if whole:  # the last value may go on in the next batch
            yield from links(held_value[:whole], held_bits[:whole])
            held_value, held_bits = held_value[whole:], held_bits[whole:]
    if len(held_bits):
        yield from links(held_value, held_bits)


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: links that join the same groups as all pairs of ``bits`` within ``max_bits`` bits."""
    together, n = bits_together(distinct), distinct.count()
    parts = allot(together, n, max_bits)
    filed = distinct.select("bits").mapInArrow(
        functools.partial(_file, parts=parts), "part tinyint, value bigint, bits bigint"
    )
    dealt = filed.repartition("part", "value").sortWithinPartitions("part", "value")
    return dealt.mapInArrow(functools.partial(_compare, max_bits=max_bits), "a bigint, b bigint")


def _labelled(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` with the ``label`` that the fingerprints of a group share."""
    labels = components(links(distinct, max_bits)).withColumnRenamed("node", "bits")
    return distinct.join(labels, "bits", "left").withColumn("label", F.coalesce("label", "bits"))


def first_rows(docs: DataFrame, key: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id`` and ``key`` of one row per near-duplicate group of ``docs``.

    It is the row with the smallest ``doc_id``, then the smallest ``key``; rows
    without an id come last. ``key`` is an integer that tells rows with equal or null ids apart.
    """
    checkpoint_root(docs.sparkSession)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    distinct = fingerprints(docs, shingle, ("doc_id", key)).groupBy("bits").agg(F.min(order).alias("first")).checkpoint()
    firsts = _labelled(distinct, max_bits).groupBy("label").agg(F.min("first").alias("first"))
    return firsts.select("first.doc_id", f"first.{key}")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, bits, component_id``: the smallest ``doc_id`` reachable over links, for every document."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    grouped = _labelled(distinct, max_bits)
    firsts = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "label").select("bits", "component_id").checkpoint()
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")
