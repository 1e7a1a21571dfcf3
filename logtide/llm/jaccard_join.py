"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Two documents link when their sets of 5-word shingles share at least
``percent`` of all shingles that either has. ``similar_documents`` labels every
document with the smallest ``doc_id`` that links reach.

How pairs are found without comparing everything:

1. Equal sets are one set from here on; copies cost nothing more.
2. Sets that are similar enough share at least one of their first
   ``n - ceil(n * percent / 100) + 1`` shingles in any common order. The order
   is by frequency, rarest first, so passages that many documents share come
   last. Frequencies are counts over all documents in ``BUCKETS`` hashed
   buckets, a table of fixed size.
3. A tile holds the sets that share such a shingle and lie in one size band, or
   just above it; sizes further apart cannot be similar.
4. Hashed bitmaps bound the overlap from above: a shingle whose bit the other
   set lacks is not shared. Sets of a tile that the bound allows to be similar
   are put in one cluster, each by a single link, so a large group of near
   copies makes few rows.
5. Every set of a cluster is sent to it once, and sorted shingle arrays are
   intersected there, again only where a finer bitmap allows it. Clusters
   beyond ``CELL_SETS`` are cut into blocks, and each pair of blocks is
   compared on its own.

Defined cases: words are runs of characters other than space and U+0009 to
U+000D; only A-Z are lower-cased. A document with fewer words than a shingle
has its whole word sequence as the only one. Documents without words, null
texts included, have no shingles and link with nothing. Rows that share an id
are documents of their own; a null id is the smallest of its group only if all
others are null too. Shingles and sets are told apart by 64-bit hashes. An
empty table gives no rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import components
from logtide.llm.simhash import HELD_LINKS, stars
from logtide.llm.text_batches import lists, raw_texts, slices
from logtide.operators import sizing
from logtide.session import remove_own_folder, work_dir
from logtide.sources.writes import stage

BUCKETS = 1 << 16
# Sets compared at once, and sets of a tile from which one is compared after the other.
CELL_SETS = 2048
CROWDED = 32
MAX_WORDS = 64
NO_ID = -(2**63)
PAIRS = "a bigint, b bigint"


def _shingle_hashes(documents: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every different shingle, in order of both."""
    split = [t.lower().split() for t in documents]  # of bytes: A-Z and ASCII white space only
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    codes, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
    if not len(codes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    words = pd.util.hash_array(distinct, categorize=False)[codes]
    document, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    left = sizes[document] - (np.arange(len(words)) - starts[document])  # words from here to the document's end
    hashes = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        inside = np.flatnonzero(left > i)
        mixed = hashes[inside] * np.uint64(0x9E3779B97F4A7C15) + words[inside + i] + np.uint64(i)
        hashes[inside] = mixed ^ (mixed >> np.uint64(29))
    whole = (left >= size) | ((left == sizes[document]) & (left > 0))  # a short document is one shingle
    document, hashes = document[whole], hashes[whole]
    order = np.lexsort((hashes, document))
    document, hashes = document[order], hashes[order]
    new = np.append(True, (np.diff(document) != 0) | (hashes[1:] != hashes[:-1]))
    return document[new], hashes[new]


def _octets(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column from flat 64-bit values and the number of them in each row."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * 8
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


def _set_batches(batches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        document, hashes = _shingle_hashes(raw_texts(batch.column("text")), size)
        lengths = np.bincount(document, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), _octets(hashes, lengths)], names=["doc_id", "n", "shingles"]
        )


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n, shingles``: the number of different shingles, and their sorted hashes as 64-bit integers."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(functools.partial(_set_batches, size=size), "doc_id bigint, n bigint, shingles binary")


def _flat(column: pa.Array) -> np.ndarray:
    """All 64-bit values of a binary column, one row after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def _count_batches(batches) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        total += np.bincount(_bucket(_flat(batch.column("shingles"))), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])


def frequencies(sets: DataFrame) -> np.ndarray:
    """Shingles of all sets by hashed bucket."""
    out = np.zeros(BUCKETS, dtype=np.int64)
    counted = sets.select("shingles").mapInArrow(_count_batches, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def _bitmap_words(band: np.ndarray) -> np.ndarray:
    """64-bit words of the bitmaps in a size band: one or two bits for each shingle, within limits."""
    return np.clip(2 ** (band.astype(np.int64) - 5.0), 1, MAX_WORDS).astype(np.int64)


def _bitmaps(hashes: np.ndarray, owner: np.ndarray, words: np.ndarray) -> pa.Array:
    """A hashed bitmap of each set, of the given number of 64-bit words (a power of two)."""
    first = np.cumsum(words) - words
    bit = hashes & (words[owner] * 64 - 1).astype(np.uint64)
    out = np.zeros(int(words.sum()), dtype=np.uint64)
    np.bitwise_or.at(out, first[owner] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return _octets(out, words)


def _signature_batches(batches, common: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, and a bitmap for each size band in which it can have a partner."""
    for batch in slices(batches, "shingles"):
        sizes, hashes = batch.column("n").to_numpy(), _flat(batch.column("shingles"))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((hashes, common[_bucket(hashes)], owner))
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = sizes - -(-sizes * percent // 100) + 1
        band = np.frexp(sizes)[1] - 1  # sizes from 2 ** band on
        words = _bitmap_words(band)
        below = np.where((band > 0) & (sizes * percent < 100 << band), _bitmap_words(band - 1), 0)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("kind"),
                batch.column("n"),
                pa.array(band, pa.int32()),
                lists(hashes[order[place < first[owner]]].view(np.int64), first, pa.int64()),
                _bitmaps(hashes, owner, words),
                _bitmaps(hashes[below[owner] > 0], owner[below[owner] > 0], below),
            ],
            names=["kind", "n", "band", "rare", "bitmap", "smaller"],
        )


def _whole_tiles(batches) -> Iterator[dict[str, np.ndarray]]:
    """The rows of complete tiles whose bitmaps have one width.

    Rows come by width and tile, so only the last tile of a batch may go on in the next one.
    """
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        widths = batch.column("width").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist(), len(widths)]
        for lo, hi in zip(edges, edges[1:], strict=False):
            if lo == hi:
                continue
            part = batch.slice(lo, hi - lo)
            new = {c: part.column(c).to_numpy() for c in ("tile", "n", "kind")}
            new["bitmap"] = _flat(part.column("bitmap")).reshape(hi - lo, -1)
            if held and held["bitmap"].shape[1] != new["bitmap"].shape[1]:
                yield held
                held = {}
            held = {c: np.concatenate([held[c], v]) for c, v in new.items()} if held else new
            end = int(np.searchsorted(held["tile"], held["tile"][-1]))
            if end:
                yield {c: v[:end] for c, v in held.items()}
                held = {c: v[end:] for c, v in held.items()}
    if held:
        yield held


def _may_link(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the overlap can be large enough, going by sizes and bitmaps."""
    x, y, size_a, size_b = rows["bitmap"][a], rows["bitmap"][b], rows["n"][a], rows["n"][b]
    only_a, only_b = (np.bitwise_count(p & ~q).sum(axis=1, dtype=np.int64) for p, q in ((x, y), (y, x)))
    overlap = np.minimum(size_a - only_a, size_b - only_b)
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _linked(rows: dict[str, np.ndarray], percent: int, similar) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same sets as all pairs would; those found leave the rest to be searched."""
    rest = np.arange(len(rows["n"]))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = np.array([reached.pop()])
            close = _may_link(rows, at, rest, percent)
            if similar:
                close[close] = [similar(at[0], other) for other in rest[close]]
            found, rest = rest[close], rest[~close]
            if len(found):
                yield np.repeat(at, len(found)), found
                reached.extend(found)


def _tile_links(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between sets of one tile that may be similar."""
    tile = rows["tile"]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1])
    sizes = np.diff(np.append(starts, len(tile)))
    at = np.flatnonzero(np.repeat(sizes <= CROWDED, sizes))
    for step in range(1, CROWDED):
        at = at[at + step < len(tile)]
        at = at[tile[at] == tile[at + step]]
        if not len(at):
            break
        close = at[_may_link(rows, at, at + step, percent)]
        yield close, close + step
    for k in np.flatnonzero(sizes > CROWDED):
        crowd = {c: v[starts[k] : starts[k] + sizes[k]] for c, v in rows.items()}
        for a, b in _linked(crowd, percent, None):
            yield a + starts[k], b + starts[k]


def _star_batches(links: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Links that leave a task as stars, so each set has one at most."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0
    for a, b in links:
        held.append((a, b))
        count += len(a)
        if count > HELD_LINKS:
            held, count = [stars(*map(np.concatenate, zip(*held, strict=True)))], 0
    if held:
        a, b = stars(*map(np.concatenate, zip(*held, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _candidate_batches(batches, percent: int) -> Iterator[pa.RecordBatch]:
    tiles = _whole_tiles(batches)
    return _star_batches((t["kind"][a], t["kind"][b]) for t in tiles for a, b in _tile_links(t, percent))


def _tiles(signatures: DataFrame) -> DataFrame:
    """The sets under each of their rarest shingles that others have too, by size band."""
    # Counting and joining need the same partitioning, so the shingles are shuffled once.
    rare = signatures.select("kind", F.explode("rare").alias("shingle")).repartition("shingle")
    shared = rare.groupBy("shingle").count().where("count > 1").select("shingle")
    filed = rare.join(shared.hint("merge"), "shingle", "left_semi")
    filed = filed.join(signatures.select("kind", "n", "band", "bitmap", "smaller"), "kind")
    own, below = F.struct("band", "bitmap"), F.struct((F.col("band") - 1).alias("band"), F.col("smaller").alias("bitmap"))
    banded = filed.select("shingle", "n", "kind", F.inline(F.array(own, below))).where(F.octet_length("bitmap") > 0)
    tile = F.xxhash64("shingle", "band").alias("tile")
    tiles = banded.select(tile, "n", "kind", "bitmap", F.octet_length("bitmap").alias("width"))
    return tiles.repartition("tile").sortWithinPartitions("width", "tile", "n", "kind")


def _cell_batches(batches, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each cell, found exactly; equal cells are neighbours."""

    def overlap_enough(x: np.ndarray, y: np.ndarray) -> bool:
        both = np.concatenate([x, y])
        both.sort(kind="stable")  # merges the two sorted arrays
        return (100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both)

    def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = ((c, k, s) for b in batches for c, k, s in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True))
        for _, cell in itertools.groupby(rows, key=lambda row: row[0]):
            kinds, sets = zip(*((kind, np.frombuffer(found, dtype=np.uint64)) for _, kind, found in cell), strict=True)
            kinds, sizes = np.array(kinds), np.array([len(x) for x in sets])
            words = np.full(len(sets), 1 << int(sizes.max() // 8).bit_length())  # eight bits or more for each shingle
            bitmaps = _flat(_bitmaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), words))
            found = {"n": sizes, "bitmap": bitmaps.reshape(len(sets), -1)}
            for a, b in _linked(found, percent, lambda i, j, sets=sets: overlap_enough(sets[i], sets[j])):
                yield kinds[a], kinds[b]

    return _star_batches(links())


def _named_sets(docs: DataFrame, size: int) -> DataFrame:
    return shingle_sets(docs, size).withColumn("kind", F.xxhash64("n", "shingles"))


def _links(candidates: DataFrame, docs: DataFrame, members: DataFrame, percent: int, size: int, path: str) -> DataFrame:
    """Exact links within the clusters that ``candidates`` join.

    The sets are made again, from one document for each.
    """
    # Most tasks find the same smallest set of a group, so few different links remain.
    candidates = stage(candidates.distinct(), f"{path}/candidates")
    clusters = components(candidates).select(F.col("node").alias("kind"), F.col("label").alias("cluster"))
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("kind") / CELL_SETS).cast("int").alias("blocks"))
    owners = members.join(sizing.for_join(clusters), "kind").groupBy("kind", "cluster").agg(F.min("doc_id").alias("doc_id"))
    owners = stage(owners.join(blocks, "cluster"), f"{path}/owners")
    texts = docs.join(sizing.for_join(owners.select("doc_id").distinct()), "doc_id", "left_semi")
    found = _named_sets(texts, size).dropDuplicates(["kind"]).join(owners.drop("doc_id"), "kind")
    own = F.pmod(F.xxhash64("kind"), F.col("blocks")).cast("int")
    found = found.select("cluster", "kind", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cell = F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    cells = found.select(cell, "kind", "shingles").repartition("cell").sortWithinPartitions("cell", "kind")
    return cells.mapInArrow(functools.partial(_cell_batches, percent=percent), PAIRS)


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``); ``percent`` is above 50."""
    if percent <= 50:
        raise ValueError("size bands hold similar sets only if percent is above 50")
    spark = docs.sparkSession
    path = work_dir(spark, "jaccard")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    sets = stage(_named_sets(docs, size), f"{path}/sets")
    members = stage(sets.select("doc_id", "n", "kind"), f"{path}/members")
    filled = sets.where("n > 0")
    sign = functools.partial(_signature_batches, common=frequencies(filled), percent=percent)
    kinds = filled.select("kind", "n", "shingles").mapInArrow(
        sign, "kind bigint, n bigint, band int, rare array<bigint>, bitmap binary, smaller binary"
    )
    kinds = stage(kinds.dropDuplicates(["kind"]), f"{path}/signatures")
    remove_own_folder(spark, f"{path}/sets")  # by far the largest of the interim tables

    filled = members.where("n > 0")
    candidates = _tiles(kinds).mapInArrow(functools.partial(_candidate_batches, percent=percent), PAIRS)
    groups = components(_links(candidates, docs, filled, percent, size, path))
    labels = groups.select(F.col("node").alias("kind"), "label")

    first = filled.groupBy("kind").agg(F.min(F.nullif("doc_id", F.lit(NO_ID))).alias("first"))
    named = first.join(labels, "kind", "left").withColumn("label", F.coalesce("label", "kind"))
    least = named.groupBy("label").agg(F.min("first").alias("component_id"))
    named = stage(named.join(least, "label").select("kind", "component_id"), f"{path}/named")
    doc_id, size_column = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles")
    alone = members.where("n = 0").select(doc_id, size_column, F.nullif("doc_id", F.lit(NO_ID)).alias("component_id"))
    return filled.join(sizing.for_join(named), "kind").select(doc_id, size_column, "component_id").unionByName(alone)
