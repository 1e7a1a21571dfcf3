"""Ranked lexical search that bounds whole intervals of documents.

Each item's best documents are found by a BM25-like integer score: rare terms
weigh more, repetitions of a term count ever less, and long documents need
more of them.

Documents lie in blocks. A block has a posting list per term, and over its
lists a sparse table that answers range-maximum queries: the highest impact
that a term has in any interval of documents. The answers of all terms of an
item add up to a bound for the interval. The search always goes on with the
intervals of the highest bounds. It splits each at the document where the
strongest term has its maximum, scores that document exactly, and drops
intervals that cannot beat the item's k-th best document so far.

Two passes: the first cuts the texts into terms and stores the posting lists of
the items' terms, from which the document frequencies are summed; the second
searches the stored blocks. The items are the small side: they are sent to the
tasks in parts of at most ``ITEM_BYTES``, one search for each part.

Defined cases: terms are runs of ASCII letters and digits and of all
characters beyond ASCII; only A-Z are lower-cased. Null texts have no terms;
documents and items without terms are no results and get none. Documents with
a null id come before others of the same score. Rows that share an id are
searched one by one; equal items are one. Empty tables give no rows.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.text_batches import raw_texts, slices
from logtide.session import work_dir

ITEM_BYTES = 32 << 20
# Intervals that are split at a time.
WIDTH = 256
NO_ID = -(2**63)
# How repetitions of a term saturate, and the percentage of a document's length that counts.
SATURATION = 8
LENGTH_PERCENT = 90

INDEX = "ids array<bigint>, sizes array<bigint>, terms array<int>, docs array<int>, times array<int>"
FOUND = "item int, doc_id bigint, score bigint"

_LETTERS = bytes(
    (c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_LETTERS).split()


def _index_batches(batches, numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: ids, lengths and the postings, by term and document."""
    for batch in slices(batches, "text"):
        split = [terms_of(t) for t in raw_texts(batch.column("text"))]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        codes, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
        known = np.array([numbers.get(w, -1) for w in distinct], dtype=np.int64)
        term = known[codes] if len(codes) else np.zeros(0, dtype=np.int64)
        doc = np.repeat(np.arange(len(sizes)), sizes)[term >= 0]
        pairs, times = np.unique(doc * len(numbers) + term[term >= 0], return_counts=True)
        doc, term = np.divmod(pairs, max(len(numbers), 1))
        # Documents with the same most frequent term lie side by side, so intervals hold similar ones.
        main = np.zeros(len(sizes), dtype=np.int64)
        rising = np.lexsort((term, times))
        main[doc[rising]] = term[rising]
        order = np.lexsort((sizes, main))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        doc = place[doc]
        by_term = np.lexsort((doc, term))
        columns = [batch.column("doc_id").to_numpy()[order], sizes[order], term[by_term], doc[by_term], times[by_term]]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, k)) for c, k in zip(columns, kinds, strict=True)],
            names=["ids", "sizes", "terms", "docs", "times"],
        )


class Block:
    """Posting lists of a block, with one sparse table of range maxima over all of them."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, documents: int):
        self.documents, self.shift = documents, max(1, documents.bit_length())
        self.keys = terms.astype(np.int64) * (documents + 1) + docs
        # An impact and its document in one number, so the maximum also tells where it is.
        tables, span = [(impacts << self.shift) | docs], 1
        longest = int(np.bincount(terms).max(initial=0)) if len(terms) else 0
        while span * 2 <= longest:
            last = tables[-1]
            tables.append(np.concatenate([np.maximum(last[:-span], last[span:]), last[-span:]]))
            span *= 2
        self.tables = np.stack(tables)

    def highest(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term (rows) and interval ``low`` to ``high - 1`` (columns): the highest impact and its document."""
        base = terms[:, None] * (self.documents + 1)
        first, last = np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)
        found, size = last > first, np.maximum(last - first, 1)
        level = np.frexp(size)[1] - 1  # floor of the logarithm
        first = np.minimum(first, self.tables.shape[1] - 1)
        best = np.maximum(self.tables[level, first], self.tables[level, np.maximum(last - (1 << level), 0)])
        best = np.where(found, best, 0)
        return best >> self.shift, best & ((1 << self.shift) - 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Put this block's documents into the heap ``best`` of ``(score, -id)``; returns how many were scored."""
        low, high = np.array([0]), np.array([self.documents])
        bound, split = self._bounds(terms, weights, low, high)
        scored = 0
        while len(low):
            need = best[0][0] if len(best) == k else 1
            alive = bound >= need
            low, high, bound, split = low[alive], high[alive], bound[alive], split[alive]
            if not len(low):
                break
            if len(low) > WIDTH:
                now = np.zeros(len(low), dtype=bool)
                now[np.argpartition(-bound, WIDTH)[:WIDTH]] = True
            else:
                now = np.ones(len(low), dtype=bool)
            at = split[now]
            scores = weights @ self.highest(terms, at, at + 1)[0]
            scored += len(at)
            for i in np.flatnonzero(scores >= need).tolist():
                entry = (int(scores[i]), -int(ids[at[i]]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            new_low, new_high = np.concatenate([low[now], at + 1]), np.concatenate([at, high[now]])
            filled = new_low < new_high
            new_low, new_high = new_low[filled], new_high[filled]
            new_bound, new_split = self._bounds(terms, weights, new_low, new_high)
            low, high = np.concatenate([low[~now], new_low]), np.concatenate([high[~now], new_high])
            bound, split = np.concatenate([bound[~now], new_bound]), np.concatenate([split[~now], new_split])
        return scored

    def _bounds(self, terms, weights, low, high) -> tuple[np.ndarray, np.ndarray]:
        """The bound of each interval, and the document where its strongest term is at its maximum."""
        impacts, docs = self.highest(terms, low, high)
        parts = impacts * weights[:, None]
        return parts.sum(axis=0), docs[np.argmax(parts, axis=0), np.arange(len(low))]


def _search_batches(batches, items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of every item in this task's blocks; its best so far bound the later blocks."""
    best: list[list[tuple[int, int]]] = [[] for _ in items]
    for batch in batches:
        for row in range(batch.num_rows):
            ids, sizes, terms, docs, times = (
                batch.column(c)[row].values.to_numpy().astype(np.int64) for c in ("ids", "sizes", "terms", "docs", "times")
            )
            if not len(terms):
                continue
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * documents // words
            impacts = 1_000_000_000 * times // (1000 * times + SATURATION * length[docs])
            block = Block(terms, docs, impacts, len(ids))
            for own, found in zip(items, best, strict=True):
                if len(own):
                    block.search(own, weights[own], ids, found, k)
    rows = [(item, -other, score) for item, found in enumerate(best) for score, other in found]
    columns = list(zip(*rows, strict=True)) if rows else [[], [], []]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)],
        names=["item", "doc_id", "score"],
    )


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search for items whose texts together are small enough for the driver and every task."""
    spark = docs.sparkSession
    asked = [(r["item_id"], terms_of((r["text"] or "").encode())) for r in items.collect()]
    numbers = {w: i for i, w in enumerate(sorted({w for _, words in asked for w in words}))}
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = work_dir(spark, "posting-lists")
    source.mapInArrow(functools.partial(_index_batches, numbers=numbers), INDEX).write.parquet(path)
    index = spark.read.schema(INDEX).parquet(path)
    filled = F.filter("sizes", lambda n: n > 0)
    sums = index.select(F.size(filled).alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("l"))
    documents, words = sums.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms only
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    own = [np.array(sorted({numbers[w] for w in words}), dtype=np.int64) for _, words in asked]
    search = functools.partial(
        _search_batches, items=own, weights=weights, documents=documents, words=max(words, 1), k=k
    )
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(asked)], "item int, item_id bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = index.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    doc_id = F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", doc_id, "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents (``doc_id, text``) for each item (``item_id, text``)."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = math.ceil(size / ITEM_BYTES) or 1
    if parts == 1:
        return _search_part(docs, items, k)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(2 * parts))  # half full on average
    return functools.reduce(DataFrame.unionByName, [_search_part(docs, items.where(part == i), k) for i in range(2 * parts)])
