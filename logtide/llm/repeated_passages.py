"""Remove passages that repeat earlier text, found with Aho-Corasick automata.

A window is ``window`` consecutive words of one document. Every word covered
by a window whose word sequence also starts earlier (in a document with a
smaller ``doc_id``, or further up in the same one) is removed, so the first
occurrence of each passage stays.

How it scales:

1. Each window is represented by an anchor: the phrase of ``phrase`` words
   with the smallest hash in it. Equal windows have equal anchors, and one
   anchor serves a run of neighbouring windows, so few rows are shuffled.
2. Only anchors that occur at least twice can belong to repeated windows.
   The text around them is cut into segments and sent to the anchor's shard.
   Equal segments of a task are sent once, by their first place.
3. An anchor with very many occurrences is cut into single windows that are
   dealt by their own words, so one popular phrase does not fill one task.
4. A shard confirms which windows recur, compiles them into an Aho-Corasick
   automaton and streams its segments through it to locate every occurrence.
   All but the first occurrence are returned.
5. The places come home to their documents, where the covered words go.

Shards hold the words themselves, so hash collisions cannot remove a word.

Defined cases: words are runs of characters other than space and U+0009 to
U+000D. A null text has no words. Null ids count as the smallest id. Rows that
share an id but not the text are different documents, ordered by a hash of
the text; fully equal rows are one document, and each gets its result. An
empty table gives no rows.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.text_batches import raw_texts, slices

# Occurrences from which an anchor's windows are dealt one by one.
POPULAR = 10_000
# Windows and distinct words after which a shard starts a new automaton.
AUTOMATON_WINDOWS = 100_000
AUTOMATON_WORDS = 500_000
# Words stand for single characters in an automaton; these code points are not characters.
SURROGATES = range(0xD800, 0xE000)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEGMENTS = "shard bigint, doc bigint, tag int, at int, n int, words string"
PLACES = "doc bigint, tag int, at int, n int"


class Anchored:
    """The words of some documents in one flat list, with the anchor of every window."""

    def __init__(self, documents: list[bytes], window: int, phrase: int):
        split = [t.split() for t in documents]
        self.words = [w for words in split for w in words]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        self.starts = np.cumsum(sizes) - sizes
        document = np.repeat(np.arange(len(split)), sizes)
        n = len(self.words) - window + 1
        self.place = np.zeros(0, dtype=np.int64)
        self.document = self.anchor = self.at = self.place
        if n <= 0:
            return
        codes, distinct = pd.factorize(np.array(self.words, dtype=object))
        hashes = pd.util.hash_array(distinct, categorize=False)[codes]
        phrases = np.zeros(len(hashes) - phrase + 1, dtype=np.uint64)
        for i in range(phrase):
            phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(phrases) + i]
            phrases ^= phrases >> np.uint64(29)
        # Smallest hash of each window and its first place, by doubling spans.
        best, where, span, wide = phrases, np.arange(len(phrases)), 1, window - phrase + 1
        while span < wide:
            step = min(span, wide - span)
            later = best[step:] < best[: len(best) - step]
            where = np.where(later, where[step:], where[: len(where) - step])
            best = np.minimum(best[step:], best[: len(best) - step])
            span += step
        whole = document[:n] == document[window - 1 :]
        self.place = np.flatnonzero(whole)  # first word of each window
        self.document, self.anchor, self.at = document[self.place], best[whole].view(np.int64), where[whole]

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First window and number of windows of each run that shares one anchor phrase."""
        if not len(self.place):
            return self.place, self.place
        new = np.flatnonzero(np.diff(self.at) | np.diff(self.document)) + 1
        first = np.concatenate([[0], new])
        return first, np.diff(np.concatenate([first, [len(self.place)]]))


def _anchors(batches, window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, each once with its number of occurrences."""
    for batch in slices(batches, "text"):
        found = Anchored(raw_texts(batch.column("text")), window, phrase)
        first, _ = found.runs()
        document, anchor = found.document[first], found.anchor[first]
        order = np.lexsort((anchor, document))
        document, anchor = document[order], anchor[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(document) != 0) | (anchor[1:] != anchor[:-1])
        at = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc").take(pa.array(document[at])),
                pa.array(anchor[at], pa.int64()),
                pa.array(np.diff(np.append(at, len(order))), pa.int64()),
            ],
            names=["doc", "anchor", "times"],
        )


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ..., size - 1 for each size."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _segments(batches, window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Text around repeated anchors, by shard. Of equal segments only the first carries its words."""
    for batch in slices(batches, "text"):
        batch = batch.filter(pc.is_valid(batch.column("anchors")))
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([batch]).sort_by([("doc", "ascending"), ("tag", "ascending")]).combine_chunks()
        batch = batch.to_batches()[0]
        # Fully equal rows are one document: only the first is searched.
        docs, tags = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
        batch = batch.filter(pa.array(np.append(True, (docs[1:] != docs[:-1]) | (tags[1:] != tags[:-1]))))
        found = Anchored(raw_texts(batch.column("text")), window, phrase)
        first, sizes = found.runs()
        repeated = np.isin(found.anchor[first], batch.column("anchors").flatten().to_numpy())
        first, sizes = first[repeated], sizes[repeated]
        popular = np.isin(found.anchor[first], batch.column("popular").flatten().to_numpy())
        parts = np.where(popular, sizes, 1)  # a popular anchor's run becomes single windows
        first = np.repeat(first, parts) + _counting(parts)
        popular, sizes = np.repeat(popular, parts), np.repeat(np.where(popular, 1, sizes), parts)
        if not len(first):
            continue
        place = found.place[first]
        spans = zip(place.tolist(), (place + sizes + window - 1).tolist(), strict=True)
        codes, distinct = pd.factorize(np.array([b" ".join(found.words[i:j]) for i, j in spans], dtype=object))
        by_words = pd.util.hash_array(distinct, categorize=False).view(np.int64)[codes]
        sent = np.zeros(len(codes), dtype=bool)
        sent[np.unique(codes, return_index=True)[1]] = True
        owner = found.document[first]
        docs = batch.column("doc").to_numpy()[owner]
        yield pa.RecordBatch.from_arrays(
            [
                # Segments without words are settled, so they are spread by document.
                pa.array(np.where(sent, np.where(popular, by_words, found.anchor[first]), docs)),
                pa.array(docs),
                batch.column("tag").take(pa.array(owner)),
                pa.array((place - found.starts[owner]).astype(np.int32)),
                pa.array(sizes.astype(np.int32)),
                pa.array(np.where(sent, distinct[codes], None), pa.binary()).cast(pa.string()),
            ],
            names=["shard", "doc", "tag", "at", "n", "words"],
        )


class _Shard:
    """Segments of whole shards, their first places before later ones, until an automaton is due."""

    def __init__(self, window: int):
        self.window = window
        self.letters: dict[str, str] = {}
        self.segments: list[tuple[tuple[int, int, int], str]] = []
        self.windows = 0

    def add(self, place: tuple[int, int, int], words: str) -> None:
        for w in words.split(" "):
            if w not in self.letters:
                code = len(self.letters) + 1
                self.letters[w] = chr(code if code < SURROGATES.start else code + len(SURROGATES))
        text = "".join(map(self.letters.__getitem__, words.split(" ")))
        self.segments.append((place, text))
        self.windows += len(text) - self.window + 1

    def full(self) -> bool:
        return self.windows > AUTOMATON_WINDOWS or len(self.letters) > AUTOMATON_WORDS

    def later_places(self) -> Iterator[tuple[int, int, int, int]]:
        """Every run of windows that earlier ones equal, as (doc, tag, at, n)."""
        first: dict[str, tuple[int, int, int]] = {}
        automaton = ahocorasick.Automaton()
        for (doc, tag, at), text in self.segments:
            for i in range(len(text) - self.window + 1):
                phrase = text[i : i + self.window]
                if phrase in first:
                    automaton.add_word(phrase, first[phrase])  # confirmed: it recurs
                else:
                    first[phrase] = (doc, tag, at + i)
        del first
        if not len(automaton):
            return
        automaton.make_automaton()
        for (doc, tag, at), text in self.segments:
            begun, n = 0, 0
            for end, earliest in automaton.iter(text):
                start = at + end - self.window + 1
                if earliest == (doc, tag, start):
                    continue
                if n and start != begun + n:
                    yield doc, tag, begun, n
                    n = 0
                begun, n = (begun if n else start), n + 1
            if n:
                yield doc, tag, begun, n


def _places(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc", "tag", "at", "n"]
    )


def _locate(batches, window: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of shards that come one after the other, each in order of place."""
    held, shard, whole = _Shard(window), None, {}
    for batch in batches:
        settled = pc.is_null(batch.column("words"))
        yield batch.filter(settled).select(["doc", "tag", "at", "n"])
        out = []
        columns = (batch.filter(pc.invert(settled)).column(c).to_pylist() for c in ("shard", "doc", "tag", "at", "n", "words"))
        for key, doc, tag, at, n, words in zip(*columns, strict=True):
            if key != shard:
                if held.full():
                    out.extend(held.later_places())
                    held = _Shard(window)
                shard, whole = key, {}
            place = (doc, tag, at)
            if whole.setdefault(words, place) == place:
                held.add(place, words)
            else:
                out.append((doc, tag, at, n))
        yield _places(out)
    yield _places(list(held.later_places()))


def _cut(text: bytes, covered: np.ndarray) -> bytes:
    """``text`` without the covered words and the spacing between them; all else stays as it is."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).tolist()
    out, at = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        lo, hi = spans[first][0], spans[end - 1][1]
        if text[hi : hi + 1] == b" " and not text[:lo][-1:].strip():
            hi += 1  # one of the two spaces around the passage
        out.append(text[at:lo])
        at = hi
    return b"".join([*out, text[at:]])


def _strip(batches, window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that the places of a document cover."""
    for batch in slices(batches, "text"):
        kept, rest, n_words, n_removed = [], [], [], []
        rows = zip(raw_texts(batch.column("text")), batch.column("tag").to_pylist(), batch.column("places"), strict=True)
        for text, tag, places in rows:
            words = text.split()
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if places.is_valid:
                own = places.values.filter(pc.equal(places.values.field("tag"), tag))
                at, n = own.field("at").to_numpy(), own.field("n").to_numpy()
                np.add.at(gone, at, 1)
                np.add.at(gone, at + n + window - 1, -1)
            covered = np.cumsum(gone)[:-1] > 0
            n_words.append(len(words))
            n_removed.append(int(covered.sum()))
            kept.append(b" ".join([w for w, c in zip(words, covered.tolist(), strict=True) if not c] if n_removed[-1] else words))
            rest.append(_cut(text, covered) if n_removed[-1] else None)
        names = [n for n in batch.schema.names if n not in ("doc", "tag", "places")]
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(n) for n in names],
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(rest, pa.binary()).cast(pa.string()),
            ],
            names=[*names, "kept", "n_words", "n_removed", "rest"],
        )


def remove_repeats(docs: DataFrame, window: int = 20, phrase: int = 8) -> DataFrame:
    """``docs`` with ``kept`` (the remaining words, joined by one space), ``n_words``, ``n_removed`` and ``rest``.

    ``rest`` is the text with its own spacing and line breaks, less the
    passages; it is null if nothing was removed.
    Other columns stay; earlier columns with the new or the inner names
    (``doc``, ``tag``, ``places``) are replaced or dropped.
    """
    inner = ["doc", "tag", "places", "anchors", "popular", "kept", "n_words", "n_removed", "rest"]
    source = docs.drop(*inner).withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    source = source.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), "tag": F.hash("text")})

    anchors = source.select("doc", "text").mapInArrow(
        functools.partial(_anchors, window=window, phrase=phrase), "doc bigint, anchor bigint, times bigint"
    )
    counts = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    repeated = anchors.join(counts, "anchor").groupBy("doc").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("n") > POPULAR, F.col("anchor"))).alias("popular"),
    )
    # Both joins of the texts use the same columns and key, so the texts are shuffled once.
    segments = source.join(repeated, "doc", "left").mapInArrow(
        functools.partial(_segments, window=window, phrase=phrase), SEGMENTS
    )
    dealt = segments.repartition("shard").sortWithinPartitions("shard", "doc", "tag", "at")
    places = dealt.mapInArrow(functools.partial(_locate, window=window), PLACES)
    by_document = places.groupBy("doc").agg(F.collect_list(F.struct("tag", "at", "n")).alias("places"))
    return source.join(by_document, "doc", "left").mapInArrow(
        functools.partial(_strip, window=window), f"{schema}, kept string, n_words bigint, n_removed bigint, rest string"
    )
