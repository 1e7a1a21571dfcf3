"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector, made from hashes of the word, its
start and its end, so unseen words have one too. Words of the training texts
also carry the sum of their neighbours' index vectors. A document is the mean
of its word vectors and of the products of neighbouring ones (which grow when
words repeat), with the logarithm of its length. A two-layer network turns
that into a probability, whose temperature is calibrated on training texts the
network has not seen.

Training uses at most ``max_rows`` labelled documents, chosen by a hash of
their id, and at most ``MAX_WORDS`` words. Their texts stay in tasks, however
long they are: what reaches the driver is one row per word of the model and
one row of features per document. Scoring reads every whole text where it
lies, without a shuffle.

Defined cases: null texts count as empty and are scored like any other. Rows
with equal ids are scored one by one. Null labels are ignored; without any
label every score is 0.5. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.text_batches import lists, raw_texts, slices
from logtide.session import work_dir
from logtide.sources.writes import stage

SIZE = 32
INDEX_ROWS = 1 << 15
NEAR = 2
MAX_WORDS = 20_000
MIN_COUNT = 5  # rarer words would have a context in the training texts only
HIDDEN = 32
TEXT_BYTES = 1 << 20  # of texts handled at once in a task
UNIT = np.float32((0.2 * SIZE) ** -0.5)  # the length of an entry of the index vectors that is not zero


@functools.cache
def _index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, the same in every process."""
    draws = np.random.default_rng(0).random((INDEX_ROWS, SIZE))
    return ((draws > 0.9).astype(np.float32) - (draws < 0.1)) * UNIT


@dataclass
class WordVectors:
    """Hashes of known words, rising, with their context vectors."""

    known: np.ndarray
    context: np.ndarray

    def vectors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, vectors) of distinct words given as bytes."""
        table = _index_vectors()

        def hashed(parts: list[bytes]) -> np.ndarray:
            return pd.util.hash_array(np.array(parts, dtype=object), categorize=False)

        whole = hashed(list(words))
        rows = [whole, hashed([b"<" + w[:2] for w in words]), hashed([w[-2:] + b">" for w in words])]
        out = sum(table[r % np.uint64(INDEX_ROWS)] for r in rows)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, whole), len(self.known) - 1)
            out += np.where((self.known[at] == whole)[:, None], self.context[at], 0)
        return whole, out


NO_WORDS = WordVectors(np.zeros(0, dtype=np.uint64), np.zeros((0, SIZE), dtype=np.float32))
SUMS = [f"c{i}" for i in range(SIZE)]


def context_sums(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, counts, sums) of the distinct words: the sums of their neighbours' index vectors, in whole units.

    Whole numbers add up to the same sums in any order, so a repeated task
    changes nothing.
    """
    split = [t.split() for t in documents]
    words = [w for d in split for w in d]
    if not words:
        return NO_WORDS.known, np.zeros(0, dtype=np.int64), np.zeros((0, SIZE), dtype=np.int64)
    document = np.repeat(np.arange(len(split)), [len(d) for d in split])
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    hashes, vectors = NO_WORDS.vectors(distinct)
    units = np.rint(vectors / UNIT)
    sums = np.zeros((len(distinct), SIZE), dtype=np.int64)
    for step in range(1, NEAR + 1):
        near = document[step:] == document[:-step]
        left, right = codes[:-step][near], codes[step:][near]
        for column in range(SIZE):
            sums[:, column] += np.bincount(left, weights=units[right, column], minlength=len(distinct)).astype(np.int64)
            sums[:, column] += np.bincount(right, weights=units[left, column], minlength=len(distinct)).astype(np.int64)
    return hashes, np.bincount(codes), sums


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        hashes, counts, sums = context_sums(raw_texts(batch.column("text")))
        columns = [hashes.view(np.int64), counts, *sums.T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["word", "n", *SUMS])


def learn_words(sample: DataFrame) -> WordVectors:
    """Context vectors of the ``MAX_WORDS`` most frequent words of the column ``text``, found ``MIN_COUNT`` times or more."""
    parts = sample.select("text").mapInArrow(_context_sums, ", ".join(f"{c} bigint" for c in ["word", "n", *SUMS]))
    words = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ["n", *SUMS]])
    often = words.where(F.col("n") >= MIN_COUNT).orderBy(F.desc("n"), "word").limit(MAX_WORDS).toPandas()
    known = often["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order, context = np.argsort(known), often[SUMS].to_numpy(dtype=np.float32)
    return WordVectors(known[order], (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6))[order])


def pool(words: WordVectors, documents: list[bytes]) -> np.ndarray:
    """One row per document: mean vector, mean product of neighbours, length."""
    split = [t.split() for t in documents]
    sizes = np.array([len(d) for d in split], dtype=np.int64)
    out = np.zeros((len(split), 2 * SIZE + 1), dtype=np.float32)
    out[:, -1] = np.log1p(sizes) / 5
    flat = [w for d in split for w in d]
    if flat:
        codes, distinct = pd.factorize(np.array(flat, dtype=object))
        vectors = words.vectors(distinct)[1][codes]
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        out[filled, :SIZE] = np.add.reduceat(vectors, starts, axis=0) / sizes[filled, None]
        vectors[:-1] *= vectors[1:]
        vectors[starts + sizes[filled] - 1] = 0  # the last word of a document has no neighbour
        out[filled, SIZE:-1] = np.add.reduceat(vectors, starts, axis=0) / sizes[filled, None]
    return out


@dataclass
class Network:
    """Two layers over standardised features, and the temperature of the result."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Adam on four fifths of the rows; the temperature is fitted on the others."""
    rng = np.random.default_rng(1)
    order = rng.permutation(len(x))
    fit, rest = order[len(x) // 5 :], order[: len(x) // 5]
    net = Network(
        x[fit].mean(axis=0),
        x[fit].std(axis=0) + 1e-3,
        [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)],
    )
    z = (x - net.mean) / net.spread
    first, second = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
    for step in range(1, steps + 1):
        rows = rng.choice(fit, min(256, len(fit)), replace=False)
        w1, b1, w2, b2 = net.layers
        hidden = np.tanh(z[rows] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, w2) * (1 - hidden**2)
        slopes = [z[rows].T @ back + decay * w1, back.sum(axis=0), hidden.T @ error + decay * w2, error.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            net.layers[i] = net.layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits = net.logits(x[rest])

        def loss(t: float) -> float:
            return float(np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean())

        net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return net


@dataclass
class QualityModel:
    words: WordVectors
    network: Network | None

    def score(self, documents: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        if self.network is None:
            return np.full(len(documents), 0.5)
        return self.network.probabilities(pool(self.words, documents)).astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 6000) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) with 0/1 ``labels`` (``doc_id``, ``label``)."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select(F.xxhash64("doc_id").alias("place"), F.col("text").cast("string").alias("text"), F.col("y").cast("double").alias("y"))
    sample = stage(rows, work_dir(docs.sparkSession, "labelled-sample"))  # read for the words, then for the features
    words = learn_words(sample)
    found = sample.mapInArrow(functools.partial(_features, words=words), "place bigint, y double, x array<float>").toPandas()
    if found.empty:
        return QualityModel(words, None)
    x, y = np.array(found["x"].tolist(), dtype=np.float32), found["y"].to_numpy()
    order = np.lexsort([*x.T, y, found["place"]])  # the same in every run, also for repeated ids
    return QualityModel(words, train_network(x[order], y[order]))


def _features(batches: Iterator[pa.RecordBatch], words: WordVectors) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        x = pool(words, raw_texts(batch.column("text")))
        features = lists(x.ravel(), np.full(len(x), x.shape[1]), pa.float32())
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("y"), features], names=["place", "y", "x"])


def _score(batches, model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        scores = model.score(raw_texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id``, ``text``)."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(functools.partial(_score, model=model), "doc_id bigint, score double")
