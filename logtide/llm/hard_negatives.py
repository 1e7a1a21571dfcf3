"""Hard negatives for contrastive training, mined with cover trees.

For each anchor, its best-scoring rows of the same label are the positives. A
hard negative has another label, but scores within a window below a positive:
close enough to be confused, not so close that its label is in doubt.

Candidates are augmented by one component that gives all of them the same
norm, so a larger inner product means a smaller angle. A cover tree over them
keeps, level by level, centres and the angle within which they cover their
points; that bounds the inner products of a whole node from both sides. The
descent takes the node with the highest bound first, skips nodes outside all
windows, and scores the rows of the leaves exactly. Anchors descend side by
side, so that those in the same leaf are scored together.

Trees hold a bounded block of candidates and meet bounded blocks of anchors,
so memory does not depend on the table. Only the best rows of a block leave it.

Components are turned into ``floor(scale * x)`` first, so scores are exact
integers. Defined cases: rows with a null id, label or vector, or a null, NaN
or infinite component take no part. Shorter vectors count as padded with
zeros. Rows with the anchor's own id are never its results. Equal rows are one
anchor; rows that share an id but differ are anchors of their own; every row
is a candidate. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidates in a tree, and anchors that meet it at a time.
TREE_ROWS = 8192
ANCHOR_ROWS = 2048
LEAF_ROWS = 256
MAX_CHILDREN = 16
# Queries times nodes looked at together.
OPEN_BOUNDS = 1 << 21
FOUND = "anchor bigint, place int, id bigint, score bigint"


class CoverTree:
    """Candidates under nodes that know how far they reach.

    A label with more than a leaf of rows has a root of its own; the others share the root ``None``.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that places order rows as ids do
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        vectors = self.vectors
        squares = (vectors**2).sum(axis=1)
        self.norm = math.sqrt(squares.max(initial=0))
        level = np.sqrt(np.maximum(self.norm**2 - squares, 0))
        self._points = np.column_stack([vectors, level]) / (self.norm or 1)
        self.parts: list[list[int] | np.ndarray] = []  # child nodes, or the rows of a leaf
        centres: list[int] = []
        radii: list[float] = []
        self.roots: dict[int | None, int] = {}
        names, sizes = np.unique(labels, return_counts=True)
        groups = {int(n): np.flatnonzero(self.labels == n) for n in names[sizes > LEAF_ROWS]}
        groups[None] = np.flatnonzero(np.isin(self.labels, names[sizes <= LEAF_ROWS]))
        for label, rows in groups.items():
            if not len(rows):
                continue
            self.roots[label] = len(self.parts)
            open_nodes = [(self._add(), rows[0], rows)]
            while open_nodes:
                node, centre, rows = open_nodes.pop()
                while len(centres) < len(self.parts):
                    centres.append(0)
                    radii.append(0.0)
                near = self._points[rows] @ self._points[centre]
                centres[node], radii[node] = centre, float(np.arccos(np.clip(near.min(), -1, 1)))
                if len(rows) <= LEAF_ROWS or radii[node] < 1e-6:
                    self.parts[node] = rows
                    continue
                children = [(self._add(), *child) for child in self._split(rows, centre, near, radii[node])]
                self.parts[node] = [child[0] for child in children]
                open_nodes += children
        self.centres, self.radii = self._points[centres], np.array(radii)

    def _add(self) -> int:
        self.parts.append([])
        return len(self.parts) - 1

    def _split(self, rows: np.ndarray, centre: int, near: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
        """Centres for the next level, each the farthest from those before it, with the rows nearest to them."""
        centres, owner = [centre], np.zeros(len(rows), dtype=np.int64)
        most = min(MAX_CHILDREN, 1 + len(rows) // LEAF_ROWS)
        while len(centres) < most and np.arccos(np.clip(near.min(), -1, 1)) > radius / 2:
            centres.append(rows[np.argmin(near)])
            closeness = self._points[rows] @ self._points[centres[-1]]
            owner[closeness > near] = len(centres) - 1
            near = np.maximum(near, closeness)
        parts = [(c, rows[owner == i]) for i, c in enumerate(centres)]
        return [(c, part) for c, part in parts if len(part)]

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product of each query (rows) with anything below each node (columns)."""
        length = np.sqrt((queries**2).sum(axis=1))[:, None]
        angle = np.arccos(np.clip(queries @ self.centres[:, :-1].T / np.maximum(length, 1e-9), -1, 1))
        most = self.norm * length
        slack = 1e-6 * (1 + most)
        low = most * np.cos(np.minimum(angle + self.radii, np.pi)) - slack
        return low, most * np.cos(np.maximum(angle - self.radii, 0)) + slack

    def best(
        self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of the k best rows for each query whose score lies from ``low`` to ``high``.

        ``same_label`` tells whether the rows must have the query's label or another one.
        """
        n = len(self.ids)
        # Score and place in one number: the larger one is better, and equal scores go by id.
        found = np.full((len(queries), k), np.iinfo(np.int64).min)
        need = low.copy()
        least, most = self.bounds(queries)
        waiting = np.zeros(most.shape, dtype=bool)
        for label, root in self.roots.items():
            waiting[:, root] = True if label is None else (labels == label) == same_label
        while True:
            useful = waiting & (most >= need[:, None]) & (least <= high[:, None])
            node = np.where(useful, most, -np.inf).argmax(axis=1)
            active = np.flatnonzero(useful[np.arange(len(queries)), node])
            if not len(active):
                break
            waiting[active, node[active]] = False
            for at in np.unique(node[active]):
                group, part = active[node[active] == at], self.parts[at]
                if isinstance(part, list):
                    waiting[np.ix_(group, part)] = True
                    continue
                scores = queries[group] @ self.vectors[part].T
                fits = (scores >= need[group, None]) & (scores <= high[group, None]) & (self.ids[part] != own[group, None])
                fits &= (self.labels[part] == labels[group, None]) == same_label
                some = fits.any(axis=1)
                group, keys = group[some], scores[some].astype(np.int64) * n + (n - 1 - part)
                keys = np.concatenate([found[group], np.where(fits[some], keys, np.iinfo(np.int64).min)], axis=1)
                found[group] = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
                full = found[group].min(axis=1)
                need[group] = np.where(full > np.iinfo(np.int64).min, np.maximum(need[group], full // n), need[group])
        query, column = np.nonzero(found > np.iinfo(np.int64).min)
        score, place = np.divmod(found[query, column], n)
        return query, self.ids[n - 1 - place], score


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _search(anchors: pd.DataFrame, candidates: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The k best candidates of this block for every window of each anchor."""
    out: list[pd.DataFrame] = [pd.DataFrame({"anchor": [], "place": [], "id": [], "score": []}, dtype=np.int64)]
    if len(anchors) and len(candidates):
        width = int(max(anchors["v"].map(len).max(), candidates["v"].map(len).max()))
        tree = CoverTree(candidates["id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["v"], width))
        queries, windows = _matrix(anchors["v"], width), anchors["low"].map(len).to_numpy()
        row = np.repeat(np.arange(len(anchors)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        low, high = (np.concatenate(anchors[c].to_list()) for c in ("low", "high"))
        own, labels, names = (anchors[c].to_numpy() for c in ("id", "label", "anchor"))
        step = max(1, OPEN_BOUNDS // len(tree.parts))
        for at in range(0, len(row), step):
            some = slice(at, at + step)
            rows = row[some]
            query, ids, scores = tree.best(queries[rows], own[rows], labels[rows], low[some], high[some], k, same_label)
            out.append(pd.DataFrame({"anchor": names[rows[query]], "place": place[some][query], "id": ids, "score": scores}))
    return pd.concat(out).astype({"place": np.int32})


def _blocks(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(rows.count() / size))


def _best(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """``anchor, place, rank, id, score``: the k best candidates for each window of each anchor."""

    def dealt(side: DataFrame, own: str, at: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(at)).cast("int")
        columns = [F.col(c).alias(c) for c in side.columns]  # both sides stem from one table
        return side.select(*columns, block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    rows, columns = blocks
    left = dealt(anchors, "row", rows, "col", columns).groupBy("row", "col")
    right = dealt(candidates, "col", columns, "row", rows).groupBy("row", "col")
    found = left.cogroup(right).applyInPandas(functools.partial(_search, k=k, same_label=same_label), FOUND)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``. A negative scores from
    ``least_percent`` to ``most_percent`` of its positive; the best
    ``negatives`` are returned for each of the anchor's ``positives``.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.where(named & v.isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    candidates = rows.select("id", "label", "v")
    anchors = rows.where("is_anchor").select("id", "label", "v").distinct().withColumn("anchor", F.xxhash64("id", "label", "v"))
    blocks = _blocks(anchors, ANCHOR_ROWS), _blocks(candidates, TREE_ROWS)

    everything = {"low": F.array(F.lit(-math.inf)), "high": F.array(F.lit(math.inf))}
    near = _best(anchors.withColumns(everything), candidates, blocks, positives, same_label=True)
    near = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    near = near.withColumnRenamed("anchor", "_anchor")

    asked = anchors.join(near, F.col("anchor") == F.col("_anchor")).drop("_anchor")
    windows = {
        "low": F.transform("near", lambda p: F.ceil(p.score * least_percent / 100).cast("double")),
        "high": F.transform("near", lambda p: F.floor(p.score * most_percent / 100).cast("double")),
    }
    found = _best(asked.withColumns(windows).drop("near"), candidates, blocks, negatives, same_label=False)
    found = found.select("anchor", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    positive = F.get("near", F.col("place"))
    return (
        asked.select("anchor", F.col("id").alias("anchor_id"), "near")
        .join(found, "anchor")
        .select(
            "anchor_id",
            positive.id.alias("positive_id"),
            "rank",
            "negative_id",
            positive.score.alias("positive_score"),
            "negative_score",
        )
    )
