"""Exact top-k inner products by Fagin's threshold algorithm.

Vectors are compared in blocks: a block of queries meets a block of
candidates, which keeps one sorted list of its components per dimension. The
lists are read from both ends, ever deeper, for a group of queries together.
Every candidate met is scored in full; the components at the current depth
bound the score of all others. A query is finished when that bound is below
its k-th best score so far (an equal score could still win by its smaller
id), and a group when all its queries are, or when all candidates are met.

Blocks hold a bounded number of vectors, so memory does not depend on the
table, and only the best k of each block leave it.

Components are turned into ``floor(scale * x)`` first, so scores are exact
integers. Defined cases: null vectors, vectors with a null, NaN or infinite
component and rows with a null id take no part. Shorter vectors count as
padded with zeros. Rows with the query's own id are never its results; of
rows that share another id, each is a candidate. Query rows that share an id
are one query: each candidate counts once, with its best score for any of
them. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384
GROUP = 256
FIRST_DEPTH = 64


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def threshold_scores(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
    """Scores of all candidates that can be among a query's k best; -inf for those never met.

    ``lists`` has the candidates' positions by rising component, per dimension.
    """
    n = len(vectors)
    scores = np.full((len(queries), n), -np.inf)
    left, depth, before = np.ones(n, dtype=bool), FIRST_DEPTH, 0
    while True:
        if depth * 2 < n:
            met = np.zeros(n, dtype=bool)
            met[lists[before:depth]] = True
            met[lists[n - depth : n - before]] = True
            new = np.flatnonzero(met & left)
        else:
            new = np.flatnonzero(left)
        scores[:, new] = queries @ vectors[new].T
        left[new] = False
        if not left.any():
            return scores
        columns = np.arange(vectors.shape[1])
        low, high = vectors[lists[depth - 1], columns], vectors[lists[n - depth], columns]
        bound = np.maximum(queries * low, queries * high).sum(axis=1)
        if n - left.sum() > k and (bound < np.partition(scores, n - k, axis=1)[:, n - k]).all():
            return scores
        before, depth = depth, depth * 4


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    results: list[pd.DataFrame] = []
    if len(queries) and len(candidates):
        width = int(max(queries["v"].map(len).max(), candidates["v"].map(len).max()))
        vectors, wanted = _matrix(candidates["v"], width), _matrix(queries["v"], width)
        ids, lists = candidates["id"].to_numpy(), np.argsort(vectors, axis=0, kind="stable")
        own_rows = queries["id"].map(candidates["id"].value_counts()).fillna(0).to_numpy(dtype=np.int64)
        for lo in range(0, len(wanted), GROUP):
            # A query also meets the rows with its own id, which are no results.
            scores = threshold_scores(wanted[lo : lo + GROUP], vectors, lists, k + int(own_rows[lo : lo + GROUP].max()))
            for own, row in zip(queries["id"].to_numpy()[lo : lo + GROUP], scores, strict=True):
                row[ids == own] = -np.inf
                least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                found = np.flatnonzero((row >= least) & (row > -np.inf))
                found = found[np.lexsort((ids[found], -row[found]))][:k]
                results.append(
                    pd.DataFrame({"query_id": own, "vec_id": ids[found], "score": row[found].astype(np.int64), "at": found})
                )
    if not results:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    best = pd.concat(results)
    if queries["id"].duplicated().any():
        best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        best = best.drop_duplicates(["query_id", "at"]).groupby("query_id").head(k)
    return best.drop(columns="at")


def scaled(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, v``: usable vectors with components ``floor(scale * x)``."""
    v = F.col(vector_column).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return vectors.where(F.col(id_column).isNotNull() & v.isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v")
    )


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best candidates of each row where ``is_query`` holds."""
    candidates = scaled(vectors, id_column, vector_column, scale)
    queries = scaled(vectors.where(is_query), id_column, vector_column, scale).distinct()
    columns, rows = (max(1, math.ceil(x.count() / BLOCK)) for x in (candidates, queries))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return side.select("id", "v", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(queries, "row", rows, "col", columns).groupBy("row", "col")
    right = dealt(candidates, "col", columns, "row", rows).groupBy("row", "col")
    found = left.cogroup(right).applyInPandas(
        functools.partial(_search, k=k), "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
