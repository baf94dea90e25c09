"""Exact top-k inner products by the threshold algorithm of Fagin.

Vectors are packed into blocks. A block keeps, besides its matrix, one list per
dimension with its rows sorted by that component. A query reads all lists at
the same depth, from the end that its own sign favours, and scores every row it
meets. No row below that depth can score more than the sum of the query times
the components at that depth; once this bound is under the kth score found, the
rest of the block is left unread. Equal scores go to the smaller id, so a bound
that equals the kth score doesn't stop the search.

Every block of queries meets every block of vectors in a task of its own, and
the best k of the blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored

SCALE = 64
BLOCK_ROWS = 8_192
QUERY_ROWS = 2_048
FIRST_DEPTH = 32
DEEPER = 16


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component as double; null for a vector that is
    null or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """A number type in which every inner product is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def _best(ids: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores among the found rows, ties to the smaller id."""
    if len(found) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        found, scores = found[keep], scores[keep]
    order = np.lexsort((ids[found], -scores))[:k]
    return found[order], scores[order]


class Block:
    """Vectors with their sorted lists, one per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows
        self.lists = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.values = np.sort(rows, axis=0).T.copy()

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the k best vectors other than the query's own."""
        n, depth = len(self.ids), 0
        falling, rising = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unseen = self.ids != own
        best, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=query.dtype)
        while True:
            deeper = min(n, max(FIRST_DEPTH, DEEPER * depth))
            met = np.full(n, deeper == n)
            if deeper < n:
                met[self.lists[falling, n - deeper : n - depth].ravel()] = True
                met[self.lists[rising, depth:deeper].ravel()] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            best, scores = _best(self.ids, np.concatenate([best, new]), np.concatenate([scores, self.rows[new] @ query]), k)
            depth = deeper
            if depth == n or not unseen.any():
                return best, scores
            bound = query[falling] @ self.values[falling, n - depth] + query[rising] @ self.values[rising, depth - 1]
            if len(best) == k and bound < scores[-1]:
                return best, scores


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally wide rows; a shorter vector counts as padded with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _searcher(k: int):
    names = ["query_id", "vec_id", "score"]

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(queries) and len(vectors):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, vectors))
            asked, rows = matrix(queries["vector"], width), matrix(vectors["vector"], width)
            kind = exact_type(asked, rows)
            block = Block(vectors["id"].to_numpy(), rows.astype(kind))
            for own, query in zip(queries["id"].to_numpy().tolist(), asked.astype(kind)):
                best, scores = block.search(own, query, k)
                found.append((np.full(len(best), own), block.ids[best], scores.astype(np.int64)))
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*found)], names=names)

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products.

    Both tables are (id, vector) with whole-number components. Vectors that are
    null take no part; rows with the query's own id are no candidates. A row
    that is stored several times counts once; different vectors under one id
    are ranked each on its own."""
    queries, vectors = (stored(t.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector").distinct(), "vectors") for t in (queries, vectors))
    blocks, groups = max(1, -(-vectors.count() // BLOCK_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    block, group = F.expr(f"pmod(xxhash64(id), {blocks})"), F.expr(f"pmod(xxhash64(id), {groups})")
    asked = queries.select("id", "vector", group.alias("g"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"))
    held = vectors.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"), block.cast("int").alias("b"))
    pairs = asked.withColumn("g", F.col("g").cast("int")).groupBy("g", "b").cogroup(held.groupBy("g", "b"))
    found = pairs.applyInArrow(_searcher(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
