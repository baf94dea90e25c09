"""Hard negatives by exact search in packed R-trees.

A negative is hard if its label differs from the anchor's while its score, the
inner product with the anchor, lies in a window around that of a positive.

Vectors are dealt into blocks. A block is packed into an R-tree by sort, tile and
recurse: rows are sorted by label and by their widest coordinates in turn and cut
into tiles. A node keeps the least and the greatest value of each coordinate, which
give an interval for the inner product with any anchor. A queue opens the nodes in
order of their upper ends. A node is left out if its interval misses the score
window, or lies strictly below the kth score found, or if it holds no label asked
for; equal scores stay, as the smaller id decides between them.

Every block of anchors meets every block of vectors in a task of its own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored
from crunchtime.llm.vector_search import exact_type, matrix

BLOCK_ROWS = 8_192
ANCHOR_ROWS = 2_048
LEAF_ROWS = 128
FANOUT = 8


def _tiles(rows: np.ndarray, labels: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows in which every run of `leaf` rows is a tile."""
    widest = np.argsort(-np.var(rows, axis=0), kind="stable")

    def cut(part: np.ndarray, depth: int) -> list[np.ndarray]:
        tiles = -(-len(part) // leaf)
        if tiles <= 1:
            return [part]
        key = labels if depth == 0 else rows[:, widest[(depth - 1) % len(widest)]]
        part = part[np.argsort(key[part], kind="stable")]
        slabs = min(tiles, max(2, round(tiles ** (1 / len(widest)))))
        size = -(-tiles // slabs) * leaf
        return [tile for i in range(0, len(part), size) for tile in cut(part[i : i + size], depth + 1)]

    return np.concatenate(cut(np.arange(len(rows)), 0))


class RTree:
    """Vectors with labels under nested boxes. The leaves come first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS) -> None:
        order = _tiles(rows, labels, leaf) if rows.shape[1] else np.arange(len(rows))
        self.ids, self.rows, self.labels, self.leaf = ids[order], rows[order], labels[order], leaf
        values = np.column_stack([self.rows, self.labels])
        starts = np.arange(0, len(rows), leaf)
        low, high = [np.minimum.reduceat(values, starts)], [np.maximum.reduceat(values, starts)]
        self.leaves, self.children = len(starts), {}
        first = 0
        while len(low[-1]) > 1:
            below, starts = len(low[-1]), np.arange(0, len(low[-1]), FANOUT)
            for i, start in enumerate(starts.tolist()):
                self.children[first + below + i] = range(first + start, first + min(start + FANOUT, below))
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
            first += below
        low, high = np.concatenate(low), np.concatenate(high)
        self.low, self.high = low[:, :-1].astype(rows.dtype), high[:, :-1].astype(rows.dtype)
        self.first_label, self.last_label = low[:, -1].tolist(), high[:, -1].tolist()

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every anchor and node."""
        rising, falling = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return rising @ self.low.T + falling @ self.high.T, rising @ self.high.T + falling @ self.low.T

    def search(self, own: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], k: int,
               least: np.ndarray, most: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, (ids, scores) of the k best rows whose label
        is the anchor's (`same`) or another. `least` and `most` are its intervals."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        floors = [low for low, _ in windows]
        root = len(self.first_label) - 1
        queue = [(-most[root], root)]
        while queue:
            top, node = heapq.heappop(queue)
            if -top < min(floors):
                break
            pure = self.first_label[node] == self.last_label[node] == label
            if (same and not self.first_label[node] <= label <= self.last_label[node]) or (pure and not same):
                continue
            open_ = [i for i, (_, high) in enumerate(windows) if -top >= floors[i] and least[node] <= high]
            if not open_:
                continue
            if node >= self.leaves:
                for child in self.children[node]:
                    heapq.heappush(queue, (-most[child], child))
                continue
            part = slice(node * self.leaf, (node + 1) * self.leaf)
            fits = ((self.labels[part] == label) == same) & (self.ids[part] != own)
            ids, scores = self.ids[part][fits], (self.rows[part] @ anchor)[fits].astype(np.int64)
            for i in open_:
                new = (scores >= floors[i]) & (scores <= windows[i][1])
                if new.any():
                    ids_, scores_ = np.concatenate([found[i][0], ids[new]]), np.concatenate([found[i][1], scores[new]])
                    best = np.lexsort((ids_, -scores_))[:k]
                    found[i] = ids_[best], scores_[best]
                    if len(best) == k:
                        floors[i] = max(floors[i], int(scores_[best[-1]]))
        return found


def _searcher(same: bool, k: int):
    """Searches one block for one block of anchors (id, label, vector, windows)."""
    names = ["anchor_id", "slot", "found_id", "score"]

    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 4]
        if len(anchors) and len(vectors):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, vectors))
            asked, rows = matrix(anchors["vector"], width), matrix(vectors["vector"], width)
            kind = exact_type(asked, rows)
            tree = RTree(vectors["id"].to_numpy(), rows.astype(kind), vectors["label"].to_numpy())
            asked = asked.astype(kind)
            least, most = tree.intervals(asked)
            for i, (own, label, windows) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist())):
                bounds = [(w["low"], w["high"]) for w in windows]
                for slot, (ids, scores) in enumerate(tree.search(own, asked[i], label, same, bounds, k, least[i], most[i])):
                    out.append((np.full(len(ids), own), np.full(len(ids), slot), ids, scores))
        return pa.table([pa.array(np.concatenate(column)) for column in zip(*out)], names=names)

    return run


def _search(anchors: DataFrame, vectors: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, slot, rank, found_id, score): the k best rows for every anchor
    and each of its windows."""
    blocks, groups = max(1, -(-vectors.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // ANCHOR_ROWS))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", place(groups).alias("g")).select("*", every(blocks).alias("b"))
    held = vectors.select("*", place(blocks).alias("b")).select("*", every(groups).alias("g"))
    pairs = asked.groupBy("g", "b").cogroup(held.groupBy("g", "b"))
    found = pairs.applyInArrow(_searcher(same, k), "anchor_id long, slot long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` is (id, label, vector) with whole-number labels and components;
    `is_anchor` is an SQL condition on it. An anchor's positives are the best other
    rows of its label. Each gets the best rows of other labels whose scores lie
    between the two percentages of the positive's own; ties go to the smaller id.

    Rows with a null id, label or vector take no part. Of rows that share an id,
    the one with the smallest label and vector counts. A shorter vector counts as
    padded with zeros."""
    whole = vectors.select("id", F.col("label").cast("long").alias("label"), "vector").dropna()
    whole = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = stored(whole, "vectors")
    anchors = whole.where(is_anchor)
    widest = F.expr(f"array(named_struct('low', {-(2**62)}L, 'high', {2**62}L))")
    best = stored(_search(anchors.withColumn("windows", widest), whole, True, positives), "positives")
    # Scores of zero or more only: the window of a negative one is empty. There,
    # (x + 99) div 100 rounds x / 100 up and x div 100 rounds it down.
    window = F.expr(f"struct(rank, (score * {least_percent} + 99) div 100 AS low, (score * {most_percent}) div 100 AS high)")
    windows = best.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    asked = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select("id", "label", "vector", "windows")
    found = _search(stored(asked, "anchors"), whole, False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
