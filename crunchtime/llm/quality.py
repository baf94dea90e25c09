"""Quality scores learned from preferences, after Bradley and Terry.

Every text is described by shares of its bytes and words (symbols, capitals,
repeated words and the like). The chance that text a is better than text b is
the logistic function of the difference of their scores, and a score is linear
in the features. The weights minimise the logistic loss over all pairs of one
better and one worse labelled text. A text is rejected if its score lies below
the quantile that the share of bad labels names.

There are too many pairs to visit. Texts of one class and nearly the same score
stand in the same relation to all others, so a pass over the texts only adds up
their moments per class and narrow bin of scores, and the pairs of bins give the
loss with its slope and curvature. A few such passes find the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored
from crunchtime.llm.words import join_texts, slices, split_words

THRESHOLD = 0.3
RIDGE = 1e-3
#: Bins of scores, and how many of them a score of 1 spans. Those at the ends are open.
BINS, BINS_PER_UNIT = 128, 4
_KINDS = ("lower", "upper", "digit", "space", "stop", "mark", "other")


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _KINDS.index("mark"), dtype=np.int64)
    kinds[ord("a") : ord("z") + 1] = _KINDS.index("lower")
    kinds[ord("A") : ord("Z") + 1] = _KINDS.index("upper")
    kinds[ord("0") : ord("9") + 1] = _KINDS.index("digit")
    kinds[[9, 10, 11, 12, 13, 32]] = _KINDS.index("space")
    kinds[[ord(c) for c in ".,;:?'\"-()"]] = _KINDS.index("stop")
    kinds[128:] = _KINDS.index("other")
    return kinds


_BYTE_KINDS = _byte_kinds()


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of features per text, each between 0 and 1."""
    data, starts = join_texts(texts)
    n = len(texts)
    kinds = _BYTE_KINDS[data]
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(len(_KINDS))], axis=1).astype(float)
    size = np.maximum(counts.sum(axis=1), 1)
    words = split_words(data, starts)
    total = np.maximum(np.bincount(words.document, minlength=n), 1)
    same = (words.document[1:] == words.document[:-1]) & (words.hashes[1:] == words.hashes[:-1])
    repeats = np.bincount(words.document[1:][same], minlength=n) / total
    alone = words.end - words.start == 1
    lone_marks = np.bincount(words.document[alone & (kinds[words.start] == _KINDS.index("mark"))], minlength=n) / total
    marked = np.bincount(words.document[kinds[np.maximum(words.end - 1, 0)] == _KINDS.index("mark")], minlength=n) / total
    length = np.minimum(np.bincount(words.document, words.end - words.start, minlength=n) / total / 50, 1)
    ends = np.cumsum(np.bincount(words.document, minlength=n))
    begins = np.concatenate([[0], ends[:-1]]) if n else ends
    pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
    distinct = np.array([len(np.unique(pairs[a : b - 1])) / (b - a - 1) if b - a > 1 else 1.0 for a, b in zip(begins.tolist(), ends.tolist())])
    letters = np.maximum(counts[:, 0] + counts[:, 1], 1)
    shares = np.column_stack([counts / size[:, None], counts[:, 1] / letters, repeats, lone_marks, marked, 1 - distinct, length, total < 5])
    return np.column_stack([shares, np.sqrt(shares[:, [5, 7, 8, 9, 10, 11]])])


class QualityModel(NamedTuple):
    """Feature weights, scaling and the score at the quantile of rejection."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    cut: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores from 0 to 1; a text at the cut gets THRESHOLD."""
        x = (features(texts) - self.mean) / self.scale
        raw = x @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


#: Applies a function of (features, labels) to every part of the labelled texts
#: and combines the arrays that it returns.
Combined = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray], np.ufunc], np.ndarray]


def fit(sample: list[tuple[bytes, int]]) -> QualityModel:
    """Learns the scores from (text, label) rows, label 1 being the better.

    Without both labels there is no preference to learn from, and every text
    gets the same score: above the threshold, so that nothing is rejected."""
    x = np.concatenate([features([t for t, _ in sample[i : i + 256]]) for i in range(0, len(sample), 256)] or [features([b""])])
    y = np.array([label for _, label in sample] or [1])
    return _fit(lambda part, combine: part(x, y == 1))


def fit_labelled(documents: DataFrame, labels: DataFrame, label: str) -> QualityModel:
    """Learns the scores, as `fit` does, from every text of `documents` (doc_id,
    text) that has a label in `labels` (doc_id and the column `label`).

    Texts are described where they are read; only their features are shuffled, and
    only sums over them reach the driver. An id counts once, with its largest label."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in features(texts)], pa.binary())], names=["doc_id", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    described = documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, features binary")
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg((F.max(label) == 1).alias("good"))
    once = described.join(known, "doc_id").groupBy("doc_id").agg(F.min("features").alias("features"), F.first("good").alias("good"))
    examples = stored(once.select("features", "good"), "quality-examples")
    if examples.isEmpty():
        return fit([])

    def combined(part: Callable[[np.ndarray, np.ndarray], np.ndarray], combine: np.ufunc) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = ((np.frombuffer(b"".join(b.column(0).to_pylist())).reshape(b.num_rows, -1), b.column(1).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows)
            found = reduce(lambda a, b: b if a is None else combine(a, b), (part(x, good) for x, good in read), None)
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary()), pa.array([list(found.shape)])], names=["found", "shape"])

        return reduce(combine, [np.frombuffer(r.found).reshape(r["shape"]) for r in examples.mapInArrow(run, "found binary, shape array<long>").collect()])

    return _fit(combined)


def _fit(combined: Combined, steps: int = 50) -> QualityModel:
    n, good, *sums = combined(lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(axis=0), (x * x).sum(axis=0)]), np.add)
    mean, squares = np.array(sums).reshape(2, -1) / n
    scale = np.maximum(np.sqrt(np.maximum(squares - mean * mean, 0)), 0.02)
    weights = np.zeros(len(mean))
    if good in (0, n):
        return QualityModel(weights, mean, scale, -2.0)
    least, best, step = np.inf, weights, weights
    for _ in range(steps):
        loss, slope, curve = _pair_loss(combined(lambda x, y: _moments((x - mean) / scale, y, weights), np.add), weights)
        if loss > least:
            step = step / 2
        else:
            least, best, step = loss, weights, -np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-3:
            break
        weights = best + step
    return QualityModel(best, mean, scale, _middle_after(lambda x: ((x - mean) / scale) @ best, int(n - good), combined))


def _moments(z: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per class and bin of scores, the sums of all products of two features, with a constant 1 as the first."""
    z = np.column_stack([np.ones(len(z)), z])
    place = np.clip(np.floor(z[:, 1:] @ weights * BINS_PER_UNIT) + BINS // 2, 0, BINS - 1).astype(int) + BINS * good
    out = np.zeros((2 * BINS, z.shape[1], z.shape[1]))
    for k in np.unique(place):
        rows = z[place == k]
        out[k] = rows.T @ rows
    return out.reshape(2, BINS, *out.shape[1:])


def _pair_loss(moments: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss of all pairs with the ridge penalty, its slope and its
    curvature. The texts of a bin count with their mean score."""
    count, sums, products = moments[:, :, 0, 0], moments[:, :, 0, 1:], moments[:, :, 1:, 1:]
    score = sums @ weights / np.maximum(count, 1)
    gap = score[1][:, None] - score[0]
    pairs = count[1][:, None] * count[0] / (count[1].sum() * count[0].sum())
    wrong = 1 / (1 + np.exp(np.clip(gap, -40, 40)))
    push, bend = pairs * wrong, pairs * wrong * (1 - wrong)
    bad, good = (sums[c] / np.maximum(count[c], 1)[:, None] for c in (0, 1))
    slope = push.sum(axis=0) @ bad - push.sum(axis=1) @ good + RIDGE * weights
    own = sum(np.tensordot(bend.sum(axis=c) / np.maximum(count[c], 1), products[c], 1) for c in (0, 1))
    cross = good.T @ bend @ bad
    loss = (pairs * np.logaddexp(0, -gap)).sum() + RIDGE / 2 * weights @ weights
    return loss, slope, own - cross - cross.T + RIDGE * np.eye(len(weights))


def _middle_after(score: Callable[[np.ndarray], np.ndarray], rank: int, combined: Combined) -> float:
    """The middle between the `rank`-th lowest score and the next one.

    Counts in ever narrower bins close in on a bound with `rank` scores below it."""
    low, high = -combined(lambda x, y: np.array([-score(x).min(), score(x).max()]), np.maximum) * [1, -1]
    high, below = np.nextafter(high, np.inf), 0.0
    while True:
        edges = np.linspace(low, high, 1_025)
        counts = combined(lambda x, y: np.histogram(score(x)[score(x) < high], edges)[0].astype(float), np.add)
        ends = below + np.cumsum(counts)
        k = int(np.searchsorted(ends, rank))
        low, high, below = edges[k], edges[k + 1], ends[k] - counts[k]
        if ends[k] == rank or high - low < 1e-9:
            break
    under, over = combined(lambda x, y: np.array([score(x)[score(x) < high].max(initial=-np.inf), -score(x)[score(x) >= high].min(initial=np.inf)]), np.maximum)
    return float(under if ends[k] > rank else (under - over) / 2)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row; a null text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(texts))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def filter_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents`, with all their columns, that score at least the
    threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield part.filter(pa.array(model.score(texts) >= threshold))

    return documents.mapInArrow(run, documents.schema)
