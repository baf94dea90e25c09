"""Toxicity scores by weak supervision.

Voters are small lexicons of word stems, found as the stems that occur in
texts marked toxic far more often than in others, a lexicon of common English
insults, and two patterns (shouting, runs of exclamation marks). The human
mark of a sample row is one more voter. A generative label model knows no
voter to be right: by expectation maximisation it estimates how each votes in
either class, which gives the accuracies, and how votes go together within a
class, which keeps voters that repeat one another from counting twice. Its
posterior labels train a linear classifier over the stems, which scores texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crunchtime.llm.words import Words, join_texts, slices, split_words

EVIDENCE = 13.0
THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6, 7, 1 << 20)
STEMS = 512
LEXICONS = 12
INSULTS = "clown disgusting dumb fool idiot loser moron pathetic scum stupid trash ugly worthless".split()


def _stems(words: Words) -> Iterator[np.ndarray]:
    """Hashes of each word's first bytes, for every stem length, and of the word."""
    for k, length in enumerate(STEM_LENGTHS):
        yield words.prefix_hashes(length) + np.uint64(k)


def _hits(words: Words, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, stem number) pairs for a sorted array of stems."""
    found = []
    for hashes in _stems(words):
        at = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
        hit = stems[at] == hashes
        found.append(words.document[hit] * len(stems) + at[hit])
    pairs = np.unique(np.concatenate(found))
    return pairs // len(stems), pairs % len(stems)


def _batches(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    for i in range(0, len(texts), 128):
        data, starts = join_texts(texts[i : i + 128])
        yield i, min(128, len(texts) - i), data, split_words(data, starts)


def find_stems(texts: list[bytes], marks: np.ndarray, most: int = STEMS) -> np.ndarray:
    """The stems that tell marked texts from others best, the best first.

    A stem needs EVIDENCE, the log-likelihood ratio against falling on marked
    texts by chance; the bound allows for the many stems of a sample."""
    marked = [t for t, m in zip(texts, marks) if m]
    seen = [np.unique(np.stack([np.tile(w.document, len(STEM_LENGTHS)).astype(np.uint64), np.concatenate(list(_stems(w)))]), axis=1)[1] for _, _, _, w in _batches(marked)]
    stems, inside = np.unique(np.concatenate(seen or [np.empty(0, np.uint64)]), return_counts=True)
    stems, inside = stems[inside >= 4], inside[inside >= 4]
    if not len(stems):
        return stems
    outside = np.zeros(len(stems))
    for _, _, _, words in _batches([t for t, m in zip(texts, marks) if not m]):
        outside += np.bincount(_hits(words, stems)[1], minlength=len(stems))
    share, n = marks.mean(), inside + outside
    gain = inside * np.log(inside / (n * share)) + outside * np.log(np.maximum(outside, 1e-9) / (n * (1 - share)))
    gain[inside < 4 * share * n] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return stems[best[gain[best] > EVIDENCE]]


def _patterns(data: np.ndarray, words: Words, n: int) -> np.ndarray:
    """Votes of the insult lexicon and of the two patterns."""
    known = join_texts([w.encode() for w in INSULTS])
    insults = np.isin(words.hashes, split_words(*known).hashes)
    capital = (data[words.start] >= 65) & (data[words.start] <= 90) & (data[np.maximum(words.end - 1, 0)] >= 65) & (data[np.maximum(words.end - 1, 0)] <= 90)
    runs = (words.end - words.start > 1) & (data[words.end - 1] == 33) & (data[np.maximum(words.end - 2, 0)] == 33)
    count = np.maximum(np.bincount(words.document, minlength=n), 1)
    share = lambda flags: np.bincount(words.document[flags], minlength=n) / count
    return np.column_stack([share(insults) > 0, share(capital) > 0.3, share(runs) > 0.02])


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of class 1 for rows of 0/1 votes.

    The votes of a class are modelled by their means (how often each voter
    says yes) and their common covariance (how voters go together)."""
    belief = np.clip(start.astype(float), 0.02, 0.98)
    votes = votes.astype(float)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        yes = belief @ votes / belief.sum()
        no = (1 - belief) @ votes / (1 - belief).sum()
        residual = votes - np.outer(belief, yes) - np.outer(1 - belief, no)
        within = residual.T @ residual / len(votes) + 0.02 * np.eye(votes.shape[1])
        weights = np.linalg.solve(within, yes - no)
        logit = (votes - (yes + no) / 2) @ weights + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            return new
        belief = new
    return belief


class ToxicityModel(NamedTuple):
    """Sorted stems with the weight of each, and the intercept."""

    stems: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        raw = np.full(len(texts), self.intercept)
        if len(self.stems):
            document, stem = _hits(split_words(*join_texts(texts)), self.stems)
            raw += np.bincount(document, self.weights[stem], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def fit(sample: list[tuple[bytes, int]], steps: int = 200) -> ToxicityModel:
    """Learns from (text, mark) rows, mark 1 being toxic. A sample without
    marked texts gives a model that calls every text clean."""
    texts, marks = [t for t, _ in sample], np.array([m == 1 for _, m in sample], dtype=bool)
    ranked = find_stems(texts, marks) if marks.any() and not marks.all() else np.empty(0, np.uint64)
    if not len(ranked):
        return ToxicityModel(ranked, np.empty(0), -4.0)
    order = np.argsort(ranked)
    stems, lexicon = ranked[order], order % LEXICONS
    present = np.zeros((len(texts), len(stems)), dtype=np.float32)
    votes = np.zeros((len(texts), LEXICONS + 4), dtype=bool)
    for i, n, data, words in _batches(texts):
        document, stem = _hits(words, stems)
        present[i + document, stem] = 1
        votes[i + document, lexicon[stem]] = True
        votes[i : i + n, LEXICONS : LEXICONS + 3] = _patterns(data, words, n)
    votes[:, -1] = marks
    target = posterior_labels(votes, marks)
    weights, intercept, speed, push = np.zeros(len(stems), np.float32), -2.0, 0.0, 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(present @ weights + intercept, -30, 30))) - target).astype(np.float32)
        balance = np.where(target > 0.5, 0.5 / max((target > 0.5).mean(), 1e-3), 0.5 / max((target <= 0.5).mean(), 1e-3)).astype(np.float32)
        speed = 0.9 * speed - 0.5 * (present.T @ (error * balance) / len(texts) + 1e-4 * weights)
        push = 0.9 * push - 0.5 * float((error * balance).mean())
        weights, intercept = weights + speed, intercept + push
    return ToxicityModel(stems, weights.astype(float), float(intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; a null text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(texts))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
