"""Token counts by rank-synchronous merging of byte-pair symbols.

The pre-tokens of a batch of texts lie one after another in a flat array of
symbols. In every round each pre-token looks up its adjacent pairs, picks the
pair of lowest rank and merges it, all pre-tokens at the same time, until no
pair of theirs is in the merge table. The symbols left are the tokens.

A pair is merged at all its places in a pre-token at once. The exception is a
merge whose result also starts or ends a pair of lower rank: there only the
leftmost place is merged in a round, so the order is that of one merge at a
time.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crunchtime.llm.words import join_texts, slices, split_words

LIMIT = 2048
CACHED_RUNS = 1_000_000
SLICE = 2 << 20
_NO_RANK = np.int64(1 << 40)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Counter:
    """Counts tokens as the tokenizer of a JSON file with byte-level BPE does."""

    def __init__(self, config: str) -> None:
        spec = json.loads(config)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        vocabulary: dict[str, int] = model["vocab"]
        characters = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self._last = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in model["merges"]], dtype=np.int64)
        ranks = np.arange(len(pairs))
        earliest = np.full(len(vocabulary) + 1, _NO_RANK)
        np.minimum.at(earliest, pairs[:, 0], ranks)
        np.minimum.at(earliest, pairs[:, 1], ranks)
        order = np.argsort(pairs[:, 0] << 20 | pairs[:, 1])
        self._keys, self._ranks = (pairs[:, 0] << 20 | pairs[:, 1])[order], ranks[order]
        self._merged, self._stepwise = pairs[:, 2], earliest[pairs[:, 2]] < ranks
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(r"\n|" + splitter["pattern"]["Regex"])
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self._normalizer = Tokenizer.from_str(config).normalizer
        self._known, self._counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def _normalize(self, text: str) -> bytes:
        plain = "Σ" not in text and unicodedata.is_normalized("NFC", text)
        return (text.lower() if plain else self._normalizer.normalize_str(text)).encode()

    def merge(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of every pre-token."""
        data = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        flat = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbols = self._inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self._last[flat[ends]]
        owner = np.repeat(np.arange(len(data)), sizes)
        counts = sizes.copy()
        while len(symbols) > 1:
            keys = symbols[:-1] << 20 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            ranks = np.where((self._keys[at] == keys) & (owner[:-1] == owner[1:]), self._ranks[at], _NO_RANK)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(np.append(ranks, _NO_RANK), starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(symbols))))
            places = np.flatnonzero((ranks == lowest[:-1]) & (ranks != _NO_RANK))
            if not len(places):
                break
            fresh = np.concatenate([[True], (np.diff(places) > 1) | (owner[places[1:]] != owner[places[:-1]])])
            run = np.maximum.accumulate(np.where(fresh, places, 0))
            first = np.concatenate([[True], owner[places[1:]] != owner[places[:-1]]])
            places = places[((places - run) % 2 == 0) & (first | ~self._stepwise[ranks[places]])]
            symbols[places] = self._merged[ranks[places]]
            counts -= np.bincount(owner[places], minlength=len(counts))
            keep = lowest != _NO_RANK
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def _learn(self, hashes: np.ndarray, runs: list[str]) -> None:
        """Counts the tokens of new runs and keeps them by the runs' hashes."""
        pieces = self._pieces.findall("\n".join([*runs, ""]))
        ends = np.fromiter((p == "\n" for p in pieces), dtype=bool, count=len(pieces))
        counts = np.zeros(len(pieces), dtype=np.int64)
        counts[~ends] = self.merge([p for p in pieces if p != "\n"])
        sums = np.cumsum(counts)[ends]
        if len(self._known) > CACHED_RUNS:
            self._known, self._counts = self._known[:0], self._counts[:0]
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._counts = np.insert(self._counts, at, np.diff(sums, prepend=0))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text.

        No pre-token crosses white space, so equal runs between white space
        are merged once and then known by their 64-bit hash."""
        parts = [self._special.split(text) if "<" in text else [text] for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in parts])
        totals = np.array([len(own) - 1 for own in parts], dtype=np.int64)
        data, starts = join_texts([self._normalize(part) for own in parts for part in own])
        words = split_words(data, starts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = found < len(self._known)
        new[inside] = self._known[found[inside]] != distinct[inside]
        counts = np.zeros(len(distinct), dtype=np.int64)
        counts[~new] = self._counts[found[~new]]
        if new.any():
            raw, picked = data.tobytes(), first[new]
            self._learn(distinct[new], [str(raw[a:b], "utf-8") for a, b in zip(words.start[picked].tolist(), words.end[picked].tolist())])
            counts[new] = self._counts[np.searchsorted(self._known, distinct[new])]
        return totals + np.bincount(owner[words.document], counts[inverse], minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def load_counter(config: str) -> Counter:
    return Counter(config)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    A null text counts as an empty one. The driver reads the tokenizer file
    and broadcasts it; its size does not depend on the documents."""
    config = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(config.value)
        for batch in batches:
            for part, texts in slices(batch, budget=SLICE):
                counts = counter.count([str(t or b"", "utf-8", "replace") for t in texts])
                columns = [part.column(0), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(counts), pa.array(counts > limit)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
