"""Vectorised word hashing over batches of UTF-8 text.

A batch of documents is one byte buffer with a separator after every
document. All words of a batch are hashed together, eight bytes at a time, so
words, word prefixes and word shingles cost a few array passes; only very long
words are hashed one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Longer words are hashed one by one.
_LONG_WORD = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a batch in text order: hash, document number and byte range,
    with the lower-case text that `prefix_hashes` needs."""

    hashes: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lower: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash of the first `length` bytes of every word (of all, if shorter)."""
        return _range_hashes(self.lower, self.start, np.minimum(self.start + length, self.end))


def _range_hashes(lower: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, eight bytes of all of them at a time.

    Ranges of up to seven bytes never share a hash. `lower` ends with eight spare bytes."""
    eights = np.ndarray(len(lower) - 7, dtype="<u8", buffer=lower, strides=(1,))
    size = end - start
    hashes = size.astype(np.uint64) << np.uint64(56)
    left = np.flatnonzero(size <= _LONG_WORD)
    for k in range(0, _LONG_WORD, 8):
        if not len(left):
            break
        rest = size[left] - k
        hashes[left] = mix(hashes[left] ^ (eights[np.minimum(start[left] + k, len(eights) - 1)] & _MASKS[np.minimum(rest, 8)]))
        left = left[rest > 8]
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(lower[start[i] : end[i]], digest_size=8).digest(), "little")
    return hashes


def join_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The batch buffer (a space after every text) and each text's first byte."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return data, np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def split_words(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = _SPACES) -> Words:
    """Words of every text: maximal runs of bytes that are no separator, A-Z
    hashed as a-z."""
    lower = np.append(_LOWER[data], np.zeros(8, dtype=np.uint8))
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    document = np.searchsorted(starts, start, side="right") - 1
    return Words(_range_hashes(lower, start, end), document, start, end, lower)


def shingle_sets(words: Words, documents: int, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the `width`-word shingles of every document.

    A document of fewer words has its whole sequence as one shingle; one
    without words has none."""
    h, doc = words.hashes, words.document
    counts = np.bincount(doc, minlength=documents)
    ends = np.cumsum(counts)
    rolled = np.zeros(len(h), dtype=np.uint64)
    for k in range(min(width, len(h))):
        factor = mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1)
        rolled[: len(h) - k] += h[k:] * factor
    rolled = mix(rolled)
    out = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= width:
            out.append(np.unique(rolled[end - n : end - width + 1]))
        elif n:
            factors = mix(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
            out.append(mix(np.array([(h[end - n : end] * factors).sum() + np.uint64(n)], dtype=np.uint64)))
        else:
            out.append(h[:0])
    return out


def slices(batch: pa.RecordBatch, column: str = "text", budget: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cuts a record batch into runs of rows with at most `budget` text bytes
    (a longer text stands alone), each with its texts as bytes."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    begin = size = 0
    held: list[bytes | None] = []
    for i in range(len(texts)):
        text = texts[i].as_py()
        length = len(text or b"") + 1
        if held and size + length > budget:
            yield batch.slice(begin, i - begin), held
            begin, size, held = i, 0, []
        held.append(text)
        size += length
    if held:
        yield batch.slice(begin), held
