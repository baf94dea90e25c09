"""Byte-level BPE encoding and decoding by tree reduction.

A text is cut in half, each half is encoded, and the two id sequences are
joined. Only tokens near the cut can differ from those of the whole text. The
join takes a window around the cut and grows it outwards to a place that ends
a split match in any context: a character that is no white space followed by
one that is. No alternative of the split pattern crosses such a place or looks
past it, so tokens beyond it are the same in either half and in the whole. The
window's text is encoded anew and replaces the tokens it covers. Decoding cuts
the id sequence in halves and joins their bytes.

Joining is associative, so pieces of a text can be encoded anywhere and in any
grouping; LEAF_CHARACTERS only sets the size of the pieces.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from crunchtime.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space after another character. U+001C to U+001F are no white space
#: to the split pattern, though Python counts them as such.
SETTLED = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")
#: A run of white space so long that the split pattern could overflow its stack.
LONG_SPACES = re.compile(r"[^\S\x1c-\x1f]{10000,}")
LEAF_CHARACTERS = 512
WINDOW_CHARACTERS = 32


class Codec:
    """Encodes texts to ids and decodes ids to bytes by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf: int = LEAF_CHARACTERS) -> None:
        self._merge = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit integers."""
        return self._encode(text, 0, len(text))

    def _plain(self, text: str) -> np.ndarray:
        """The ids of a short text. A long run of white space, without its last
        character if more follows, is one match of the split pattern."""
        ids, at = [], 0
        for run in LONG_SPACES.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))
            ids += self._merge.encode_ordinary(text[at : run.start()])
            ids += self._merge._encode_single_piece(text[run.start() : end])
            at = end
        return np.array(ids + self._merge.encode_ordinary(text[at:]), dtype="<u4")

    def _encode(self, text: str, begin: int, end: int) -> np.ndarray:
        if end - begin <= self._leaf:
            return self._plain(text[begin:end])
        cut = (begin + end) // 2
        return self._join(text, begin, cut, end, self._encode(text, begin, cut), self._encode(text, cut, end))

    def _join(self, text: str, begin: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low, high = settled_before(text, begin, cut), settled_after(text, cut, end)
        kept_left = left[: len(left) - len(self._plain(text[low:cut]))] if low > begin else left[:0]
        kept_right = right[len(self._plain(text[cut:high])) :] if high < end else right[:0]
        return np.concatenate([kept_left, self._plain(text[low:high]), kept_right])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of an id sequence."""
        if len(ids) <= self._leaf:
            return self._merge.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def settled_before(text: str, begin: int, cut: int) -> int:
    """The last place before the cut that ends a match in any context, or begin."""
    width, high = WINDOW_CHARACTERS, cut
    while high > begin + 1:
        low = max(begin + 1, cut - width)
        places = [m.start() for m in SETTLED.finditer(text, low, high)]
        if places:
            return places[-1]
        high, width = low, 2 * width
    return begin


def settled_after(text: str, cut: int, end: int) -> int:
    """The first place after the cut that ends a match in any context, or end."""
    found = SETTLED.search(text, cut + 1, end)
    return found.start() if found else end


@lru_cache(maxsize=2)
def load_codec(ranks: bytes) -> Codec:
    """The codec of a rank file's content: a base64 token and its rank per line."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)})


def _arrow_ids(ids: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Every row of `documents` with `token_ids`, the ids of its whole text. A
    null text is encoded as an empty one; an older column of that name is replaced.

    `ranks_path` names a rank file. The driver reads it and broadcasts its
    content, whose size does not depend on the documents."""
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    documents = documents.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks.value)
        for batch in batches:
            for part, texts in slices(batch):
                ids = [codec.encode(str(t or b"", "utf-8", "replace")) for t in texts]
                yield pa.RecordBatch.from_arrays([*part.columns, _arrow_ids(ids)], names=[*part.schema.names, "token_ids"])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of rows with token ids.

    The ids are decoded to bytes and both are reported as digests, the ids as
    little-endian unsigned 32-bit integers."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks.value)
        for batch in batches:
            column = batch.column(1)
            ids = [column[i].values.to_numpy(zero_copy_only=False).astype("<u4") for i in range(len(column))]
            digests = [(len(x), hashlib.sha256(x.tobytes()).hexdigest(), hashlib.sha256(codec.decode(x)).hexdigest()) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*digests))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) if digests else batch.slice(0, 0)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
