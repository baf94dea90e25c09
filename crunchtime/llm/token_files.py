"""Token ids of a corpus in files compressed by Re-Pair grammars.

Documents are encoded in ascending order of their ids and packed into shards. In a
shard, frequent pairs of neighbouring ids are replaced by new symbols, again and
again; the shard keeps the rules, what is left of the sequence, and the number of
ids that each symbol stands for. With these lengths any range of ids is found and
expanded without decoding the rest.

A shard is a row of a Parquet table, so Spark commits and retries its writing:

    part, before        place of the shard: its partition, and the ids before it there
    documents, ends     the ids of its documents and where their tokens end
    terminals           symbols from this number on have a rule
    rules, lengths      two symbols per rule, and the ids that they stand for
    sequence            the compressed ids; all three are unsigned 32-bit integers
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crunchtime.llm.byte_bpe import settled_after
from crunchtime.llm.words import slices

END_ID = 2
SHARD_IDS = 1 << 20
PIECE_CHARACTERS = 1 << 16
#: A pair is frequent from this many places on; a round that saves a smaller share
#: of the sequence is the last.
LEAST_PLACES = 8
LEAST_SAVING = 0.005
_BINS = 20
KNOWN_RUNS = 500_000
KNOWN_CHARACTERS = 64
#: White space and the other characters up to the next white space.
_RUNS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def compress(ids: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, lengths, sequence) of a Re-Pair grammar.

    A round replaces many pairs at once. Where two of them overlap, the more
    frequent one is replaced."""
    symbols = ids.astype(np.int64)
    sizes, rules = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
    made = terminals
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        bins = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BINS)).astype(np.int64)
        places = np.flatnonzero(np.bincount(bins, minlength=1 << _BINS)[bins] >= LEAST_PLACES)
        pairs, own, counts = np.unique(keys[places], return_inverse=True, return_counts=True)
        weight = np.zeros(len(pairs), dtype=np.int64)
        weight[np.lexsort((pairs, counts))] = np.arange(1, len(pairs) + 1)
        weight[counts < LEAST_PLACES] = 0
        value = np.zeros(len(keys) + 2, dtype=np.int64)
        value[places + 1] = weight[own]
        middle = value[1:-1]
        chosen = np.flatnonzero((middle > 0) & (middle >= value[:-2]) & (middle >= value[2:]))
        run = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) > 1, chosen, 0))
        chosen = chosen[(chosen - run) % 2 == 0]
        used, own, counts = np.unique(keys[chosen], return_inverse=True, return_counts=True)
        lasting = counts >= LEAST_PLACES
        chosen, own = chosen[lasting[own]], (np.cumsum(lasting) - 1)[own[lasting[own]]]
        if len(chosen) <= LEAST_SAVING * len(symbols):
            break
        rules.append(np.stack([used[lasting] >> 32, used[lasting] & 0xFFFFFFFF], axis=1))
        sizes.append(_lengths(rules[-1], terminals, np.concatenate(sizes)).sum(axis=1))
        symbols[chosen] = made + own
        symbols = np.delete(symbols, chosen + 1)
        made += int(lasting.sum())
    return np.concatenate(rules).astype("<u4"), np.concatenate(sizes).astype("<u4"), symbols.astype("<u4")


def _lengths(symbols: np.ndarray, terminals: int, lengths: np.ndarray) -> np.ndarray:
    """The number of ids that every symbol stands for."""
    out = np.ones(symbols.shape, dtype=np.int64)
    ruled = symbols >= terminals
    out[ruled] = lengths[symbols[ruled].astype(np.int64) - terminals]
    return out


def expand(sequence: np.ndarray, terminals: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while (ruled := sequence >= terminals).any():
        wide = np.repeat(sequence, np.where(ruled, 2, 1))
        first = np.flatnonzero(ruled) + np.arange(np.count_nonzero(ruled))
        pairs = rules[sequence[ruled].astype(np.int64) - terminals]
        wide[first], wide[first + 1] = pairs[:, 0], pairs[:, 1]
        sequence = wide
    return sequence


def expand_range(sequence: np.ndarray, terminals: int, rules: np.ndarray, lengths: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Ids `begin` to `end` (exclusive) of a shard; only symbols that cover them are expanded."""
    ends = np.cumsum(_lengths(sequence, terminals, lengths))
    first, last = np.searchsorted(ends, [begin, end - 1], side="right")
    before = int(ends[first - 1]) if first else 0
    return expand(sequence[first : last + 1], terminals, rules)[begin - before : end - before]


@lru_cache(maxsize=2)
def _load(config: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """A tokenizer and the ids of the runs it has met; later tasks of a worker use both again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(config), {}


def _encoded(tokenizer: Tokenizer, text: str, known: dict[str, bytes]) -> np.ndarray:
    """The ids of a text and the end id.

    The text is cut where a split match ends in any context, so its runs can be
    encoded apart with the same ids; `known` keeps those of short runs. A long text
    is taken in pieces, so memory stays bounded."""
    out, at = [], 0
    while at < len(text):
        cut = settled_after(text, at + PIECE_CHARACTERS, len(text)) if len(text) - at > PIECE_CHARACTERS else len(text)
        runs = _RUNS.findall(text, at, cut)
        if len(known) > KNOWN_RUNS:
            known.clear()
        new = list(set(runs).difference(known))
        found = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((run, np.array(one.ids, dtype="<u4").tobytes()) for run, one in zip(new, found))
        out += map(known.__getitem__, runs)
        for run in new:
            if len(run) > KNOWN_CHARACTERS:
                del known[run]
        at = cut
    return np.frombuffer(b"".join([*out, END_ID.to_bytes(4, "little")]), dtype="<u4")


def write_tokens(documents: DataFrame, folder: str, tokenizer_path: str, shard_ids: int = SHARD_IDS) -> None:
    """Writes the token ids of `documents` (doc_id, text) to a new folder.

    Documents lie in ascending order of doc_id, those without one first; of equal
    ids the order follows a hash of the text. Repeated rows are kept. A null text
    has only the end id. A shard is closed once it holds `shard_ids` ids. An empty
    table gives an empty folder of shards."""
    config = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    place = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = documents.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (tokenizer, known), part = _load(config.value), TaskContext.get().partitionId()
        terminals = max(tokenizer.get_vocab_size(), END_ID + 1)
        names, held, size, before = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            rules, lengths, sequence = compress(np.concatenate(held), terminals)
            row = [part, before, pa.concat_arrays(names), np.cumsum([len(h) for h in held]), terminals, rules.tobytes(), lengths.tobytes(), sequence.tobytes()]
            types = [pa.int32(), pa.int64(), pa.list_(names[0].type), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([value], type_) for value, type_ in zip(row, types)], names=COLUMNS)

        for batch in batches:
            for piece, texts in slices(batch):
                for i, text in enumerate(texts):
                    held.append(_encoded(tokenizer, str(text or b"", "utf-8", "replace"), known))
                    names.append(piece.column(0).slice(i, 1))
                    size += len(held[-1])
                    if size >= shard_ids:
                        yield shard()
                        before += size
                        names, held, size = [], [], 0
        if held:
            yield shard()

    schema = f"part int, before long, documents array<{kind}>, ends array<long>, terminals int, rules binary, lengths binary, sequence binary"
    rows.mapInArrow(run, schema).write.parquet(folder)


COLUMNS = ["part", "before", "documents", "ends", "terminals", "rules", "lengths", "sequence"]


def read_tokens(spark: SparkSession, folder: str, wanted: list | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents in a folder, or of the `wanted` ids.

    `start` counts the ids of all documents before; `ids` holds little-endian
    unsigned 32-bit integers, the end id included. Wanted documents are decoded on
    their own, from the shards that hold them."""
    shards = spark.read.parquet(folder)
    kind = shards.schema["documents"].dataType.elementType.simpleString()
    totals = shards.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("part", before.alias("offset"))
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("documents", F.array(*map(F.lit, wanted)).cast(f"array<{kind}>")))
    chosen = None if wanted is None else set(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, documents, ends, terminals = (batch.column(c)[i] for c in range(5))
                rules, lengths, sequence = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype="<u4") for c in range(5, 8))
                ends, rules, terminals = ends.values.to_numpy(), rules.reshape(-1, 2), terminals.as_py()
                starts = np.concatenate([[0], ends[:-1]])
                names = documents.values
                if chosen is None:
                    whole = expand(sequence, terminals, rules)
                    ids = [whole[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                else:
                    places = [k for k, name in enumerate(names.to_pylist()) if name in chosen]
                    ids = [expand_range(sequence, terminals, rules, lengths, int(starts[k]), int(ends[k])).tobytes() for k in places]
                    names, starts = names.take(pa.array(places, pa.int64())), starts[places]
                columns = [pa.array(np.full(len(ids), part.as_py(), np.int32)), names, pa.array(starts + first.as_py(), pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start", "ids"])

    found = shards.select(*COLUMNS).mapInArrow(run, f"part int, doc_id {kind}, start long, ids binary")
    # One row per written partition, however many documents there are.
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")
