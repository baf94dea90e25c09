"""Near-duplicate documents by fast similarity sketching.

1. Every text becomes its set of word shingles. Texts with equal sets form a
   class, stood for by its smallest id; copies are never paired.
2. A class gets a sketch of T coordinates. In round i every shingle is hashed
   into one of the T bins and the smallest hash of the earliest round stays;
   after T rounds, round T+j puts every shingle into bin j, so every
   coordinate is sure to fill. Two sketches agree in a coordinate with
   probability equal to the Jaccard similarity, concentrated as with T
   independent hashes, at the cost of about one pass over a long text.
3. Classes that agree in a whole band of coordinates fall into one cluster.
4. Inside a cluster, full shingle sets are compared exactly. A cluster too
   large for one task is dealt into blocks: all are compared with the first
   block, then only those left outside the cluster's largest component are
   compared with every block.
5. Verified links are joined into components.

A text without words has an empty set and is linked with nothing. Rows that
share an id count as one document: its smallest set digest. Rows without an
id take no part and do not appear in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.llm.components import connected_components
from crunchtime.llm.storage import quoted, stored
from crunchtime.llm.words import join_texts, mix, shingle_sets, slices, split_words

BANDS = 24
BAND_ROWS = 6
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 400_000
#: At most this many ids are sent to every task, about 100 MB.
SENT_IDS = 4_000_000
_EMPTY = np.uint64(2**64 - 1)


def sketch(sets: list[np.ndarray], bins: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Fast similarity sketches, one row of `bins` coordinates per non-empty set."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    elements = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    base = np.repeat(np.arange(len(sets), dtype=np.int64) * bins, sizes)
    out = np.full(len(sets) * bins, _EMPTY)
    seeds = mix(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    for i in range(2 * bins):
        if not len(elements):
            break
        x = mix(elements ^ seeds[i])
        place = ((x >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if i < bins else i - bins
        np.minimum.at(out, base + place, (x & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32))
        full = (out.reshape(-1, bins) != _EMPTY).all(axis=1)
        left = ~full[base // bins]
        if not left.all():
            elements, base = elements[left], base[left]
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of every sketch."""
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    summed = (mix(sketches).reshape(-1, bands, rows) * factors).sum(axis=2, dtype=np.uint64)
    return mix(summed + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)


def _sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    data, starts = join_texts(texts)
    return shingle_sets(split_words(data, starts), len(texts), width)


def _digest(shingles: np.ndarray) -> bytes | None:
    """16 bytes that tell a shingle set apart; none for an empty set."""
    if not len(shingles):
        return None
    return mix(shingles).sum().tobytes() + (mix(shingles ^ np.uint64(11)) | np.uint64(1)).sum().tobytes()


def _sketcher(width: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                sets = _sets(texts, width)
                keys = band_keys(sketch(sets, bands * rows), bands, rows)
                ends = np.arange(0, bands * (len(sets) + 1), bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(map(_digest, sets), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    ],
                    names=["id", "n_shingles", "digest", "bands"],
                )

    return run


def linked(sets: list[np.ndarray], pivots: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (pivot, other) whose sets have 100 * intersection >= percent * union.

    Exact: a pivot's shingles are marked in the group's vocabulary and counted
    in all the others at once. If every set is a pivot, each pair comes once."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(vocabulary), dtype=np.int64)
    everyone = bool(pivots.all())
    for i in np.flatnonzero(pivots).tolist():
        own = places[starts[i] : starts[i + 1]]
        first = i + 1 if everyone else 0
        if first == len(sets):
            break
        marks[own] = 1
        common = np.add.reduceat(marks[places[starts[first] :]], starts[first:-1] - starts[first])
        marks[own] = 0
        hits = 100 * common >= percent * (sizes[i] + sizes[first:] - common)
        if not everyone:
            hits &= ~pivots
        for j in np.flatnonzero(hits).tolist():
            yield i, first + j


def _forest(ids: list[int], pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """(id, smallest id of its part) for everything the pairs connect."""
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in pairs:
        a, b = find(i), find(j)
        if a != b:
            low, high = (a, b) if ids[a] < ids[b] else (b, a)
            root[high] = low
    return [(ids[x], ids[find(x)]) for x in range(len(ids)) if find(x) != x]


def _verifier(width: int, percent: int) -> Callable:
    """Reads rows sorted by group and compares the sets of each group. A text
    whose set isn't the one that stands for its id is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, pivots, links = None, [], [], [], []

        def flush() -> None:
            if len(ids) > 1:
                links.extend(_forest(ids, linked(sets, np.array(pivots), percent)))
            ids.clear(), sets.clear(), pivots.clear()

        def out() -> pa.RecordBatch:
            a, b = zip(*links) if links else ((), ())
            links.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for part, texts in slices(batch):
                groups = zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                for group, id_, pivot, digest, own in zip(groups, *(part.column(c).to_pylist() for c in (2, 3, 4)), _sets(texts, width)):
                    if group != key:
                        flush()
                        key = group
                    if _digest(own) == digest:
                        ids.append(id_), sets.append(own), pivots.append(pivot)
            yield out()
        flush()
        yield out()

    return run


def _compare(texts: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links inside every (cluster, part) of `placed` (id, cluster,
    part, pivot, digest).

    While the ids are few enough to be sent to every task, only the texts that
    are compared get shuffled; beyond, Spark joins as it sees fit."""
    ids = stored(placed.select("id").distinct(), "compared")
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    rows = texts.join(ids, "id", "left_semi").join(placed, "id").select("cluster", "part", "id", "pivot", "digest", "text")
    dealt = rows.repartition("cluster", "part").sortWithinPartitions("cluster", "part")
    return dealt.mapInArrow(_verifier(width, percent), "a long, b long")


def _clusters(classes: DataFrame) -> DataFrame:
    """(id, cluster) of the classes that share a band with another class."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    return connected_components(bands.join(shared.select("band", "head"), "band").select("id", "head")).toDF("id", "cluster")


def _links(texts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    members = _clusters(classes).join(classes.select("id", "n_shingles", "digest"), "id")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("s") / BLOCK_SHINGLES))
    members = members.join(sizes.select("cluster", blocks.alias("blocks")), "cluster")
    members = stored(members.select("id", "cluster", "digest", "blocks", F.expr("pmod(xxhash64(id), blocks)").alias("block")), "clusters")

    whole = F.expr("CASE WHEN block = 0 THEN sequence(0L, blocks - 1) ELSE array(block) END")
    first = members.select("id", "cluster", "digest", "block", F.explode(whole).alias("part")).select("id", "cluster", "digest", "part", (F.col("block") == 0).alias("pivot"))
    links = stored(_compare(texts, first, width, percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    labels = large.join(connected_components(links.join(large.select(F.col("id").alias("a")), "a")).toDF("id", "label"), "id", "left")
    labels = stored(labels.withColumn("label", F.coalesce("label", "id")), "labels")
    main = labels.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("label"))
    outside = labels.join(main, ["cluster", "label"], "left_anti")
    counts = outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("rest"))
    rest = F.expr("pmod(xxhash64(id, 1), rest)")
    pivots = outside.join(counts, "cluster").select("id", "cluster", "digest", rest.alias("r"), "blocks", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("b"), F.lit(True).alias("pivot"))
    others = labels.join(counts, "cluster").select("id", "cluster", "digest", F.explode(F.expr("sequence(0L, rest - 1)")).alias("r"), "blocks", F.col("block").alias("b"), F.lit(False).alias("pivot"))
    placed = pivots.union(others).select("id", "cluster", "digest", F.expr("r * blocks + b").alias("part"), "pivot")
    return links.union(stored(_compare(texts, placed, width, percent), "links"))


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """(id, n_shingles, component): every document with its near-duplicate group.

    Two documents are linked if 100 * |intersection| >= percent * |union| over
    their sets of `width`-word shingles; the component is the smallest id that
    links reach. With the default bands, a pair at a similarity of 0.85 is
    missed with a probability of about 1e-5, one at 0.8 of about 5e-4."""
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = texts.mapInArrow(_sketcher(width, bands, band_rows), "id long, n_shingles long, digest binary, bands array<long>")
    sketches = stored(sketches, "sketches")
    own = sketches.groupBy("id").agg(F.min(F.struct("digest", "n_shingles")).alias("own")).select("id", "own.*")
    heads = own.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("head"))
    classes = sketches.join(heads.select(F.col("head").alias("id"), "digest"), ["id", "digest"])
    links = _links(texts, classes, width, percent)
    found = connected_components(links).toDF("head", "root")
    grouped = own.join(heads, "digest", "left").join(found, "head", "left")
    return grouped.select("id", "n_shingles", F.coalesce("root", "head", "id").alias("component"))


def drop_duplicates(documents: DataFrame, **options) -> DataFrame:
    """`documents` (doc_id, text, ...) with one document of each near-duplicate
    group: the one with the smallest doc_id.

    Of rows that share a doc_id one stays. Rows without a doc_id are kept.
    Options are those of `near_duplicates`."""
    groups = near_duplicates(documents, **options)
    columns = quoted(documents.columns)
    counted = documents.groupBy("doc_id").agg(F.count("*").alias("copies")).where("copies > 1").select("doc_id")
    dropped = groups.where("id != component").select(F.col("id").alias("doc_id"))
    repeated = stored(counted.where("doc_id IS NOT NULL"), "repeated")
    kept = documents.join(stored(dropped, "dropped"), "doc_id", "left_anti").select(*columns)
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*columns)
