"""Conversation repair, hard negatives and compressed token files against plain
Python, over small made-up rows."""

import hashlib
import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from crunchtime.llm import dialogue_repair, hard_negatives, token_files

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _repair(rows):
    """The expected report of one conversation: rows of (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, last, inserted=0):
        """(cost, audit, lines) of the cheapest way on from turn i."""
        ways = []
        if i == len(rows):
            if last in ("", "a"):
                ways.append((0, "", ()))
        else:
            _, role, text = rows[i]
            cost, audit, lines = best(i + 1, last)
            ways.append((cost + 4, "D" + audit, lines))
            if faults[i] in ("", "truncated"):
                extra = 3 if faults[i] else 0
                if role[:1] and (role[0] == NEXT[last] or role[0] == "s" and not last):
                    cost, audit, lines = best(i + 1, role[0])
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, NEXT[last])
                name = {"u": "user", "a": "assistant"}[NEXT[last]]
                ways.append((cost + extra + 3, "R" + audit, (f"{name}:{text}", *lines)))
        if inserted < 3:
            cost, audit, lines = best(i, NEXT[last], inserted + 1)
            ways.append((cost + 3, "I" + audit, ({"u": "user:", "a": "assistant:"}[NEXT[last]], *lines)))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, lines = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [(a[1][:1] or "?") + (b[1][:1] or "?") for a, b in zip(rows, rows[1:])]
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block, partitions", [(dialogue_repair.BLOCK_TURNS, 8), (3, 40)])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block, partitions):
    """Made-up turns; with many partitions, conversations lie in several pieces."""
    monkeypatch.setattr(dialogue_repair, "BLOCK_TURNS", block)
    rng = random.Random(4)
    talks = {}
    for conv in range(150):
        texts = ["Yes.", "No!", "so it", " \n", "", "Was it? ", "é.", None, *(f"Line {k}." for k in range(20))]
        roles = ["user", "assistant", "user", "assistant", "system", None, "", "other"]
        size = 90 if conv == 7 else rng.randrange(1, 12)
        talks[conv] = [(rng.choice([None, k, k, k, k + 3]), rng.choice(roles[:rng.choice([2, 5, 8])]), rng.choice(texts)) for k in range(size)]
    talks[None] = [(0, "user", "Hm."), (1, "assistant", "Yes.")]
    rows = [(conv, *row, "x") for conv, own in talks.items() for row in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(partitions == 8).lower())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = {r.conv_id: tuple(r)[1:] for r in dialogue_repair.repair_conversations(table).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == {conv: _repair(own) for conv, own in talks.items()}
    assert dialogue_repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("block, leaf", [(hard_negatives.BLOCK_ROWS, 4), (50, hard_negatives.LEAF_ROWS)])
def test_hard_negatives_equal_a_full_scan(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives.RTree.__init__, "__defaults__", (leaf,))
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), [rng.randrange(-9, 30) for _ in range(5)]) for i in range(200)]
    rows += [(300 + i, rng.randrange(3), rows[0][2]) for i in range(40)] + [(400, 9, [1, 1, 1, 1, 1]), (410, 1, [0] * 5)]
    odd = [(500, None, [1] * 5), (510, 1, None), (None, 1, [1] * 5), rows[3]]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    want = set()
    for own, label, anchor in rows:
        if own % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other == label) for i, other, v in rows if i != own)
            for least, positive, _ in [s for s in scored if s[2]][:5]:
                inside = [s for s in scored if not s[2] and -30 * least <= -100 * s[0] <= -90 * least][:10]
                want |= {(own, positive, rank, i, -least, -score) for rank, (score, i, _) in enumerate(inside, start=1)}
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, "id % 10 = 0").collect()]
    assert len(found) == len(want) and set(found) == want
    assert hard_negatives.hard_negatives(table.limit(0), "id % 10 = 0").count() == 0


def test_grammars_expand_to_what_they_stand_for():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 50, 40)
    for ids in ([], [7], [3] * 1_001, np.tile(phrase, 60), rng.integers(0, 9, 5_000), np.concatenate([np.tile([1, 1, 2], 500), phrase, [1] * 99])):
        ids = np.array(ids, dtype=np.uint32)
        rules, lengths, sequence = token_files.compress(ids, 50)
        assert token_files.expand(sequence, 50, rules).tolist() == ids.tolist()
        for begin, end in ((0, 1), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids))):
            if 0 <= begin < end:
                assert token_files.expand_range(sequence, 50, rules, lengths, begin, end).tolist() == ids[begin:end].tolist()
    assert len(token_files.compress(np.tile(phrase, 60).astype(np.uint32), 50)[2]) < 300


def test_token_files_give_back_what_the_library_encodes(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PIECE_CHARACTERS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " \n ", "naïve  café 12三", "a<|endoftext|> b", "the same words again " * 400, "x" * 3_000, *(f"row {i} of\n\n many" for i in range(60))]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string, part int")
    folder = os.path.join(scratch, "tokens")
    token_files.write_tokens(documents, folder, path, shard_ids=100)
    library, want, start = Tokenizer.from_file(path), {}, 0
    for i, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    told = lambda found: {r.doc_id: (r.start, len(r.ids) // 4, zlib.crc32(r.ids)) for r in found.collect()}
    assert told(token_files.read_tokens(spark, folder)) == want
    some = [12, 15, 60]
    assert told(token_files.read_tokens(spark, folder, some)) == {i: want[i] for i in some}
    repeated = documents.withColumn("doc_id", F.when(F.col("doc_id") > 30, F.col("doc_id"))).union(documents.limit(3))
    token_files.write_tokens(repeated, os.path.join(scratch, "repeated"), path)
    assert token_files.read_tokens(spark, os.path.join(scratch, "repeated")).count() == len(rows) + 3
    token_files.write_tokens(documents.limit(0), os.path.join(scratch, "empty"), path)
    assert token_files.read_tokens(spark, os.path.join(scratch, "empty")).count() == 0
