"""Repair of damaged conversations by the cheapest edits.

A conversation is sound if its roles read: perhaps one system turn, then user
and assistant in turns, the assistant last; or nothing at all. Every turn can be
kept, given another role or deleted, and empty turns can be put in. Blank and
repeated turns must go; a truncated turn costs extra to keep.

1. Spark sorts all turns by conversation and place. A run of a conversation
   inside one partition is a piece, so a conversation of any length spreads over
   many tasks. Each turn becomes one letter that tells its role and fault.
2. A cost table is filled from the last turn to the first, for the four states in
   which the roles read so far can be. Its optimal arcs form a graph whose paths
   are the cheapest repairs, written as audits: D delete, I insert, K keep, R
   change the role.
3. Prefix doubling ranks the nodes of that graph by their least audits of 1, 2, 4,
   ... letters and doubles their pointers each time. A letter leads from a node to
   one other, so the first rank fixes a node's arc; nodes of equal last rank share
   their audit, which the doubled pointers spell once. Long conversations are
   ranked in blocks, so memory does not grow with them.
4. Edits go back to the turns, pieces are joined where they lie, and only
   conversations of several pieces are hashed piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored

ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
LETTERS = "-DIKR"
#: States: nothing read, system read, user read last, assistant read last.
_AFTER_KEEP = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}
_AFTER_NEW = (2, 2, 3, 2)
_FIRST_CODE = ord("A")
BLOCK_TURNS = 4_096
GROUP_TURNS = 65_536
_END = -1


@lru_cache(maxsize=None)
def _step(ahead: tuple[int, ...] | None, code: int) -> tuple[int, tuple[int, ...], int]:
    """Costs from before a turn on, given those after it, as (least cost, costs
    above it, number of the arcs in `_ARCS`). The end has the code -1.

    Costs above the least are few, so this table of steps stays small."""
    options: list[list[tuple[int, int, int, int]]] = [[] for _ in range(4)]
    for state in range(4):
        if code == _END:
            if state in (0, 3):
                options[state].append((0, 0, 0, state))
            continue
        role, fault = code % 4, code // 4
        options[state].append((DELETE_COST + ahead[state], 1, 1, state))
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if (role, state) in _AFTER_KEEP:
                after = _AFTER_KEEP[role, state]
                options[state].append((extra + ahead[after], 3, 1, after))
            after = _AFTER_NEW[state]
            options[state].append((extra + ROLE_COST + ahead[after], 4, 1, after))
    best = [min((o[0] for o in own), default=1 << 30) for own in options]
    for _ in range(3):
        best = [min(cost, INSERT_COST + best[_AFTER_NEW[state]]) for state, cost in enumerate(best)]
    arcs = []
    for state, own in enumerate(options):
        own.append((INSERT_COST + best[_AFTER_NEW[state]], 2, 0, _AFTER_NEW[state]))
        arcs.append(min(o[1:] for o in own if o[0] == best[state]))
    _ARCS.append(arcs)
    least = min(best)
    return least, tuple(cost - least for cost in best), len(_ARCS) - 1


#: Per step and state: letter, turns passed and next state of the least optimal arc.
_ARCS: list[list[tuple[int, int, int]]] = []


def _costs(kinds: str) -> tuple[int, np.ndarray]:
    """The cost of the cheapest repair and the number of every turn's arcs, with
    those of the end as the last."""
    total, ahead, number = _step(None, _END)
    steps = np.empty(len(kinds) + 1, dtype=np.int32)
    steps[-1] = number
    codes = kinds.encode()
    for i in range(len(codes) - 1, -1, -1):
        least, ahead, steps[i] = _step(ahead, codes[i] - _FIRST_CODE)
        total += least
    return total + ahead[0], steps


def _audits(blocks: list[np.ndarray]) -> list[list[tuple[str, int]]]:
    """For every block and entry state, the least audit through it and the state
    in which it leaves. A block holds the arcs of its turns; -1 ends it."""
    steps = np.concatenate(blocks)
    table = np.array(_ARCS)[steps]
    table[steps < 0] = [(0, 0, state) for state in range(4)]
    rank = table[:, :, 0].ravel()
    letters = rank.astype(np.uint8)
    to = ((np.arange(len(steps))[:, None] + table[:, :, 1]) * 4 + table[:, :, 2]).ravel()
    pointers = [to]
    while letters[to].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
        to = to[to]
        pointers.append(to)
    starts = 4 * (np.cumsum([0, *map(len, blocks)])[:-1, None]) + np.arange(4)
    names, first, own = np.unique(rank[starts].ravel(), return_index=True, return_inverse=True)
    spelt = []
    for node in starts.ravel()[first]:
        path = np.array([node])
        for pointer in reversed(pointers):
            path = np.stack([path, pointer[path]], axis=1).ravel()
            path = path[: max(1, np.count_nonzero(letters[path]))]
        spelt.append("".join(LETTERS[x] for x in letters[path] if x))
    exits = to[starts.ravel()] % 4
    found = [(spelt[name], int(state)) for name, state in zip(own.tolist(), exits.tolist())]
    return [found[i : i + 4] for i in range(0, len(found), 4)]


def cheapest_repairs(conversations: list[str]) -> list[tuple[int, str]]:
    """(cost, audit) of every conversation, given as one letter per turn:
    'A' + role + 4 * fault. Of the cheapest audits the least one counts."""
    held: list[np.ndarray] = []
    owners: list[int] = []
    costs: list[int] = []
    audits = [""] * len(conversations)
    states = [0] * len(conversations)

    def flush() -> None:
        for owner, found in zip(owners, _audits(held) if held else []):
            text, states[owner] = found[states[owner]]
            audits[owner] += text
        held.clear(), owners.clear()

    size = 0
    for i, kinds in enumerate(conversations):
        cost, steps = _costs(kinds)
        costs.append(cost)
        for begin in range(0, len(steps), BLOCK_TURNS):
            held.append(np.append(steps[begin : begin + BLOCK_TURNS], -1).astype(np.int32))
            owners.append(i)
            size += len(held[-1])
            if size >= GROUP_TURNS:
                flush()
                size = 0
    flush()
    return list(zip(costs, audits))


def turn_edits(kinds: str, audit: str) -> tuple[str, str]:
    """One letter per turn and the turns to put in at the end.

    D deletes a turn, K keeps it, U and A give it the role user or assistant; in
    lower case (k, u, a), an empty turn of the other role goes before it."""
    edits, waiting, last, turn = [], 0, "", 0
    for letter in audit:
        if letter == "I":
            waiting += 1
            continue
        if letter == "D":
            edits.append("D")
        else:
            role = ROLES[(ord(kinds[turn]) - _FIRST_CODE) % 4] if letter == "K" else "au"[(last != "u") ^ (waiting % 2)]
            edits.append((letter if letter == "K" else role.upper()) if not waiting else (letter if letter == "K" else role).lower())
            last, waiting = role, 0
        turn += 1
    tail = {0: "", 1: "assistant:", 2: "user:\nassistant:"}[waiting]
    return "".join(edits), tail


def _planner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, kinds = batch.column(0), batch.column(1).to_pylist()
        distinct = sorted(set(kinds))
        plans = {}
        for own, (cost, audit) in zip(distinct, cheapest_repairs(distinct)):
            codes = np.frombuffer(own.encode(), dtype=np.uint8) - _FIRST_CODE
            roles, faults = codes % 4, np.bincount(codes // 4, minlength=4)
            pair = roles[:-1] * 4 + roles[1:]
            plans[own] = (*faults[1:].tolist(), int((~np.isin(pair, (1, 6, 9))).sum()), cost, audit, *turn_edits(own, audit))
        columns = list(zip(*(plans[k] for k in kinds))) or [()] * 8
        types = [pa.int64()] * 5 + [pa.string()] * 3
        names = ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits", "tail"]
        yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, t) for c, t in zip(columns, types))], names=names)


def _piecewise_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every conversation from its pieces, which come in order."""
    key, digest, empty = None, None, True

    def out(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["conv", "repaired_sha256"])

    for batch in batches:
        done = []
        for conv, text in zip(batch.column(0), batch.column(2)):
            if conv.as_py() != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest, empty = conv.as_py(), hashlib.sha256(), True
            if len(text.as_buffer()):
                digest.update(b"" if empty else b"\n")
                digest.update(text.as_buffer())
                empty = False
        yield out(done)
    if digest is not None:
        yield out([(key, digest.hexdigest())])


def _kind(role: Column, text: Column, repeated: Column) -> Column:
    """The letter of a turn: its role's initial and its first fault."""
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(repeated, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.substring(role, 1, 1) == "s", 0).when(F.substring(role, 1, 1) == "u", 1).when(F.substring(role, 1, 1) == "a", 2).otherwise(3)
    return F.char((initial + 4 * fault + _FIRST_CODE).cast("long"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256) of every conversation in `turns` (conv_id, turn, role, text).

    `gaps` counts the turn numbers missing between the first and the last. A null
    role or text counts as one space; a role is known by its initial s, u or a and
    any other can't be kept. Turns without a number come first; turns of one number
    go by role, by the first 40 characters of the text and by its hash. Rows
    without a conv_id are one conversation. An empty table gives no rows."""
    space = F.lit(" ")
    key = F.coalesce(F.col("conv_id").cast("string"), space).alias("conv")
    rows = turns.select(key, "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    place = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 40), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).withColumn("piece", F.shiftright("at", 33)), "turns")

    earlier = ordered.groupBy("conv", "said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = ordered.select("conv", "piece", "at", "said", _kind(F.col("role"), F.col("text"), F.lit(False)).alias("kind"), _kind(F.col("role"), F.col("text"), F.lit(True)).alias("again"))
    told = told.join(earlier, ["conv", "said"], "left").select("conv", "piece", "at", F.when(F.col("at") > F.col("first"), F.col("again")).otherwise(F.col("kind")).alias("kind"))
    in_order = lambda field, by: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(by, field))), lambda x: x[field]), "")
    pieces = stored(told.groupBy("conv", "piece").agg(F.min("at").alias("start"), F.count("*").alias("turns"), in_order("kind", "at").alias("kinds")), "pieces")
    whole = pieces.groupBy("conv").agg(in_order("kinds", "piece").alias("kinds"))
    schema = "conv string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits string, tail string"
    plans = stored(whole.mapInArrow(_planner, schema), "repairs")

    conversation = Window.partitionBy("conv")
    before = F.sum("turns").over(conversation.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    placed = pieces.select("conv", "piece", "start", "turns", F.coalesce(before, F.lit(0)).alias("before"), F.count("*").over(conversation).alias("pieces"), (F.max("piece").over(conversation) == F.col("piece")).alias("last"))
    edits = placed.join(plans.select("conv", "edits", "tail"), "conv").select(
        "conv", "piece", "start", "pieces", F.expr("substring(edits, CAST(before + 1 AS INT), CAST(turns AS INT))").alias("edits"), F.when(F.col("last"), F.col("tail")).otherwise("").alias("tail"))
    edited = ordered.select("conv", "piece", "at", "role", "text").join(edits, ["conv", "piece"])
    edit = F.expr("substring(edits, CAST(at - start + 1 AS INT), 1)")
    role = F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role"))
    put_in = F.when(edit.isin("k", "u", "a"), F.when(role.startswith("u"), "assistant:\n").otherwise("user:\n")).otherwise("")
    lines = edited.select("conv", "piece", "pieces", "tail", "at", F.when(edit != "D", F.concat(put_in, role, F.lit(":"), "text")).alias("line"))
    joined = lines.groupBy("conv", "piece").agg(F.first("pieces").alias("pieces"), F.first("tail").alias("tail"), F.sort_array(F.collect_list(F.struct("at", "line"))).alias("lines"))
    text = F.array_join(F.concat(F.transform("lines", lambda x: x["line"]), F.array(F.nullif("tail", F.lit("")))), "\n")
    single = F.when(F.col("pieces") == 1, F.sha2(text, 256))
    repaired = stored(joined.select("conv", "piece", single.alias("repaired_sha256"), F.when(F.col("pieces") > 1, text).alias("text")), "repaired")
    several = repaired.where("text IS NOT NULL").select("conv", "piece", "text").repartition("conv").sortWithinPartitions("conv", "piece")
    digests = repaired.where("text IS NULL").select("conv", "repaired_sha256").union(several.mapInArrow(_piecewise_digests, "conv string, repaired_sha256 string"))

    numbers = ordered.groupBy("conv", "turn").agg(F.first("conv_id").alias("conv_id")).groupBy("conv")
    gaps = numbers.agg(F.first("conv_id").alias("conv_id"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = gaps.join(plans, "conv").join(digests, "conv")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

