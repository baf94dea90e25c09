"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form. The random field finds the same kinds in looser
forms. It looks at islands, stretches of words around digits and @ signs, as
sequences of atoms (letters, digits, single marks). Every stretch of up to
MAX_ATOMS atoms is a candidate, scored for each kind by features of the whole
span, such as its number of digits, its check digit and what stands beside it.
Dynamic programming picks boundaries and kinds together: the best way to cut
the island into entities and single atoms outside any. What the patterns found
stays; entities that overlap it are dropped.

The weights maximise the likelihood of how the patterns label a bounded sample
of texts, and of some made-up examples of looser forms.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crunchtime.llm.spans import SPANS_TYPE, Span, ordered
from crunchtime.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
MAX_ATOMS = 20
TRAINING_ISLANDS = 1_200
BLOCK_ATOMS = 4_096
#: Made-up numbers and addresses in looser forms, each with its kind.
EXAMPLES = (
    ("(555) 010-0199", "phone"), ("555-010-0142", "phone"), ("555.010.0117", "phone"), ("(555)010-0163", "phone"),
    ("4111.1111.1111.1111", "card"), ("4012.8888.8888.1881", "card"), ("5500/0000/0000/0004", "card"),
    ("12.5", ""), ("2019-04-11", ""), ("1,250,000", ""), ("4.0", ""), ("10 000", ""), ("3/4", ""), ("1999-2004", ""), ("v2.10.3", ""), ("20 30 40", ""),
    # Dates with a time, book numbers and order numbers.
    ("2019-04-11 08", ""), ("2016-10-23 19:45", ""), ("978-1-56619-909-4", ""), ("978-0-13-110362", ""), ("702-1234567-7654321", ""),
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LAST_FOUR = re.compile(r"(?<![0-9])[0-9]{3}[^0-9][0-9]{4}$")
_SEED = re.compile(r"[0-9@]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
            floor = domain.end()
        at = text.find("@", max(at + 1, floor))


def find_patterns(text: str) -> list[Span]:
    """Spans in the usual forms: per kind the leftmost matches that do not
    overlap, without those that fail the kind's test."""
    if not _SEED.search(text):
        return []
    spans = list(_emails(text))
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(part) <= 255 for part in m[0].split(".") if len(part.lstrip("0")) <= 3) and all(len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
    spans += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(_digits(m[0])) <= 19 and passes_luhn(_digits(m[0]))]
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return ordered(spans, KINDS)


def islands(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of neighbouring words that hold a digit or an @ sign."""
    begin = end = -1
    seed = _SEED.search(text)
    while seed:
        start = max(text.rfind(" ", 0, seed.start()), text.rfind("\n", max(0, end), seed.start())) + 1
        stop = min((p for p in (text.find(" ", seed.end()), text.find("\n", seed.end())) if p >= 0), default=len(text))
        if begin >= 0 and start > end + 1:
            yield begin, end
            begin = start
        begin, end = (start if begin < 0 else begin), stop
        seed = _SEED.search(text, stop)
    if begin >= 0:
        yield begin, end


class Island(NamedTuple):
    """Candidates of an island: the atoms' edges in the text, and for every
    candidate its first atom, the atom after its last, and its features."""

    edges: list[int]
    first: list[int]
    after: list[int]
    features: np.ndarray


#: An island and the kind of every true entity in it, by first atom and atom after the last.
Case = tuple[Island, dict[tuple[int, int], int]]


def _features(span: str, before: str, behind: str) -> list[bool]:
    digits = _digits(span)
    n, name, _, host = len(digits), *span.partition("@")
    letters = any(c.isalpha() for c in span)
    parts = span.split(".")
    return [
        True, n < 7, 7 <= n < 10, 10 <= n <= 12, n == 13, 14 <= n <= 19, n > 19,
        n > 12 and passes_luhn(digits), span[0] == "+", span[0] == "(", bool(name and "." in host), letters,
        len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        _LAST_FOUR.search(span) is not None, " " in span, "-" in span, "." in span, "/" in span, "," in span,
        before.isalnum() or before in "+(.@-_%" and before != "", behind.isalnum() or behind in ")@-_" and behind != "",
    ]


def read_island(text: str, begin: int, end: int) -> Island:
    atoms = [m.span() for m in _ATOM.finditer(text, begin, end)]
    first, after, rows = [], [], []
    for i, (start, _) in enumerate(atoms):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        letters = sign = digits = False
        for j in range(i, min(len(atoms), i + MAX_ATOMS)):
            a, b = atoms[j]
            letters, sign, digits = letters or text[a].isalpha(), sign or text[a] == "@", digits or text[a].isdigit()
            if text[a].isalnum() and (sign if letters else digits):
                first.append(i), after.append(j + 1)
                rows.append(_features(text[start:b], text[start - 1 : start], text[b : b + 1]))
    width = len(_features("0", "", ""))
    return Island([a for a, _ in atoms] + [end], first, after, np.array(rows, dtype=float).reshape(-1, width))


def decode(text: str, begin: int, end: int, weights: np.ndarray, block: int = BLOCK_ATOMS) -> list[Span]:
    """The entities of an island's best segmentation; an atom outside any scores 0.

    Candidates are read for `block` first atoms at a time, which bounds the memory
    and changes no result."""
    edges = array("q", (m.start() for m in _ATOM.finditer(text, begin, end)))
    n = len(edges)
    edges.append(end)
    total, came, kind = array("d", [0.0]) + array("d", [-np.inf]) * n, array("q", [0]) * (n + 1), array("b", [-1]) * (n + 1)
    for low in range(0, n, block):
        high = min(n, low + block)
        island = read_island(text, edges[low], edges[min(n, high + MAX_ATOMS - 1)])
        scores = island.features @ weights
        best = scores.max(axis=1)
        found = [(island.first[c] + low, island.after[c] + low, best[c], scores[c].argmax()) for c in np.flatnonzero(best > 0)]
        at = 0
        for i in range(low, high):
            if total[i] >= total[i + 1]:
                total[i + 1], came[i + 1], kind[i + 1] = total[i], i, -1
            while at < len(found) and found[at][0] == i:
                _, j, score, entity = found[at]
                if total[i] + score > total[j]:
                    total[j], came[j], kind[j] = total[i] + score, i, entity
                at += 1
    spans, j = [], n
    while j > 0:
        if kind[j] >= 0:
            spans.append((edges[came[j]], edges[j], KINDS[kind[j]]))
        j = came[j]
    return spans[::-1]


def _slope(island: Island, truth: dict[tuple[int, int], int], weights: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of an island's true segmentation."""
    scores = island.features @ weights
    n = len(island.edges) - 1
    either = np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0
    order = np.argsort(island.after, kind="stable").tolist()
    at = 0
    for j in range(1, n + 1):
        ahead[j] = ahead[j - 1]
        while at < len(order) and island.after[order[at]] == j:
            ahead[j] = np.logaddexp(ahead[j], ahead[island.first[order[at]]] + either[order[at]])
            at += 1
    at = len(island.first) - 1
    for i in range(n - 1, -1, -1):
        back[i] = back[i + 1]
        while at >= 0 and island.first[at] == i:
            back[i] = np.logaddexp(back[i], back[island.after[at]] + either[at])
            at -= 1
    chance = np.exp(scores + (ahead[island.first] + back[island.after] - ahead[n])[:, None])
    observed = np.zeros_like(scores)
    for c, place in enumerate(zip(island.first, island.after)):
        if place in truth:
            observed[c, truth[place]] = 1
    return island.features.T @ (observed - chance)


def _case(text: str, begin: int, end: int, spans: list[Span]) -> Case | None:
    """An island with its true segmentation; None if it is long or has no candidates."""
    island = read_island(text, begin, end)
    place = {edge: i for i, edge in enumerate(island.edges)}
    if island.first and len(island.edges) < 60:
        return island, {(place[a], place[b]): KINDS.index(kind) for a, b, kind in spans if a in place and b in place}
    return None


def drawn_cases(texts: list[str], most: int) -> list[Case]:
    """At most so many islands, drawn at random from all the texts and the same
    ones on every run, labelled by the patterns and in the order of the texts."""
    places = np.fromiter(((n, *place) for n, text in enumerate(texts) for place in islands(text)), np.dtype((np.int32, 3)))
    patterns = cache(lambda n: find_patterns(texts[n]))
    drawn: dict[int, Case] = {}
    for k in np.random.default_rng(3).permutation(len(places)):
        if len(drawn) >= most:
            break
        n, begin, end = places[k].tolist()
        case = _case(texts[n], begin, end, [s for s in patterns(n) if begin <= s[0] and s[1] <= end])
        if case:
            drawn[k] = case
    return [drawn[k] for k in sorted(drawn)]


def fit(texts: list[str], epochs: int = 12) -> np.ndarray:
    """Weights (features x kinds) from how the patterns label some texts."""
    examples = [_case(example, 0, len(example), [(0, len(example), kind)] if kind else []) for example, kind in EXAMPLES * 6]
    cases = [case for case in examples if case]
    cases += drawn_cases(texts, TRAINING_ISLANDS - len(cases))
    weights = np.zeros((cases[0][0].features.shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    shuffle = np.random.default_rng(3)
    for _ in range(epochs):
        for c in shuffle.permutation(len(cases)).tolist():
            slope = _slope(*cases[c], weights) - 1e-4 * weights
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
    return weights


def with_looser_forms(text: str, fixed: list[Span], weights: np.ndarray) -> list[Span]:
    """What the patterns found, and entities of the random field beside it."""
    more = [s for begin, end in islands(text) for s in decode(text, begin, end, weights)]
    return ordered(fixed + [s for s in more if all(s[1] <= f[0] or f[1] <= s[0] for f in fixed)], KINDS)


def find_personal_data(text: str, weights: np.ndarray) -> list[Span]:
    """Personal data of a text in the usual and in looser forms."""
    return with_looser_forms(text, find_patterns(text), weights)


def scan_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, findings, patterns) of every whole text: all spans, and those of
    the patterns alone; a null text counts as empty."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    column = lambda found: pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                whole = [str(t or b"", "utf-8", "replace") for t in texts]
                fixed = [find_patterns(text) for text in whole]
                found = [with_looser_forms(text, spans, weights) for text, spans in zip(whole, fixed)]
                yield pa.RecordBatch.from_arrays([part.column(0), column(found), column(fixed)], names=["doc_id", "findings", "patterns"])

    own = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {own}, findings {SPANS_TYPE}, patterns {SPANS_TYPE}")
