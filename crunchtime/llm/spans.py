"""Spans found in texts and how they are reported.

A span is (start, end, kind) in code points, the end exclusive. A list of them
is written as `kind:start:end` joined by commas, ordered by start and then by
the order in which the kinds are listed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]

#: Spark type of a column of spans.
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def ordered(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(set(spans), key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets.
    Overlapping spans are replaced as one, named after the first."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def report(findings: DataFrame, counted: tuple[str, ...], base: str = "findings") -> DataFrame:
    """(doc_id, n_<kind>..., base_sha256, spans) from rows of (doc_id, findings).

    The counts and the digest cover the counted kinds of the column `base`, the
    text of spans all findings."""
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda kind: F.filter(base, lambda s: s["kind"] == kind)
    digested = F.filter(base, lambda s: s["kind"].isin(*counted))
    return findings.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in counted),
        F.sha2(F.array_join(F.transform(digested, name), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("findings", name), ",").alias("spans"),
    )
