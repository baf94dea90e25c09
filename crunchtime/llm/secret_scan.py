"""Secret scanning over an incremental ledger of blobs.

Texts are content-addressed: a blob is the SHA-256 of a text, and any number
of paths and versions may hold it. The ledger is a table of what was found in
each blob by each version of the rules. A scan reads only blobs that the ledger
lacks for the current version, once each, appends them, and joins the findings
back to every path. The ledger's folder is given by the caller and outlives
the job; a run that dies leaves no part of its findings behind, so the next
run scans those blobs again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from crunchtime.llm.spans import SPANS_TYPE, Span, masked, ordered
from crunchtime.llm.storage import quoted, unused
from crunchtime.llm.words import slices


class Rule(NamedTuple):
    """A pattern, the words one of which a text must hold in lower case for the
    pattern to match (none: any text), and the least length of a group."""

    kind: str
    pattern: str
    hints: tuple[str, ...]
    group: int
    least: int


#: Change RULES_VERSION with the rules, so that known blobs are scanned again.
RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", ("passw", "secret", "token", "api"), 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", (), 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(-----END [A-Z ]*PRIVATE KEY-----)?", ("private key",), 0, 0),
)
KINDS = tuple(rule.kind for rule in RULES)
_COMPILED = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in RULES]
FINDINGS = "blob binary, findings array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[Span]:
    """All spans of the rules: per rule the leftmost matches that do not
    overlap, without those that are too short."""
    spans, low = [], text.lower()
    for rule, pattern in _COMPILED:
        if not rule.hints or any(hint in low for hint in rule.hints):
            spans += [(*m.span(), rule.kind) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
    return ordered(spans, KINDS)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        # The copies of a blob arrive in one task; the first one is scanned.
        fresh = []
        for blob in batch.column(0).to_pylist():
            fresh.append(blob not in seen)
            seen.add(blob)
        for part, texts in slices(batch.filter(pa.array(fresh, pa.bool_()))):
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(str(t or b"", "utf-8", "replace"))] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], names=["blob", "findings"])


def _blob() -> Column:
    """The SHA-256 of a row's text; a null text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def _ledger(spark, folder: str, version: str) -> DataFrame:
    """(blob, findings) known for a version; empty before the first scan."""
    try:
        return spark.read.schema(FINDINGS).parquet(f"{folder}/version={version}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINDINGS)


def scan_versions(versions: DataFrame, ledger_folder: str, key: str = "doc_id", version: str = RULES_VERSION) -> DataFrame:
    """(key, blob, findings) for every row of `versions` (key, text).

    The key names a path or a version of one; it may repeat or be null. A null
    text counts as an empty one. Texts cross the network once, to the blobs
    that need a scan; everything joined back is narrow."""
    held = versions.select(F.col(key).alias("key"), _blob().alias("blob"), "text")
    paths = held.select("key", "blob")
    known = _ledger(versions.sparkSession, ledger_folder, version).select("blob")
    chosen = paths.join(known, "blob", "left_anti").groupBy("blob").agg(F.min("key").alias("key")).hint("shuffle_hash")
    unseen = held.join(chosen, (held.blob == chosen.blob) & held.key.eqNullSafe(chosen.key), "left_semi")
    unseen.select("blob", "text").mapInArrow(_scan, FINDINGS).write.mode("append").parquet(f"{ledger_folder}/version={version}")
    found = _ledger(versions.sparkSession, ledger_folder, version).where("size(findings) > 0").groupBy("blob").agg(F.first("findings").alias("findings"))
    return paths.join(found, "blob", "left").select(F.col("key").alias(key), "blob", F.coalesce("findings", F.expr("array()").cast(SPANS_TYPE)).alias("findings"))


def redact(documents: DataFrame, findings: DataFrame, key: str = "doc_id") -> DataFrame:
    """`documents` with every found secret replaced by its kind in angle
    brackets. `findings` (key, blob, findings) comes from `scan_versions`.

    Findings belong to a text, so rows that share a key, or have none, are each
    masked by what was found in their own text."""
    key_, blob, found = (unused(documents, name) for name in ("found_key", "found_blob", "found_spans"))

    @F.udf("string")
    def cover(text, found):
        return masked(text, [(s["start"], s["end"], s["kind"]) for s in found]) if text and found else text

    hit = findings.where(F.size("findings") > 0).select(F.col(key).alias(key_), F.col("blob").alias(blob), F.col("findings").alias(found)).dropDuplicates([key_, blob])
    joined = documents.join(hit, documents[key].eqNullSafe(hit[key_]) & (_blob() == hit[blob]), "left")
    text = F.when(F.col(found).isNotNull(), cover("text", found)).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*quoted(documents.columns))
