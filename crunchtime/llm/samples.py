"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored

SAMPLE_ROWS = 8_000
SAMPLE_CHARACTERS = 64_000_000


def labelled_sample(
    texts: DataFrame, labels: DataFrame, id_column: str, label: str, rows: int = SAMPLE_ROWS, characters: int = SAMPLE_CHARACTERS
) -> list[tuple[bytes, int]]:
    """At most `rows` whole labelled texts, chosen by a hash of their id.

    Only this sample reaches the driver. Should its texts hold more than
    `characters` together, whole texts are left out in the order of the hash, so
    its size is bounded and its texts are as long as those of the corpus. A text
    longer than that on its own can't be taken. Rows without a label or an id are left out; of texts
    that share an id the smallest counts."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, label)
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column).limit(rows)
    body = F.coalesce("text", F.lit("")).alias("text")
    found = texts.select(id_column, body).join(chosen, id_column).groupBy(id_column).agg(F.min("text").alias("text"), F.max(label).alias(label))
    found = stored(found, "sample")
    in_hash_order = Window.orderBy(F.xxhash64(id_column), id_column)
    sizes = found.select(id_column, F.length("text").alias("size")).where(F.col("size") <= characters).withColumn("total", F.sum("size").over(in_hash_order))
    kept = found.join(sizes.where(F.col("total") <= characters).select(id_column), id_column).collect()
    return [(r["text"].encode(), int(r[label])) for r in sorted(kept, key=lambda r: r[id_column])]
