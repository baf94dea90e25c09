"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour."""
    both = links.union(links.select(F.col("parent"), F.col("child"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("child"), F.col("least").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest."""
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = links.join(least, "child").where("parent > least").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.union(least.toDF("child", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, a table of two id columns.

    The component is the smallest id reachable. Links to oneself and links
    with a null end are ignored. Each pass keeps at most as many links as
    before and is written to the shared folder; passes end when nothing moves,
    after a number that grows with the logarithm of the longest chain."""
    a, b = links.columns[:2]
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        parents = links.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if tuple(parents) == before or not parents[0]:
            break
        before = tuple(parents)
        links = _small_star(_large_star(links))
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
