"""Approximate summaries of clutch credit: distinct players, score quantiles
and the most frequently credited players.

All three are single-pass aggregates with bounded state per group (HyperLogLog
sketches, quantile summaries, per-id counts combined map-side), so they scale
with the number of groups, not with the number of credited rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.sources.workspace import written

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_players(credited: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """APPROX_PLAYERS per SEASON_TYPE: a HyperLogLog++ estimate of the number of
    distinct PLAYER_ID values (names ignored)."""
    return credited.groupBy("SEASON_TYPE").agg(
        F.approx_count_distinct("PLAYER_ID", rsd=relative_sd).cast("double").alias("APPROX_PLAYERS")
    )


def approx_quantiles(scores: DataFrame, value: str, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """One row per SEASON_TYPE and quantile Q with VALUE, an approximate
    percentile of `value`; the rank error is at most n / accuracy."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_type = scores.groupBy("SEASON_TYPE").agg(
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_VALUES")
    )
    pairs = F.arrays_zip(qs.alias("Q"), F.col("_VALUES").alias("VALUE"))
    return per_type.select("SEASON_TYPE", F.inline(pairs))


def frequent_ids(credited: DataFrame, key: str = "PLAYER_ID", share: float = 0.0075) -> DataFrame:
    """Ids holding more than `share` of all rows, one row each.

    Counts per id are combined map-side and written once; the total is their sum,
    so no row set passes through the driver. With the default share of 0.75%
    every id above 1% is reported and none below 0.5%.
    """
    per_id = written(credited.groupBy(key).agg(F.count(F.lit(1)).alias("_N")), "counts")
    total = per_id.select(F.sum("_N")).scalar()
    return per_id.where(F.col("_N") > total * F.lit(share)).select(key)
