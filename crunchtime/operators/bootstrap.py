"""Bootstrap of the career leaderboard over games.

Each replicate resamples games with replacement. Drawing a multinomial sample
of games would need a global pass per replicate; the Poisson bootstrap gives
every game an independent Poisson(1) count per replicate instead, which is
the standard distributed approximation: a game's weight is computed from a
hash of (seed, replicate, game), so every task derives it on its own and the
result does not depend on partitioning or retries.

Work grows as (game, player) contributions x replicates. Contributions are
first summed per game and player, and the replicate sums per player combine
map-side, so a player on a large share of all games never sends its raw rows
to one reducer. Ranks are taken within each replicate over its players.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 100
MAX_POISSON = 12


def poisson_thresholds(mean: float = 1.0, top: int = MAX_POISSON) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson(mean), k = 0..top-1."""
    total, term, out = 0.0, math.exp(-mean), []
    for k in range(top):
        total += term
        out.append(total)
        term *= mean / (k + 1)
    return out


def poisson_weight(seed: int, replicate: Column, game: Column) -> Column:
    """A Poisson(1) draw per (replicate, game) from a uniform hash value."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), replicate, game), F.lit(1 << 30)) / F.lit(float(1 << 30))
    count = F.lit(0)
    for threshold in poisson_thresholds():
        count = count + F.when(uniform >= F.lit(threshold), 1).otherwise(0)
    return count


def per_game_scores(credited: DataFrame, factor: Column) -> DataFrame:
    """Importance-adjusted credit per (GAME_ID, PLAYER_ID, PLAYER_NAME) of named players."""
    named = credited.where(F.col("PLAYER_NAME").isNotNull())
    return named.groupBy("GAME_ID", "PLAYER_ID", "PLAYER_NAME").agg(F.sum(F.col("eWPA") * factor).alias("SCORE"))


def replicate_scores(per_game: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Career score of every player in every replicate (REPLICATE, PLAYER_ID,
    PLAYER_NAME, SCORE); a player whose games were all left out scores 0."""
    fanned = per_game.withColumn("REPLICATE", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    weighted = fanned.withColumn("_W", poisson_weight(seed, F.col("REPLICATE"), F.col("GAME_ID")))
    return weighted.groupBy("REPLICATE", "PLAYER_ID", "PLAYER_NAME").agg(
        F.sum(F.col("SCORE") * F.col("_W")).alias("SCORE")
    )


def top_k_members(scores: DataFrame, k: int, salt_buckets: int = 64) -> DataFrame:
    """(REPLICATE, PLAYER_ID, PLAYER_NAME) of the k best scores of every
    replicate, ties broken by id and name.

    Exact two-stage top-k: players are spread over salt buckets, each
    (replicate, bucket) keeps its own k best, and only those candidates meet
    in the final per-replicate ranking, so no task sorts all players of a
    replicate."""
    order = [F.col("SCORE").desc(), F.col("PLAYER_ID").asc_nulls_last(), F.col("PLAYER_NAME").asc_nulls_last()]
    salt = F.pmod(F.xxhash64("PLAYER_ID", "PLAYER_NAME"), F.lit(salt_buckets))
    salted = scores.withColumn("_SALT", salt)
    local = salted.withColumn(
        "_R", F.row_number().over(Window.partitionBy("REPLICATE", "_SALT").orderBy(*order))
    ).where(F.col("_R") <= k)
    final = local.withColumn("_R", F.row_number().over(Window.partitionBy("REPLICATE").orderBy(*order)))
    return final.where(F.col("_R") <= k).select("REPLICATE", "PLAYER_ID", "PLAYER_NAME")


def leaderboard_stability(per_game: DataFrame, replicates: int = 200, seed: int = 11, k: int = TOP_K) -> DataFrame:
    """Per named player: BASE_SCORE on the data as is, then over the
    replicates MEAN_SCORE, SCORE_P05, SCORE_P95 and TOP_K_SHARE, the share of
    replicates in which the player ranks among the k best."""
    base = per_game.groupBy("PLAYER_ID", "PLAYER_NAME").agg(F.sum("SCORE").alias("BASE_SCORE"))
    grid = base.select("PLAYER_ID", "PLAYER_NAME").withColumn(
        "REPLICATE", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
    )
    sampled = replicate_scores(per_game, replicates, seed)
    complete = grid.join(sampled, ["REPLICATE", "PLAYER_ID", "PLAYER_NAME"], "left").fillna(0.0, ["SCORE"])
    in_top = top_k_members(complete, k).withColumn("_TOP", F.lit(1.0))
    marked = complete.join(in_top, ["REPLICATE", "PLAYER_ID", "PLAYER_NAME"], "left")
    summary = marked.groupBy("PLAYER_ID", "PLAYER_NAME").agg(
        F.avg("SCORE").alias("MEAN_SCORE"),
        F.percentile_approx("SCORE", 0.05, 10000).alias("SCORE_P05"),
        F.percentile_approx("SCORE", 0.95, 10000).alias("SCORE_P95"),
        (F.sum(F.coalesce(F.col("_TOP"), F.lit(0.0))) / F.lit(float(replicates))).alias("TOP_K_SHARE"),
    )
    return base.join(summary, ["PLAYER_ID", "PLAYER_NAME"], "inner")
