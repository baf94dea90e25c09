"""Leaderboards and the per-player event log.

Each is an ordered limit, which Spark runs as a per-partition top-k followed by
one small merge (TakeOrderedAndProject), so no full sort of the input happens.
Ties are broken by ascending keys with nulls last, so the chosen rows do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON_BOARD_SIZE = 10
CAREER_BOARD_SIZE = 100
EVENT_LOG_SIZE = 100

EVENT_LOG_COLUMNS = (
    "SEASON_TYPE",
    "PLAYER_ID",
    "PLAYER_NAME",
    "eWPA",
    "EVENT_TYPE",
    "HOMEDESCRIPTION",
    "VISITORDESCRIPTION",
    "SECONDS_REMAINING",
    "SCOREMARGIN",
)


def top_rows(df: DataFrame, score: str, tie_breakers, k: int) -> DataFrame:
    order = [F.col(score).desc()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return df.orderBy(*order).limit(k)


def season_leaderboard(season_scores: DataFrame, k: int = SEASON_BOARD_SIZE) -> DataFrame:
    """The k highest Adjusted_eWPA rows over all players and season types."""
    return top_rows(season_scores, "Adjusted_eWPA", ["PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE"], k)


def career_leaderboard(named_careers: DataFrame, k: int = CAREER_BOARD_SIZE) -> DataFrame:
    """The k highest Total_ClutchScore rows among named players."""
    return top_rows(named_careers, "Total_ClutchScore", ["PLAYER_ID", "PLAYER_NAME"], k)


def player_event_log(slot_rows: DataFrame, player_name: str, k: int = EVENT_LOG_SIZE) -> DataFrame:
    """The first k slot rows of one player name (exact match), in game and
    play order, zero credits included."""
    mine = slot_rows.where(F.col("PLAYER_NAME") == F.lit(player_name))
    ordered = mine.orderBy(
        F.col("GAME_ID").asc_nulls_last(),
        F.col("EVENTNUM").asc_nulls_last(),
        F.col("EVENT_TYPE").asc_nulls_last(),
        F.col("SLOT").asc_nulls_last(),
    )
    return ordered.limit(k).select(*EVENT_LOG_COLUMNS)
