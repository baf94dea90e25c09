"""Aggregations of clutch credit: season, career, team, label and game totals.

Every total is a grouped sum, which Spark computes as a partial aggregate in
each map task followed by a final aggregate after the shuffle, so a player
credited on a large share of all plays is combined map-side and never sends
its raw rows to one reducer. Sums stay exact decimals; callers convert to
double when they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.functions.situation import importance_factor

PLAYER_KEY = ["PLAYER_ID", "PLAYER_NAME"]
SEASON_KEY = ["PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE"]


def season_totals(credited: DataFrame) -> DataFrame:
    """Total_eWPA per (PLAYER_ID, PLAYER_NAME, SEASON_TYPE); a null name is a
    group of its own and a group summing to 0 stays."""
    return credited.groupBy(*SEASON_KEY).agg(F.sum("eWPA").alias("Total_eWPA"))


def importance_adjustment(totals: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds Adjusted_eWPA = Total_eWPA times the season type's importance."""
    return totals.withColumn(
        "Adjusted_eWPA", F.col("Total_eWPA") * importance_factor(F.col("SEASON_TYPE"), cfg)
    )


def career_totals(season_scores: DataFrame) -> DataFrame:
    """Total_ClutchScore per (PLAYER_ID, PLAYER_NAME) over all season types."""
    return season_scores.groupBy(*PLAYER_KEY).agg(F.sum("Adjusted_eWPA").alias("Total_ClutchScore"))


def named_players(career: DataFrame) -> DataFrame:
    """Career rows that carry a player name."""
    return career.where(F.col("PLAYER_NAME").isNotNull())


def career_by_player_id(season_scores: DataFrame, players: DataFrame) -> DataFrame:
    """Career totals keyed by id alone, so spelling variants of one player
    merge; the name comes from the player list (null for team ids and 0)."""
    by_id = season_scores.groupBy("PLAYER_ID").agg(F.sum("Adjusted_eWPA").alias("Total_ClutchScore"))
    names = players.select(F.col("PERSON_ID").alias("PLAYER_ID"), F.col("DISPLAY_FIRST_LAST").alias("PLAYER_NAME"))
    return by_id.join(names, "PLAYER_ID", "left").select("PLAYER_ID", "PLAYER_NAME", "Total_ClutchScore")


def season_year_totals(credited: DataFrame, games: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Season scores split by SEASON (year) from the game list; credits of games
    missing from the list drop. Credits are first summed per game and player,
    so the join sees one row per game and player instead of one per play."""
    per_game = credited.groupBy("GAME_ID", *SEASON_KEY).agg(F.sum("eWPA").alias("_GAME_eWPA"))
    seasons = games.select("GAME_ID", "SEASON")
    joined = per_game.join(seasons, "GAME_ID", "inner")
    totals = joined.groupBy("PLAYER_ID", "PLAYER_NAME", "SEASON", "SEASON_TYPE").agg(
        F.sum("_GAME_eWPA").alias("Total_eWPA")
    )
    return importance_adjustment(totals, cfg)


CUBE_COLUMNS = ("SEASON", "SEASON_TYPE", "TEAM_ID", "EVENT_TYPE")


def score_cube(credited_with_team: DataFrame, games: DataFrame) -> DataFrame:
    """N_CREDITS and Total_eWPA for every subset of season, season type, team and
    label, told apart by GROUPED_BY, the subset's columns joined by commas.

    A null in a column that GROUPED_BY names is a null of the data; in any other
    it stands for all values. Credits are summed per finest group first, so only
    these sums are copied for the sixteen subsets."""
    per_game = credited_with_team.groupBy("GAME_ID", "SEASON_TYPE", "TEAM_ID", "EVENT_TYPE").agg(F.count(F.lit(1)).alias("N"), F.sum("eWPA").alias("SUM"))
    finest = per_game.join(games.select("GAME_ID", "SEASON"), "GAME_ID").groupBy(*CUBE_COLUMNS).agg(F.sum("N").alias("N"), F.sum("SUM").alias("SUM"))
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS))
    cubed = finest.cube(*CUBE_COLUMNS).agg(named.alias("GROUPED_BY"), F.sum("N").alias("N_CREDITS"), F.sum("SUM").alias("Total_eWPA"))
    # Without any credits, the grand total alone would be left, as a sum of nothing.
    return cubed.where("N_CREDITS IS NOT NULL").select("GROUPED_BY", *CUBE_COLUMNS, "N_CREDITS", "Total_eWPA")


def team_totals(credited_with_team: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clutch credit per (TEAM_ID, SEASON_TYPE); credits without a team drop."""
    totals = (
        credited_with_team.where(F.col("TEAM_ID").isNotNull())
        .groupBy("TEAM_ID", "SEASON_TYPE")
        .agg(F.sum("eWPA").alias("Total_eWPA"))
    )
    return importance_adjustment(totals, cfg)


def label_counts(weighted: DataFrame) -> DataFrame:
    """N_LABELS and Total_eWPA per (SEASON_TYPE, EVENT_TYPE)."""
    return weighted.groupBy("SEASON_TYPE", "EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("N_LABELS"), F.sum("eWPA").alias("Total_eWPA")
    )


def player_clutch_efficiency(slot_rows: DataFrame) -> DataFrame:
    """Volume and rate of clutch credit per player and season type.

    From the labelled clutch slot rows that hold a player id: N_SLOT_ROWS
    (every label of every delivered play that names the player in any slot,
    zero credits included), N_CREDITED (those whose credit is not 0) and
    TOTAL (the exact sum of credits). A player who is often on the court in
    the clutch but seldom credited shows a low rate even with a high total.
    """
    named = slot_rows.where(F.col("PLAYER_ID").isNotNull())
    return named.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("N_SLOT_ROWS"),
        F.count(F.when(F.col("eWPA") != 0, F.lit(1))).alias("N_CREDITED"),
        F.sum("eWPA").alias("TOTAL"),
    )


def player_label_breakdown(credited: DataFrame) -> DataFrame:
    """N_CREDITS and Total_eWPA per (PLAYER_ID, PLAYER_NAME, EVENT_TYPE)."""
    return credited.groupBy(*PLAYER_KEY, "EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("N_CREDITS"), F.sum("eWPA").alias("Total_eWPA")
    )


def clutch_plays_per_game(clutch: DataFrame, games: DataFrame) -> DataFrame:
    """Per game with clutch plays: N_CLUTCH_PLAYS, MAX_SECONDS_REMAINING and
    FINAL_MARGIN (home minus away points; null when the game is not listed)."""
    per_game = clutch.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("N_CLUTCH_PLAYS"),
        F.max("SECONDS_REMAINING").alias("MAX_SECONDS_REMAINING"),
    )
    finals = games.select("GAME_ID", (F.col("PTS_HOME") - F.col("PTS_AWAY")).cast("int").alias("FINAL_MARGIN"))
    return per_game.join(finals, "GAME_ID", "left")


def player_name_variants(plays: DataFrame) -> DataFrame:
    """Ids written under two or more distinct names: PLAYER_ID, N_NAMES and
    NAMES sorted by code point. Distinct (id, name) pairs are found first, with
    map-side combining, so the per-id lists hold only the distinct spellings."""
    pairs = F.array(
        *[
            F.struct(F.col(f"PLAYER{n}_ID").alias("PLAYER_ID"), F.col(f"PLAYER{n}_NAME").alias("NAME"))
            for n in (1, 2, 3)
        ]
    )
    named = plays.select(F.inline(pairs)).where(F.col("PLAYER_ID").isNotNull() & F.col("NAME").isNotNull())
    distinct = named.distinct()
    return (
        distinct.groupBy("PLAYER_ID")
        .agg(F.count(F.lit(1)).alias("N_NAMES"), F.sort_array(F.collect_list("NAME")).alias("NAMES"))
        .where(F.col("N_NAMES") >= 2)
    )
