"""What decided a game, and whether clutch credit carries over to the next season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.functions.situation import clock_seconds
from crunchtime.operators.situation import PLAY_KEY

# Visitor's points, ' - ', home side's points.
SCORE_PATTERN = r"^([0-9]+) - ([0-9]+)\z"
MIN_SHARED_PLAYERS = 3


def game_winning_plays(plays: DataFrame, games: DataFrame, clutch: DataFrame) -> DataFrame:
    """Per decided game, the scoring play from which on the winner stayed ahead.

    A scoring play is one whose SCORE reads. Games whose last scoring play does
    not have the winner ahead give no row. Only scoring plays are shuffled, and
    a window holds those of one game."""
    away, home = (F.regexp_extract("SCORE", SCORE_PATTERN, n).try_cast("int") for n in (1, 2))
    scoring = plays.where(F.col("SCORE").rlike(SCORE_PATTERN)).select(
        *PLAY_KEY, "PERIOD", clock_seconds(F.col("PCTIMESTRING")).alias("SECONDS_REMAINING"),
        "PLAYER1_ID", "PLAYER1_NAME", (home - away).alias("HOME_LEAD"),
    ).dropDuplicates(PLAY_KEY)
    home_won = F.col("PTS_HOME") > F.col("PTS_AWAY")
    winners = games.where(F.col("PTS_HOME") != F.col("PTS_AWAY")).select(
        "GAME_ID",
        F.when(home_won, F.col("HOME_TEAM_ID")).otherwise(F.col("VISITOR_TEAM_ID")).alias("WINNER_TEAM_ID"),
        F.when(home_won, 1).otherwise(-1).alias("SIGN"),
    )
    led = scoring.join(winners, "GAME_ID").withColumn("MARGIN", F.col("HOME_LEAD") * F.col("SIGN"))
    to_the_end = Window.partitionBy("GAME_ID").orderBy("EVENTNUM").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    columns = ["WINNER_TEAM_ID", "EVENTNUM", "PERIOD", "SECONDS_REMAINING", "PLAYER1_ID", "PLAYER1_NAME", "MARGIN"]
    kept = led.withColumn("WORST", F.min("MARGIN").over(to_the_end)).where("WORST > 0")
    first = kept.groupBy("GAME_ID").agg(F.min_by(F.struct(*columns), "EVENTNUM").alias("PLAY")).select("GAME_ID", "PLAY.*")
    marks = clutch.select(*PLAY_KEY).distinct().withColumn("IS_CLUTCH", F.lit(True))
    return first.join(marks, PLAY_KEY, "left").select("GAME_ID", *columns, F.coalesce("IS_CLUTCH", F.lit(False)).alias("IS_CLUTCH"))


def score_persistence(credited: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Correlation of the players' mean clutch credit in one season with that in
    the next, per pair of seasons that share at least three players.

    Totals are whole billionths when they are divided, so equal rates give equal
    doubles; a season in which all rates are equal has no correlation. Credits are summed per game
    and player before they meet the game list, and a player's seasons are
    paired in one window of a few rows."""
    listed = players.select(F.col("PERSON_ID").alias("PLAYER_ID"))
    per_game = credited.groupBy("GAME_ID", "PLAYER_ID").agg(F.sum("eWPA").alias("TOTAL"), F.count(F.lit(1)).alias("N"))
    rates = (
        per_game.join(games.select("GAME_ID", "SEASON"), "GAME_ID")
        .join(listed, "PLAYER_ID", "left_semi")
        .groupBy("PLAYER_ID", "SEASON")
        .agg(((F.sum("TOTAL") * 10**9).cast("long") / F.sum("N")).alias("RATE"))
        .withColumn("START", F.substring("SEASON", 1, 4).try_cast("int"))
    )
    by_season = Window.partitionBy("PLAYER_ID").orderBy("START")
    following = F.lead(F.struct("START", "SEASON", "RATE")).over(by_season)
    pairs = rates.withColumn("NEXT", following).where(F.col("NEXT.START") == F.col("START") + 1)
    rate, next_rate = F.col("RATE"), F.col("NEXT.RATE")
    level = (F.min(rate) == F.max(rate)) | (F.min(next_rate) == F.max(next_rate))
    return (
        pairs.groupBy("SEASON", F.col("NEXT.SEASON").alias("NEXT_SEASON"))
        .agg(
            F.count(F.lit(1)).alias("N_PLAYERS"),
            F.when(~level, F.corr(rate, next_rate)).alias("CORRELATION"),
        )
        .where(F.col("N_PLAYERS") >= MIN_SHARED_PLAYERS)
    )
