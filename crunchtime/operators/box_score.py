"""Box scores from play-by-play: who shot, rebounded, passed and lost the ball.

Plays are counted by their message type, not by their description, so the
counts add up to the official ones. Copies of a play collapse in the map-side
aggregate over a few fixed-width columns; the wide rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.functions.keywords import is_three_pointer
from crunchtime.operators.possession import UNKNOWN, own_side
from crunchtime.operators.situation import PLAY_KEY, repeat_copies

# Message types of the feed.
MADE_SHOT, MISSED_SHOT, FREE_THROW, REBOUND, TURNOVER = 1, 2, 3, 4, 5
OFFENSIVE, DEFENSIVE = "Offensive", "Defensive"
PLAYER_SLOTS = ("PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID")
COUNTS = ("PTS", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV")


def counted_plays(plays: DataFrame, *types: int) -> DataFrame:
    """One narrow row per distinct play of the given message types, with
    N_COPIES, SCORED (a score is written) and IS_THREE."""
    three = is_three_pointer(F.upper("HOMEDESCRIPTION"), F.upper("VISITORDESCRIPTION"))
    kept = ("PERIOD", "EVENTMSGTYPE", "PERSON1TYPE", *PLAYER_SLOTS)
    facts = plays.where(F.col("EVENTMSGTYPE").isin(*types)).select(
        *PLAY_KEY, *kept, F.col("SCORE").isNotNull().alias("SCORED"), three.alias("IS_THREE")
    )
    return facts.groupBy(*PLAY_KEY).agg(
        F.count(F.lit(1)).alias("N_COPIES"), *(F.max(c).alias(c) for c in (*kept, "SCORED", "IS_THREE"))
    )


def rebound_kind() -> Column:
    """Offensive when the rebounding side is the one that missed last in the
    period, Defensive when it is the other, Unknown when either side is."""
    kind = F.col("EVENTMSGTYPE")
    missed = (kind == MISSED_SHOT) | ((kind == FREE_THROW) & ~F.col("SCORED"))
    before = Window.partitionBy("GAME_ID", "PERIOD").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, -1)
    shooter = F.last(F.when(missed, F.coalesce(own_side(), F.lit(UNKNOWN))), ignorenulls=True).over(before)
    return (
        F.when(own_side().isNull() | shooter.isNull() | (shooter == UNKNOWN), F.lit(UNKNOWN))
        .when(own_side() == shooter, F.lit(OFFENSIVE))
        .otherwise(F.lit(DEFENSIVE))
    )


def rebound_kinds(plays: DataFrame) -> DataFrame:
    """GAME_ID, EVENTNUM, PLAYER1_ID and KIND of every delivered rebound."""
    told = counted_plays(plays, MISSED_SHOT, FREE_THROW, REBOUND).withColumn("KIND", rebound_kind())
    return repeat_copies(told.where(F.col("EVENTMSGTYPE") == REBOUND)).select(*PLAY_KEY, "PLAYER1_ID", "KIND")


def player_box_scores(plays: DataFrame, players: DataFrame) -> DataFrame:
    """One row per game and listed player with any count: GAME_ID, PLAYER_ID,
    PLAYER_NAME (from the player list) and the counts in COUNTS."""
    told = counted_plays(plays, MADE_SHOT, MISSED_SHOT, FREE_THROW, REBOUND, TURNOVER).withColumn("KIND", rebound_kind())
    slots = F.array(*(F.struct(F.lit(n).alias("SLOT"), F.col(c).alias("PLAYER_ID")) for n, c in enumerate(PLAYER_SLOTS, 1)))
    named = told.select("GAME_ID", "EVENTMSGTYPE", "SCORED", "IS_THREE", "KIND", F.inline(slots))

    kind, slot = F.col("EVENTMSGTYPE"), F.col("SLOT")
    shot, made = (slot == 1) & kind.isin(MADE_SHOT, MISSED_SHOT), (slot == 1) & (kind == MADE_SHOT)
    throw, rebound = (slot == 1) & (kind == FREE_THROW), (slot == 1) & (kind == REBOUND)
    counted = {
        "FGM": made,
        "FGA": shot,
        "FG3M": made & F.col("IS_THREE"),
        "FG3A": shot & F.col("IS_THREE"),
        "FTM": throw & F.col("SCORED"),
        "FTA": throw,
        "OREB": rebound & (F.col("KIND") == OFFENSIVE),
        "DREB": rebound & (F.col("KIND") == DEFENSIVE),
        "REB": rebound,
        "AST": (slot == 2) & (kind == MADE_SHOT),
        "STL": (slot == 2) & (kind == TURNOVER),
        "BLK": (slot == 3) & (kind == MISSED_SHOT),
        "TOV": (slot == 1) & (kind == TURNOVER),
    }
    any_count = shot | throw | rebound | counted["AST"] | counted["STL"] | counted["BLK"] | counted["TOV"]
    totals = named.where(any_count).groupBy("GAME_ID", "PLAYER_ID").agg(
        *(F.count_if(test).alias(name) for name, test in counted.items())
    )
    points = totals.withColumn("PTS", 2 * F.col("FGM") + F.col("FG3M") + F.col("FTM"))
    return points.join(listed_names(players), "PLAYER_ID").select("GAME_ID", "PLAYER_ID", "PLAYER_NAME", *COUNTS)


def listed_names(players: DataFrame) -> DataFrame:
    return players.select(F.col("PERSON_ID").alias("PLAYER_ID"), F.col("DISPLAY_FIRST_LAST").alias("PLAYER_NAME"))


def shooting_split(plays: DataFrame, clutch: DataFrame, players: DataFrame) -> DataFrame:
    """Per listed player: shots and effective field-goal rate (a made three
    counts 1.5) in the clutch plays and in all others.

    Shots and clutch plays are both grouped by play, so they meet without
    another shuffle."""
    shots = counted_plays(plays, MADE_SHOT, MISSED_SHOT)
    marks = clutch.select(*PLAY_KEY).distinct().withColumn("IN_CLUTCH", F.lit(True))
    made = F.when(F.col("EVENTMSGTYPE") == MISSED_SHOT, 0.0).when(F.col("IS_THREE"), 1.5).otherwise(1.0)
    in_clutch = F.coalesce("IN_CLUTCH", F.lit(False))
    split = shots.join(marks, PLAY_KEY, "left").groupBy(F.col("PLAYER1_ID").alias("PLAYER_ID")).agg(
        F.count_if(in_clutch).alias("CLUTCH_SHOTS"),
        F.avg(F.when(in_clutch, made)).alias("CLUTCH_EFG"),
        F.count_if(~in_clutch).alias("OTHER_SHOTS"),
        F.avg(F.when(~in_clutch, made)).alias("OTHER_EFG"),
    )
    return split.join(listed_names(players), "PLAYER_ID").select(
        "PLAYER_ID", "PLAYER_NAME", "CLUTCH_SHOTS", "CLUTCH_EFG", "OTHER_SHOTS", "OTHER_EFG"
    )
