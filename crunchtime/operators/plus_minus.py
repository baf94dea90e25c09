"""Adjusted plus-minus: what a side gains while a player is on court, allowing
for everyone else on court.

Line-ups only change at substitutions, so a player's stretch on court is an
interval of the plays of a period. Two players share the plays in which their
stretches overlap, so the regression compares the few stretches of each period
instead of everyone on court at every play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.operators.box_score import listed_names
from crunchtime.operators.least_squares import solve_normal_equations
from crunchtime.operators.lineups import SUBSTITUTION
from crunchtime.operators.outcomes import SCORE_PATTERN
from crunchtime.operators.situation import PLAY_KEY
from crunchtime.sources.workspace import written

PENALTY = 1000.0
# A rest of this norm leaves every rating within 0.0001 of the solution.
REST = 1e-4
_CONSTANT = ""


def home_gains(plays: DataFrame) -> DataFrame:
    """One row per distinct play: GAME_ID, EVENTNUM, PERIOD, EVENTMSGTYPE, N_SUBS
    (substitutions of the game up to it) and GAIN, the points by which the home
    side's lead rose since the last written score; 0 where none is written."""
    once = plays.groupBy(*PLAY_KEY).agg(*(F.max(c).alias(c) for c in ("PERIOD", "EVENTMSGTYPE", "SCORE")))
    away, home = (F.regexp_extract("SCORE", SCORE_PATTERN, n).try_cast("int") for n in (1, 2))
    in_order = Window.partitionBy("GAME_ID").orderBy("EVENTNUM")
    before, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = once.withColumn("LEAD", home - away)
    gain = F.coalesce(F.col("LEAD") - F.coalesce(F.last("LEAD", ignorenulls=True).over(before), F.lit(0)), F.lit(0))
    subs = F.count(F.when(F.col("EVENTMSGTYPE") == SUBSTITUTION, 1)).over(so_far)
    return led.select(*PLAY_KEY, "PERIOD", "EVENTMSGTYPE", subs.alias("N_SUBS"), gain.alias("GAIN"))


def period_stretches(plays: DataFrame, games: DataFrame, on_court: DataFrame) -> DataFrame:
    """One row per period of a game with COURT, an array of the stretches on court:
    TERM (the player), SIGN (1 for home players, -1 for away players), the plays of
    the period before the stretch (LOW) and up to its end (HIGH), and their GAIN.
    The constant is a home player who never rests."""
    sides = games.select("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID")
    period = ["GAME_ID", "PERIOD"]
    counted = home_gains(plays).where(F.col("EVENTMSGTYPE") != SUBSTITUTION)
    runs = counted.groupBy(*period, "N_SUBS").agg(
        F.count(F.lit(1)).alias("N"), F.sum("GAIN").alias("GAIN"), F.min("EVENTNUM").alias("FIRST"), F.max("EVENTNUM").alias("LAST")
    )
    runs = runs.withColumn("HIGH", F.sum("N").over(Window.partitionBy(*period).orderBy("N_SUBS"))).join(sides.select("GAME_ID"), "GAME_ID")
    sign = F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), 1).when(F.col("TEAM_ID") == F.col("VISITOR_TEAM_ID"), -1)
    there = on_court.join(sides, "GAME_ID").select(
        F.col("GAME_ID").alias("GAME"), F.col("PERIOD").alias("PART"), "FROM_EVENTNUM", "TO_EVENTNUM",
        F.col("PLAYER_ID").cast("string").alias("TERM"), sign.alias("SIGN"),
    ).where("SIGN IS NOT NULL")
    within = F.expr("GAME_ID = GAME AND PERIOD = PART AND FROM_EVENTNUM <= FIRST AND LAST <= TO_EVENTNUM")
    extent = [F.min(F.col("HIGH") - F.col("N")).alias("LOW"), F.max("HIGH").alias("HIGH"), F.sum("GAIN").alias("GAIN")]
    stretches = runs.join(there, within).groupBy(*period, "TERM", "SIGN", "FROM_EVENTNUM").agg(*extent).drop("FROM_EVENTNUM")
    always = runs.groupBy(*period).agg(*extent).select(*period, F.lit(_CONSTANT).alias("TERM"), F.lit(1).alias("SIGN"), "LOW", "HIGH", "GAIN")
    return stretches.unionByName(always).groupBy(*period).agg(F.collect_list(F.struct("TERM", "SIGN", "LOW", "HIGH", "GAIN")).alias("COURT"))


def adjusted_plus_minus(plays: DataFrame, games: DataFrame, players: DataFrame, on_court: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """PLAYER_ID, PLAYER_NAME, N_PLAYS and RATING of everyone on court in a play.

    RATING is the home lead gained over 100 plays with the player at home, by a
    regression with one value per player, a constant for playing at home and
    `penalty` times the sum of squared values. A player who stands on both sides
    of a play, listed under two teams, cancels out but counts the play once."""
    courts = written(period_stretches(plays, games, on_court), "line-ups")
    single = courts.select("COURT", F.inline("COURT"))
    # The matrix is symmetric, so one order of each pair is enough to count.
    pairs = single.select("TERM", "SIGN", "LOW", "HIGH", F.explode(F.filter("COURT", lambda other: other.TERM >= F.col("TERM"))).alias("OTHER"))
    shared = F.least("HIGH", "OTHER.HIGH") - F.greatest("LOW", "OTHER.LOW")
    pairs = pairs.select("TERM", F.col("OTHER.TERM").alias("OTHER"), (F.col("SIGN") * F.col("OTHER.SIGN")).alias("SIGN"), shared.alias("N")).where("N > 0")
    # A player on both sides of a play meets themselves there twice with sign -1.
    n_plays = F.sum(F.when(F.col("SIGN") > 0, 2 * F.col("N")).otherwise(-F.col("N"))) / 2
    half = written(pairs.groupBy("TERM", "OTHER").agg(F.sum(F.col("N") * F.col("SIGN")).alias("W"), n_plays.cast("long").alias("N_PLAYS")), "line-up-pairs")
    ids = half.where((F.col("TERM") == F.col("OTHER")) & (F.col("TERM") != _CONSTANT)).select("TERM", "N_PLAYS")
    mirrored = half.where("TERM < OTHER").select(F.col("OTHER").alias("TERM"), F.col("TERM").alias("OTHER"), "W")
    matrix = written(half.select("TERM", "OTHER", "W").unionByName(mirrored), "line-up-matrix")
    right = single.groupBy("TERM").agg(F.sum(F.col("SIGN") * F.col("GAIN")).alias("B"))
    right = right.withColumn("PENALTY", F.when(F.col("TERM") == _CONSTANT, 0.0).otherwise(penalty))
    values = solve_normal_equations(matrix, right, REST)

    rated = ids.join(values, "TERM").select(F.col("TERM").cast("long").alias("PLAYER_ID"), "N_PLAYS", (100 * F.col("VALUE")).alias("RATING"))
    return rated.join(listed_names(players), "PLAYER_ID").select("PLAYER_ID", "PLAYER_NAME", "N_PLAYS", "RATING")
