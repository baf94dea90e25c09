"""Delivered plays checked against the official game list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.operators.game_flow import QUARTERS, points
from crunchtime.operators.possession import HOME, VISITOR
from crunchtime.operators.situation import PLAY_KEY

MOST_POINTS = 3


def reconcile_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game in either table: GAME_ID, N_PLAYS (distinct), N_COPIES,
    LAST_SCORE and PROBLEMS, an array of what applies, in this order.

    unlisted: not in the game list. no_plays: no play was delivered; nothing else
    applies then. missing_period: a period up to the game's last has no play; the
    last follows from the listed number of overtimes, and is the fourth otherwise.
    missing_points: between two scores, anything else happens than one side
    gaining one to three points. wrong_result: the game is listed, and its last
    score is missing or another than the official one."""
    once = plays.groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("N"), F.max("PERIOD").alias("PERIOD"), F.max("SCORE").alias("SCORE"))
    in_order = Window.partitionBy("GAME_ID").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("SCORE").isNotNull(), F.struct(points(HOME).alias("H"), points(VISITOR).alias("V"))), ignorenulls=True).over(in_order)
    gains = once.withColumn("LAST", last)
    home, away = points(HOME) - F.coalesce(F.col("LAST.H"), F.lit(0)), points(VISITOR) - F.coalesce(F.col("LAST.V"), F.lit(0))
    fair = (home.between(1, MOST_POINTS) & (away == 0)) | (away.between(1, MOST_POINTS) & (home == 0))
    jumps = F.coalesce(F.bool_or(F.col("SCORE").isNotNull() & ~F.coalesce(fair, F.lit(False))), F.lit(False))
    found = gains.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("N_PLAYS"), F.sum("N").alias("N_ROWS"), F.collect_set("PERIOD").alias("PERIODS"),
        F.max_by("SCORE", F.when(F.col("SCORE").isNotNull(), F.col("EVENTNUM"))).alias("LAST_SCORE"), jumps.alias("JUMPS"),
    )
    official = F.concat_ws(" - ", F.col("PTS_AWAY").cast("string"), F.col("PTS_HOME").cast("string"))
    overtimes = F.when(F.col("GAME_STATUS_TEXT") == "Final/OT", 1).otherwise(
        F.coalesce(F.regexp_extract("GAME_STATUS_TEXT", r"^Final/([0-9]+)OT\z", 1).try_cast("int"), F.lit(0))
    )
    listed = games.select("GAME_ID", official.alias("RESULT"), (QUARTERS + overtimes).alias("LAST_PERIOD"))
    both = found.join(listed, "GAME_ID", "full")

    played, known = F.col("N_PLAYS").isNotNull(), F.col("RESULT").isNotNull()
    wanted = F.sequence(F.lit(1), F.coalesce("LAST_PERIOD", F.lit(QUARTERS)))
    problems = {
        "unlisted": ~known,
        "no_plays": ~played,
        "missing_period": played & (F.size(F.array_except(wanted, "PERIODS")) > 0),
        "missing_points": played & F.col("JUMPS"),
        "wrong_result": played & known & ~F.col("LAST_SCORE").eqNullSafe(F.col("RESULT")),
    }
    n_plays, n_rows = F.coalesce("N_PLAYS", F.lit(0)), F.coalesce("N_ROWS", F.lit(0))
    return both.select(
        "GAME_ID", n_plays.alias("N_PLAYS"), (n_rows - n_plays).alias("N_COPIES"), "LAST_SCORE",
        F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in problems.items()))).alias("PROBLEMS"),
    )
