"""Which side has the ball after every play, derived from the play types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.operators.situation import PLAY_KEY, repeat_copies

HOME, VISITOR, LOOSE, UNKNOWN = "Home", "Visitor", "Loose", "Unknown"
LAST_FREE_THROWS = ("FREE THROW 1 OF 1", "FREE THROW 2 OF 2", "FREE THROW 3 OF 3")


def own_side() -> Column:
    """The side of a play's first player or team; null when it has neither."""
    return F.when(F.col("PERSON1TYPE").isin(2, 4), F.lit(HOME)).when(F.col("PERSON1TYPE").isin(3, 5), F.lit(VISITOR))


def decided_side() -> Column:
    """The side a play gives the ball to, or Loose; null if it decides nothing.

    After a made shot, a turnover or the last free throw, if made, the other
    side has the ball; after a miss nobody has. A rebound gives it to the
    rebounding side, a jump ball to the side that takes the tip."""
    side = own_side()
    other = F.when(side == HOME, F.lit(VISITOR)).when(side == VISITOR, F.lit(HOME))
    text = F.upper(F.concat_ws(" | ", "HOMEDESCRIPTION", "VISITORDESCRIPTION"))
    last = F.lit(False)
    for words in LAST_FREE_THROWS:
        last = last | text.contains(words)
    throw = F.when(text.contains("TECHNICAL"), F.lit(None)).when(last, F.when(F.col("SCORE").isNotNull(), other).otherwise(F.lit(LOOSE))).otherwise(side)
    tip = F.when(F.col("PLAYER3_TEAM_ID") == F.col("PLAYER1_TEAM_ID"), side).when(F.col("PLAYER3_TEAM_ID") != F.col("PLAYER1_TEAM_ID"), other)
    kind = F.col("EVENTMSGTYPE")
    decided = F.when(kind.isin(1, 5), other).when(kind == 2, F.lit(LOOSE)).when(kind == 3, throw).when(kind == 4, side).when(kind == 10, tip)
    return F.when(side.isNotNull(), decided)


def carried_side(decided: str) -> Column:
    """The latest decision up to a play within its game and period."""
    so_far = Window.partitionBy("GAME_ID", "PERIOD").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.coalesce(F.last(decided, ignorenulls=True).over(so_far), F.lit(UNKNOWN))


def play_possession(plays: DataFrame) -> DataFrame:
    """GAME_ID, EVENTNUM and POSSESSION after the play, one row per input row."""
    told = plays.select(*PLAY_KEY, "PERIOD", decided_side().alias("_SIDE"))
    once = told.groupBy(*PLAY_KEY, "PERIOD").agg(F.max("_SIDE").alias("_SIDE"), F.count(F.lit(1)).alias("N_COPIES"))
    return repeat_copies(once.withColumn("POSSESSION", carried_side("_SIDE"))).select(*PLAY_KEY, "POSSESSION")
