"""The course of a game: unanswered runs, how long leads last, and pace.

All three work on the distinct plays of a game, a few hundred whatever the
number of games; copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.functions.situation import clock_seconds
from crunchtime.operators.outcomes import SCORE_PATTERN
from crunchtime.operators.possession import HOME, VISITOR, carried_side, decided_side
from crunchtime.operators.situation import PLAY_KEY

QUARTERS, QUARTER_SECONDS, OVERTIME_SECONDS = 4, 720, 300
PACE_SECONDS = 120


def points(side: str) -> Column:
    """A side's points in SCORE; null where SCORE doesn't read."""
    return F.regexp_extract("SCORE", SCORE_PATTERN, 1 if side == VISITOR else 2).try_cast("int")


def game_seconds(left: Column) -> Column:
    """Seconds played since the start of the game, by PERIOD and the seconds left in it."""
    regular = QUARTER_SECONDS * F.col("PERIOD")
    overtime = QUARTERS * QUARTER_SECONDS + OVERTIME_SECONDS * (F.col("PERIOD") - QUARTERS)
    return (F.when(F.col("PERIOD") <= QUARTERS, regular).otherwise(overtime) - left).cast("int")


def _timed(plays: DataFrame, *columns: Column) -> DataFrame:
    """One row per distinct play with a readable clock: its key, GAME_SECONDS and `columns`."""
    left = clock_seconds(F.col("PCTIMESTRING"))
    return plays.where(left != -1).select(*PLAY_KEY, game_seconds(left).alias("GAME_SECONDS"), *columns).dropDuplicates(PLAY_KEY)


def scoring_runs(plays: DataFrame) -> DataFrame:
    """The longest unanswered run of every game that has one: GAME_ID, SIDE,
    POINTS, FROM_EVENTNUM, TO_EVENTNUM; the earliest of equal ones.

    A run is an unbroken sequence of scoring plays at which one side's total
    rises and the other's stays. It goes on across periods. A play at which both
    totals change, or neither, ends it."""
    scored = plays.where(F.col("SCORE").rlike(SCORE_PATTERN)).select(*PLAY_KEY, points(HOME).alias("H"), points(VISITOR).alias("V")).dropDuplicates(PLAY_KEY)
    in_order = Window.partitionBy("GAME_ID").orderBy("EVENTNUM")
    home, away = (F.col(c) - F.lag(c, 1, 0).over(in_order) for c in ("H", "V"))
    gains = scored.select(*PLAY_KEY, home.alias("HOME_GAIN"), away.alias("AWAY_GAIN"))
    side = F.when((F.col("HOME_GAIN") > 0) & (F.col("AWAY_GAIN") == 0), HOME).when((F.col("AWAY_GAIN") > 0) & (F.col("HOME_GAIN") == 0), VISITOR)
    told = gains.withColumn("SIDE", side)
    breaks = F.when(F.col("SIDE").eqNullSafe(F.lag("SIDE").over(in_order)), 0).otherwise(1)
    numbered = told.withColumn("BREAK", breaks).withColumn("RUN", F.sum("BREAK").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.where("SIDE IS NOT NULL").groupBy("GAME_ID", "RUN", "SIDE").agg(
        F.sum(F.col("HOME_GAIN") + F.col("AWAY_GAIN")).cast("int").alias("POINTS"), F.min("EVENTNUM").alias("FROM_EVENTNUM"), F.max("EVENTNUM").alias("TO_EVENTNUM")
    )
    longest = F.max_by(F.struct("SIDE", "POINTS", "FROM_EVENTNUM", "TO_EVENTNUM"), F.struct("POINTS", -F.col("FROM_EVENTNUM")))
    return runs.groupBy("GAME_ID").agg(longest.alias("BEST")).select("GAME_ID", "BEST.*")


def lead_durations(plays: DataFrame) -> DataFrame:
    """Every lead of every game: GAME_ID, LEAD, SECONDS it lasted and LOST.

    A side that gets ahead by 1, 2, 3 ... points begins a lead of each of these
    sizes, which is lost when it is no longer ahead. One that still stands at
    the end has LOST false and lasts to the game's latest play. Plays without a
    readable clock are left out."""
    timed = _timed(plays, (points(HOME) - points(VISITOR)).alias("MARGIN"))
    in_order = Window.partitionBy("GAME_ID").orderBy("EVENTNUM")
    ended = timed.withColumn("END", F.max("GAME_SECONDS").over(Window.partitionBy("GAME_ID"))).where("MARGIN IS NOT NULL")
    ahead = F.signum("MARGIN")
    turned = F.when(ahead == F.lag(ahead).over(in_order), 0).otherwise(1)
    stays = ended.withColumn("TURN", turned).withColumn("STAY", F.sum("TURN").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    stay = Window.partitionBy("GAME_ID", "STAY").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, -1)
    size = F.abs("MARGIN")
    best = F.coalesce(F.max(size).over(stay), F.lit(0))
    # The play at which a stay began is where the one before it was lost.
    begun = stays.groupBy("GAME_ID", (F.col("STAY") - 1).alias("STAY")).agg(F.min_by("GAME_SECONDS", "EVENTNUM").alias("LOST_AT"))
    grown = stays.withColumn("BEST", best).where((F.col("MARGIN") != 0) & (F.abs("MARGIN") > F.col("BEST"))).join(begun, ["GAME_ID", "STAY"], "left")
    lasted = F.greatest(F.coalesce("LOST_AT", "END") - F.col("GAME_SECONDS"), F.lit(0))
    sizes = F.explode(F.sequence(F.col("BEST") + 1, F.abs("MARGIN")))
    return grown.select("GAME_ID", sizes.alias("LEAD"), lasted.alias("SECONDS"), F.col("LOST_AT").isNotNull().alias("LOST"))


def lead_survival(plays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per LEAD and SECONDS at which one was lost: N_AT_RISK,
    N_LOST and SURVIVAL, the chance that a lead of that size outlasts SECONDS.

    Leads are counted per size and duration first, so a window holds at most one
    row per second of a game."""
    counts = lead_durations(plays).groupBy("LEAD", "SECONDS").agg(F.count(F.lit(1)).alias("N"), F.count_if("LOST").alias("N_LOST"))
    by_time = Window.partitionBy("LEAD").orderBy("SECONDS")
    from_here = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("N_AT_RISK", F.sum("N").over(from_here)).where("N_LOST > 0")
    survival = F.product(1 - F.col("N_LOST") / F.col("N_AT_RISK")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("LEAD", "SECONDS", "N_AT_RISK", "N_LOST", survival.alias("SURVIVAL"))


def rolling_pace(plays: DataFrame, seconds: int = PACE_SECONDS) -> DataFrame:
    """GAME_ID, EVENTNUM, GAME_SECONDS and N_POSSESSIONS, how many possessions of
    either side began in the `seconds` up to a play, across periods.

    A possession begins where a side other than the last one gets the ball, or
    the first of a period does. Plays without a readable clock help to tell who
    has the ball but neither count nor get a row."""
    left = clock_seconds(F.col("PCTIMESTRING"))
    told = plays.select(*PLAY_KEY, "PERIOD", left.alias("LEFT"), decided_side().alias("_SIDE")).dropDuplicates(PLAY_KEY)
    held = told.withColumn("SIDE", F.when(carried_side("_SIDE").isin(HOME, VISITOR), carried_side("_SIDE")))
    before = Window.partitionBy("GAME_ID", "PERIOD").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("SIDE").isNotNull() & ~F.col("SIDE").eqNullSafe(F.last("SIDE", ignorenulls=True).over(before))
    timed = held.withColumn("BEGINS", begins.cast("int")).where("LEFT != -1").withColumn("GAME_SECONDS", game_seconds(F.col("LEFT")))
    lately = Window.partitionBy("GAME_ID").orderBy("GAME_SECONDS").rangeBetween(-seconds, 0)
    return timed.select(*PLAY_KEY, "GAME_SECONDS", F.sum("BEGINS").over(lately).alias("N_POSSESSIONS"))
