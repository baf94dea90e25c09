"""Who is on court: stretches of play rebuilt from the substitutions.

The feed names the players of a play and both players of a substitution, but
never a line-up. Within one period, a player's substitutions tell when they
were on court; a player without any was there throughout if a play names them.

A player is told apart by id and team, and only listed players with a team
count. A player has a handful of substitutions per period, so they are kept in
one small array and no window or sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTITUTION = 8
COURT_SIZE = 5
PERIOD_KEY = ["GAME_ID", "PERIOD"]
STRETCH_COLUMNS = ("GAME_ID", "PERIOD", "TEAM_ID", "PLAYER_ID", "FROM_EVENTNUM", "TO_EVENTNUM")


def _named_players(plays: DataFrame, players: DataFrame) -> DataFrame:
    """GAME_ID, PERIOD, TEAM_ID, PLAYER_ID and MOVE (EVENTNUM, ENTERS) of every
    counted slot; MOVE is null where the play only names the player."""
    real = (F.col("EVENTMSGTYPE") == SUBSTITUTION) & ~(
        F.col("PLAYER1_ID").eqNullSafe(F.col("PLAYER2_ID")) & F.col("PLAYER1_TEAM_ID").eqNullSafe(F.col("PLAYER2_TEAM_ID"))
    )
    slots = []
    for n, enters in ((1, False), (2, True), (3, None)):
        move = F.struct("EVENTNUM", F.lit(enters).cast("boolean").alias("ENTERS"))
        slots.append(
            F.struct(
                F.col(f"PLAYER{n}_TEAM_ID").alias("TEAM_ID"),
                F.col(f"PLAYER{n}_ID").alias("PLAYER_ID"),
                F.when(real & F.lit(enters is not None), move).alias("MOVE"),
            )
        )
    named = plays.select(*PERIOD_KEY, F.inline(F.array(*slots))).where("TEAM_ID IS NOT NULL AND PLAYER_ID IS NOT NULL")
    return named.join(players.select(F.col("PERSON_ID").alias("PLAYER_ID")), "PLAYER_ID", "left_semi")


def _takes_effect(move: Column, i: Column) -> Column:
    """Whether a move in MOVES differs from the player's last one."""
    return (i == 0) | (F.get(F.col("MOVES"), i - 1)["ENTERS"] != move["ENTERS"])


def _stretches() -> Column:
    """A player's unbroken stretches from CHANGES, the moves that take effect."""
    changes, low, high = F.col("CHANGES"), F.col("LOW"), F.col("HIGH")

    def stretch(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("FROM_EVENTNUM"), end.alias("TO_EVENTNUM"))

    entered = F.transform(
        changes, lambda move, i: F.when(move["ENTERS"], stretch(move["EVENTNUM"], F.coalesce(F.get(changes, i + 1)["EVENTNUM"], high)))
    )
    first = F.get(changes, F.lit(0))
    from_the_start = F.when(first.isNull() | ~first["ENTERS"], stretch(low, F.coalesce(first["EVENTNUM"], high)))
    return F.array_compact(F.concat(F.array(from_the_start), entered))


def players_on_court(plays: DataFrame, players: DataFrame) -> DataFrame:
    """One row per longest unbroken stretch of a player on court in a period:
    GAME_ID, PERIOD, TEAM_ID, PLAYER_ID, FROM_EVENTNUM, TO_EVENTNUM.

    A stretch begins and ends at the EVENTNUM of a substitution, or at the
    period's lowest and highest EVENTNUM. Entering while on court and leaving
    while off change nothing, nor does a substitution of a player for
    themselves. Repeated plays collapse before the shuffle."""
    moves = F.array_sort(F.collect_set("MOVE"))
    told = _named_players(plays, players).groupBy(*PERIOD_KEY, "TEAM_ID", "PLAYER_ID").agg(moves.alias("MOVES"))
    bounds = plays.groupBy(*PERIOD_KEY).agg(F.min("EVENTNUM").alias("LOW"), F.max("EVENTNUM").alias("HIGH"))
    placed = told.withColumn("CHANGES", F.filter("MOVES", _takes_effect)).join(bounds, PERIOD_KEY)
    return placed.select(*PERIOD_KEY, "TEAM_ID", "PLAYER_ID", F.inline(_stretches())).select(*STRETCH_COLUMNS)


def uneven_periods(on_court: DataFrame) -> DataFrame:
    """The periods in which a side doesn't have five players on court throughout:
    GAME_ID, PERIOD, TEAM_ID, FEWEST and MOST players between two plays.

    Every team seen in a game is a side of all its periods, so one without a
    single known player in a period is reported with 0. A player counts from the
    play that brings them on up to the one that takes them off."""
    side = [*PERIOD_KEY, "TEAM_ID"]

    def steps(first: int, last: int) -> Column:
        ends = ((F.col("FROM_EVENTNUM"), first), (F.col("TO_EVENTNUM"), last))
        return F.inline(F.array(*(F.struct(event.alias("EVENTNUM"), F.lit(step).alias("STEP")) for event, step in ends)))

    periods = on_court.groupBy(*PERIOD_KEY).agg(F.min("FROM_EVENTNUM").alias("FROM_EVENTNUM"), F.max("TO_EVENTNUM").alias("TO_EVENTNUM"))
    sides = on_court.select("GAME_ID", "TEAM_ID").distinct().join(periods, "GAME_ID")
    moves = on_court.select(*side, steps(1, -1)).unionByName(sides.select(*side, steps(0, 0)))
    changes = moves.groupBy(*side, "EVENTNUM").agg(F.sum("STEP").alias("STEP"))
    in_order = Window.partitionBy(*side).orderBy("EVENTNUM")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.select(*side, F.sum("STEP").over(so_far).cast("int").alias("N"), F.lead("EVENTNUM").over(in_order).alias("NEXT"))
    # Nothing is played after the last change of a period.
    sizes = counted.where("NEXT IS NOT NULL").groupBy(*side).agg(F.min("N").alias("FEWEST"), F.max("N").alias("MOST"))
    return sizes.where((F.col("FEWEST") != COURT_SIZE) | (F.col("MOST") != COURT_SIZE))
