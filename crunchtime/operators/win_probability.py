"""A win-probability model learned from play-by-play and final scores.

The model is a smoothed table: the game state of a play is its phase (the
quarter, with all overtimes as one phase), a bin of the seconds left in the
period, the filled score margin clipped to +/- MARGIN_CAP and the side that has
the ball; the home side's
chance of winning in a state is the share of plays in that state whose game
the home side won, shrunk toward the overall home win rate by PRIOR_PLAYS
pseudo-plays. The number of cells is fixed by these bins (about 5 x 26 x 41 x 4),
so the table is small whatever the data size and can be broadcast to every
task; learning it is a join of the plays with the final scores and one grouped
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.functions.situation import clock_seconds, parse_margin
from crunchtime.operators.possession import carried_side, decided_side
from crunchtime.operators.situation import fill_margin

MARGIN_CAP = 20
LAST_MINUTES_BIN = 30
EARLY_BIN = 60
LAST_MINUTES = 300
OVERTIME_PHASE = 5
PRIOR_PLAYS = 20.0
STATE = ["PHASE", "TIME_BIN", "MARGIN_BIN", "POSSESSION"]


def phase(period: Column) -> Column:
    return F.least(period, F.lit(OVERTIME_PHASE))


def time_bin(seconds: Column) -> Column:
    """Start of the seconds-left bin: 30-second bins in the last five minutes,
    one-minute bins before; -1 for unreadable clocks."""
    late = (F.floor(seconds / LAST_MINUTES_BIN) * LAST_MINUTES_BIN).cast("int")
    early = (F.floor(seconds / EARLY_BIN) * EARLY_BIN).cast("int")
    return F.when(seconds < 0, F.lit(-1)).when(seconds < LAST_MINUTES, late).otherwise(early)


def margin_bin(margin: Column) -> Column:
    return F.greatest(F.least(margin, F.lit(MARGIN_CAP)), F.lit(-MARGIN_CAP)).cast("int")


def game_states(plays: DataFrame) -> DataFrame:
    """One row per distinct play with the game's state after and before it.

    Columns: GAME_ID, EVENTNUM, PHASE, TIME_BIN, MARGIN_BIN (from the margin
    filled over the whole game, 0 before the first score) and POSSESSION after
    the play, and the same four with _BEFORE, taken from the play before it in
    the game and null for the first. Copies of a play are collapsed map-side
    first.
    """
    keyed = plays.where(F.col("GAME_ID").isNotNull() & F.col("EVENTNUM").isNotNull())
    parsed = keyed.select(
        "GAME_ID", "EVENTNUM", "PERIOD", clock_seconds(F.col("PCTIMESTRING")).alias("_SECONDS"),
        parse_margin(F.col("SCOREMARGIN")).alias("_MARGIN"), decided_side().alias("_SIDE"),
    )
    filled = fill_margin(parsed, *(F.max(c).alias(c) for c in ("PERIOD", "_SECONDS", "_SIDE")))
    states = filled.select(
        "GAME_ID",
        "EVENTNUM",
        phase(F.col("PERIOD")).alias("PHASE"),
        time_bin(F.col("_SECONDS")).alias("TIME_BIN"),
        margin_bin(F.coalesce(F.col("_FILL"), F.lit(0))).alias("MARGIN_BIN"),
        carried_side("_SIDE").alias("POSSESSION"),
    )
    in_order = Window.partitionBy("GAME_ID").orderBy("EVENTNUM")
    return states.withColumns({f"{c}_BEFORE": F.lag(c).over(in_order) for c in STATE})


def home_wins(games: DataFrame) -> DataFrame:
    return games.select("GAME_ID", (F.col("PTS_HOME") > F.col("PTS_AWAY")).cast("int").alias("HOME_WIN"))


def fit_table(states: DataFrame, games: DataFrame, prior_plays: float = PRIOR_PLAYS) -> DataFrame:
    """The model: one row per state with N_PLAYS, HOME_WINS and HOME_WIN_PROB.

    The states lie together by game already, so they meet the final scores where
    they are, and a task counts no more groups than there are states."""
    timed = states.where(F.col("PHASE").isNotNull() & (F.col("TIME_BIN") >= 0))
    cells = timed.join(home_wins(games), "GAME_ID", "inner").groupBy(*STATE).agg(
        F.count(F.lit(1)).alias("N_PLAYS"), F.sum("HOME_WIN").alias("HOME_WINS")
    )
    base = overall_rate(cells)
    prior = F.lit(prior_plays)
    return cells.withColumn(
        "HOME_WIN_PROB", (F.col("HOME_WINS") + prior * base) / (F.col("N_PLAYS") + prior)
    )


def overall_rate(table: DataFrame) -> Column:
    """The overall home win rate of a table, as a scalar subquery."""
    return table.select(F.sum("HOME_WINS") / F.sum("N_PLAYS")).scalar()


def predict(states: DataFrame, table: DataFrame, suffix: str = "", out: str = "HOME_WIN_PROB") -> DataFrame:
    """Adds the model's home win chance for the state in the columns with
    `suffix`; states the table has not seen get the overall home win rate. The
    table's size is bounded by its bins, so it is broadcast."""
    cells = table.select(*(F.col(c).alias(c + suffix) for c in STATE), F.col("HOME_WIN_PROB").alias(out))
    joined = states.join(F.broadcast(cells), [c + suffix for c in STATE], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), overall_rate(table)))


def log_loss(predictions: DataFrame, games: DataFrame, prob: str = "HOME_WIN_PROB") -> DataFrame:
    """Mean log loss and accuracy of predictions against final scores."""
    eps = 1e-6
    labelled = predictions.join(home_wins(games), "GAME_ID", "inner")
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("HOME_WIN") * F.log(p) + (1 - F.col("HOME_WIN")) * F.log(1 - p))
    hit = ((F.col(prob) >= 0.5).cast("int") == F.col("HOME_WIN")).cast("double")
    return labelled.agg(F.avg(loss).alias("LOG_LOSS"), F.avg(hit).alias("ACCURACY"), F.count(F.lit(1)).alias("N"))


def holdout_split(states: DataFrame, test_share: float = 0.2, seed: int = 7):
    """Train and test sets split by game, so no game informs its own test."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("GAME_ID")), F.lit(1000))
    cut = int(test_share * 1000)
    return states.where(bucket >= cut), states.where(bucket < cut)
