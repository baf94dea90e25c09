"""Model jobs: a learned win-probability table, label weights fitted from it,
and a bootstrap measure of how stable the career leaderboard is.

The fixed label weights of the scoring job are win-probability changes
chosen by hand. These jobs learn the win probability of a game state from
final scores, estimate each label's weight from data as the average change
in the credited side's win chance, and show how much the career ranking
would move if other games had been played.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, OTHER_LABEL
from crunchtime.functions.situation import importance_factor
from crunchtime.operators import bootstrap as B
from crunchtime.operators import credit as CR
from crunchtime.operators import win_probability as WP
from crunchtime.plans import scoring
from crunchtime.plans.scoring import ClutchScoring
from crunchtime.sources.tables import read_games, read_plays
from crunchtime.sources.workspace import written

MODEL_COLUMNS = ["PHASE", "TIME_BIN", "MARGIN_BIN", "POSSESSION", "N_PLAYS", "HOME_WINS", "HOME_WIN_PROB"]


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned table: home win chance per (PHASE, TIME_BIN, MARGIN_BIN, POSSESSION)."""
    states = WP.game_states(read_plays(spark, data_dir))
    return WP.fit_table(states, read_games(spark, data_dir)).select(*MODEL_COLUMNS)


def win_probability_holdout(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Held-out quality of the model: LOG_LOSS, ACCURACY and N on test games,
    for the model and for the constant home-win-rate model (BASE_ rows)."""
    games = read_games(spark, data_dir)
    train, test = WP.holdout_split(WP.game_states(read_plays(spark, data_dir)), test_share)
    table = written(WP.fit_table(train, games), "win-probability")
    scored = written(WP.predict(test.where(F.col("TIME_BIN") >= 0), table), "predictions")
    model = WP.log_loss(scored, games).withColumn("MODEL", F.lit("state_table"))
    constant = scored.withColumn("BASE_PROB", WP.overall_rate(table))
    base = WP.log_loss(constant, games, "BASE_PROB").withColumn("MODEL", F.lit("home_rate"))
    return model.unionByName(base)


def credited_win_chance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credited label of a distinct clutch play: GAME_ID, EVENTNUM,
    EVENT_TYPE, PLAYER_ID, PLAYER_NAME, SEASON_TYPE, the fixed weight eWPA and
    WIN_CHANCE_CHANGE, the change of the credited side's learned win chance
    across the play.

    The credited side is the team of the credited slot, compared with the
    game's home team (labels whose slot has no team are left out). The change
    is that of the learned table from the state after the previous play to the
    state after this one: clock, margin and who has the ball. Plays with an
    unreadable clock on either side are left out. Labels whose fixed weight is
    0 are included. Copies of a play count once."""
    plays = read_plays(spark, data_dir)
    games = read_games(spark, data_dir)
    states = written(WP.game_states(plays), "game-states")
    table = written(WP.fit_table(states, games), "win-probability")
    timed = states.where((F.col("TIME_BIN") >= 0) & (F.col("TIME_BIN_BEFORE") >= 0))
    both = WP.predict(WP.predict(timed, table, "", "_WP_AFTER"), table, "_BEFORE", "_WP_BEFORE").select(
        "GAME_ID", "EVENTNUM", (F.col("_WP_AFTER") - F.col("_WP_BEFORE")).alias("_HOME_DELTA")
    )
    credited = (
        CR.with_slot_team(CR.credits(ClutchScoring(plays).labels(), keep_zero=True))
        .select("GAME_ID", "EVENTNUM", "EVENT_TYPE", "PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE", "TEAM_ID", "eWPA")
        .dropDuplicates(["GAME_ID", "EVENTNUM", "EVENT_TYPE"])
    )
    homes = games.select("GAME_ID", "HOME_TEAM_ID")
    sided = credited.join(homes, "GAME_ID", "inner").join(both, ["GAME_ID", "EVENTNUM"], "inner")
    side = F.when(F.col("TEAM_ID") == F.col("HOME_TEAM_ID"), 1.0).when(F.col("TEAM_ID").isNotNull(), -1.0)
    return sided.where(side.isNotNull()).select(
        "GAME_ID", "EVENTNUM", "EVENT_TYPE", "PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE", "eWPA",
        (F.col("_HOME_DELTA") * side).alias("WIN_CHANCE_CHANGE"),
    )


def fit_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: N_LABELS, the fixed weight and FITTED_WEIGHT, the average
    change of the credited side's learned win chance across the labelled play
    (see credited_win_chance_changes)."""
    changes = credited_win_chance_changes(spark, data_dir)
    fitted = changes.groupBy("EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("N_LABELS"),
        F.avg("WIN_CHANCE_CHANGE").alias("FITTED_WEIGHT"),
        F.first(F.col("eWPA").cast("double")).alias("FIXED_WEIGHT"),
    )
    return fitted.select("EVENT_TYPE", "N_LABELS", "FIXED_WEIGHT", "FITTED_WEIGHT")


def learned_win_chance_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season type: N_CREDITS (credited labels of distinct
    clutch plays), FIXED_eWPA (their fixed weights summed) and LEARNED_WPA
    (the learned win-chance changes of the credited side summed), so the
    fixed-weight score can be set beside the one the data itself gives."""
    changes = credited_win_chance_changes(spark, data_dir)
    return changes.groupBy("PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE").agg(
        F.count(F.lit(1)).alias("N_CREDITS"),
        F.sum("eWPA").cast("double").alias("FIXED_eWPA"),
        F.sum("WIN_CHANCE_CHANGE").alias("LEARNED_WPA"),
    )


def leaderboard_bootstrap(
    spark: SparkSession, data_dir: str, replicates: int = 200, seed: int = 11, k: int = B.TOP_K
) -> DataFrame:
    """Per named player: BASE_SCORE (career score), MEAN_SCORE, SCORE_P05,
    SCORE_P95 and TOP_K_SHARE over `replicates` Poisson resamples of games."""
    credited = ClutchScoring(read_plays(spark, data_dir)).credits()
    per_game = written(B.per_game_scores(credited, importance_factor(F.col("SEASON_TYPE"), DEFAULT_CONFIG)), "game-scores")
    stability = B.leaderboard_stability(per_game, replicates, seed, k)
    return stability.select(
        "PLAYER_ID",
        "PLAYER_NAME",
        F.col("BASE_SCORE").cast("double").alias("BASE_SCORE"),
        F.col("MEAN_SCORE").cast("double").alias("MEAN_SCORE"),
        F.col("SCORE_P05").cast("double").alias("SCORE_P05"),
        F.col("SCORE_P95").cast("double").alias("SCORE_P95"),
        "TOP_K_SHARE",
    )


def fitted_weights(spark: SparkSession, data_dir: str) -> dict[str, Decimal]:
    """The fitted weights as a label -> weight map, to nine
    decimals. The map has at most one entry per label the
    classifier can produce (24), so it is collected to build the weight
    lookup."""
    rows = fit_label_weights(spark, data_dir).where(F.col("EVENT_TYPE") != OTHER_LABEL).collect()
    return {row.EVENT_TYPE: Decimal(f"{row.FITTED_WEIGHT:.9f}") for row in rows if row.FITTED_WEIGHT is not None}


def season_scores_fitted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season scores with every label weighed by its fitted weight instead of
    the fixed table (labels without a fitted weight keep the fixed one)."""
    cfg = DEFAULT_CONFIG.with_weights(fitted_weights(spark, data_dir))
    return scoring.season_scores(read_plays(spark, data_dir), cfg)
