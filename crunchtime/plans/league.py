"""Jobs on whole games and players: rebounds, box scores, deciding plays, runs,
leads, pace, assists, playing styles, recurring orders of plays, score totals at every level,
and how clutch play compares with the rest and with the next season.

Each takes a SparkSession and the folder of the league tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crunchtime.operators import aggregate, archetypes, assist_network, box_score, classify, credit, game_flow, outcomes, reconcile, sequences, situation
from crunchtime.plans.scoring import ClutchScoring, as_double
from crunchtime.sources.tables import read_games, read_players, read_plays


def rebound_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_score.rebound_kinds(read_plays(spark, data_dir))


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_score.player_box_scores(read_plays(spark, data_dir), read_players(spark, data_dir))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return archetypes.player_archetypes(player_box_scores(spark, data_dir))


def clutch_shooting_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_plays(spark, data_dir)
    return box_score.shooting_split(plays, situation.clutch_plays(plays), read_players(spark, data_dir))


def game_winning_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_plays(spark, data_dir)
    return outcomes.game_winning_plays(plays, read_games(spark, data_dir), situation.clutch_plays(plays))


def clutch_score_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    credited = ClutchScoring(read_plays(spark, data_dir)).credits()
    return outcomes.score_persistence(credited, read_games(spark, data_dir), read_players(spark, data_dir))


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_flow.scoring_runs(read_plays(spark, data_dir))


def lead_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_flow.lead_survival(read_plays(spark, data_dir))


def rolling_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_flow.rolling_pace(read_plays(spark, data_dir))


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return assist_network.assist_network_rank(read_plays(spark, data_dir), read_players(spark, data_dir))


def clutch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = ClutchScoring(read_plays(spark, data_dir)).classified()
    return sequences.recurring_sequences(classify.explode_labels(classified))


def score_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    credited = credit.with_slot_team(ClutchScoring(read_plays(spark, data_dir)).credits())
    return as_double(aggregate.score_cube(credited, read_games(spark, data_dir)), "Total_eWPA")


def reconcile_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_games(read_plays(spark, data_dir), read_games(spark, data_dir))
