"""Jobs on line-ups: who was on court, and what each player adds to their side.

Each takes a SparkSession and the folder of the league tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crunchtime.operators import lineups, plus_minus
from crunchtime.sources.tables import read_games, read_players, read_plays
from crunchtime.sources.workspace import fresh_folder, written


def players_on_court(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every player's stretches on court. Writes the periods in which a side
    doesn't have five players throughout to `report_dir`, as Parquet."""
    on_court = written(lineups.players_on_court(read_plays(spark, data_dir), read_players(spark, data_dir)), "on-court")
    lineups.uneven_periods(on_court).write.parquet(report_dir or fresh_folder(spark, "uneven-periods"))
    return on_court


def uneven_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a side doesn't have five players on court throughout."""
    return lineups.uneven_periods(lineups.players_on_court(read_plays(spark, data_dir), read_players(spark, data_dir)))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every player's side gains per 100 plays with them on court."""
    plays, players = read_plays(spark, data_dir), read_players(spark, data_dir)
    return plus_minus.adjusted_plus_minus(plays, read_games(spark, data_dir), players, lineups.players_on_court(plays, players))
