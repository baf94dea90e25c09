"""Readers of the league tables stored as Parquet.

A tables folder holds one Parquet dataset per table (`plays.parquet`,
`games.parquet`, `players.parquet`, `teams.parquet`). Readers return lazy
DataFrames: Catalyst prunes the columns a job does not use and pushes its
filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

TABLES = ("plays", "games", "players", "teams")


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def read_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "games")


def read_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def read_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")
