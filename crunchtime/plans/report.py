"""Command-line clutch report.

    python -m crunchtime.plans.report PATH [--player NAME] [--tables]

PATH is a play-by-play CSV file, or a folder of CSV files, read by header
name; with --tables it is a folder of Parquet tables holding plays.parquet.
Prints the player's event log (up to 100 slot rows), the ten best season
scores and the hundred best careers. The session comes from the environment
(spark-submit or the Spark defaults), so the same command runs locally or on
a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.operators import aggregate as A
from crunchtime.operators import rank as R
from crunchtime.plans import scoring
from crunchtime.sources.csv_files import read_play_files
from crunchtime.sources.tables import read_plays
from crunchtime.sources.workspace import written

DEFAULT_PLAYER = "Dariel Voskuilen"


def report_frames(plays: DataFrame, player: str, seasons: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three reports, as lazy DataFrames, in printing order. `seasons` are
    the season scores, if the caller has them stored already."""
    seasons = scoring.ClutchScoring(plays).season_scores() if seasons is None else seasons
    careers = R.career_leaderboard(A.named_players(A.career_totals(seasons)))
    return {
        "event_log": scoring.player_event_log(plays, player),
        "season_top10": scoring.as_double(R.season_leaderboard(seasons).select(*scoring.SEASON_SCORE_COLUMNS), "Total_eWPA", "Adjusted_eWPA"),
        "career_top100": scoring.as_double(careers.select(*scoring.CAREER_COLUMNS), "Total_ClutchScore"),
    }


def combined_report(plays: DataFrame, player: str = DEFAULT_PLAYER) -> DataFrame:
    """The three reports in one long table: REPORT, PLAYER_ID, PLAYER_NAME,
    SEASON_TYPE, EVENT_TYPE and VALUE (credit, adjusted season score or
    career score)."""
    frames = report_frames(plays, player, written(scoring.ClutchScoring(plays).season_scores(), "season-scores"))
    log = frames["event_log"].select(
        F.lit("event_log").alias("REPORT"), "PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE", "EVENT_TYPE",
        F.col("eWPA").alias("VALUE"),
    )
    season = frames["season_top10"].select(
        F.lit("season_top10").alias("REPORT"), "PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE",
        F.lit(None).cast("string").alias("EVENT_TYPE"), F.col("Adjusted_eWPA").alias("VALUE"),
    )
    career = frames["career_top100"].select(
        F.lit("career_top100").alias("REPORT"), "PLAYER_ID", "PLAYER_NAME",
        F.lit(None).cast("string").alias("SEASON_TYPE"), F.lit(None).cast("string").alias("EVENT_TYPE"),
        F.col("Total_ClutchScore").alias("VALUE"),
    )
    return log.unionByName(season).unionByName(career)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Clutch scores from play-by-play.")
    parser.add_argument("path", help="CSV file or folder of CSV files (or tables folder with --tables)")
    parser.add_argument("--player", default=DEFAULT_PLAYER, help="player name of the event log, exact")
    parser.add_argument("--tables", action="store_true", help="PATH is a folder of Parquet tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("clutch-report").getOrCreate()
    plays = read_plays(spark, args.path) if args.tables else read_play_files(spark, args.path)
    titles = {
        "event_log": f"Clutch plays of {args.player}",
        "season_top10": "Top 10 season scores, adjusted for importance",
        "career_top100": "Top 100 career clutch scores",
    }
    for name, frame in report_frames(plays, args.player).items():
        print(titles[name])
        frame.show(100, truncate=False)


if __name__ == "__main__":
    main()
