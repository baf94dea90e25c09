"""The nightly job: from delivered play files to published yearly scores.

Faulty plays are reported with their reason but stay in the scoring, since
their margins still count for later plays. Both outputs replace those of the
last run, so running the job again, or delivering a file twice, changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.operators import aggregate as A
from crunchtime.operators import classify as CL
from crunchtime.operators import credit as CR
from crunchtime.operators import situation as SI
from crunchtime.operators.box_score import listed_names
from crunchtime.plans.scoring import as_double
from crunchtime.sources import csv_files, exports
from crunchtime.sources.workspace import written

PUBLISHED_SCHEMA = (
    "SEASON string, SEASON_TYPE string, PLAYER_ID bigint, PLAYER_NAME string, Total_eWPA double, Adjusted_eWPA double"
)


def yearly_scores(plays: DataFrame, games: DataFrame, players: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scores per season, season type and listed player; every play counts once.

    Only the clutch plays, a few in a hundred, are shuffled to drop copies."""
    clutch = SI.clutch_plays(plays, cfg).dropDuplicates(SI.PLAY_KEY)
    credited = CR.credits(CR.weight_labels(CL.explode_labels(CL.classify_plays(clutch, cfg)), cfg))
    by_id = credited.withColumn("PLAYER_NAME", F.lit(None).cast("string"))
    totals = A.season_year_totals(by_id, games, cfg).drop("PLAYER_NAME")
    scores = totals.join(listed_names(players), "PLAYER_ID")
    columns = ["SEASON", "SEASON_TYPE", "PLAYER_ID", "PLAYER_NAME", "Total_eWPA", "Adjusted_eWPA"]
    return as_double(scores.select(*columns), "Total_eWPA", "Adjusted_eWPA")


def publish_season_scores(spark: SparkSession, play_files: str, games: DataFrame, players: DataFrame, out_dir: str) -> DataFrame:
    """Reads the play files (one .csv file or a folder), writes the faulty plays
    to `out_dir`/quarantine and the scores to `out_dir`/season_scores, split by
    SEASON, and returns the scores read back."""
    plays = written(csv_files.read_play_files(spark, play_files), "delivered-plays")
    exports.write_quarantine(SI.quarantine_reasons(plays).dropDuplicates([*SI.PLAY_KEY, "REASON"]), posixpath.join(out_dir, "quarantine"))
    published = posixpath.join(out_dir, "season_scores")
    scores = yearly_scores(plays, games, players)
    scores.repartition("SEASON").write.mode("overwrite").partitionBy("SEASON").parquet(published)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(published).select(*scores.columns)
