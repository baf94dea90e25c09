"""Invariants of the scoring job on the shared tables and on skewed input."""

import os

import pytest
from pyspark.sql import functions as F
from crunchtime.plans import jobs, scoring
from crunchtime.plans import reference_sql as R
from crunchtime.plans.scoring import ClutchScoring
from crunchtime.sources.tables import read_plays
from support import assert_same_rows, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def plays(spark):
    return read_plays(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_direct_credits_equal_unpivot_then_filter(plays):
    job = ClutchScoring(plays)
    direct = job.credits().select("GAME_ID", "EVENTNUM", "EVENT_TYPE", "SLOT", "PLAYER_ID", "PLAYER_NAME", "eWPA")
    via_slots = (
        job.slot_rows()
        .where(F.col("PLAYER_ID").isNotNull() & (F.col("eWPA") != 0))
        .select("GAME_ID", "EVENTNUM", "EVENT_TYPE", "SLOT", "PLAYER_ID", "PLAYER_NAME", "eWPA")
    )
    assert_same_rows(spark_rows(direct), spark_rows(via_slots))


def test_three_slot_rows_per_label(plays):
    job = ClutchScoring(plays)
    assert job.slot_rows().count() == 3 * job.labels().count()


def test_every_clutch_play_keeps_a_label(plays):
    job = ClutchScoring(plays)
    labelled = job.labels().select("GAME_ID", "EVENTNUM").distinct().count()
    assert labelled == job.clutch_plays().select("GAME_ID", "EVENTNUM").distinct().count()


def test_skewed_copies_and_hot_player(spark, plays, scratch):
    """One clutch play delivered 500 times and a player credited on most plays
    give the same scores as the brute-force SQL."""
    clutch_keys = ClutchScoring(plays).clutch_plays().select("GAME_ID", "EVENTNUM").limit(1)
    hot = plays.join(clutch_keys, ["GAME_ID", "EVENTNUM"], "left_semi")
    copies = hot.withColumn("_C", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_C")
    skewed = plays.unionByName(copies).withColumn(
        "PLAYER1_ID", F.when(F.col("PLAYER1_NAME").isNotNull(), F.lit(77)).otherwise(F.col("PLAYER1_ID"))
    )
    path = os.path.join(scratch, "skewed")
    skewed.repartition(6).write.parquet(os.path.join(path, "plays.parquet"))
    con = duck(path)
    got = spark_rows(jobs.clutch_season_scores(spark, path))
    assert_same_rows(got, sql_rows(con, R.CLUTCH_SEASON_SCORES_SQL))
    assert_same_rows(spark_rows(jobs.clutch_plays(spark, path)), sql_rows(con, R.CLUTCH_PLAYS_SQL))
