"""Jobs on whole games and players return the rows of their reference SQL."""

import os

import pytest

from crunchtime.plans import jobs, league, league_sql
from support import assert_same_rows, duck, spark_rows, sql_rows

JOBS = {
    "play_possession": (jobs.play_possession, league_sql.PLAY_POSSESSION_SQL),
    "rebound_kinds": (league.rebound_kinds, league_sql.REBOUND_KINDS_SQL),
    "player_box_scores": (league.player_box_scores, league_sql.PLAYER_BOX_SCORES_SQL),
    "clutch_shooting_vs_rest": (league.clutch_shooting_vs_rest, league_sql.CLUTCH_SHOOTING_VS_REST_SQL),
    "game_winning_plays": (league.game_winning_plays, league_sql.GAME_WINNING_PLAYS_SQL),
    "clutch_score_persistence": (league.clutch_score_persistence, league_sql.CLUTCH_SCORE_PERSISTENCE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    job, sql = JOBS[name]
    path = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = spark_rows(job(spark, path))
    assert rows
    assert_same_rows(rows, sql_rows(duck(path), sql))
