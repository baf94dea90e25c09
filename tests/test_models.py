"""The model jobs: win-probability table, fitted weights and the bootstrap."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crunchtime.operators import bootstrap as B
from crunchtime.plans import jobs, models


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_poisson_thresholds():
    thresholds = B.poisson_thresholds()
    assert thresholds[0] == pytest.approx(math.exp(-1))
    assert thresholds[-1] == pytest.approx(1.0, abs=1e-8)


def test_poisson_weights_average_one(spark):
    draws = spark.range(20000).select(B.poisson_weight(5, F.lit(0), F.col("id").cast("string")).alias("w"))
    stats = draws.agg(F.avg("w").alias("m"), F.variance("w").alias("v")).first()
    assert stats.m == pytest.approx(1.0, abs=0.03)
    assert stats.v == pytest.approx(1.0, abs=0.06)


def test_bootstrap_base_scores_are_career_scores(spark, tables):
    boot = {(r.PLAYER_ID, r.PLAYER_NAME): r.BASE_SCORE for r in models.leaderboard_bootstrap(spark, tables, 20).collect()}
    career = {(r.PLAYER_ID, r.PLAYER_NAME): r.Total_ClutchScore for r in jobs.named_players(spark, tables).collect()}
    assert boot.keys() == career.keys()
    for key, value in career.items():
        assert boot[key] == pytest.approx(value)


def test_top_k_members_is_exact(spark):
    rows = [(r, p, f"P{p}", float((p * 7919 + r * 31) % 97)) for r in range(3) for p in range(300)]
    scores = spark.createDataFrame(rows, "REPLICATE int, PLAYER_ID long, PLAYER_NAME string, SCORE double")
    got = [tuple(r) for r in B.top_k_members(scores, 10, salt_buckets=7).collect()]
    expected = []
    for r in range(3):
        ranked = sorted((row for row in rows if row[0] == r), key=lambda row: (-row[3], row[1], row[2]))
        expected += [(row[0], row[1], row[2]) for row in ranked[:10]]
    assert sorted(got) == sorted(expected)


def test_win_probability_table(spark, tables):
    table = models.win_probability_model(spark, tables)
    stats = table.agg(F.min("HOME_WIN_PROB"), F.max("HOME_WIN_PROB"), F.sum("N_PLAYS")).first()
    assert 0 < stats[0] <= stats[1] < 1
    assert stats[2] > 0
    holdout = {r.MODEL: r for r in models.win_probability_holdout(spark, tables).collect()}
    assert set(holdout) == {"state_table", "home_rate"}
    assert all(0 < r.LOG_LOSS < 5 for r in holdout.values())


def test_every_credited_label_has_a_fitted_weight(spark, tables):
    fitted = {r.EVENT_TYPE: r.FITTED_WEIGHT for r in models.fit_label_weights(spark, tables).collect()}
    credited = {r.EVENT_TYPE for r in jobs.player_label_breakdown(spark, tables).select("EVENT_TYPE").distinct().collect()}
    assert set(fitted) >= credited
    assert all(0 < abs(w) <= 1 for w in fitted.values())


def test_approximate_summaries(spark, tables):
    exact = jobs.nonzero_credits(spark, tables)
    approx = {r.SEASON_TYPE: r.APPROX_PLAYERS for r in jobs.approx_distinct_credited_players(spark, tables).collect()}
    for row in exact.groupBy("SEASON_TYPE").agg(F.countDistinct("PLAYER_ID").alias("n")).collect():
        assert abs(approx[row.SEASON_TYPE] - row.n) <= 0.05 * row.n
    n = exact.count()
    shares = exact.groupBy("PLAYER_ID").count().collect()
    top = {r.PLAYER_ID for r in jobs.approx_top_credited_players(spark, tables).collect()}
    for row in shares:
        if row["count"] > 0.01 * n:
            assert row.PLAYER_ID in top
        if row["count"] < 0.005 * n:
            assert row.PLAYER_ID not in top
    scores = jobs.clutch_season_scores(spark, tables).collect()
    for row in jobs.approx_score_quantiles(spark, tables).collect():
        values = sorted(r.Adjusted_eWPA for r in scores if r.SEASON_TYPE == row.SEASON_TYPE)
        want = math.ceil(row.Q * len(values))
        slack = max(1, int(0.01 * len(values)))
        allowed = {values[i - 1] for i in range(max(1, want - slack), min(len(values), want + slack) + 1)}
        assert row.VALUE in allowed


def test_report_has_three_parts(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parts = {r.REPORT for r in jobs.clutch_report(spark, path).collect()}
    assert parts == {"event_log", "season_top10", "career_top100"}


def test_fitted_weight_scores_use_the_fitted_table(spark, tables):
    weights = models.fitted_weights(spark, tables)
    assert weights and all(abs(float(w)) <= 1 for w in weights.values())
    rows = models.season_scores_fitted_weights(spark, tables).collect()
    assert rows and {r.SEASON_TYPE for r in rows} <= {"Regular Season", "Playoffs", "Finals", "Unknown"}


def test_learned_win_chance_added_adds_up_to_the_fitted_weights(spark, tables):
    added = models.learned_win_chance_added(spark, tables).collect()
    fitted = models.fit_label_weights(spark, tables).collect()
    assert sum(r.N_CREDITS for r in added) == sum(r.N_LABELS for r in fitted) > 0
    total = sum(r.LEARNED_WPA for r in added)
    assert total == pytest.approx(sum(r.FITTED_WEIGHT * r.N_LABELS for r in fitted), abs=1e-9)
    assert all(r.PLAYER_ID is not None for r in added)


def test_model_counts_by_state_only(spark):
    """Groups per game and state would grow with the games of a task."""
    states = spark.createDataFrame([("g", 4, 0, 3, "Home")] * 3 + [("h", 4, 0, 3, "Home")], "GAME_ID string, PHASE int, TIME_BIN int, MARGIN_BIN int, POSSESSION string")
    games = spark.createDataFrame([("g", 9, 8), ("h", 7, 8)], "GAME_ID string, PTS_HOME int, PTS_AWAY int")
    table = models.WP.fit_table(states, games)
    assert [(r.N_PLAYS, r.HOME_WINS) for r in table.collect()] == [(4, 3)]
    assert "Aggregate(keys=[GAME_ID" not in table._jdf.queryExecution().executedPlan().toString()
