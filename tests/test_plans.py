"""Plan shape of the scoring job: pushed filters, pruned columns, no Python."""

import os

from crunchtime.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_stays_in_the_jvm_and_pushes_the_period_filter(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.clutch_season_scores(spark, path))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(PERIOD,4)" in plan
    assert "NEUTRALDESCRIPTION" not in plan and "LOADED_AT" not in plan


def test_event_log_pushes_the_name_filter_to_the_scan(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.player_event_log(spark, path))
    assert "EqualTo(PLAYER1_NAME,Dariel Voskuilen)" in plan


def test_aggregates_of_the_margin_fill_stay_hash_based(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.clutch_season_scores(spark, path))
    assert "SortAggregate" not in plan and plan.count("Window [") == 1
