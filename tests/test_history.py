"""The score history equals the scores of every single day, worked out one by one."""

import datetime as dt
import os

import pytest

from crunchtime.plans import history, scoring
from crunchtime.plans.reference_sql import CLUTCH_SEASON_SCORES_SQL
from support import assert_same_rows, duck, spark_rows

FIRST = dt.date(2021, 3, 1)


def day_by_day(path):
    """The history from one scoring run per day, by SQL."""
    con = duck(path)
    con.execute("CREATE TABLE delivered AS SELECT * FROM plays WHERE PERIOD >= 4")
    first, last = con.execute("SELECT CAST(min(LOADED_AT) AS DATE), CAST(max(LOADED_AT) AS DATE) FROM delivered").fetchone()
    days = {d for (d,) in con.execute("SELECT DISTINCT CAST(LOADED_AT AS DATE) FROM delivered").fetchall()}
    open_runs, rows, scores = {}, [], {}
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        if day in days:
            con.execute(f"CREATE OR REPLACE VIEW plays AS SELECT * FROM delivered WHERE CAST(LOADED_AT AS DATE) <= DATE '{day}'")
            scores = {r[:3]: (round(r[3], 3), r[4]) for r in con.execute(CLUTCH_SEASON_SCORES_SQL).fetchall()}
        for key, (score, since) in list(open_runs.items()):
            if scores.get(key) != score:
                rows.append((*key, *score, since, day - dt.timedelta(days=1)))
                del open_runs[key]
        for key in scores.keys() - open_runs.keys():
            open_runs[key] = (scores[key], day)
    return rows + [(*key, *score, since, None) for key, (score, since) in open_runs.items()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_equals_daily_scores(spark, tables):
    path = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    plays = spark.read.parquet(os.path.join(path, "plays.parquet"))
    assert_same_rows(spark_rows(history.score_history(plays)), day_by_day(path), digits=6)


def test_stored_history_gives_back_the_scores_of_a_day(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = history.stored_score_history(spark, path, os.path.join(scratch, "history"))
    plays = spark.read.parquet(os.path.join(path, "plays.parquet"))
    last = kept.agg({"VALID_FROM": "max"}).first()[0]
    for day in (last - dt.timedelta(days=400), last):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        expected = scoring.season_scores(plays.where(plays.LOADED_AT < end))
        assert_same_rows(spark_rows(history.scores_known_on(kept, day)), spark_rows(expected))
