"""Stretches on court and ratings, against hand-made games, SQL and a dense solver."""

import os

import numpy as np
import pytest
from crunchtime.operators.least_squares import solve_normal_equations
from crunchtime.plans import lineups as jobs
from crunchtime.plans import lineups_sql
from support import assert_same_rows, duck, spark_rows, sql_rows

HOME, AWAY = 900, 901


def listed(spark, *ids):
    return spark.createDataFrame([(i, f"Player {i}") for i in ids], "PERSON_ID long, DISPLAY_FIRST_LAST string")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, tables, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    report = os.path.join(scratch, "uneven")
    assert_same_rows(spark_rows(jobs.players_on_court(spark, path, report)), sql_rows(duck(path), lineups_sql.PLAYERS_ON_COURT_SQL))
    expected = sql_rows(duck(path), lineups_sql.UNEVEN_PERIODS_SQL)
    assert_same_rows(spark_rows(spark.read.parquet(report)), expected)
    assert_same_rows(spark_rows(jobs.uneven_periods(spark, path)), expected)


def dense_ratings(path, penalty=1000.0):
    """The ratings by one row per play and a dense solver; also the plays counted."""
    plays = sql_rows(duck(path), """
        SELECT GAME_ID, PERIOD, EVENTNUM, any_value(EVENTMSGTYPE), any_value(SCORE) FROM plays GROUP BY ALL ORDER BY GAME_ID, EVENTNUM""")
    sides = {g: (h, v) for g, h, v in sql_rows(duck(path), "SELECT GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID FROM games")}
    court = {}
    for game, period, team, player, begin, end in sql_rows(duck(path), lineups_sql.PLAYERS_ON_COURT_SQL):
        court.setdefault((game, period), []).append((team, player, begin, end))
    observed, last = [], {}
    for game, period, event, kind, score in plays:
        gain = 0
        if score:
            visitor, home = map(int, score.split(" - "))
            gain = home - visitor - last.get(game, 0)
            last[game] = home - visitor
        if game in sides and kind not in (None, 8):
            there = [(p, sides[game].index(t)) for t, p, a, b in court.get((game, period), []) if a <= event <= b and t in sides[game]]
            observed.append((gain, there))
    index = {p: i for i, p in enumerate(sorted({p for _, there in observed for p, _ in there}))}
    design, counts = np.zeros((len(observed), len(index) + 1)), np.zeros(len(index), int)
    design[:, -1] = 1
    for row, (_, there) in enumerate(observed):
        for player, away in there:
            design[row, index[player]] += -1 if away else 1
        for player in {p for p, _ in there}:
            counts[index[player]] += 1
    held = np.diag([penalty] * len(index) + [0.0])
    values = np.linalg.solve(design.T @ design + held, design.T @ np.array([g for g, _ in observed], float))
    return {p: (int(counts[i]), 100 * values[i]) for p, i in index.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ratings_equal_a_dense_solution(spark, tables):
    path = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    expected = dense_ratings(path)
    found = {r.PLAYER_ID: (r.N_PLAYS, r.RATING) for r in jobs.adjusted_plus_minus(spark, path).collect()}
    assert found.keys() == expected.keys()
    for player, (plays, rating) in expected.items():
        assert found[player][0] == plays
        assert found[player][1] == pytest.approx(rating, abs=2e-4)


def test_solver_equals_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    design = rng.integers(-1, 2, (40, 12)).astype(float)
    design[:, 11] = 0  # a term without any data or penalty
    whole, right = design.T @ design, design.T @ rng.normal(size=40)
    entries = [(str(i), str(j), float(w)) for (i, j), w in np.ndenumerate(whole) if w]
    terms = [(str(i), float(b), 0.0 if i == 11 else 2.0) for i, b in enumerate(right)]
    found = solve_normal_equations(
        spark.createDataFrame(entries, "TERM string, OTHER string, W double"), spark.createDataFrame(terms, "TERM string, B double, PENALTY double"), 1e-9
    )
    expected = np.linalg.solve(whole[:11, :11] + 2 * np.eye(11), right[:11])
    values = {int(r.TERM): r.VALUE for r in found.collect()}
    assert values.pop(11) == 0
    assert [values[i] for i in range(11)] == pytest.approx(expected, abs=1e-9)
