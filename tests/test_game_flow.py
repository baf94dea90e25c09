"""Runs, leads, pace, assists, recurring orders and cubes: by SQL and by hand."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from crunchtime.operators import assist_network, sequences
from crunchtime.plans import game_flow_sql as S
from crunchtime.plans import league
from crunchtime.plans.reference_sql import EXPLODE_LABELS_SQL
from crunchtime.sources.workspace import written
from support import assert_same_rows, duck, spark_rows, sql_rows

JOBS = {
    "scoring_runs": S.SCORING_RUNS_SQL, "lead_survival": S.LEAD_SURVIVAL_SQL, "rolling_pace": S.ROLLING_PACE_SQL,
    "score_cube": S.SCORE_CUBE_SQL, "reconcile_games": S.RECONCILE_GAMES_SQL,
}


def folder(tables):
    return os.path.join(os.environ["TEST_DATA_DIR"], tables)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    rows = spark_rows(getattr(league, name)(spark, folder(tables)))
    assert rows
    assert_same_rows(rows, sql_rows(duck(folder(tables)), JOBS[name]))


def ranks_by_hand(shots, damping=0.85):
    people = sorted({p for pair in shots for p in pair})
    index = {p: i for i, p in enumerate(people)}
    given = np.zeros((len(people), len(people)))
    for (scorer, passer), n in shots.items():
        given[index[passer], index[scorer]] += n
    given[:, given.sum(0) == 0] = 1
    ranks = np.linalg.solve(np.eye(len(people)) - damping * given / given.sum(0), np.full(len(people), (1 - damping) / len(people)))
    return dict(zip(people, ranks))


def test_assist_ranks_with_a_dead_end(spark):
    shots = {(1, 2): 3, (1, 3): 1, (2, 3): 2, (3, 1): 1, (5, 4): 1}  # 4 never scores
    rows = [(scorer, passer, n / sum(m for (s, _), m in shots.items() if s == scorer)) for (scorer, passer), n in shots.items()]
    found = {r.ID: r.RANK for r in assist_network.network_rank(spark.createDataFrame(rows, "GIVER long, TAKER long, SHARE double")).collect()}
    assert found == pytest.approx(ranks_by_hand(shots), abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_assist_ranks_equal_a_dense_solution(spark, tables):
    shots = {(a, b): n for a, b, n in sql_rows(duck(folder(tables)), """
        SELECT PLAYER1_ID, PLAYER2_ID, count(DISTINCT (GAME_ID, EVENTNUM)) FROM plays
        WHERE EVENTMSGTYPE = 1 AND PLAYER1_ID <> PLAYER2_ID AND PLAYER1_ID IN (SELECT PERSON_ID FROM players)
          AND PLAYER2_ID IN (SELECT PERSON_ID FROM players) GROUP BY ALL""")}
    assists = Counter()
    for (_, passer), n in shots.items():
        assists[passer] += n
    found = league.assist_network_rank(spark, folder(tables)).collect()
    assert {r.PLAYER_ID: r.RANK for r in found} == pytest.approx(ranks_by_hand(shots), abs=1e-8)
    assert all(r.ASSISTS == assists[r.PLAYER_ID] for r in found)


def sequences_by_hand(labels, least, longest=60):
    """Counts every order of labels at neighbouring plays by walking from each play."""
    plays = defaultdict(lambda: defaultdict(set))
    for game, period, event, label in labels:
        if label != "Other":
            plays[game, period][event].add(label)
    least = max(2, -(-len({g for g, _ in plays}) * least // 100))
    found, standing = {}, {(g, p, i, (x,)) for (g, p), events in plays.items() for i, e in enumerate(sorted(events)) for x in events[e]}
    order = {key: sorted(events) for key, events in plays.items()}
    for _ in range(longest):
        times = Counter(s for *_, s in standing)
        games = {s: len({g for g, _, _, t in standing if t == s}) for s in times} if len(times) < 200 else None
        if games is None:
            seen = defaultdict(set)
            for g, _, _, s in standing:
                seen[s].add(g)
            games = {s: len(g) for s, g in seen.items()}
        kept = {s for s, n in games.items() if n >= least}
        found |= {s: (games[s], times[s]) for s in kept if len(s) > 1}
        standing = {
            (g, p, i, (*s, x)) for g, p, i, s in standing if s in kept and i + len(s) < len(order[g, p]) for x in plays[g, p][order[g, p][i + len(s)]]
        }
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sequences_equal_full_enumeration(spark, tables):
    labels = sql_rows(duck(folder(tables)), f"""
        SELECT DISTINCT l.GAME_ID, p.PERIOD, l.EVENTNUM, l.EVENT_TYPE FROM ({EXPLODE_LABELS_SQL}) l
        JOIN (SELECT DISTINCT GAME_ID, EVENTNUM, PERIOD FROM plays) p USING (GAME_ID, EVENTNUM)""")
    found = {tuple(r.SEQUENCE): (r.N_GAMES, r.N_TIMES) for r in league.clutch_sequences(spark, folder(tables)).collect()}
    assert found == sequences_by_hand(labels, 5)
    assert max(map(len, found)) > 2


def test_sequences_of_any_length_and_none(spark):
    kind = "GAME_ID string, PERIOD int, EVENTNUM int, EVENT_TYPE string"
    rows = [(g, 4, 10 * e, "A" if e % 2 else "B") for g in "xy" for e in range(12)] + [("x", 4, 15, "Other"), ("x", 4, 10, "A")]
    found = {tuple(r.SEQUENCE): (r.N_GAMES, r.N_TIMES) for r in sequences.recurring_sequences(spark.createDataFrame(rows, kind)).collect()}
    assert found[tuple("BA" * 6)] == (2, 2) and found["A", "B"] == (2, 10) and len(found) == 21
    assert sequences.recurring_sequences(spark.createDataFrame(rows[:12], kind)).count() == 0
    assert sequences.recurring_sequences(spark.createDataFrame([], kind)).count() == 0


def test_sequences_are_not_sent_whole_to_every_task(spark, monkeypatch):
    """Small files can hold rows that take a hundred times their room in memory."""
    plans = []
    monkeypatch.setattr(sequences, "written", lambda df, purpose: plans.append((purpose, df._jdf.queryExecution().executedPlan().toString())) or written(df, purpose))
    rows = [(f"g{g}", 4, n, label) for g in range(3) for n, label in enumerate("ABC")]
    assert sequences.recurring_sequences(spark.createDataFrame(rows, "GAME_ID string, PERIOD int, EVENTNUM int, EVENT_TYPE string")).count() == 3
    longer = [plan for purpose, plan in plans if purpose == "sequences"]
    assert longer and all("SortMergeJoin" in plan and "Inner, Build" not in plan for plan in longer)
