"""Groups of players by playing style."""

import numpy as np
import pytest

from crunchtime.operators.archetypes import STYLE, player_archetypes
from crunchtime.plans import league
from support import tables_dir

BOX = "GAME_ID string, PLAYER_ID long, " + ", ".join(f"{c} long" for c in STYLE)


def box_scores(spark, rows):
    return spark.createDataFrame(rows, BOX)


def groups(df):
    return {r.PLAYER_ID: (r.N_GAMES, r.ARCHETYPE) for r in df.collect()}


def farthest(box, found):
    """How many times farther a player is from their own centre than from the nearest, at most."""
    ids = sorted(found)
    games = np.array([len(box[i]) for i in ids], dtype=float)
    means = np.array([np.mean(box[i], axis=0) for i in ids])
    middle = np.average(means, axis=0, weights=games)
    deviation = np.sqrt(np.average((means - middle) ** 2, axis=0, weights=games))
    scaled = ((means - middle) / np.where(deviation > 0, deviation, 1))[:, deviation > 1e-12]
    own = np.array([found[i][1] for i in ids])
    centres = {g: np.average(scaled[own == g], axis=0, weights=games[own == g]) for g in set(own)}
    away = {g: np.linalg.norm(scaled - c, axis=1) for g, c in centres.items()}
    mine = np.array([away[g][n] for n, g in enumerate(own)])
    return (mine / np.maximum(np.min(list(away.values()), axis=0), 1e-9))[mine > 1e-6].max(initial=1.0)


def test_two_styles_are_told_apart_and_a_single_game_gets_a_group(spark):
    # Made-up players: 1-4 shoot threes, 5-8 rebound and block; 9 played once.
    shooter, big = (20, 9, 3, 0, 2, 5, 1, 0, 2), (9, 0, 2, 5, 9, 1, 0, 3, 1)
    rows = [(f"g{g}", p, *(v + (g + p) % 2 for v in (shooter if p <= 4 else big))) for g in range(20) for p in range(1, 9)]
    rows.append(("g0", 9, 60, 9, 30, 0, 2, 5, 1, 0, 2))
    found = groups(player_archetypes(box_scores(spark, rows), most_groups=2))
    assert {found[p] for p in (5, 6, 7, 8)} == {(20, 1)} and {found[p] for p in (1, 2, 3, 4)} == {(20, 2)}
    assert found[9] == (1, 2)


def test_players_who_are_alike_are_one_group(spark):
    rows = [(f"g{g}", p, *range(9)) for g in range(3) for p in range(5)]
    assert set(groups(player_archetypes(box_scores(spark, rows))).values()) == {(3, 1)}
    assert player_archetypes(box_scores(spark, [])).count() == 0


def test_two_players_who_differ_are_two_groups(spark):
    rows = [("g1", 1, *[1] * 9), ("g1", 2, *[1] * 8, 2)]
    assert groups(player_archetypes(box_scores(spark, rows))) == {1: (1, 1), 2: (1, 2)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nobody_is_nearer_to_another_group_and_a_second_run_agrees(spark, tables):
    scores = league.player_box_scores(spark, tables_dir(tables))
    box = {}
    for row in scores.collect():
        box.setdefault(row.PLAYER_ID, []).append([row[c] for c in STYLE])
    found = groups(league.player_archetypes(spark, tables_dir(tables)))
    assert {p: len(rows) for p, rows in box.items()} == {p: n for p, (n, _) in found.items()}
    assert len({g for _, g in found.values()}) >= 2
    assert farthest(box, found) <= 1.01
    assert groups(player_archetypes(scores.repartition(5, "GAME_ID"))) == found
