"""Groups of players of similar playing style, by weighted k-means over box scores.

Each pass over the players is one Spark aggregate that serves every number of
groups under trial; only the groups' sums reach the driver. Features lie on a
grid, so their sums are exact in any order: the same games give the same groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crunchtime.sources.workspace import written

STYLE = ("PTS", "FG3A", "FTA", "OREB", "DREB", "AST", "STL", "BLK", "TOV")
MOST_GROUPS = 8
MAX_STEPS = 1_000
GRID = 2.0**20
#: Groups have settled once nobody is this many times farther from their own
#: centre than from another.
SETTLED = 1.005

Centres = list[list[float]]


def _squares(point: str, centres: Centres) -> Column:
    """Squared distances of an array column to every centre."""
    square = lambda a, b: (a - b) * (a - b)
    return F.transform(F.lit(centres), lambda c: F.aggregate(F.zip_with(point, c, square), F.lit(0.0), lambda s, x: s + x))


def _nearest(point: str, centres: Centres) -> Column:
    """Place, from 1, of the nearest centre; the first of several."""
    squares = _squares(point, centres)
    return F.array_position(squares, F.array_min(squares)).cast("int")


def spread_out(points: DataFrame, most: int) -> Centres:
    """Up to `most` starting centres: the middle of all points (0), then again and
    again the point (X, N) whose distance times its weight N is greatest. Squared
    distances would favour light points far out, which would keep a group each."""
    width = points.select(F.max(F.size("X"))).first()[0] or 0
    centres = [[0.0] * width]
    while len(centres) < most:
        pull = F.col("N") * F.sqrt(F.array_min(_squares("X", centres)))
        next_point = points.select("X", pull.alias("PULL")).agg(F.max(F.struct("PULL", "X"))).first()[0]
        if next_point is None or next_point.PULL <= 0:
            break
        centres.append(list(next_point.X))
    return centres


def settled_groups(points: DataFrame, starts: dict[int, Centres]) -> dict[int, tuple[Centres, Centres]]:
    """(marks, centres) for every set of starting centres: a point (X, N) belongs to
    its nearest mark, and a centre is the mean of its group, weighted by N."""
    settled, moving = {}, {trial: (None, start) for trial, start in starts.items()}
    for _ in range(MAX_STEPS):
        if not moving:
            return settled
        told = []
        for trial, (marks, centres) in moving.items():
            squares = _squares("X", centres)
            own = F.lit(None).cast("double") if marks is None else F.element_at(squares, _nearest("X", marks))
            astray = F.coalesce(own > SETTLED**2 * F.array_min(squares), F.lit(True))
            told.append(F.struct(F.lit(trial).alias("TRIAL"), _nearest("X", centres).alias("PLACE"), astray.alias("ASTRAY")))
        width = len(next(iter(moving.values()))[1][0])
        sums = (F.sum(F.col("N") * F.col("X")[i]).alias(f"S{i}") for i in range(width))
        groups = points.select("N", "X", F.inline(F.array(*told))).groupBy("TRIAL", "PLACE").agg(F.sum("N").alias("N"), F.max("ASTRAY").alias("ASTRAY"), *sums)
        found = sorted(groups.collect(), key=lambda g: g.PLACE)
        for trial, (marks, centres) in list(moving.items()):
            mine = [g for g in found if g.TRIAL == trial]
            if any(g.ASTRAY for g in mine):
                # A centre without points is left out.
                moving[trial] = [centres[g.PLACE - 1] for g in mine], [[g[f"S{i}"] / g.N for i in range(width)] for g in mine]
            else:
                settled[trial] = moving.pop(trial)
    raise RuntimeError(f"groups still change after {MAX_STEPS} steps")


def _style_totals(box_scores: DataFrame) -> DataFrame:
    """Per player: games and counts of all games, and of each half of the games."""
    half = F.pmod(F.xxhash64("GAME_ID"), F.lit(2))
    parts = {"ALL": F.lit(True), "FIT": half == 0, "TEST": half == 1}
    counts = [F.sum(F.when(part, F.col(c)).otherwise(0)).alias(f"{name}_{c}") for name, part in parts.items() for c in STYLE]
    return box_scores.groupBy("PLAYER_ID").agg(*(F.count_if(part).alias(f"{name}_GAMES") for name, part in parts.items()), *counts)


def _scales(totals: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation over all players, weighted by games, of every
    feature that is not equal for all."""
    games = F.col("ALL_GAMES")
    asked = [F.sum(games).alias("GAMES")]
    for c in STYLE:
        total = F.col(f"ALL_{c}")
        square = (total * total / games).cast("decimal(38,12)")
        asked += [F.sum(total).alias(c), F.sum(square).alias(f"{c}_SQUARES"), (F.min(total / games) < F.max(total / games)).alias(f"{c}_DIFFERS")]
    told = totals.agg(*asked).first()
    scales = {}
    for c in STYLE:
        if told[f"{c}_DIFFERS"]:
            mean = told[c] / told.GAMES
            scales[c] = mean, math.sqrt(float(told[f"{c}_SQUARES"]) / told.GAMES - mean * mean)
    return scales


def player_archetypes(box_scores: DataFrame, most_groups: int = MOST_GROUPS) -> DataFrame:
    """PLAYER_ID, N_GAMES and ARCHETYPE of every player in `box_scores`.

    Players are compared by their means per game of the counts in STYLE, scaled to
    mean 0 and deviation 1. A player weighs as much as they have games. Half of the
    games choose how many groups there are, from 2 to `most_groups`: the number whose
    centres, formed on the other half, lie nearest to them. Groups are numbered
    from 1 by points per game, fewest first. Players who are all alike are one group."""
    totals = written(_style_totals(box_scores), "style-totals")
    scales = _scales(totals)
    told = totals.select("PLAYER_ID", F.col("ALL_GAMES").alias("N_GAMES"))
    if not scales:
        return told.withColumn("ARCHETYPE", F.lit(1))

    def features(part: str) -> Column:
        means = ((F.col(f"{part}_{c}") / F.col(f"{part}_GAMES") - mean) / deviation for c, (mean, deviation) in scales.items())
        return F.array(*(F.round(x * GRID) / GRID for x in means))

    fit = totals.where("FIT_GAMES > 0").select(F.col("FIT_GAMES").alias("N"), features("FIT").alias("X"))
    order = spread_out(fit, most_groups)
    trials = settled_groups(fit, {k: order[:k] for k in range(2, len(order) + 1)})
    chosen = 2
    if trials:
        both = totals.where("FIT_GAMES > 0 AND TEST_GAMES > 0").select("TEST_GAMES", features("FIT").alias("FIT"), features("TEST").alias("TEST"))
        errors = both.agg(*(
            F.sum((F.col("TEST_GAMES") * F.element_at(_squares("TEST", centres), _nearest("FIT", marks))).cast("decimal(38,9)"))
            for marks, centres in trials.values()
        )).first()
        chosen = min(zip(trials, errors), key=lambda t: (t[1] or 0, t[0]))[0]

    points = totals.select("PLAYER_ID", F.col("ALL_GAMES").alias("N"), features("ALL").alias("X"))
    marks, centres = settled_groups(points, {chosen: spread_out(points, chosen)})[chosen]
    numbered = [mark for _, mark in sorted(zip(centres, marks))]
    return points.select("PLAYER_ID", F.col("N").alias("N_GAMES"), _nearest("X", numbered).alias("ARCHETYPE"))
