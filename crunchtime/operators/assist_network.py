"""Passers ranked by whom they set up, over the network of assisted shots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.operators.box_score import MADE_SHOT, listed_names
from crunchtime.operators.situation import PLAY_KEY
from crunchtime.sources.workspace import written

DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_PER_ROUND = 6
MAX_ROUNDS = 100
SLACK = 1e-14


def assisted_shots(plays: DataFrame, players: DataFrame) -> DataFrame:
    """SCORER, PASSER and SHOTS: the made shots of one listed player set up by another."""
    pair = [F.col("PLAYER1_ID").alias("SCORER"), F.col("PLAYER2_ID").alias("PASSER")]
    made = plays.where((F.col("EVENTMSGTYPE") == MADE_SHOT) & (F.col("PLAYER1_ID") != F.col("PLAYER2_ID")))
    shots = made.select(*PLAY_KEY, *pair).dropDuplicates(PLAY_KEY).groupBy("SCORER", "PASSER").agg(F.count(F.lit(1)).alias("SHOTS"))
    for role in ("SCORER", "PASSER"):
        shots = shots.join(players.select(F.col("PERSON_ID").alias(role)), role, "left_semi")
    return shots


def _mixture(products: np.ndarray) -> np.ndarray:
    """Weights, adding up to 1, that make the mixture of some changes shortest;
    `products` holds the inner products of the changes."""
    # Changes that have nearly become multiples of each other need a little slack.
    scaled = products / np.trace(products) + SLACK * np.eye(len(products))
    weights = np.linalg.solve(scaled, np.ones(len(products)))
    return weights / weights.sum()


def network_rank(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(ID, RANK) of everyone in `links` (GIVER, TAKER, SHARE), a giver's shares
    adding up to 1: the ranks add up to 1, and each is an equal part of
    1 - damping plus damping times what its givers hand on. Who gives nothing
    hands on to all alike.

    That last part only scales all ranks, so it is left out while they are worked
    out and made up for by dividing by their sum. Each step hands the ranks on
    once, by a join and a grouped sum. After a few steps, the mixture of their
    results that changes least is the next start: groups of players who never
    pass to each other would otherwise settle slowly. It ends once what a step
    changes proves every rank to be within `tolerance`."""
    steps = [f"STEP{n}" for n in range(STEPS_PER_ROUND + 1)]
    ids = links.select(F.explode(F.array("GIVER", "TAKER")).alias("ID")).distinct()
    start = F.lit(1 / (1 - damping))
    for _ in range(MAX_ROUNDS):
        state = ids.select("ID", start.alias(steps[0]))
        for last, following in zip(steps, steps[1:]):
            handed = links.join(state.select(F.col("ID").alias("GIVER"), last), "GIVER")
            taken = handed.groupBy(F.col("TAKER").alias("ID")).agg(F.sum(F.col("SHARE") * F.col(last)).alias("TAKEN"))
            state = written(state.join(taken, "ID", "left").withColumn(following, 1 + damping * F.coalesce("TAKEN", F.lit(0.0))).drop("TAKEN"), "ranks")
        changes = [F.col(b) - F.col(a) for a, b in zip(steps, steps[1:])]
        pairs = [F.sum(a * b) for a in changes for b in changes]
        whole, moved, *products = state.agg(F.sum(steps[-1]), F.sum(F.abs(changes[-1])), *pairs).first()
        if not whole or moved * damping / (1 - damping) <= tolerance * whole:
            return state.select("ID", (F.col(steps[-1]) / F.lit(whole or 1.0)).alias("RANK"))
        weights = _mixture(np.array(products).reshape(len(changes), -1))
        ids, start = state, sum(float(w) * F.col(c) for w, c in zip(weights, steps[1:]))
    raise RuntimeError(f"the ranks still move after {MAX_ROUNDS * STEPS_PER_ROUND} steps")


def assist_network_rank(plays: DataFrame, players: DataFrame) -> DataFrame:
    """PLAYER_ID, PLAYER_NAME, ASSISTS and RANK of every scorer and passer of an
    assisted shot. Scorers hand their rank on to their passers, by shots."""
    shots = written(assisted_shots(plays, players), "assisted-shots")
    totals = shots.groupBy("SCORER").agg(F.sum("SHOTS").alias("TOTAL"))
    links = shots.join(totals, "SCORER").select(F.col("SCORER").alias("GIVER"), F.col("PASSER").alias("TAKER"), (F.col("SHOTS") / F.col("TOTAL")).alias("SHARE"))
    ranks = network_rank(written(links, "assist-links")).withColumnRenamed("ID", "PLAYER_ID")
    assists = shots.groupBy(F.col("PASSER").alias("PLAYER_ID")).agg(F.sum("SHOTS").alias("ASSISTS"))
    ranked = ranks.join(assists, "PLAYER_ID", "left").join(listed_names(players), "PLAYER_ID")
    return ranked.select("PLAYER_ID", "PLAYER_NAME", F.coalesce("ASSISTS", F.lit(0)).alias("ASSISTS"), "RANK")
