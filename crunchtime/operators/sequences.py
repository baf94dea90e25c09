"""Orders of labelled plays that recur in many games."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.config import OTHER_LABEL
from crunchtime.sources.workspace import written

MIN_GAMES = 2
MIN_SHARE = 0.05


def label_positions(labels: DataFrame) -> DataFrame:
    """GAME_ID, PERIOD, PLACE and EVENT_TYPE of every distinct label but 'Other';
    PLACE numbers the plays with such a label within their game and period."""
    told = labels.where(F.col("EVENT_TYPE") != OTHER_LABEL).select("GAME_ID", "PERIOD", "EVENTNUM", "EVENT_TYPE").distinct()
    place = F.dense_rank().over(Window.partitionBy("GAME_ID", "PERIOD").orderBy("EVENTNUM"))
    return told.select("GAME_ID", "PERIOD", place.alias("PLACE"), "EVENT_TYPE")


def recurring_sequences(labels: DataFrame, min_games: int = MIN_GAMES, min_share: float = MIN_SHARE) -> DataFrame:
    """SEQUENCE, N_GAMES and N_TIMES of every order of two or more labels at
    neighbouring plays found in at least `min_games` games and `min_share` of the
    games with a label.

    Lengths grow by one: a longer sequence stands only where two frequent ones
    overlap in all but their outer labels, so rare ones drop out early and no
    length is ruled out. `labels` holds GAME_ID, PERIOD, EVENTNUM and EVENT_TYPE."""
    spots = ["GAME_ID", "PERIOD", "PLACE"]
    single = written(label_positions(labels).select(*spots, F.array("EVENT_TYPE").alias("SEQUENCE")), "labels")
    least = max(min_games, math.ceil(round(min_share * single.select("GAME_ID").distinct().count(), 9)))
    found, standing = [], single
    while True:
        per_game = standing.groupBy("SEQUENCE", "GAME_ID").agg(F.count(F.lit(1)).alias("N"))
        counts = per_game.groupBy("SEQUENCE").agg(F.count(F.lit(1)).alias("N_GAMES"), F.sum("N").alias("N_TIMES"))
        frequent = written(counts.where(F.col("N_GAMES") >= least), "frequent-sequences")
        if frequent.isEmpty():
            break
        found.append(frequent)
        kept = standing.join(frequent.select("SEQUENCE"), "SEQUENCE", "left_semi")
        size = F.size("SEQUENCE")
        tail = kept.select(*spots, "SEQUENCE", F.slice("SEQUENCE", 2, size - 1).alias("SHARED"))
        head = kept.select("GAME_ID", "PERIOD", (F.col("PLACE") - 1).alias("PLACE"), F.slice("SEQUENCE", 1, size - 1).alias("SHARED"), F.element_at("SEQUENCE", -1).alias("NEXT"))
        # Written, these rows take a small part of their room in memory, so by the size
        # of its files Spark would send a whole side to every task.
        longer = tail.join(head.hint("merge"), [*spots, "SHARED"]).select(*spots, F.concat("SEQUENCE", F.array("NEXT")).alias("SEQUENCE"))
        standing = written(longer, "sequences")
    whole = found[1] if len(found) > 1 else counts.limit(0)
    for longer in found[2:]:
        whole = whole.unionByName(longer)
    return whole.select("SEQUENCE", "N_GAMES", "N_TIMES")
