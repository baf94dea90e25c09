"""Weights and player credit of labelled clutch plays.

Scores only need the one slot a label credits, so `credits` picks that slot's
player directly and never materialises the two zero rows per label that an
unpivot would create; `unpivot_players` is kept for the per-player event logs,
which show zero rows too. Both give the same credited rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.functions import credit as C

SLOTS = (1, 2, 3)


def weight_labels(labels: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds eWPA, the exact decimal weight of EVENT_TYPE."""
    return labels.withColumn("eWPA", C.label_weight(F.col("EVENT_TYPE"), cfg))


def attribute_credit(weighted: DataFrame) -> DataFrame:
    """Adds PLAYERn_eWPA: the weight for the credited slot, 0 for the others."""
    slot = C.credited_slot(F.col("EVENT_TYPE"))
    zero = F.lit(0).cast(C.WEIGHT_TYPE)
    return weighted.withColumns(
        {f"PLAYER{n}_eWPA": F.when(slot == n, F.col("eWPA")).otherwise(zero) for n in SLOTS}
    )


def unpivot_players(attributed: DataFrame) -> DataFrame:
    """Three rows per labelled play, one per slot: SLOT, PLAYER_ID, PLAYER_NAME,
    PLAYER_TEAM_ID and the slot's eWPA. Empty slots are kept."""
    slots = F.array(
        *[
            F.struct(
                F.lit(n).alias("SLOT"),
                F.col(f"PLAYER{n}_ID").alias("PLAYER_ID"),
                F.col(f"PLAYER{n}_NAME").alias("PLAYER_NAME"),
                F.col(f"PLAYER{n}_eWPA").alias("_SLOT_eWPA"),
            )
            for n in SLOTS
        ]
    )
    exploded = attributed.withColumn("_SLOT_ROW", F.explode(slots))
    return exploded.select(
        "*",
        F.col("_SLOT_ROW.SLOT").alias("SLOT"),
        F.col("_SLOT_ROW.PLAYER_ID").alias("PLAYER_ID"),
        F.col("_SLOT_ROW.PLAYER_NAME").alias("PLAYER_NAME"),
    ).withColumn("eWPA", F.col("_SLOT_ROW._SLOT_eWPA")).drop("_SLOT_ROW")


def credits(weighted: DataFrame, keep_zero: bool = False) -> DataFrame:
    """The credited slot rows: one row per label whose credited slot holds a
    non-null id and, unless keep_zero is set, whose weight is not zero. Adds SLOT, PLAYER_ID,
    PLAYER_NAME and PLAYER_TEAM_ID of that slot; eWPA is the label weight."""
    slot = C.credited_slot(F.col("EVENT_TYPE"))
    picked = weighted.withColumns(
        {
            "SLOT": slot,
            "PLAYER_ID": C.slot_value(slot, *[F.col(f"PLAYER{n}_ID") for n in SLOTS]),
            "PLAYER_NAME": C.slot_value(slot, *[F.col(f"PLAYER{n}_NAME") for n in SLOTS]),
        }
    )
    return picked.where(F.col("PLAYER_ID").isNotNull() & (F.lit(keep_zero) | (F.col("eWPA") != 0)))


def with_slot_team(credited: DataFrame) -> DataFrame:
    """Adds TEAM_ID, the team of the credited slot's player."""
    return credited.withColumn(
        "TEAM_ID", C.slot_value(F.col("SLOT"), *[F.col(f"PLAYER{n}_TEAM_ID") for n in SLOTS])
    )
