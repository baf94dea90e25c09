"""Play classification: keyword flags, label rules and the label list of a play."""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.functions import keywords as K
from crunchtime.functions import labels as L
from crunchtime.functions.situation import is_late

def keyword_flags(plays: DataFrame, flags=None) -> DataFrame:
    """Adds the requested IS_* keyword flags (all nine by default)."""
    home, visitor = F.upper(F.col("HOMEDESCRIPTION")), F.upper(F.col("VISITORDESCRIPTION"))
    names = list(K.FLAG_TESTS) if flags is None else list(flags)
    return plays.withColumns({name: K.FLAG_TESTS[name](home, visitor) for name in names})


@functools.lru_cache(maxsize=16)
def _classifier_columns(gateway: object, side_aware: bool, late_min: int, late_max: int):
    """The flag columns and the found-labels column, built once per JVM and
    rule variant: the classifier has a few hundred expression nodes, and
    building them through the Python-to-JVM bridge dominates the planning of
    small incremental batches. Columns only name their inputs, so one copy
    serves every DataFrame."""
    flags = L.keyword_flag_columns(F.col("HOMEDESCRIPTION"), F.col("VISITORDESCRIPTION"))
    cfg = ScoringConfig(late_min_seconds=late_min, late_max_seconds=late_max)
    found = L.found_labels(play_columns(cfg), side_aware).alias("_FOUND")
    return flags, found


def _cached_classifier(cfg: ScoringConfig):
    return _classifier_columns(SparkContext._gateway, cfg.side_aware, cfg.late_min_seconds, cfg.late_max_seconds)


def with_keyword_flags(plays: DataFrame) -> DataFrame:
    """Adds the label rules' keyword flag columns, one search per keyword."""
    return plays.withColumns(_cached_classifier(DEFAULT_CONFIG)[0])


def play_columns(cfg: ScoringConfig = DEFAULT_CONFIG) -> L.PlayColumns:
    """Label-rule inputs of a clutch play frame that carries the keyword flags."""
    return L.PlayColumns.from_flag_columns(
        msg_type=F.col("EVENTMSGTYPE"),
        action_type=F.col("EVENTMSGACTIONTYPE"),
        home_raw=F.col("HOMEDESCRIPTION"),
        late=is_late(F.col("SECONDS_REMAINING"), cfg),
        margin=F.col("SCOREMARGIN"),
        name1=F.col("PLAYER1_NAME"),
        name2=F.col("PLAYER2_NAME"),
        name3=F.col("PLAYER3_NAME"),
    )


# Label rule name -> builder; each builder takes the rule inputs and the config.
LABEL_RULES = {
    "assists": lambda p, cfg: L.label_assist(p),
    "steals": lambda p, cfg: L.label_steal(p),
    "blocks": lambda p, cfg: L.label_block(p),
    "turnovers": lambda p, cfg: L.label_turnover(p),
    "rebounds": lambda p, cfg: L.label_rebound(p),
    "three_pointers": lambda p, cfg: L.label_three_pointer(p, cfg.side_aware),
    "two_pointers": lambda p, cfg: L.label_two_pointer(p, cfg.side_aware),
    "free_throws": lambda p, cfg: L.label_free_throw(p),
}


def with_label(clutch: DataFrame, rule: str, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds LABEL from one rule (null when it does not fire)."""
    label = LABEL_RULES[rule](play_columns(cfg), cfg).alias("LABEL")
    return with_keyword_flags(clutch).select(*clutch.columns, label)


def classify_plays(clutch: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds EVENT_TYPES, the ordered labels of each clutch play, and replaces
    missing descriptions by empty text afterwards (the side-aware shot rule
    reads the description as delivered)."""
    flags, found_column = _cached_classifier(cfg)
    found = clutch.withColumns(flags).select(*clutch.columns, found_column)
    normalized = {
        "HOMEDESCRIPTION": F.coalesce(F.col("HOMEDESCRIPTION"), F.lit("")).alias("HOMEDESCRIPTION"),
        "VISITORDESCRIPTION": F.coalesce(F.col("VISITORDESCRIPTION"), F.lit("")).alias("VISITORDESCRIPTION"),
    }
    columns = [normalized.get(name, F.col(name)) for name in clutch.columns]
    return found.select(*columns, L.or_other(F.col("_FOUND")).alias("EVENT_TYPES"))


def explode_labels(classified: DataFrame) -> DataFrame:
    """One row per label; every play has at least one ('Other').

    The label list is never empty, so the outer form gives the same rows; it
    keeps the optimizer from inferring a redundant non-empty-list filter and
    pushing the whole classifier into the join below it a second time."""
    return classified.withColumn("EVENT_TYPE", F.explode_outer(F.col("EVENT_TYPES"))).drop("EVENT_TYPES")
