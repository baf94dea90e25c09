"""The clutch scoring job, composed from the operators.

    plays -> clutch plays -> labels -> one row per label -> weight
          -> credited slot -> totals per player and season type -> importance

`ClutchScoring` builds each stage lazily from a plays DataFrame; nothing runs
until the caller acts on a result. Stages share their upstream plan, so a
caller who needs several results of one input may persist `clutch_plays`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.operators import aggregate as A
from crunchtime.operators import classify as CL
from crunchtime.operators import credit as CR
from crunchtime.operators import rank as R
from crunchtime.operators import situation as SI

SEASON_SCORE_COLUMNS = ("PLAYER_ID", "PLAYER_NAME", "SEASON_TYPE", "Total_eWPA", "Adjusted_eWPA")
CAREER_COLUMNS = ("PLAYER_ID", "PLAYER_NAME", "Total_ClutchScore")


def as_double(df: DataFrame, *columns: str) -> DataFrame:
    """Reports exact decimal totals as doubles."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


@dataclass(frozen=True)
class ClutchScoring:
    """Stages of the scoring job over one plays DataFrame."""

    plays: DataFrame
    cfg: ScoringConfig = DEFAULT_CONFIG

    def clutch_plays(self) -> DataFrame:
        return SI.clutch_plays(self.plays, self.cfg)

    def classified(self) -> DataFrame:
        return CL.classify_plays(self.clutch_plays(), self.cfg)

    def labels(self) -> DataFrame:
        """One row per label of every clutch play, with its weight (decimal)."""
        return CR.weight_labels(CL.explode_labels(self.classified()), self.cfg)

    def slot_rows(self) -> DataFrame:
        """Three rows per label, one per player slot, zero credits included."""
        return CR.unpivot_players(CR.attribute_credit(self.labels()))

    def credits(self) -> DataFrame:
        """Labels whose credited slot holds a player id and whose weight is not 0."""
        return CR.credits(self.labels())

    def season_scores(self) -> DataFrame:
        """Totals per player and season type, adjusted by importance (decimals)."""
        return A.importance_adjustment(A.season_totals(self.credits()), self.cfg)

    def career_scores(self) -> DataFrame:
        return A.career_totals(self.season_scores())


def season_scores(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reported season scores: PLAYER_ID, PLAYER_NAME, SEASON_TYPE,
    Total_eWPA, Adjusted_eWPA (doubles)."""
    scores = ClutchScoring(plays, cfg).season_scores().select(*SEASON_SCORE_COLUMNS)
    return as_double(scores, "Total_eWPA", "Adjusted_eWPA")


def season_leaderboard(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, k: int = R.SEASON_BOARD_SIZE):
    board = R.season_leaderboard(ClutchScoring(plays, cfg).season_scores(), k)
    return as_double(board.select(*SEASON_SCORE_COLUMNS), "Total_eWPA", "Adjusted_eWPA")


def career_leaderboard(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, k: int = R.CAREER_BOARD_SIZE):
    named = A.named_players(ClutchScoring(plays, cfg).career_scores())
    return as_double(R.career_leaderboard(named, k).select(*CAREER_COLUMNS), "Total_ClutchScore")


def player_event_log(
    plays: DataFrame, player_name: str, cfg: ScoringConfig = DEFAULT_CONFIG, k: int = R.EVENT_LOG_SIZE
) -> DataFrame:
    """Up to k labelled clutch slot rows of one player name, zero credits
    included. Only plays naming the player in some slot can yield its rows, so
    those are selected before the join with the margin timeline; the filter
    reaches the Parquet scan. The timeline itself still reads every late play,
    since other plays supply the margins."""
    name = F.lit(player_name)
    involved = (F.col("PLAYER1_NAME") == name) | (F.col("PLAYER2_NAME") == name) | (F.col("PLAYER3_NAME") == name)
    clutch = SI.clutch_plays(plays, cfg, only=involved)
    labels = CR.weight_labels(CL.explode_labels(CL.classify_plays(clutch, cfg)), cfg)
    rows = CR.unpivot_players(CR.attribute_credit(labels))
    return as_double(R.player_event_log(rows, player_name, k), "eWPA")
