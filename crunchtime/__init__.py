"""Clutch scoring of basketball play-by-play on Spark.

Selects the final minutes of close games, labels each play from its text,
credits a fixed win-probability weight to the responsible player and totals
the credit per player and season type.
"""

from crunchtime.config import CORRECTED_WEIGHTS, DEFAULT_CONFIG, ScoringConfig

__all__ = ["CORRECTED_WEIGHTS", "DEFAULT_CONFIG", "ScoringConfig"]
