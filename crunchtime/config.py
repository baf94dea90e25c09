"""Scoring settings: the thresholds, label weights and importance factors.

Every number the scoring job depends on lives here, in one frozen object, so a
caller can change a threshold or a weight without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal
from types import MappingProxyType
from typing import Mapping

LATE_SUFFIX = " (Last 10 Seconds)"
CLUTCH_SUFFIX = " (Clutch Margin)"
OTHER_LABEL = "Other"

# Fixed win-probability weight of every label the classifier can produce.
# One row per base label: base weight, weight of the late form
# (" (Last 10 Seconds)") and weight of the clutch-margin form
# (" (Clutch Margin)"); None where that form does not exist.
# The clutch form of a missed two-pointer weighs 0 by default: the published
# weight table spells that key "Missed 2-point Shot (Clutch Margin)", so the
# lookup never finds it. CORRECTED_WEIGHTS below repairs that.
LABEL_WEIGHTS = (
    ("Assist", "0.012", "0.018", None),
    ("STEAL", "0.021", "0.042", None),
    ("BLOCK", "0.011", "0.022", None),
    ("Turnover", "-0.021", "-0.042", None),
    ("Rebound", "0.002", "0.004", None),
    ("Made 3-Point Shot", "0.046", "0.069", "0.100"),
    ("Missed 3-Point Shot", "-0.030", None, "-0.100"),
    ("Made 2-Point Shot", "0.022", "0.033", "0.060"),
    ("Missed 2-Point Shot", "-0.014", None, "0"),
    ("Made Free Throw", "0.005", "0.010", None),
    ("Missed Free Throw", "-0.015", "-0.030", None),
)

# The listed weight of the clutch missed two-pointer, for callers who want the
# weight table as it was meant rather than as it behaves.
CORRECTED_WEIGHTS = {"Missed 2-Point Shot (Clutch Margin)": Decimal("-0.060")}

# Player slot credited by a label, chosen by the label's first word:
# 1 = shooter, rebounder or player who lost the ball, 2 = assister or stealer,
# 3 = blocker.
SLOT_BY_PREFIX = (
    ("Made", 1),
    ("Missed", 1),
    ("Rebound", 1),
    ("Turnover", 1),
    ("Assist", 2),
    ("STEAL", 2),
    ("BLOCK", 3),
)

# Week-of-season bands (inclusive) and the season type they name.
SEASON_WEEKS = (
    ("Regular Season", 1, 24),
    ("Playoffs", 25, 30),
    ("Finals", 31, 33),
)
UNKNOWN_SEASON = "Unknown"

# Multiplier of a season total by season type; other types count once.
IMPORTANCE = (("Playoffs", "1.5"), ("Finals", "2.0"))


def _default_weights() -> Mapping[str, Decimal]:
    weights = {}
    for label, base, late, clutch in LABEL_WEIGHTS:
        weights[label] = Decimal(base)
        if late is not None:
            weights[label + LATE_SUFFIX] = Decimal(late)
        if clutch is not None:
            weights[label + CLUTCH_SUFFIX] = Decimal(clutch)
    return MappingProxyType(weights)


@dataclass(frozen=True)
class ScoringConfig:
    """Settings of the clutch scoring job.

    first_period: lowest period kept (4 is the last quarter, 5 and up overtime).
    max_margin: largest absolute filled score margin of a close game.
    max_seconds: most seconds left on the period clock for a play to count.
    late_min_seconds, late_max_seconds: clock window of a "late" play.
    weights: label -> weight; labels not in it weigh 0.
    importance: season type -> multiplier of its totals.
    side_aware: judge the made-shot clutch tier by which side shot (home side
        when the original home description is present) instead of treating
        every shot as a home shot.
    """

    first_period: int = 4
    max_margin: int = 6
    max_seconds: int = 300
    late_min_seconds: int = 1
    late_max_seconds: int = 10
    season_weeks: tuple = SEASON_WEEKS
    unknown_season: str = UNKNOWN_SEASON
    weights: Mapping[str, Decimal] = field(default_factory=_default_weights)
    importance: tuple = IMPORTANCE
    side_aware: bool = False

    def with_weights(self, overrides: Mapping[str, Decimal | str | float]) -> "ScoringConfig":
        """A copy with some label weights replaced or added."""
        merged = dict(self.weights)
        for label, value in overrides.items():
            merged[label] = Decimal(str(value))
        return replace(self, weights=MappingProxyType(merged))

    def with_options(self, **changes) -> "ScoringConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ScoringConfig()
