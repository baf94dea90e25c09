"""Column builders for the game situation of a play: season type, clock and margin.

All are plain Spark expressions, so they stay inside whole-stage code
generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig

# A clock is read as a time of day H:M. H is 0-23 with one or two digits and
# starts the text or follows a space or 'T'; M is 0-59 with one or two digits
# and ends the text or is followed by a colon. So '11:45', '11:45:00' and
# '2024-01-01 04:30:00' read, while '24:00', '5:60' and '0:05.4' do not.
CLOCK_PATTERN = r"(?:^|[ T])([01]?[0-9]|2[0-3]):([0-5]?[0-9])(?::|\z)"

# A score margin is an optional sign and digits, optionally with a fraction
# that is dropped, surrounded by optional white space.
MARGIN_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*\z"

TIE = "TIE"


def season_type(week: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Season type named by the week of the season; 'Unknown' outside every band."""
    expr = None
    for name, low, high in cfg.season_weeks:
        hit = week.between(low, high)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit(cfg.unknown_season))


def clock_seconds(text: Column) -> Column:
    """Seconds left in the period from the clock text, -1 when unreadable."""
    minutes = F.regexp_extract(text, CLOCK_PATTERN, 1)
    seconds = F.regexp_extract(text, CLOCK_PATTERN, 2)
    value = minutes.cast("int") * 60 + seconds.cast("int")
    return F.when(minutes != "", value).otherwise(F.lit(-1)).cast("int")


def parse_margin(text: Column) -> Column:
    """Home-minus-visitor margin as an int: exactly 'TIE' is 0, numbers keep
    their integer part, anything else is null."""
    digits = F.regexp_extract(text, MARGIN_PATTERN, 1)
    number = F.when(digits != "", digits.try_cast("int"))
    return F.when(text == F.lit(TIE), F.lit(0)).otherwise(number).cast("int")


def is_late(seconds: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """True when the clock shows between the late-window bounds; never null."""
    return F.coalesce(seconds.between(cfg.late_min_seconds, cfg.late_max_seconds), F.lit(False))


def importance_factor(season: Column, cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Multiplier of a season total by its season type, as an exact decimal."""
    expr = None
    for name, factor in cfg.importance:
        hit = season == F.lit(name)
        value = F.lit(factor).cast("decimal(4,2)")
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    one = F.lit("1").cast("decimal(4,2)")
    return one if expr is None else expr.otherwise(one)
