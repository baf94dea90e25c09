"""Play selection: season type, periods, clock, margin and the clutch filter.

The clutch selection keeps the last minutes of the last quarter and of every
overtime while the game is close. The score margin is only written on scoring
plays, so every play takes the latest margin of its game (the "filled"
margin). Filling needs the order of plays inside a game, which is the one
place where the job needs a window.

Scale: the fill runs over a narrow, de-duplicated timeline of
(GAME_ID, EVENTNUM, margin) rather than over the wide play rows. Copies of one
play collapse in the map-side partial aggregation before any shuffle, so a
play delivered many times never piles up in one task, and a window holds the
few hundred distinct plays of one game. The wide rows are cut by the clock filter first and meet the timeline
in an equi-join, where adaptive execution can split a hot key or broadcast a
small side from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.functions import situation as S
from crunchtime.sources.workspace import written

PLAY_KEY = ["GAME_ID", "EVENTNUM"]
FILLED_MARGIN = "FILLED_MARGIN"


def with_season_type(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return plays.withColumn("SEASON_TYPE", S.season_type(F.col("WEEK_OF_SEASON"), cfg))


def late_periods(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plays of the last quarter and of every overtime; a null period is dropped."""
    return plays.where(F.col("PERIOD") >= cfg.first_period)


def with_clock_seconds(plays: DataFrame) -> DataFrame:
    return plays.withColumn("SECONDS_REMAINING", S.clock_seconds(F.col("PCTIMESTRING")))


def with_late_flag(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds SECONDS_REMAINING and IS_LATE (1 to 10 seconds left; never null)."""
    seconds = S.clock_seconds(F.col("PCTIMESTRING"))
    return plays.withColumns({"SECONDS_REMAINING": seconds, "IS_LATE": S.is_late(seconds, cfg)})


def with_parsed_margin(plays: DataFrame) -> DataFrame:
    """Replaces the SCOREMARGIN text with its integer value."""
    return plays.withColumn("SCOREMARGIN", S.parse_margin(F.col("SCOREMARGIN")))


def normalize_descriptions(plays: DataFrame) -> DataFrame:
    """Missing home and visitor descriptions become empty text."""
    return plays.withColumns(
        {
            "HOMEDESCRIPTION": F.coalesce(F.col("HOMEDESCRIPTION"), F.lit("")),
            "VISITORDESCRIPTION": F.coalesce(F.col("VISITORDESCRIPTION"), F.lit("")),
        }
    )


def fill_margin(parsed: DataFrame, *keep: Column) -> DataFrame:
    """Forward-fills the margin of every distinct play of each game.

    `parsed` holds GAME_ID, EVENTNUM and _MARGIN (integer or null), with
    non-null keys; `keep` are aggregate columns taken over the copies of a
    play (such as F.max("PERIOD").alias("PERIOD")). Returns one row per
    (GAME_ID, EVENTNUM) with N_COPIES, the kept columns and _FILL, the margin
    of the latest play up to and including this one that has one; null before
    the first. Copies of a play take their largest margin.

    Copies collapse map-side, so a window holds the distinct plays of one game,
    a few hundred however many games there are."""
    distinct = parsed.groupBy(*PLAY_KEY).agg(F.max("_MARGIN").alias("_MARGIN"), F.count(F.lit(1)).alias("N_COPIES"), *keep)
    so_far = Window.partitionBy("GAME_ID").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return distinct.withColumn("_FILL", F.last("_MARGIN", ignorenulls=True).over(so_far)).drop("_MARGIN")


def margin_timeline(plays: DataFrame) -> DataFrame:
    """One row per distinct play: GAME_ID, EVENTNUM, N_COPIES, FILLED_MARGIN.

    FILLED_MARGIN is the parsed margin of the latest play of the same game, by
    EVENTNUM and including the play itself, that has one; null before the
    first. Rows sharing (GAME_ID, EVENTNUM) are copies of one play, so the
    timeline keeps one of them and counts the copies.
    """
    # A play without its key cannot be placed in a game; the join back to the
    # wide rows would drop it anyway.
    keyed = plays.where(F.col("GAME_ID").isNotNull() & F.col("EVENTNUM").isNotNull())
    parsed = keyed.select(*PLAY_KEY, S.parse_margin(F.col("SCOREMARGIN")).alias("_MARGIN"))
    return fill_margin(parsed).select(*PLAY_KEY, "N_COPIES", F.col("_FILL").alias(FILLED_MARGIN))


def repeat_copies(timeline: DataFrame) -> DataFrame:
    """Expands a one-row-per-play frame back to one row per delivered copy."""
    return timeline.withColumn("_COPY", F.explode(F.sequence(F.lit(1), F.col("N_COPIES")))).drop(
        "_COPY", "N_COPIES"
    )


def forward_fill_margin(plays: DataFrame) -> DataFrame:
    """GAME_ID, EVENTNUM and the filled SCOREMARGIN, one row per input row."""
    timeline = margin_timeline(plays)
    return repeat_copies(timeline).withColumnRenamed(FILLED_MARGIN, "SCOREMARGIN")


def close_game(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose filled margin (over all rows of the game) is within the limit."""
    timeline = margin_timeline(plays).where(F.col(FILLED_MARGIN).between(-cfg.max_margin, cfg.max_margin))
    return repeat_copies(timeline).withColumnRenamed(FILLED_MARGIN, "SCOREMARGIN")


def final_minutes(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with 0 to max_seconds left on the period clock; unreadable clocks drop."""
    return with_clock_seconds(plays).where(F.col("SECONDS_REMAINING").between(0, cfg.max_seconds))


def clutch_plays(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG, only: Column | None = None) -> DataFrame:
    """Plays of the last minutes of late periods while the game is close.

    Steps, in this order: keep late periods; fill the margin among the kept
    rows only (earlier periods never supply a margin); keep filled margins
    within the limit and clocks from 0 to max_seconds. The margin and clock
    tests come after the fill, because dropped plays still supply margins.
    Returns the input columns with SEASON_TYPE, SECONDS_REMAINING and
    SCOREMARGIN replaced by the filled integer margin; copies stay.

    `only`, when given, restricts the returned plays (for example to those
    naming one player) without changing the margins, which still come from
    every late play; the restriction reaches the Parquet scan.
    """
    late = late_periods(plays, cfg)
    close = margin_timeline(late).select(*PLAY_KEY, FILLED_MARGIN).where(
        F.col(FILLED_MARGIN).between(-cfg.max_margin, cfg.max_margin)
    )
    seconds = S.clock_seconds(F.col("PCTIMESTRING"))
    keep = seconds.between(0, cfg.max_seconds) if only is None else seconds.between(0, cfg.max_seconds) & only
    columns = [c for c in plays.columns if c != "SCOREMARGIN"]
    in_window = late.where(keep).select(
        *columns,
        seconds.alias("SECONDS_REMAINING"),
        S.season_type(F.col("WEEK_OF_SEASON"), cfg).alias("SEASON_TYPE"),
    )
    joined = in_window.join(close, PLAY_KEY, "inner")
    return joined.withColumnRenamed(FILLED_MARGIN, "SCOREMARGIN")


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per (GAME_ID, EVENTNUM). Copies are identical, so any one is kept.

    Repeated keys are found on the two key columns alone and written first, so
    that Spark knows how few they are before it plans the joins: while they fit a
    broadcast, only their wide rows are shuffled, all other rows pass through."""
    repeated = written(plays.groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("_N")).where("_N > 1").drop("_N"), "repeated-plays")
    same = [plays[c].eqNullSafe(repeated[c]) for c in PLAY_KEY]
    single = plays.join(repeated, same, "left_anti")
    return single.unionByName(plays.join(repeated, same, "left_semi").dropDuplicates(PLAY_KEY))


QUARANTINE_REASONS = ("bad_clock", "bad_margin", "unknown_week")


def quarantine_reasons(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per play and failed check, with the play's columns and REASON.

    bad_clock: the clock does not read; bad_margin: a margin text that does
    not parse; unknown_week: a null week or one outside every season band.
    """
    unknown_week = S.season_type(F.col("WEEK_OF_SEASON"), cfg) == F.lit(cfg.unknown_season)
    checks = F.array(
        F.when(S.clock_seconds(F.col("PCTIMESTRING")) == -1, F.lit("bad_clock")),
        F.when(
            F.col("SCOREMARGIN").isNotNull() & S.parse_margin(F.col("SCOREMARGIN")).isNull(),
            F.lit("bad_margin"),
        ),
        F.when(unknown_week, F.lit("unknown_week")),
    )
    return plays.withColumn("REASON", F.explode(F.array_compact(checks)))
