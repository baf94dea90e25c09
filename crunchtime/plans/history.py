"""Every past state of the season scores, as validity intervals.

Late plays change earlier games: they add credits, and a late score changes
the margin of the plays after it, which can add, alter or remove theirs. So
each credit is known from one day to another, and a score changes only on the
days on which one of its credits begins or ends. The whole history comes from
one pass over the plays, however many days it spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.functions import situation as S
from crunchtime.operators import aggregate as A
from crunchtime.operators import classify as CL
from crunchtime.operators import credit as CR
from crunchtime.operators import situation as SI
from crunchtime.plans.incremental import utc_day
from crunchtime.plans.scoring import SEASON_SCORE_COLUMNS, as_double
from crunchtime.sources.tables import read_plays
from crunchtime.sources.workspace import fresh_folder

DECIMALS = 3


def _margins_over_time(late: DataFrame) -> DataFrame:
    """GAME_ID, EVENTNUM, SINCE, UNTIL and the margin filled from what had been
    delivered from the day SINCE up to the day before UNTIL (null: still).

    A game has one version per day that brought one of its scores, mostly a
    single one; each version fills the distinct plays of the game anew."""
    parsed = late.select(*SI.PLAY_KEY, "DAY", S.parse_margin(F.col("SCOREMARGIN")).alias("_MARGIN"))
    once = parsed.groupBy(*SI.PLAY_KEY).agg(F.max("_MARGIN").alias("_MARGIN"), F.min("DAY").alias("DAY"))
    days = once.where("_MARGIN IS NOT NULL").select("GAME_ID", F.col("DAY").alias("SINCE")).distinct()
    versions = days.withColumn("UNTIL", F.lead("SINCE").over(Window.partitionBy("GAME_ID").orderBy("SINCE")))
    so_far = Window.partitionBy("GAME_ID", "SINCE").orderBy("EVENTNUM").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("DAY") <= F.col("SINCE"), F.col("_MARGIN"))
    filled = F.last(known, ignorenulls=True).over(so_far).alias("SCOREMARGIN")
    return once.join(versions, "GAME_ID").select(*SI.PLAY_KEY, "SINCE", "UNTIL", filled)


def clutch_plays_over_time(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clutch plays as known on any day: the columns of `clutch_plays` with
    SINCE and UNTIL, the day a row began to count and the day it ceased to."""
    late = SI.late_periods(plays, cfg).withColumn("DAY", utc_day(F.col("LOADED_AT")))
    close = _margins_over_time(late).where(F.col("SCOREMARGIN").between(-cfg.max_margin, cfg.max_margin))
    timed = late.drop("SCOREMARGIN").withColumns(
        {"SECONDS_REMAINING": S.clock_seconds(F.col("PCTIMESTRING")), "SEASON_TYPE": S.season_type(F.col("WEEK_OF_SEASON"), cfg)}
    )
    joined = timed.where(F.col("SECONDS_REMAINING").between(0, cfg.max_seconds)).join(close, SI.PLAY_KEY)
    return joined.withColumn("SINCE", F.greatest("DAY", "SINCE")).where("UNTIL IS NULL OR SINCE < UNTIL").drop("DAY")


def score_history(plays: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per player, name, season type and unbroken run of days with the
    same score: the season score columns, VALID_FROM and VALID_TO (the last day;
    null while the score stands). Days are UTC dates of LOADED_AT.

    A score whose last credit goes ends its run and may begin another later.
    Credits are summed per day before they meet in a player's window."""
    credited = CR.credits(CR.weight_labels(CL.explode_labels(CL.classify_plays(clutch_plays_over_time(plays, cfg), cfg)), cfg))
    ends = F.array(*(F.struct(F.col(day).alias("DAY"), F.lit(step).alias("STEP")) for day, step in (("SINCE", 1), ("UNTIL", -1))))
    steps = credited.select(*A.SEASON_KEY, "eWPA", F.inline(ends)).where("DAY IS NOT NULL")
    changes = steps.groupBy(*A.SEASON_KEY, "DAY").agg(F.sum(F.col("eWPA") * F.col("STEP")).alias("CHANGE"), F.sum("STEP").alias("N"))

    by_day = Window.partitionBy(*A.SEASON_KEY).orderBy("DAY")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.sum("N").over(so_far) > 0, F.round(F.sum("CHANGE").over(so_far), DECIMALS))
    states = changes.select(*A.SEASON_KEY, "DAY", total.alias("Total_eWPA"))
    turns = states.withColumn("BEFORE", F.lag("Total_eWPA").over(by_day)).where(~F.col("Total_eWPA").eqNullSafe(F.col("BEFORE")))
    runs = turns.withColumn("VALID_TO", F.date_sub(F.lead("DAY").over(by_day), 1)).where("Total_eWPA IS NOT NULL")
    scored = A.importance_adjustment(runs.withColumnRenamed("DAY", "VALID_FROM"), cfg)
    return as_double(scored.select(*SEASON_SCORE_COLUMNS, "VALID_FROM", "VALID_TO"), "Total_eWPA", "Adjusted_eWPA")


def store_history(history: DataFrame, path: str) -> DataFrame:
    """Writes a history as a new Parquet table, in order of VALID_FROM, and reads
    it back. Reading an early day then skips the row groups of later ones."""
    history.repartitionByRange("VALID_FROM").sortWithinPartitions("VALID_FROM").write.parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path)


def scores_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The season scores as they were known at the end of a day."""
    when = F.lit(day)
    return history.where((F.col("VALID_FROM") <= when) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") >= when))).select(*SEASON_SCORE_COLUMNS)


def stored_score_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores the history of the season scores under `path` and returns it."""
    return store_history(score_history(read_plays(spark, data_dir)), path or fresh_folder(spark, "score-history"))
