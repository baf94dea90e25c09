"""The home side's current chance of winning, kept while plays arrive.

A streaming aggregation keeps, per game, the set of its distinct plays as a
few numbers each: a few hundred entries however often a play is delivered. A
late play joins the set and so changes the margin and possession of the plays
after it; without a watermark nothing is dropped for being late. After every
micro-batch the games that changed are published to a folder of their own. The
checkpoint holds the state and the files read, so a stopped stream goes on
where it was, and a batch that is run again replaces its folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crunchtime.functions.situation import clock_seconds, parse_margin
from crunchtime.operators import win_probability as WP
from crunchtime.operators.possession import UNKNOWN, decided_side
from crunchtime.streaming.feed import batch_key, read_play_stream

CHANCE_SCHEMA = (
    "GAME_ID string, EVENTNUM int, PERIOD int, SECONDS_REMAINING int, SCOREMARGIN int, POSSESSION string, WIN_CHANCE double"
)


def latest_states(plays: DataFrame) -> DataFrame:
    """Per game, the situation at its last play with a period and a readable
    clock; games without one give no row. Works on a table or a stream."""
    play = F.struct(
        "EVENTNUM", "PERIOD", clock_seconds(F.col("PCTIMESTRING")).alias("SECONDS"),
        parse_margin(F.col("SCOREMARGIN")).alias("MARGIN"), decided_side().alias("SIDE"),
    )
    games = plays.groupBy("GAME_ID").agg(F.collect_set(play).alias("PLAYS"))
    timed = F.filter("PLAYS", lambda p: p.PERIOD.isNotNull() & (p.SECONDS >= 0))
    last = games.withColumn("LAST", F.array_max(timed)).where(F.col("LAST").isNotNull())
    so_far = F.filter("PLAYS", lambda p: p.EVENTNUM <= F.col("LAST.EVENTNUM"))
    scored = F.array_max(F.filter(so_far, lambda p: p.MARGIN.isNotNull()))
    decided = F.array_max(F.filter(so_far, lambda p: p.SIDE.isNotNull() & (p.PERIOD == F.col("LAST.PERIOD"))))
    return last.select(
        "GAME_ID",
        "LAST.EVENTNUM",
        "LAST.PERIOD",
        F.col("LAST.SECONDS").alias("SECONDS_REMAINING"),
        scored.MARGIN.alias("SCOREMARGIN"),
        F.coalesce(decided.SIDE, F.lit(UNKNOWN)).alias("POSSESSION"),
    )


def with_win_chance(states: DataFrame, table: DataFrame) -> DataFrame:
    """Adds WIN_CHANCE, the learned table's value for the state."""
    binned = states.withColumns(
        {
            "PHASE": WP.phase(F.col("PERIOD")),
            "TIME_BIN": WP.time_bin(F.col("SECONDS_REMAINING")),
            "MARGIN_BIN": WP.margin_bin(F.coalesce("SCOREMARGIN", F.lit(0))),
        }
    )
    return WP.predict(binned, table, out="WIN_CHANCE").select(*states.columns, "WIN_CHANCE")


def start_win_chance_stream(
    spark: SparkSession,
    landing_dir: str,
    table: DataFrame,
    games: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the query that publishes the chances of the listed games after
    each micro-batch. `table` is a learned win-probability table."""
    listed = games.select("GAME_ID")

    def publish(changed: DataFrame, batch_id: int) -> None:
        chances = with_win_chance(changed.join(listed, "GAME_ID", "left_semi"), table)
        chances.write.mode("overwrite").parquet(posixpath.join(out_dir, f"BATCH={batch_key(batch_id)}"))

    writer = (
        latest_states(read_play_stream(spark, landing_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_win_chances(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published chances: for each game, those of the latest batch that changed it."""
    published = spark.read.schema(f"{CHANCE_SCHEMA}, BATCH string").parquet(out_dir)
    columns = [c for c in published.columns if c not in ("GAME_ID", "BATCH")]
    latest = published.groupBy("GAME_ID").agg(F.max_by(F.struct(*columns), "BATCH").alias("NOW"))
    return latest.select("GAME_ID", "NOW.*")
