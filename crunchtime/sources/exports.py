"""Parquet exports: per-player event logs and quarantined plays.

The event logs are partitioned by PLAYER_ID on disk. Before writing, rows are
rebalanced by PLAYER_ID: adaptive execution packs the players with few rows
into common tasks and splits one with many over as many tasks as their size
asks for, so a player who appears in a large share of all plays is never
written by one task. Files are capped in size by record count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_LOG_COLUMNS = (
    "GAME_ID",
    "EVENTNUM",
    "SLOT",
    "SEASON_TYPE",
    "PLAYER_ID",
    "PLAYER_NAME",
    "eWPA",
    "EVENT_TYPE",
    "HOMEDESCRIPTION",
    "VISITORDESCRIPTION",
    "SECONDS_REMAINING",
    "SCOREMARGIN",
)

MAX_RECORDS_PER_FILE = 1_000_000


def write_event_logs(rows: DataFrame, path: str) -> None:
    """Writes slot rows into `path`, one sub-folder per PLAYER_ID, replacing
    earlier output."""
    (
        rows.select(*EVENT_LOG_COLUMNS)
        .hint("rebalance", "PLAYER_ID")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("PLAYER_ID")
        .parquet(path)
    )


EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("GAME_ID", T.StringType()),
        T.StructField("EVENTNUM", T.IntegerType()),
        T.StructField("SLOT", T.IntegerType()),
        T.StructField("SEASON_TYPE", T.StringType()),
        T.StructField("PLAYER_NAME", T.StringType()),
        T.StructField("eWPA", T.DoubleType()),
        T.StructField("EVENT_TYPE", T.StringType()),
        T.StructField("HOMEDESCRIPTION", T.StringType()),
        T.StructField("VISITORDESCRIPTION", T.StringType()),
        T.StructField("SECONDS_REMAINING", T.IntegerType()),
        T.StructField("SCOREMARGIN", T.IntegerType()),
        T.StructField("PLAYER_ID", T.LongType()),
    ]
)


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Event logs read back, with PLAYER_ID restored from the folder names as
    a bigint."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(path).select(*EVENT_LOG_COLUMNS)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Writes quarantined plays (all play columns and REASON), partitioned by
    REASON, replacing earlier output."""
    rows.write.mode("overwrite").partitionBy("REASON").parquet(path)


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Quarantined plays read back; `schema` is that of the rows written, so a
    feed without faults gives an empty table."""
    return spark.read.schema(schema).parquet(path)
