"""Season scores and clutch plays kept current from a stream of play files.

Plays land as Parquet files in a folder. A Structured Streaming query reads
new files in arrival order and hands each micro-batch to a ScoreStore, which
re-scores the games the batch touches and publishes the season-score table
after every batch. The query's checkpoint records which files each batch
read; after a stop or a crash the query resumes with the next batch, and a
batch that was cut short is replayed with the same files and the same key,
which rewrites the same output folders. So rows are neither lost nor counted
twice, and rows that arrive days late still update their game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crunchtime.config import DEFAULT_CONFIG, ScoringConfig
from crunchtime.schema import PLAYS_SCHEMA
from crunchtime.streaming.store import GAME_BUCKETS, ScoreStore

BATCH_KEY_WIDTH = 12


def batch_key(batch_id: int) -> str:
    return str(batch_id).zfill(BATCH_KEY_WIDTH)


def read_play_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of plays from Parquet files appearing in `landing_dir`."""
    reader = spark.readStream.schema(PLAYS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_scoring_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_dir: str,
    cfg: ScoringConfig = DEFAULT_CONFIG,
    files_per_batch: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    keep_clutch_plays: bool = True,
    game_buckets: int = GAME_BUCKETS,
) -> StreamingQuery:
    """Starts the query that merges each micro-batch into the store.

    available_now processes what has landed, in several batches when
    files_per_batch is set, and then stops; otherwise the query runs until
    stopped, triggered every `processing_time` when given. `game_buckets`
    must stay the same for the life of a store (see ScoreStore).
    """
    store = ScoreStore(spark, store_root, cfg, keep_clutch_plays=keep_clutch_plays, game_buckets=game_buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        store.land(batch, key)
        store.apply_batch(key)

    writer = (
        read_play_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
