"""CSV ingest and export, event-log folders and the quarantine."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from crunchtime.plans import jobs
from crunchtime.sources import exports
from support import assert_same_rows, spark_rows


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(header)
        for row in rows:
            writer.writerow(["" if v is None else v for v in row])


def test_event_logs_split_by_player(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "logs")
    first_count = jobs.event_logs_by_player(spark, path, out).count()
    again = jobs.event_logs_by_player(spark, path, out)
    assert again.count() == first_count
    assert any(name.startswith("PLAYER_ID=") for name in os.listdir(out))
    # The first hundred rows of a name, in play order, are that name's event log.

    name = "Dariel Voskuilen"
    log = (
        again.where(F.col("PLAYER_NAME") == name)
        .orderBy("GAME_ID", "EVENTNUM", "EVENT_TYPE", "SLOT")
        .limit(100)
        .select(*exports.EVENT_LOG_COLUMNS[3:4], "PLAYER_ID", "PLAYER_NAME", "eWPA", "EVENT_TYPE",
                "HOMEDESCRIPTION", "VISITORDESCRIPTION", "SECONDS_REMAINING", "SCOREMARGIN")
    )
    assert_same_rows(spark_rows(log), spark_rows(jobs.player_event_log(spark, path, name)))


def test_quarantine_is_written(spark, scratch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch, "quarantine")
    rows = jobs.validate_plays(spark, path, out).collect()
    assert {r.REASON for r in rows} <= {"bad_clock", "bad_margin", "unknown_week"}
    assert os.path.isdir(out)


def test_a_player_with_most_rows_is_written_by_several_tasks(spark, scratch):
    """Made-up slot rows, nine tenths of them of one player."""
    player = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(77))
    values = {"PLAYER_ID": player, "GAME_ID": F.sha2(F.col("id").cast("string"), 256), "EVENTNUM": F.lit(1)}
    fields = {f.name: f.dataType for f in exports.EVENT_LOG_SCHEMA}
    rows = spark.range(0, 40_000, 1, 8).select(*(values.get(c, F.lit(None)).cast(fields[c]).alias(c) for c in exports.EVENT_LOG_COLUMNS))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        exports.write_event_logs(rows.where("PLAYER_ID % 1000 = 0 OR PLAYER_ID = 77"), scratch)
    finally:
        spark.conf.set(setting, before)
    assert exports.read_event_logs(spark, scratch).where("PLAYER_ID = 77").count() == 36_000
    assert len([n for n in os.listdir(os.path.join(scratch, "PLAYER_ID=77")) if n.endswith(".parquet")]) > 1
    assert len([n for n in os.listdir(os.path.join(scratch, "PLAYER_ID=1000")) if n.endswith(".parquet")]) == 1
