"""Unit cases of the clock, margin, season, fill and classifier rules."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crunchtime.config import DEFAULT_CONFIG
from crunchtime.functions import situation as S
from crunchtime.operators import classify as CL

CLOCKS = [
    ("11:45", 705), ("0:09", 9), ("5:7", 307), ("11:45:00", 705), ("2024-01-01 04:30:00", 270),
    ("2024-01-01T04:30:00", 270), ("24:00", -1), ("5:60", -1), ("0:05.4", -1), ("12:00 ", -1),
    ("--", -1), ("junk", -1), ("", -1), (None, -1),
]
MARGINS = [
    ("TIE", 0), ("+4", 4), (" 3 ", 3), ("-2", -2), ("5.0", 5), ("5.7", 5), ("-3.0", -3),
    ("tie", None), ("x", None), ("", None), (None, None), ("99999999999", None),
]
WEEKS = [(0, "Unknown"), (34, "Unknown"), (None, "Unknown"), (1, "Regular Season"), (24, "Regular Season"),
         (25, "Playoffs"), (30, "Playoffs"), (31, "Finals"), (33, "Finals"), (-1, "Unknown")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clock_margin_and_season(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        clocks = spark.createDataFrame(CLOCKS, "t string, want int")
        got = clocks.select(S.clock_seconds(F.col("t")).alias("got"), "want").collect()
        assert [r.got for r in got] == [r.want for r in got]
        margins = spark.createDataFrame(MARGINS, "t string, want int")
        got = margins.select(S.parse_margin(F.col("t")).alias("got"), "want").collect()
        assert [r.got for r in got] == [r.want for r in got]
        weeks = spark.createDataFrame(WEEKS, "w int, want string")
        got = weeks.select(S.season_type(F.col("w")).alias("got"), "want").collect()
        assert [r.got for r in got] == [r.want for r in got]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


# (home, visitor, seconds, margin, overrides, expected labels). Descriptions are made up.
CLASSIFIER_CASES = [
    ("Ada Dunk", None, 60, 0, {"EVENTMSGTYPE": None}, ["Other"]),
    ("Ada Dunk", None, 60, 0, {"EVENTMSGACTIONTYPE": None}, ["Other"]),
    ("Ada Free Throw", None, 60, 0, {"EVENTMSGACTIONTYPE": None}, ["Made Free Throw"]),
    ("Team Rebound", None, 60, 0, {"PLAYER1_NAME": None}, ["Other"]),
    ("Team Rebound", None, 60, 0, {"PLAYER1_NAME": None, "PLAYER3_NAME": "Cy"}, ["Rebound"]),
    ("Ada Turnover: Shot Clock", None, 60, 0, {}, ["Turnover", "Made 2-Point Shot"]),
    ("ada 3pt shot (di 1 ast)", None, 1, -3, {},
     ["Assist (Last 10 Seconds)", "Made 3-Point Shot (Clutch Margin)"]),
    ("Ada 3PT Shot", None, 5, -4, {}, ["Made 3-Point Shot (Last 10 Seconds)"]),
    (None, "Bo 3PT Shot", 5, 2, {}, ["Made 3-Point Shot (Last 10 Seconds)"]),
    ("MISS Ada 3PT Shot", None, 5, 3, {}, ["Missed 3-Point Shot (Clutch Margin)"]),
    ("MISS Ada 3PT Shot", None, 5, 4, {}, ["Missed 3-Point Shot"]),
    ("Ada Layup", None, 5, -2, {}, ["Made 2-Point Shot (Clutch Margin)"]),
    ("Ada Layup", None, 5, -3, {}, ["Made 2-Point Shot (Last 10 Seconds)"]),
    ("MISS Ada Layup", None, 5, 3, {}, ["Missed 2-Point Shot"]),
    ("Cy BLOCK", "MISS Bo Layup", 5, 2, {}, ["BLOCK (Last 10 Seconds)", "Missed 2-Point Shot (Clutch Margin)"]),
    ("Missick Dunk", None, 60, 0, {}, ["Missed 2-Point Shot"]),
    ("Ada Free", "Throw", 60, 0, {}, ["Other"]),
    ("Ada 3PT Shot", "Bo Layup", 60, 0, {}, ["Made 3-Point Shot"]),
    ("Ada Layup", None, 0, 0, {}, ["Made 2-Point Shot"]),
    ("Ada Layup", None, 5, None, {}, ["Made 2-Point Shot (Last 10 Seconds)"]),
]


def test_classifier_cases(spark):
    schema = T.StructType(
        [
            T.StructField("GAME_ID", T.StringType()), T.StructField("EVENTNUM", T.IntegerType()),
            T.StructField("EVENTMSGTYPE", T.IntegerType()), T.StructField("EVENTMSGACTIONTYPE", T.IntegerType()),
            T.StructField("HOMEDESCRIPTION", T.StringType()), T.StructField("VISITORDESCRIPTION", T.StringType()),
            T.StructField("SECONDS_REMAINING", T.IntegerType()), T.StructField("SCOREMARGIN", T.IntegerType()),
            T.StructField("PLAYER1_NAME", T.StringType()), T.StructField("PLAYER2_NAME", T.StringType()),
            T.StructField("PLAYER3_NAME", T.StringType()),
        ]
    )
    rows = []
    for i, (home, visitor, seconds, margin, overrides, _) in enumerate(CLASSIFIER_CASES):
        values = {"EVENTMSGTYPE": 1, "EVENTMSGACTIONTYPE": 1, "PLAYER1_NAME": "Ada", "PLAYER2_NAME": None,
                  "PLAYER3_NAME": None}
        values.update(overrides)
        rows.append(("g", i, values["EVENTMSGTYPE"], values["EVENTMSGACTIONTYPE"], home, visitor, seconds, margin,
                     values["PLAYER1_NAME"], values["PLAYER2_NAME"], values["PLAYER3_NAME"]))
    got = CL.classify_plays(spark.createDataFrame(rows, schema), DEFAULT_CONFIG).orderBy("EVENTNUM").collect()
    for row, case in zip(got, CLASSIFIER_CASES):
        assert row.EVENT_TYPES == case[-1], (case, row.EVENT_TYPES)
