"""Play-by-play CSV input and season-score CSV output.

Feeds deliver CSV files with a header line, and files in one folder need not
share a column order or carry the same extra columns. Spark's CSV reader binds
columns by position, taking the header of one file for all, so the reader here
first reads each file's header line (one short read per file, like the footer
reads of a Parquet scan, several at a time), groups the files by header, reads each group with a
schema equal to its header, selects the needed columns by name and unions the
groups. The data itself is read by Spark in parallel, split across tasks.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crunchtime.schema import SCORING_COLUMNS

# RFC 4180 quoting; values keep their leading and trailing spaces both ways
# (Spark trims them on write unless told otherwise).
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

SCORES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("PLAYER_ID", T.LongType()),
        T.StructField("PLAYER_NAME", T.StringType()),
        T.StructField("SEASON_TYPE", T.StringType()),
        T.StructField("Total_eWPA", T.DoubleType()),
        T.StructField("Adjusted_eWPA", T.DoubleType()),
    ]
)


class MissingColumnsError(ValueError):
    """A CSV header lacks columns the scoring job needs."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def play_file_paths(spark: SparkSession, path: str) -> list[str]:
    """A path ending in '.csv' is one file; any other path is a folder whose
    files ending in '.csv' are read (not sub-folders)."""
    if path.endswith(".csv"):
        return [path]
    folder, fs = _hadoop_fs(spark, path)
    files = [
        status.getPath().toString()
        for status in fs.listStatus(folder)
        if status.isFile() and status.getPath().getName().endswith(".csv")
    ]
    return sorted(files)


def header_of(spark: SparkSession, file_path: str) -> tuple[str, ...]:
    """Column names from the first line of one CSV file."""
    jvm = spark.sparkContext._jvm
    hpath, fs = _hadoop_fs(spark, file_path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return ()
    return tuple(next(csv.reader([line.lstrip("\ufeff")])))


HEADER_READERS = 16


def headers_of(spark: SparkSession, file_paths: list[str]) -> list[tuple[str, ...]]:
    """The header of every file, in order, read by a few concurrent readers;
    each read fetches the start of one file only."""
    if len(file_paths) <= 1:
        return [header_of(spark, file_path) for file_path in file_paths]
    with ThreadPoolExecutor(max_workers=min(HEADER_READERS, len(file_paths))) as pool:
        return list(pool.map(lambda file_path: header_of(spark, file_path), file_paths))


def read_play_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The sixteen scoring columns of every data line of the CSV file or folder.

    Columns bind by header name in each file; extra columns are ignored; a
    header missing a needed column raises MissingColumnsError. Empty fields
    read as null and text keeps its case, spaces and accents. Set multi_line
    when quoted fields may hold line breaks (such files cannot be split).
    """
    files = play_file_paths(spark, path)
    needed = [name for name, _ in SCORING_COLUMNS]
    groups: dict[tuple[str, ...], list[str]] = {}
    for file_path, header in zip(files, headers_of(spark, files)):
        if not header:
            continue
        missing = [name for name in needed if name not in header]
        if missing:
            raise MissingColumnsError(f"{file_path} lacks columns {missing}")
        groups.setdefault(header, []).append(file_path)
    typed = [F.col(name).try_cast(dtype).alias(name) for name, dtype in SCORING_COLUMNS]
    parts = []
    for header, group in groups.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        frame = spark.read.csv(group, schema=schema, header=True, multiLine=multi_line, **CSV_OPTIONS)
        parts.append(frame.select(*typed))
    if not parts:
        empty = T.StructType([T.StructField(name, dtype) for name, dtype in SCORING_COLUMNS])
        return spark.createDataFrame([], empty)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_scores_csv(scores: DataFrame, path: str) -> None:
    """Writes season scores as header-less CSV files into `path`, replacing
    what the folder held. A null name is written as an empty field."""
    scores.select(*SCORES_CSV_SCHEMA.fieldNames()).write.mode("overwrite").csv(path, header=False, **CSV_OPTIONS)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Season scores read back from a folder written by write_scores_csv."""
    return spark.read.csv(path, schema=SCORES_CSV_SCHEMA, header=False, **CSV_OPTIONS)
