"""Intermediate tables in the shared folder that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crunchtime.sources.workspace import fresh_folder


def quoted(names: list[str]) -> list[str]:
    """Column names as `select` takes them, also those with a dot."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def unused(df: DataFrame, name: str) -> str:
    """The name, lengthened until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` to a new shared folder and reads it back.

    The written table ends the lineage: losing an executor later costs a
    re-read, not a recomputation of what came before."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
