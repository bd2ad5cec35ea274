"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Later steps read the files, whichever executors are lost meanwhile.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
