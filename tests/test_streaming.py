"""Streaming jobs against their batch counterparts.

Source rows are split into several files written in a shuffled order, so micro-batches
see versions out of order and repeats across batches. Each stream is run on some of the
files, stopped, and resumed on the rest from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import Window
from pyspark.sql import functions as F

from courier_scorecard.operators.attendance import ticket_counts
from courier_scorecard.plans.current import VERSIONED, CurrentInputs
from courier_scorecard.plans.replay import replay
from courier_scorecard.sources.tables import load_sources
from courier_scorecard.streaming.merge import DayTable

PIECES = 4


def _split(df, folder, order_col=None):
    """Write `df` as PIECES files into `folder`: by a hash of the row, or in the order of
    `order_col` when given. Returns the file folders in arrival order."""
    if order_col:
        ranked = df.withColumn("_piece", F.ntile(PIECES).over(Window.orderBy(order_col)))
    else:
        ranked = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(PIECES)))
    paths = []
    for i in range(PIECES):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_piece") == (i + 1 if order_col else PIECES - 1 - i)).drop("_piece") \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, upto, target):
    """Copy the first `upto` pieces into the stream's source folder (one file each)."""
    for i, path in enumerate(paths[:upto]):
        spark.read.parquet(path).coalesce(1).write.mode("ignore").parquet(f"{target}/p{i}")


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_the_tables_of_a_batch_are_filed_side_by_side(spark, small, scratch, monkeypatch):
    s, all_here, add = load_sources(spark, small), threading.Barrier(len(VERSIONED), timeout=60), DayTable.add
    monkeypatch.setattr(DayTable, "add", lambda self, *args: all_here.wait() >= 0 and add(self, *args))
    assert CurrentInputs(spark, scratch).file(**{t: getattr(s, t).limit(5) for t in VERSIONED})
