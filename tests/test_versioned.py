"""Versioned tables: what readers see while a table is written, merged changes, stopped writes."""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier_scorecard.operators.versions import latest_rows
from courier_scorecard.sources.versioned import FOLDERS, VersionedTable
from courier_scorecard.streaming.merge import DayTable, KeyedTable

SCHEMA = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("day", T.IntegerType())])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def table(spark, scratch):
    return VersionedTable(spark, f"{scratch}/table", SCHEMA, "day")


def frame(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_readers_see_one_whole_version_while_it_is_replaced(spark, table):
    table.replace(frame(spark, (0, 1), (0, 2), (0, None)))
    seen, stop = [], threading.Event()

    def read():
        reader = VersionedTable(spark, table.path, SCHEMA, "day")  # as another process opens it
        while not stop.is_set():
            seen.append(rows(reader.read()))

    thread = threading.Thread(target=read)
    thread.start()
    for n in range(1, 6):
        # Computed from the rows that it replaces.
        table.replace(table.read().selectExpr("v + 1 as v", "day"), [1, 2])
    stop.set()
    thread.join()
    assert all(r in [[(n, 1), (n, 2), (n, None)] for n in range(6)] for r in seen)
    assert rows(table.read()) == [(5, 1), (5, 2), (5, None)]


def test_a_stopped_write_changes_nothing_and_a_second_writer_is_refused(spark, table):
    table.replace(frame(spark, (1, 1), (2, 2)))
    table.write(frame(spark, (10, 1)))  # stopped before it became a version
    assert rows(table.read()) == [(1, 1), (2, 2)] and len(table.unused_folders()) == 1
    stale = replace(table.version(), number=table.version().number + 1)
    table.replace(frame(spark, (3, 1)), [2])
    with pytest.raises(Py4JJavaError, match="already exists"):
        table.publish(stale)
    assert rows(table.read()) == [(3, 1)] and rows(table.read([2])) == []


def test_changes_are_small_and_merged_in_the_end(spark, table):
    table.replace(frame(spark, *((i, 1) for i in range(5000))))
    before = table.version().parts["day=1"]
    for n in range(FOLDERS):
        table.add(frame(spark, (-n, 1)), last=n)
    parts = table.version().parts["day=1"]
    assert parts[0] == before[0] and all(size < before[0][1] / 5 for _, size in parts[1:])
    table.compact(lambda df: df.where("v > -3"))
    merged = table.version()
    assert merged.parts["day=1"][0] == before[0] and len(merged.parts["day=1"]) == 2 and merged.notes == {"last": FOLDERS - 1}
    assert table.read().count() == 5003


def test_keyed_tables_keep_the_greatest_version_and_forget_removed_keys(spark, scratch):
    schema = T.StructType.fromDDL("k int, at int, x string")
    versions = [(1, 1, "a"), (1, 3, "c"), (2, 1, "a"), (1, 2, "b"), (2, 1, "a"), (3, None, "z")]
    table = KeyedTable(spark, f"{scratch}/latest", schema, ["k"], "at", buckets=2)
    for v in versions:
        table.merge_latest(spark.createDataFrame([v], schema))
    want = latest_rows(spark.createDataFrame(versions, schema), ["k"], "at")
    assert rows(table.read()) == rows(want)
    assert rows(table.rows_of(spark.createDataFrame([(1,), (1,), (9,)], "k int"))) == [(1, 3, "c")]
    table = KeyedTable(spark, f"{scratch}/replaced", schema, ["k"], buckets=2)
    table.replace_keys(spark.createDataFrame([(1, 9, "old"), (2, 9, "old")], schema))
    table.replace_keys(spark.createDataFrame([(1, 1, "new")], schema), spark.createDataFrame([(2,)], "k int"))
    assert rows(table.read()) == [(1, 1, "new")]


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        table = KeyedTable(spark, f"{scratch}/large", T.StructType.fromDDL("k long, at long"), ["k"], "at", buckets=1)
        table.merge_latest(spark.range(1_000_000).selectExpr("id as k", "xxhash64(id) as at").repartition(8))
    finally:
        spark.conf.set(setting, before)
    assert len(table.table.read().inputFiles()) > 1 and table.read().count() == 1_000_000


def test_a_row_that_moves_is_gone_from_the_day_it_left(spark, scratch):
    schema = T.StructType.fromDDL("k int, at int, time date")
    table = DayTable(spark, f"{scratch}/days", schema, ["k"], "at", "time")
    one, two = dt.date(2025, 3, 1), dt.date(2025, 3, 2)

    def add(*row, left=None):
        new = spark.createDataFrame([(*row, [left] if left else [])], "k int, at int, time date, was array<date>")
        return set(table.add(new, F.col("was")))

    assert add(1, 1, one) == {one} and add(2, 1, one) == {one}
    assert add(1, 2, two, left=one) == {one, two}
    assert rows(table.rows_of_days([one])) == [(2, 1, one)] and rows(table.rows_between(one, two)) == [(1, 2, two), (2, 1, one)]
    assert add(1, 3, one, left=two) == {one, two} and add(3, 1, None) == {None}
    assert rows(table.rows_of_days([two])) == [] and rows(table.rows_of_days([one, None])) == [(1, 3, one), (2, 1, one), (3, 1, None)]
