"""Keyed tables that newly recorded rows are merged into.

A table holds changes: each batch adds only its own rows, and readers take the latest row per
key. Keeping the greatest version makes this independent of the order of arrival, so a batch
repeated after a failure, late rows and repeated rows all leave the same table. Changes are
merged for good once a partition consists of many of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.versions import latest_rows
from ..sources.versioned import VersionedTable

# Buckets of a keyed table, the units in which its changes are merged: about one per 0.5-1 GB.
DEFAULT_BUCKETS = 16


def table_glob(base_dir: str, name: str) -> str:
    """A glob naming the data set of table `name` under `base_dir`, file or folder.

    File stream sources list folders or globs; the glob also matches a single file.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream until every available row was processed, then stop.

    Progress lives in `checkpoint`, so calling this again later continues from where
    the previous run stopped.
    """
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class KeyedTable:
    """A table at `path` with one row per key: the one with the greatest `version`.

    Without a version column, later changes replace earlier ones, and keys can be removed.
    """

    BUCKET, CHANGE, GONE = "_bucket", "_change", "_gone"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 version: str | None = None, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.schema, self.keys, self.buckets = spark, schema, list(keys), buckets
        self.order = version or self.CHANGE
        extra = [] if version else [T.StructField(self.CHANGE, T.LongType()), T.StructField(self.GONE, T.BooleanType())]
        full = T.StructType([*schema.fields, *extra, T.StructField(self.BUCKET, T.IntegerType())])
        self.table = VersionedTable(spark, path, full, self.BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_rows(rows, self.keys, self.order)

    def _present(self, rows: DataFrame) -> DataFrame:
        rows = self._merged(rows)
        rows = rows.where(~F.col(self.GONE)) if self.order == self.CHANGE else rows
        return rows.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self._present(self.table.read())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows of `keys` (key columns, any number of times), from the buckets they fall in."""
        # At most `buckets` values reach the driver.
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        return self._present(self.table.read(touched).join(keys.select(*self.keys), self.keys, "left_semi"))

    def _add(self, rows: DataFrame) -> None:
        # One file per bucket, or several where a bucket is too much for one task.
        self.table.add(rows.withColumn(self.BUCKET, self._bucket()).hint("rebalance", self.BUCKET))
        self.table.compact(self._merged)

    def merge_latest(self, batch: DataFrame) -> None:
        """Add versions of rows; per key the greatest one counts."""
        self._add(self._merged(batch.select(*self.schema.fieldNames())))

    def replace_keys(self, rows: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Upsert whole rows by key; keys in `removed_keys` (key columns only) are deleted."""
        rows = rows.select(*self.schema.fieldNames()).withColumn(self.GONE, F.lit(False))
        if removed_keys is not None:
            gone = removed_keys.select(*self.keys).withColumn(self.GONE, F.lit(True))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        self._add(rows.withColumn(self.CHANGE, F.lit(self.table.version().number + 1).cast("long")))


class DayTable:
    """Rows with the greatest `version` per key, partitioned by the day that `day_of` falls on.

    All rows of a few days can be read without looking at the rest. When a new version moves a
    row to another day, it is filed under both: a reader of the day that the row left finds
    there that it has gone.
    """

    DAY = "_day"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 version: str, day_of: str):
        self.schema, self.keys, self.version = schema, list(keys), version
        self.day = F.to_date(F.col(day_of))
        self.table = VersionedTable(spark, path, T.StructType([*schema.fields, T.StructField(self.DAY, T.DateType())]), self.DAY)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_rows(rows, [*dict.fromkeys([*self.keys, self.DAY])], self.version)

    def add(self, rows: DataFrame, left: Column | None = None) -> list[dt.date | None]:
        """Add versions of rows. `left` is an array of the days that each row may have been on before.

        Returns the days touched; None stands for rows without a day.
        """
        days = F.array(self.day) if left is None else F.array_distinct(F.concat(F.array(self.day), left))
        filed = rows.withColumn(self.DAY, F.explode(days)).select(*self.schema.fieldNames(), self.DAY)
        parts = self.table.add(self._merged(filed))
        self.table.compact(self._merged)
        names = [p.removeprefix(f"{self.DAY}=") for p in parts]
        return [dt.date.fromisoformat(n) if n[0].isdigit() else None for n in names]

    def rows_of_days(self, days: Iterable[dt.date | None]) -> DataFrame:
        """The current rows of `days`; no other day is read."""
        rows = self._merged(self.table.read(days))
        return rows.where(self.day.eqNullSafe(F.col(self.DAY))).select(*self.schema.fieldNames())

    def rows_between(self, first: dt.date, last: dt.date) -> DataFrame:
        return self.rows_of_days(first + dt.timedelta(days=i) for i in range((last - first).days + 1))
