"""The stored ratings table: Parquet partitioned by date, keyed by (rider_id, date).

A daily run reads one partition (the state day) and rewrites at most two (the state
day, for riders it carries, and the rated day). Its rows and the note that the day is
completed become visible together, as one new version of the table: readers see a run
whole or not at all, and a run that stopped half-way is simply done again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RATING_COLUMNS, STORED_RATING_SCHEMA
from .files import hadoop_path
from .versioned import VersionedTable

KEY = ["rider_id", "date"]
_COMPLETED = "completed_days"


class RatingsTable:
    """A ratings table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = VersionedTable(spark, self.path, STORED_RATING_SCHEMA, "date")

    # -- lifecycle ------------------------------------------------------------------
    def exists(self) -> bool:
        return self.table.exists()

    def create(self, seed: DataFrame | None = None) -> "RatingsTable":
        """Create the table when absent, optionally seeded with stored rows."""
        if not self.exists():
            if seed is None:
                self.table.note()
            else:
                self.table.replace(seed.select(*RATING_COLUMNS))
        return self

    def drop(self) -> str | None:
        """Take the table away with all its rows and versions, in one rename.

        The old data is kept beside the table's place, in the folder returned, until the
        table's owner clears it; a table created at the same path starts empty.
        """
        if not self.exists():
            return None
        aside = f"{self.path}_dropped_{uuid.uuid4().hex[:12]}"
        fs, path = hadoop_path(self.spark, self.path)
        if not fs.rename(path, hadoop_path(self.spark, aside)[1]):
            raise OSError(f"could not move {self.path} to {aside}")
        return aside

    def register(self, name: str) -> None:
        """Register the table's present version in the session catalog as an external table
        partitioned by date, so it can be queried with SQL. Register again after further runs."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_RATING_SCHEMA.fields)
        self.unregister(name)
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`date`) LOCATION '{self.path}/data'")
        parts = " ".join(f"PARTITION (`date`='{part.removeprefix('date=')}') LOCATION '{self.path}/data/_commit={folder}/{part}'"
                         for part, folders in self.table.version().parts.items() for folder, _ in folders)
        if parts:
            self.spark.sql(f"ALTER TABLE {name} ADD {parts}")

    def unregister(self, name: str) -> None:
        """Remove the catalog entry; the table is external, so its data stays in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    # -- reads ----------------------------------------------------------------------
    def completed_days(self) -> list[dt.date]:
        """Rated days whose run finished, oldest first."""
        return [dt.date.fromisoformat(d) for d in self.table.version().notes.get(_COMPLETED, [])]

    def last_completed_day(self) -> dt.date | None:
        days = self.completed_days()
        return days[-1] if days else None

    def read(self) -> DataFrame:
        """All rows in storage form, in layout order."""
        return self.table.read()

    def read_day(self, day: dt.date) -> DataFrame:
        """Stored rows of one day, reading only that day's folder."""
        return self.table.read([day])

    # -- writes ---------------------------------------------------------------------
    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Make `rows` the whole content of each date in `days`, in one commit.

        `rows` may be computed from the partitions they replace. A listed date without
        rows keeps no rows either.
        """
        self.table.replace(rows.select(*RATING_COLUMNS), days)

    def write_run(self, rows: DataFrame, day: dt.date) -> None:
        """Write what the run for rated day `day` produced and record the day as completed:
        the complete rows of the state day D - 1 and the new rows of D, in one commit.

        When D has rows already (a rerun), those of riders the run did not rate again
        are kept, as an upsert keeps them.
        """
        version = self.table.version()
        if self.table.part(day) in version.parts:
            old = self.table.read([day], version).join(rows.where(F.col("date") == F.lit(day)).select(*KEY), KEY, "left_anti")
            rows = rows.select(*RATING_COLUMNS).unionByName(old)
        done = sorted({*version.notes.get(_COMPLETED, []), day.isoformat()})
        self.table.replace(rows.select(*RATING_COLUMNS), [day], **{_COMPLETED: done})

    def upsert(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Replace stored rows with the same (rider_id, date) and add the rest.

        `days` lists every date the rows carry; each of those partitions is rebuilt
        from its rows and the new rows and replaced in one commit.
        """
        if not days:
            return
        new = rows.select(*RATING_COLUMNS)
        kept = self.table.read(days).join(new.select(*KEY), KEY, "left_anti")
        self.replace_days(kept.unionByName(new), days)
