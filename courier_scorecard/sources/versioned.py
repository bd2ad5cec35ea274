"""Partitioned Parquet tables that change from one whole version to the next.

Rows are written to folders of their own and never touched again. A version is one small
file that names the folders each partition consists of, and the newest such file is the table.
It appears by a single rename, so a reader finds the old or the new version, whole, at any
moment, and a writer that stops leaves nothing but files that no version names.

A partition can consist of several folders: a change adds the rows it brings, whatever the
size of the partition, and readers merge them. `compact` keeps these folders few.

There is one writer at a time. If two write at once, the second one to finish gets an error
and changes nothing.

Folders and versions that are no longer needed stay until the table's owner clears them, as
readers may still use them; `unused_folders` lists the folders that the newest version does not name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .files import hadoop_path, path_exists

_COMMIT = "_commit"
_NULL = "__HIVE_DEFAULT_PARTITION__"
FOLDERS = 8  # a partition of more folders than this is compacted


@dataclass(frozen=True)
class Version:
    """`parts`: for each partition its folders, oldest first, with their sizes in bytes.
    `notes`: what the writer recorded with this version."""
    number: int = 0
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """The table at `path` with columns `schema`, partitioned by column `partition`."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition
        self._known: tuple[Version, int] | None = None  # the newest version read so far, and its file's time

    # -- versions ---------------------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/versions")

    def _file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}"

    def _written(self, number: int) -> int | None:
        """When version `number` was written; None if there is none."""
        fs, file = hadoop_path(self.spark, self._file(number))
        return fs.getFileStatus(file).getModificationTime() if fs.exists(file) else None

    def _newest(self) -> int:
        """The newest version's number: looked for from the one known, or else among all."""
        if self._known and self._written(self._known[0].number) == self._known[1]:
            number = self._known[0].number
            while self._written(number + 1) is not None:
                number += 1
            return number
        self._known = None
        fs, folder = hadoop_path(self.spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n) for n in names if n.isdigit()), default=0)

    def version(self) -> Version:
        """The newest version; an empty one where no table exists."""
        number = self._newest()
        if not number:
            return Version()
        if not self._known or self._known[0].number != number:
            fs, file = hadoop_path(self.spark, self._file(number))
            stream = fs.open(file)
            try:
                saved = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            parts = {p: [tuple(f) for f in folders] for p, folders in saved["parts"].items()}
            self._known = Version(number, parts, saved["notes"]), self._written(number)
        return self._known[0]

    def publish(self, version: Version) -> None:
        """Make `version` the table, if it follows the newest one."""
        jvm = self.spark.sparkContext._jvm
        folder = f"{self.path}/versions"
        fs, draft = hadoop_path(self.spark, f"{folder}/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(json.dumps({"parts": version.parts, "notes": version.notes}).encode())
        stream.close()
        target = hadoop_path(self.spark, self._file(version.number))[1]
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        # Unlike a plain rename, this one never replaces a file.
        files.rename(draft, target, self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))

    def note(self, **notes) -> None:
        """Record `notes` with the table as it is."""
        old = self.version()
        self.publish(Version(old.number + 1, old.parts, old.notes | notes))

    # -- reading ----------------------------------------------------------------------
    def part(self, value) -> str:
        return f"{self.partition}={_NULL if value is None else value}"

    def read(self, values: Iterable | None = None, version: Version | None = None) -> DataFrame:
        """All rows, or those of the partitions `values`; other partitions are not even listed."""
        parts = (version or self.version()).parts
        chosen = parts if values is None else [p for p in map(self.part, values) if p in parts]
        return self._rows([(part, folder) for part in chosen for folder, _ in parts[part]])

    def _rows(self, folders: list[tuple[str, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType([*self.schema.fields, T.StructField(_COMMIT, T.StringType())])
        return (self.spark.read.schema(full).option("basePath", f"{self.path}/data")
                .parquet(*(f"{self.path}/data/{_COMMIT}={folder}/{part}" for part, folder in folders))
                .select(*self.schema.fieldNames()))

    # -- writing ----------------------------------------------------------------------
    def write(self, rows: DataFrame) -> dict[str, tuple[str, int]]:
        """Write `rows` to a new folder that no version names yet: for each partition, folder and size."""
        commit = uuid.uuid4().hex[:16]
        folder = f"{self.path}/data/{_COMMIT}={commit}"
        rows.select(*self.schema.fieldNames()).write.partitionBy(self.partition).parquet(folder)
        fs, written = hadoop_path(self.spark, folder)
        names = [s.getPath() for s in fs.listStatus(written) if s.isDirectory()]
        return {p.getName(): (commit, fs.getContentSummary(p).getLength()) for p in names}

    def replace(self, rows: DataFrame, values: Iterable = (), **notes) -> None:
        """Make `rows` the whole content of their partitions, and of the partitions `values`,
        which end up empty if `rows` has none for them. `rows` may be computed from this table."""
        old = self.version()
        new = self.write(rows)
        gone = {self.part(v) for v in values} | set(new)
        parts = {p: f for p, f in old.parts.items() if p not in gone} | {p: [f] for p, f in new.items()}
        self.publish(Version(old.number + 1, parts, old.notes | notes))

    def add(self, rows: DataFrame, **notes) -> list[str]:
        """Add `rows` beside those of their partitions, whose names are returned."""
        old = self.version()
        new = self.write(rows)
        parts = old.parts | {p: [*old.parts.get(p, []), f] for p, f in new.items()}
        self.publish(Version(old.number + 1, parts, old.notes | notes))
        return list(new)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the newest folders of partitions that consist of more than FOLDERS.

        An older folder larger than all newer ones together is left alone, so a row is
        written anew about as often as the partition doubles, not with every change.
        """
        old = self.version()
        crowded = {p: folders for p, folders in old.parts.items() if len(folders) > FOLDERS}
        if not crowded:
            return
        kept, merged = {}, []
        for part, folders in crowded.items():
            n, size = 1, folders[-1][1]
            while n < len(folders) and (folders[-n - 1][1] <= size or n < 2):
                n, size = n + 1, size + folders[-n - 1][1]
            kept[part] = folders[:-n]
            merged += [(part, folder) for folder, _ in folders[-n:]]
        new = self.write(merge(self._rows(merged)))
        parts = old.parts | {p: [*folders, *([new[p]] if p in new else [])] for p, folders in kept.items()}
        self.publish(Version(old.number + 1, parts, old.notes))

    def unused_folders(self) -> list[str]:
        """Folders of rows that the newest version does not name: replaced, merged or never finished."""
        fs, data = hadoop_path(self.spark, f"{self.path}/data")
        if not fs.exists(data):
            return []
        used = {(p, f) for p, folders in self.version().parts.items() for f, _ in folders}
        found = []
        for commit in fs.listStatus(data):
            name = commit.getPath().getName().removeprefix(f"{_COMMIT}=")
            found += [p.getPath().toString() for p in fs.listStatus(commit.getPath())
                      if p.isDirectory() and (p.getPath().getName(), name) not in used]
        return sorted(found)
