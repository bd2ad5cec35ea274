"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables of at most this many rows are broadcast to every task; larger ones
# take the shuffle join that Spark (with adaptive execution) picks.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, registered for `checkpoint()`.

    A cluster names a folder every executor can reach; the job never invents a
    machine-local one. Tests set the setting on their own session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random child folder; the shared root is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for tables a job writes itself."""
    return f"{checkpoint_root(spark)}/courier_scorecard/{name}-{uuid.uuid4().hex[:12]}"


def at_once(*jobs: Callable) -> list:
    """The results of independent jobs that run side by side, so that the short stages of one leave no cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(job)) for job in jobs]
        return [job.result() for job in started]


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SIZE_CHECKS: dict[tuple, bool] = {}
_CHECKED_FILES = 100


def _files(df: DataFrame) -> tuple | None:
    """The files `df` is read from with their sizes and times; None if they are too many to look at."""
    names = df.inputFiles()
    if len(names) > _CHECKED_FILES:
        return None
    sc = df.sparkSession.sparkContext
    found = []
    for name in names:
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(name))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only when it is proven to hold at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. It is done again whenever the files behind
    the frame have changed.
    Beyond the bound the frame is returned unhinted, so Spark plans a shuffle join
    (and adaptive execution may still broadcast it once it has measured the real size).
    """
    files = _files(df)
    key = (df.semanticHash(), max_rows, files)
    small = _SIZE_CHECKS.get(key) if files else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if files:
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df
