"""Spark session setup and runtime utilities shared by all jobs."""

import os
import posixpath
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from worthcast.errors import TooLargeError, WorthcastError
from worthcast.sources.files import Files

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# TCP adds about 40 ms to each Python task, which is half a training pass. Unix domain sockets are opt-in on
# clusters because container temp directories may exceed the socket path length limit.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": os.cpu_count() or 1,
    "spark.python.unix.domain.socket.enabled": os.name == "posix",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("worthcast").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    Only local mode falls back to a temporary directory, which is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise WorthcastError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = Files(spark).scratch_folder(tempfile.gettempdir())
    if (
        checkpoint_dir is None
        or posixpath.normpath(urlparse(shared_dir).path or "/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that reads of wide tables benefit from column pruning.

    Each call writes to a new directory, which is deleted on application exit.
    """
    spark = df.sparkSession
    temp_dir = Files(spark).scratch_folder(get_shared_dir(spark))
    df.write.mode("append").parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table whose size must not scale with the data, raising `TooLargeError` if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"The {description} has more than {max_rows:,} rows")
    return table


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    Steps inherit the caller's job group and tags. Results are returned in submission order.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
