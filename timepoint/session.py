"""Spark session configuration and the shared directory for intermediate job results."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from timepoint.sources import files
from timepoint.sources.hadoop import hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and readability, never results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("timepoint").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. If blocks overlap, the first one entered restores the original."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != str(value):
            spark.conf.set(key, previous_value)


def resolve_input_path(spark: SparkSession, location: str) -> str:
    """Resolve an input path as Spark readers do, using the default file system if it has no scheme.

    On a cluster this may be a directory mounted on every node; a task fails if its file is missing there.
    """
    if files.has_scheme(location):
        return location
    filesystem, path = hadoop_path(spark.sparkContext, location)
    uri = filesystem.makeQualified(path).toString()
    is_local = uri.startswith("file:") and spark.sparkContext.master.startswith("local")
    return os.path.abspath(location) if is_local else uri


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path so that Spark, the driver process and every task resolve it to the same location.

    A path without a scheme uses Spark's default file system. On a cluster, it is rejected if that is each
    node's local disk; use file:///... for a directory mounted on every node.
    """
    resolved_path = resolve_input_path(spark, location)
    if resolved_path.startswith("file:") and not files.has_scheme(location):
        raise ValueError(
            f"{location} would be a different folder on every machine. Give it as a full URI."
        )
    return resolved_path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a path exists. Unlike `files.exists`, this supports every file system that Spark does."""
    filesystem, path = hadoop_path(spark.sparkContext, location)
    return filesystem.exists(path)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="timepoint-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, for large, wide DataFrames. Parquet uses less space and supports column pruning."""
    return _write_and_read_parquet(df, scratch_folder(df.sparkSession, "columns"))


def run_checkpointed_steps(
    df: DataFrame, *steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `steps` to `df` in order, checkpointing each result and deleting it once the next is written."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        step_dir = scratch_folder(spark, "step")
        df = _write_and_read_parquet(step(df), step_dir)
        if previous_dir:
            filesystem, path = hadoop_path(spark.sparkContext, previous_dir)
            filesystem.delete(path, True)
        previous_dir = step_dir
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of jobs built in this block when they finish, without waiting for garbage collection.

    DataFrames that may be evaluated more than once should be built after the block.
    """
    with configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job: close for a scan, otherwise a loose upper bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read_parquet(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(
        files.glob_escaped(output_dir)
    )
