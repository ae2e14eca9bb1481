"""Manage folders and Parquet tables on the cluster's shared file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_own_folders: set[str] = set()

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session that names none uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shared"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared root."""
    return out_dir or f"{get_shared_root(spark)}/offerprep/{job}-{uuid.uuid4().hex}"


def create_unique_folder(spark: SparkSession, stem: str) -> str:
    """Create a folder at ``stem`` plus a random suffix. ``remove_own_folder`` only deletes folders created here."""
    folder = qualify_path(spark, f"{stem}-{uuid.uuid4().hex}")
    make_folder(spark, folder)
    _own_folders.add(folder)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if ``create_unique_folder`` created it in this process, and return whether it was deleted."""
    if folder not in _own_folders:
        return False
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
    _own_folders.discard(folder)
    return True


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared root, deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = create_unique_folder(spark, f"{get_shared_root(spark)}/offerprep/scratch")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)
    if (scope := _scoped_tables.get()) is not None:
        scope.append(folder)
    return folder


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse and truncate its lineage.

    The rows are written to a scratch table under the shared root, which survives executor loss, allows
    column pruning, and gives Spark accurate size statistics for join planning. The table is deleted
    by ``release``, or when the application or the enclosing ``scratch_scope`` exits.
    """
    folder = create_scratch_folder(rows.sparkSession)
    materialized = save_table(rows, folder)
    _scratch_folders[materialized] = folder
    return materialized


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a boolean column to enable partition pruning.

    The partition column comes last in the result.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # A task falls back to sorting at this many open writers. True, false and null need at most three.
    spark.conf.set(_MAX_WRITERS_CONF, 4)
    try:
        rows.write.mode("append").partitionBy(partition_col).parquet(folder)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_max_writers)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _scratch_folders[materialized] = folder
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            remove_own_folder(table.sparkSession, folder)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a step and delete its intermediate tables."""
    outer_scope = _scoped_tables.get()
    with scratch_scope(spark):
        rows = step()
        _scoped_tables.set(outer_scope)
        return materialize(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit, so they don't accumulate in a streaming job."""
    created_folders: list[str] = []
    token = _scoped_tables.set(created_folders)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in created_folders:
            remove_own_folder(spark, folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text of a small marker file, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
