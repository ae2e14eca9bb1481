"""Read, write and list individual files on the executors."""

import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.operators.tuning import get_shuffle_partition_count
from offerprep.storage.folders import qualify_path

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# By default, a file stream ignores files modified over a week before the newest one, even if they just arrived.
NO_FILE_AGE_LIMIT = {"maxFileAge": "1000000d"}

_BYTES_PER_BATCH = 8 << 20


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Hadoop path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def whole_file(file_system: fs.FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that writes ``target`` atomically via a temporary file.

    Any existing file is overwritten, so task retries are safe.
    """
    parent = target.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        yield stream
    file_system.move(temp_path, target)


def copy_file(source: str, target: str) -> None:
    """Copy a file between fully qualified paths, writing the target atomically."""
    file_system, path = open_location(source)
    with file_system.open_input_file(path) as src, whole_file(
        *open_location(target)
    ) as dst:
        shutil.copyfileobj(src, dst, _BYTES_PER_BATCH)


def write_files(files: DataFrame, folder: str, replace: bool = True) -> int:
    """Write each row's ``content`` to its ``path`` relative to ``folder`` and return the row count.

    If ``replace`` is false, existing files are skipped.
    """
    location = qualify_path(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(location)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if replace or not file_system.get_file_info(f"{root}/{path}").is_file:
                    with whole_file(file_system, f"{root}/{path}") as stream:
                        stream.write(content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts = files.select("path", "content").mapInArrow(write_partition, "files long")
    return counts.agg(F.sum("files")).first()[0] or 0


def with_content(files: DataFrame, location: str = "") -> DataFrame:
    """Add a ``content`` column read from each row's ``path``, prefixed with ``location``. Null paths yield null."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_location_cached = lru_cache(open_location)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(None)
                if path is not None:
                    parent, _, name = (location + path).rpartition("/")
                    file_system, root = open_location_cached(parent)
                    with file_system.open_input_file(f"{root}/{name}") as stream:
                        contents[-1] = stream.read()
                    buffered_bytes += len(contents[-1])
                if buffered_bytes > _BYTES_PER_BATCH or rows_read == len(batch):
                    yield batch[rows_read - len(contents) : rows_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        read_partition, StructType(list(files.schema)).add("content", "binary")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under a folder, distributed evenly across partitions.

    The columns are ``path`` (fully qualified), ``below`` (relative to the folder), ``size`` and
    ``modified`` (mtime in nanoseconds). Unlike Spark's file scans, this includes empty files and names
    that start with a dot or an underscore. Subfolders are listed in parallel.
    """
    location = qualify_path(spark, folder)

    def list_entries(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(location)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for relative_path in (
                batch["below"].filter(batch["size"].is_null()).to_pylist()
            ):
                entries = [file_system.get_file_info(root + relative_path)]
                if not entries[0].is_file:
                    entries = file_system.get_file_info(
                        fs.FileSelector(root + relative_path, recursive=recursive)
                    )
                paths = [entry.path[len(root) :] for entry in entries]
                sizes = [entry.size if entry.is_file else None for entry in entries]
                yield pa.record_batch(
                    [paths, sizes, [entry.mtime_ns for entry in entries]], batch.schema
                )

    seed = spark.range(1, numPartitions=1).selectExpr(
        "'' AS below", "bigint(NULL) size", "bigint(NULL) modified"
    )
    num_partitions = get_shuffle_partition_count(spark)
    top_level = seed.mapInArrow(
        lambda batches: list_entries(batches, False), seed.schema
    ).repartition(num_partitions, "below")
    files = top_level.mapInArrow(
        lambda batches: list_entries(batches, True), seed.schema
    ).filter("size IS NOT NULL")
    return files.select(
        F.concat(F.lit(location), "below").alias("path"), "*"
    ).repartition(num_partitions, "path")
