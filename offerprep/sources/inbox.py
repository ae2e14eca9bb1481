"""Streaming data source that emits the versions of files in a folder.

Spark's file source tracks files by path, so it misses overwrites, and it skips empty files and
names like '_june'. This source identifies a version by path, size and modification time. Each
listing that finds new versions appends a log entry, and the offset is the number of entries.
A replayed batch therefore contains the same versions with the same version numbers.

As in Spark's file source, a single process lists the folder and tracks every path. Tasks read the contents.
"""

import json
import sys
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from offerprep.operators.tuning import get_shuffle_partition_count
from offerprep.storage.files import open_location, whole_file
from offerprep.storage.folders import qualify_path

# Spark runs the source in separate processes. Pickle by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INBOX_SCHEMA = pa.schema(
    {"path": pa.string(), "version_no": pa.int32(), "content": pa.binary()}
)
_LEAST_TASK_BYTES = 64 << 10
_MOST_TASK_BYTES = 32 << 20


class _FileVersion(NamedTuple):
    modified: int
    below: str
    size: int
    number: int

    def is_still(self, file_info: fs.FileInfo) -> bool:
        return (self.size, self.modified) == (file_info.size, file_info.mtime_ns)


def read_inbox(
    spark: SparkSession, folder: str, suffix: str, log_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path``, ``version_no`` and ``content`` of new or modified files in a folder that match a suffix.

    Version numbers start at 1 for each path, and rewriting identical bytes creates a new version.
    Files must be moved into the folder atomically. If a file is written several times between
    listings, only the last write is seen. A version that is replaced after it is listed but before
    it is read has null content. Keep ``log_dir`` together with the stream's checkpoint.
    """
    spark.dataSource.register(_InboxSource)
    return spark.readStream.format(_InboxSource.name()).load(
        inbox=qualify_path(spark, folder),
        suffix=suffix,
        log=qualify_path(spark, log_dir),
        files=files_per_batch,
        tasks=get_shuffle_partition_count(spark),
    )


class _InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "file_versions"

    def schema(self) -> str:
        return "path string, version_no int, content binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _InboxReader(self.options)


class _VersionLog:
    """Append-only log of numbered entries, each stored as an immutable, atomically written file."""

    def __init__(self, location: str) -> None:
        self._file_system, self._root = open_location(location)
        self.length = 0
        self.newest: dict[str, _FileVersion] = {}
        while self._file_system.get_file_info(self._path(self.length)).is_file:
            self._remember(self.entry(self.length))

    def entry(self, index: int) -> list[_FileVersion]:
        with self._file_system.open_input_stream(self._path(index)) as stream:
            return [_FileVersion(*version) for version in json.loads(stream.read())]

    def add(self, versions: list[_FileVersion]) -> None:
        with whole_file(self._file_system, self._path(self.length)) as stream:
            stream.write(json.dumps(versions).encode())
        self._remember(versions)

    def _remember(self, versions: list[_FileVersion]) -> None:
        self.newest |= {version.below: version for version in versions}
        self.length += 1

    def _path(self, index: int) -> str:
        return f"{self._root}/{index:010d}.json"


class _InboxReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._options = options

    @cached_property
    def _log(self) -> _VersionLog:
        return _VersionLog(self._options["log"])

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        if new_versions := sorted(self._new_versions())[: int(self._options["files"])]:
            self._log.add(new_versions)
        return {"entries": self._log.length}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        versions = [
            version
            for index in range(start["entries"], end["entries"])
            for version in self._log.entry(index)
        ]
        versions.sort(key=lambda version: version.size)
        total_bytes = sum(version.size for version in versions)
        num_tasks = max(
            min(int(self._options["tasks"]), total_bytes // _LEAST_TASK_BYTES),
            total_bytes // _MOST_TASK_BYTES + 1,
        )
        return [
            InputPartition(versions[task::num_tasks])
            for task in range(min(num_tasks, len(versions)) or 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = open_location(self._options["inbox"])
        for version in partition.value:
            try:
                with file_system.open_input_file(root + version.below) as stream:
                    content = stream.read()
            except FileNotFoundError:
                content = None
            is_unchanged = version.is_still(
                file_system.get_file_info(root + version.below)
            )
            row = (
                self._options["inbox"] + version.below,
                version.number,
                content if is_unchanged else None,
            )
            yield pa.record_batch([[value] for value in row], _INBOX_SCHEMA)

    def _new_versions(self) -> Iterator[_FileVersion]:
        file_system, root = open_location(self._options["inbox"])
        for file_info in file_system.get_file_info(
            fs.FileSelector(root, recursive=True)
        ):
            if file_info.is_file and file_info.path.lower().endswith(
                self._options["suffix"]
            ):
                relative_path = file_info.path[len(root) :]
                latest = self._log.newest.get(relative_path)
                if latest is None or not latest.is_still(file_info):
                    yield _FileVersion(
                        file_info.mtime_ns,
                        relative_path,
                        file_info.size,
                        latest.number + 1 if latest else 1,
                    )
