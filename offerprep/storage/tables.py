"""Parquet tables that are updated incrementally in batches.

Each batch is a numbered subfolder that is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, and write cost scales with the size of the
change rather than the table. A folder that supersedes earlier ones records their labels, so they
can be deleted. Concurrent writers are not supported.
"""

import json
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.text import column, quote_identifier
from offerprep.operators.joins import MAX_BROADCAST_KEYS, skew_join
from offerprep.operators.tuning import (
    build_in_filter,
    estimate_size_bytes,
    get_shuffle_partition_count,
)
from offerprep.storage.folders import (
    glob,
    materialize,
    materialize_with_metrics,
    create_unique_folder,
    read_marker,
    release,
    remove_own_folder,
    scratch_scope,
    write_marker,
)

# Tiered compaction fan-in: this many folders in one tier are merged into one in the next. Read and
# write amplification therefore grow logarithmically with the number of batches.
COMPACT_AFTER = 16
FILE_BYTES = 128 << 20
# Retention period for superseded folders, to protect active readers. An explicit release can delete them sooner.
READER_SECONDS = 3_600
MAX_LISTED_KEYS = 2_000

_FULL = "full"
_PART = "part"
_SINCE = "since"
_BUCKETS = "buckets"
_LABEL = re.compile(r"[\w .+-]+")
_FOLDER_NAME = re.compile(r"(\d+)-(\w+)-(.*?)(?:-in-[0-9a-f]{32})?")


class _Batch(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @property
    def first(self) -> int:
        """The first batch number covered by this folder."""
        return {_FULL: 1, _PART: self.number}.get(self.kind) or int(
            self.kind.removeprefix(_SINCE)
        )

    @property
    def is_compacted(self) -> bool:
        return self.kind.startswith(_SINCE)


class _BatchedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        """Initialize the table. Without a schema, it cannot be read until a batch has been written."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stamp, self._listed = None, []
        self._replaced_at: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._batches())

    def labels(self) -> list[str]:
        """Return the labels of all batches ever committed, oldest first."""
        labels = {
            batch.number: batch.label
            for batch in self._batches()
            if not batch.is_compacted
        }
        labels |= self._recorded_labels(self._current_batches())
        return [labels[number] for number in sorted(labels)]

    def has_batch(self, label: str) -> bool:
        return label in self.labels()

    def release(self, retention_seconds: float = 0) -> list[str]:
        """Delete folders superseded at least ``retention_seconds`` ago and return the remaining superseded ones.

        Only folders created by this process are deleted. Superseded folders from earlier runs are
        never read again either, and the table's owner can delete them.
        """
        current = self._current_batches()
        now = time.monotonic()
        superseded = [batch.path for batch in self._batches() if batch not in current]
        self._replaced_at = {
            path: self._replaced_at.get(path, now) for path in superseded
        }
        expired = [
            path
            for path in superseded
            if now - self._replaced_at[path] >= retention_seconds
        ]
        removed = {path for path in expired if remove_own_folder(self.spark, path)}
        self._listed = [batch for batch in self._listed if batch.path not in removed]
        return [path for path in superseded if path not in removed]

    def _batches(self) -> list[_Batch]:
        """List committed batches, reusing the cached listing if this instance was the last writer."""
        if self._stamp and self._stamp == read_marker(
            self.spark, f"{self.path}/_writer"
        ):
            return self._listed
        batches = []
        for marker in glob(self.spark, f"{self.path}/*-*-*/_SUCCESS"):
            folder = marker.rpartition("/")[0]
            number, kind, label = _FOLDER_NAME.fullmatch(
                folder.rpartition("/")[2]
            ).groups()
            batches.append(_Batch(int(number), kind, label, folder))
        return batches

    def _current_batches(self) -> list[_Batch]:
        """Return the batches that have not been superseded, oldest first."""
        current = []
        for batch in sorted(
            self._batches(),
            key=lambda b: (b.number, -b.first, b.is_compacted),
            reverse=True,
        ):
            if not current or batch.number < current[-1].first:
                current.append(batch)
        return current[::-1]

    def _next_number(self) -> int:
        return max((batch.number for batch in self._batches()), default=0) + 1

    def _recorded_labels(self, batches: list[_Batch]) -> dict[int, str]:
        """Return the labels of the batches superseded by ``batches``, keyed by batch number."""
        manifests = [
            read_marker(self.spark, f"{batch.path}/_replaces")
            for batch in batches
            if batch.kind != _PART
        ]
        return {
            number: label
            for manifest in manifests
            for number, label in json.loads(manifest or "[]")
        }

    def _write(self, rows: DataFrame, number: int, kind: str, label: str) -> None:
        """Write a batch. Each attempt uses a new folder to isolate partial output from failed attempts."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label is part of a folder's name, so it cannot be {label!r}."
            )
        existing = self._batches()
        writer_token = uuid.uuid4().hex
        batch = _Batch(
            number,
            kind,
            label,
            create_unique_folder(
                self.spark, f"{self.path}/{number:08d}-{kind}-{label}-in"
            ),
        )
        if kind != _PART:
            labels = {
                b.number: b.label
                for b in existing
                if b.number >= batch.first and not b.is_compacted
            }
            labels |= self._recorded_labels(
                [b for b in self._current_batches() if b.number >= batch.first]
            )
            write_marker(
                self.spark,
                f"{batch.path}/_replaces",
                json.dumps(sorted(labels.items())),
            )
        write_marker(self.spark, f"{self.path}/_writer", writer_token)
        self._save(rows, batch)
        self._stamp, self._listed = writer_token, [*existing, batch]
        self.release(READER_SECONDS)

    def _save(self, rows: DataFrame, batch: _Batch) -> None:
        _append_writer(rows).parquet(batch.path)

    def _scan(self, batches: list[_Batch], schema: StructType | None) -> DataFrame:
        if not batches and schema is None:
            raise FileNotFoundError(f"Nothing is stored in {self.path}.")
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[batch.path for batch in batches])


class CompactingTable(_BatchedTable, ABC):
    """A table that writes one folder per batch and compacts them automatically or on demand."""

    def compact(
        self, file_bytes: int = FILE_BYTES, keep_newest: bool = False
    ) -> list[str]:
        """Compact into files of about ``file_bytes``, ``release`` superseded folders and return any that remain.

        The data is unchanged, but a DataFrame from an earlier ``read`` may lose its files. To limit write
        amplification, a compacted folder larger than ``file_bytes`` is skipped until newer data reaches half its size.
        ``keep_newest`` excludes the latest batch, which a restarted stream may need to replay.
        """
        batches = self._current_batches()[: -1 if keep_newest else None]
        sizes = [
            estimate_size_bytes(self._scan([batch], self.schema)) for batch in batches
        ]
        while (
            batches
            and batches[0].is_compacted
            and sizes[0] > max(file_bytes, 2 * sum(sizes[1:]))
        ):
            batches, sizes = batches[1:], sizes[1:]
        if len(batches) > 1 or (batches and not batches[0].is_compacted):
            self._compact(batches, file_bytes)
        return self.release()

    @abstractmethod
    def _compacted(self, batches: list[_Batch], files: int) -> DataFrame:
        """Merge consecutive batches into one equivalent DataFrame with ``files`` partitions."""

    def _compact(self, batches: list[_Batch], file_bytes: int) -> None:
        num_files = max(
            1, ceil(estimate_size_bytes(self._scan(batches, self.schema)) / file_bytes)
        )
        self._write(
            self._compacted(batches, num_files),
            batches[-1].number,
            f"{_SINCE}{batches[0].first}",
            "compaction",
        )

    def _begin_batch(self) -> int:
        """Run pending compactions and return the next batch number.

        Compacting before the write keeps the latest batch in its own folder.
        """
        while (
            len(candidates := self._current_batches()[-COMPACT_AFTER:]) == COMPACT_AFTER
        ):
            batch_counts = [batch.number - batch.first + 1 for batch in candidates]
            if max(batch_counts) >= COMPACT_AFTER * min(batch_counts):
                break
            self._compact(candidates, FILE_BYTES)
        return self._next_number()


class AppendTable(CompactingTable):
    """An append-only table that writes each labelled batch exactly once.

    Files are sorted by the ``cluster_by`` columns, which enables data skipping for filters on the first.
    Additional columns let compaction split a hot key in the first column across several files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        cluster_by: str | Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.cluster_by = (
            [cluster_by] if isinstance(cluster_by, str) else list(cluster_by)
        )

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append a batch idempotently by label. Return the stored batch, or ``rows`` if it has been compacted."""
        if not self.has_batch(label):
            self._write(self._sorted(rows), self._begin_batch(), _PART, label)
        stored = [
            batch
            for batch in self._current_batches()
            if batch.label == label and not batch.is_compacted
        ]
        return self._scan(stored, rows.schema) if stored else rows

    def read(self, except_label: str | None = None) -> DataFrame:
        """Read all rows, excluding the latest batch if its label is ``except_label``."""
        return self._scan(
            [batch for batch in self._current_batches() if batch.label != except_label],
            self.schema,
        )

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return rows matching the materialized ``lookup_keys`` on the first ``cluster_by`` column, an integer."""
        return lookup_by_keys(self.read(), lookup_keys, self.cluster_by[0])

    def _compacted(self, batches: list[_Batch], files: int) -> DataFrame:
        rows = self._scan(batches, self.schema)
        if not self.cluster_by:
            return rows.repartition(files)
        return self._sorted(rows.repartitionByRange(files, *self.cluster_by))

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows


class KeyedTable(CompactingTable):
    """A table that supports upserts and deletes by key.

    A key may have several rows; they are replaced together. Key columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def replace(self, rows: DataFrame, label: str = "load") -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows.withColumn("_deleted", F.lit(False)), _FULL, label)

    def merge(
        self, rows: DataFrame, label: str = "merge", delete: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``delete``."""
        changes = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, _PART, label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes are not visible in the returned DataFrame."""
        return (
            self._combined(self._current_batches())
            .filter("NOT _deleted")
            .drop("_deleted", "_batch")
        )

    def _compacted(self, batches: list[_Batch], files: int) -> DataFrame:
        rows = self._combined(batches)
        # Tombstones are only needed while an older folder may still contain their keys.
        retained = rows.filter("NOT _deleted") if batches[0].first == 1 else rows
        return retained.repartitionByRange(files, *self.key).sortWithinPartitions(
            *self.key
        )

    def _combined(self, batches: list[_Batch]) -> DataFrame:
        schema = None
        if self.schema:
            schema = (
                StructType(list(self.schema))
                .add("_deleted", "boolean")
                .add("_batch", "integer")
            )
        rows = self._scan(batches, schema)
        if len(batches) < 2:
            return rows
        changed_keys = (
            self._scan(batches[1:], schema)
            .groupBy(*self.key)
            .agg(F.max("_batch").alias("_last"))
        )
        latest_rows = skew_join(rows, changed_keys, self.key, "left").filter(
            "_last IS NULL OR _last = _batch"
        )
        return latest_rows.select(*map(column, rows.columns))

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        number = self._begin_batch()
        self._write(rows.withColumn("_batch", F.lit(number)), number, kind, label)
        self.schema = self.schema or rows.drop("_deleted").schema


class BucketedTable(_BatchedTable):
    """An overwrite-only table, bucketed so it can be joined on its key without being shuffled.

    Spark only reads bucketing metadata from its catalog. Each version is registered as an external table
    just while it is written or opened, so no persistent metastore is needed and no entries are left behind.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self.key = key
        self._opened: tuple[_Batch, DataFrame] | None = None

    def replace(self, rows: DataFrame, file_bytes: int = FILE_BYTES) -> None:
        """Overwrite the table with ``rows``, writing one sorted file of up to about ``file_bytes`` per bucket."""
        with scratch_scope(self.spark):
            staged = materialize(rows)
            num_buckets = max(
                get_shuffle_partition_count(self.spark),
                ceil(estimate_size_bytes(staged) / file_bytes),
            )
            self._write(
                staged.repartition(num_buckets, self.key),
                self._next_number(),
                _FULL,
                f"{_BUCKETS}{num_buckets}",
            )

    def read(self) -> DataFrame:
        """Read the latest version. Later versions are not visible in the returned DataFrame."""
        current = self._current_batches()
        if not current:
            raise FileNotFoundError(f"Nothing is stored in {self.path}.")
        if self._opened is None or self._opened[0] != current[0]:
            self._opened = current[0], self._open(current[0])
        return self._opened[1]

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return rows whose integer key is in the materialized ``lookup_keys``. Only its distinct keys are shuffled."""
        return lookup_by_keys(self.read(), lookup_keys, self.key)

    def _save(self, rows: DataFrame, batch: _Batch) -> None:
        """Write the bucketed data and store its schema next to the data folder.

        The schema is stored separately because Spark clears a new table's folder and writes no files for empty buckets.
        """
        write_marker(self.spark, f"{batch.path}/_schema", rows.schema.json())
        writer = (
            _append_writer(rows)
            .bucketBy(int(batch.label.removeprefix(_BUCKETS)), self.key)
            .sortBy(self.key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{batch.path}/rows")
        write_marker(self.spark, f"{batch.path}/_SUCCESS", "")

    def _open(self, batch: _Batch) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(read_marker(self.spark, f"{batch.path}/_schema"))
        )
        columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        location = re.sub(r"['\\]", r"\\\g<0>", f"{batch.path}/rows")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet LOCATION '{location}' CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {batch.label.removeprefix(_BUCKETS)} BUCKETS"
            )
            # Restore column metadata, which cannot be expressed in DDL.
            cols_with_metadata = [
                column(field.name).alias(field.name, metadata=field.metadata)
                for field in schema
            ]
            return self.spark.table(table_name).select(*cols_with_metadata)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
        table_name = f"offerprep_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def lookup_by_keys(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer key is in ``lookup_keys``, a materialized table that is scanned once.

    Small key sets become an IN filter, which enables bucket pruning and Parquet page skipping in sorted
    files. Larger sets use a broadcast semi join, falling back to a shuffle above the broadcast limit.
    """
    key_counts, metrics = materialize_with_metrics(
        lookup_keys.groupBy(key).count(), keys=F.count(key), rows=F.sum("count")
    )
    keys = key_counts.select(key).dropna()
    if metrics["keys"] <= MAX_LISTED_KEYS:
        key_values = [value for (value,) in keys.collect()]
        release(key_counts)
        return rows.filter(build_in_filter(key, key_values))
    return rows.join(
        F.broadcast(keys) if metrics["rows"] <= MAX_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def _append_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
