"""Run a pipeline of corpus stages, checkpointing each output so that a failed run can be resumed."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerprep.llm.documents import read_documents
from offerprep.storage.folders import exists, read_marker, scratch_scope, write_marker

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    out_dir: str,
    settings: str = "",
) -> dict[str, str]:
    """Apply the stages to ``documents`` in order, and return a mapping of stage name to Parquet output folder.

    Each attempt writes a new folder under ``out_dir/<name>``, then a ``_receipt`` marker recording its
    lineage. A stage's output is reused if its input and ``settings`` match the marker. Otherwise the
    stage and all downstream stages are rerun. Previous outputs are never overwritten or deleted.
    """
    docs = read_documents(spark, data_dir)
    input_version = _files_digest(spark, data_dir)
    folders = {}
    for name, stage in stages:
        stage_dir = f"{out_dir}/{name}"
        lineage = f"{settings}\n{input_version}\n"
        attempt_id, _, recorded_lineage = (
            read_marker(spark, f"{stage_dir}/_receipt") or ""
        ).partition("\n")
        if recorded_lineage != lineage or not exists(
            spark, f"{stage_dir}/{attempt_id}"
        ):
            attempt_id = uuid.uuid4().hex
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            write_marker(spark, f"{stage_dir}/_receipt", f"{attempt_id}\n{lineage}")
        folders[name] = f"{stage_dir}/{attempt_id}"
        docs = spark.read.parquet(folders[name])
        input_version = attempt_id
    return folders


def _files_digest(spark: SparkSession, data_dir: str) -> str:
    """Return a digest that changes when a document file is added, removed or rewritten. No data columns are read."""
    file_hashes = (
        spark.read.schema("text string")
        .parquet(f"{data_dir}/documents.parquet")
        .selectExpr(
            "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
        )
    )
    count, digest = (
        file_hashes.distinct().selectExpr("count(*)", "bit_xor(file)").first()
    )
    return f"{count} files, digest {digest}"
