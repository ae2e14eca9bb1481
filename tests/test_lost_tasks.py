"""Retrying a task that fails after producing its output must not lose or duplicate data."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from offerprep import Inputs, SourcingRun
from offerprep.definitions import build_query
from offerprep.options import STANDARD
from offerprep.storage.files import write_files
from offerprep.storage.folders import materialize_with_metrics
from tests.comparison import assert_matches_sql


def fail_task_once(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_task_retry_does_not_duplicate_files(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    files_df = spark.range(40, numPartitions=2).selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )
    assert write_files(fail_task_once(files_df), str(tmp_path)) == 40
    assert {path.name: path.read_text() for path in tmp_path.glob("[0-9]*")} == {
        str(n): str(n) for n in range(40)
    }


def test_task_retry_does_not_duplicate_rows_or_inflate_metrics(spark):
    stored_df, metrics = materialize_with_metrics(
        fail_task_once(spark.range(50_000, numPartitions=2)), rows=F.count("*")
    )
    assert stored_df.count() == metrics["rows"] == 50_000


def test_task_retry_does_not_change_report(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    flaky_inputs = inputs.replacing(
        **{
            name: fail_task_once(inputs[name])
            for name in ("offer_lines", "catalog_listings")
        }
    )
    assert_matches_sql(
        SourcingRun(flaky_inputs, STANDARD).report,
        build_query("sourcing_report"),
        awkward_dir,
    )
