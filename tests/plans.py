"""Helpers for reading execution metrics from Spark physical plans and jobs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def sum_plan_metric(rows: DataFrame, operator: str, metric: str) -> int:
    """Execute the DataFrame and sum a metric across all plan operators of the given class."""
    rows.collect()
    nodes = _iter_plan_nodes(rows._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.getClass().getSimpleName() == operator
    )


def shuffled_records(rows: DataFrame) -> int:
    return sum_plan_metric(rows, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_scanned_records(rows: DataFrame) -> int:
    return sum_plan_metric(rows, "FileSourceScanExec", "numOutputRows")


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total input records of all Spark jobs it triggers."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    class_name = plan.getClass().getSimpleName()
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    if class_name == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif class_name.endswith("QueryStageExec"):
        children = [plan.plan()]
    for child in children:
        yield from _iter_plan_nodes(child)
