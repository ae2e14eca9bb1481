import pytest
from pyspark.sql import functions as F

from offerprep.llm import documents, queries
from tests.tables import collect_sorted_rows


def test_small_table_is_repartitioned_to_default_parallelism(spark, sample_dir):
    partition_ids_df = (
        documents.read_documents(spark, sample_dir)
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.token_file_index, queries.personal_data_spans]
)
def test_results_are_independent_of_partitioning(spark, small_dir, monkeypatch, job):
    baseline_rows = collect_sorted_rows(job(spark, small_dir))
    monkeypatch.setattr(documents, "spread_if_small", lambda df: df)
    assert baseline_rows and collect_sorted_rows(job(spark, small_dir)) == baseline_rows
