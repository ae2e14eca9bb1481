import pytest
from pyspark.sql import functions as F

from offerprep import Inputs
from offerprep.plans.staged import StagedRun, StageError
from tests import worked_example as example
from tests.tables import collect_sorted_rows


def select_inputs(spark, data_dir, *table_names):
    return Inputs(
        spark, **{name: Inputs(spark, data_dir)[name] for name in table_names}
    )


def test_stages_require_only_own_inputs_and_restart_from_saved_outputs(
    spark, example_dir, tmp_path
):
    def make_run(*table_names):
        return StagedRun(select_inputs(spark, example_dir, *table_names), str(tmp_path))

    make_run(
        "offer_files", "offer_lines", "restricted_brands", "catalog_listings"
    ).prepare()
    with pytest.raises(StageError, match="resolve"):
        make_run("market_listings").report()
    make_run("catalog_listings").resolve(skip_lookup=True)
    make_run("market_listings").report()
    assert (
        collect_sorted_rows(make_run().saved("report"), *example.COMPARED_COLUMNS)
        == example.EXPECTED_REPORT[:2]
    )

    make_run("catalog_listings", "lookup_listings").resolve()
    with pytest.raises(StageError, match="report"):
        make_run().summary()
    make_run("market_listings").report()

    restarted_run = make_run()
    restarted_run.prepare()
    restarted_run.resolve()
    restarted_run.report()
    assert (
        collect_sorted_rows(restarted_run.saved("report"), *example.COMPARED_COLUMNS)
        == example.EXPECTED_REPORT
    )
    assert collect_sorted_rows(restarted_run.summary()) == [(1, 7, 3, False, 6, 2, 4)]


def test_partially_written_stage_blocks_downstream_stage_until_rerun(
    spark, example_dir, tmp_path
):
    inputs = Inputs(spark, example_dir)
    run = StagedRun(inputs, str(tmp_path))
    run.prepare()

    failing_df = inputs["catalog_listings"].withColumn(
        "barcode", F.raise_error("disk lost").cast("string")
    )
    with pytest.raises(Exception, match="disk lost"):
        StagedRun(inputs.replacing(catalog_listings=failing_df), str(tmp_path)).prepare(
            redo=True
        )
    with pytest.raises(StageError, match="prepare"):
        run.resolve()

    run.prepare()
    run.resolve()
    assert [
        asin for (asin,) in collect_sorted_rows(run.saved("asin_worklist/table"))
    ] == example.CANDIDATE_ASINS


def test_rerun_uses_late_arriving_lookup(spark, example_dir, tmp_path):
    base_tables = [
        "offer_files",
        "offer_lines",
        "restricted_brands",
        "catalog_listings",
        "market_listings",
    ]
    for table_names, expected in (
        (base_tables, example.EXPECTED_REPORT[:2]),
        ([*base_tables, "lookup_listings"], example.EXPECTED_REPORT),
    ):
        run = StagedRun(select_inputs(spark, example_dir, *table_names), str(tmp_path))
        run.prepare()
        run.resolve()
        run.report()
        assert (
            collect_sorted_rows(run.saved("report"), *example.COMPARED_COLUMNS)
            == expected
        )
