from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerprep import Inputs, SourcingRun
from offerprep.cli import main
from offerprep.storage import folders, tables
from offerprep.storage.tables import AppendTable, KeyedTable
from offerprep.streaming.offers import ReportStream
from offerprep.upkeep.archive import LineArchive, split_by_month
from tests.plans import count_scanned_records
from tests.tables import NEW_YEAR, collect_sorted_rows, write_tables
from tests.test_stored_tables import make_key_value_df
from tests.test_streaming import FileStreamFeeder, stop_after_call


def list_parquet_files(directory: Path) -> list[Path]:
    return list(directory.rglob("*.parquet"))


def test_compaction_meets_target_file_size_and_enables_data_skipping(spark, tmp_path):
    """The input is skewed (offer 0 has a third of the lines), and every batch contains lines from every offer."""
    lines_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) offer_id", "id row_pos", "md5(string(id)) lot"
    )
    archive = LineArchive(spark, str(tmp_path), lines_df.schema)
    for batch in range(6):
        archive.append(lines_df.filter(f"row_pos DIV 10000 = {batch}"), f"batch{batch}")
    target_bytes = (
        sum(path.stat().st_size for path in list_parquet_files(tmp_path)) // 10 + 1
    )
    assert archive.compact(target_bytes) == []
    assert (
        len(list_parquet_files(tmp_path)) == 10
        and max(path.stat().st_size for path in list_parquet_files(tmp_path))
        < 1.5 * target_bytes
    )
    assert collect_sorted_rows(archive.read_offer(250)) == collect_sorted_rows(
        lines_df.filter("offer_id = 250")
    )
    assert (
        count_scanned_records(archive.read_offer(250)) < 15_000
        and archive.read().count() == 60_000
    )

    compacted_files = set(list_parquet_files(tmp_path))
    for late_batch in range(2):
        archive.append(
            spark.sql(
                f"SELECT 250L AS offer_id, {60_000 + late_batch}L AS row_pos, 'late' AS lot"
            ),
            f"late{late_batch}",
        )
    assert (
        archive.compact(target_bytes) == []
        and len(set(list_parquet_files(tmp_path)) ^ compacted_files) == 1
    )
    assert (
        archive.read_offer(250).count() == lines_df.filter("offer_id = 250").count() + 2
    )


def test_append_stays_idempotent_after_compaction(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path))

    assert open_table().compact() == []
    for key in (1, 2, 1, 3, 2):
        open_table().append(
            make_key_value_df(spark, ("x", key), ("x", key)), f"day-{key}"
        )
        open_table().compact()
    assert collect_sorted_rows(open_table().read(), "key") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert (
        open_table().labels() == ["day-1", "day-2", "day-3"]
        and len(list_parquet_files(tmp_path)) == 1
    )


def test_compaction_is_atomic_when_interrupted(spark, tmp_path, monkeypatch):
    def open_table():
        return AppendTable(spark, str(tmp_path), cluster_by="key")

    def assert_table_intact(folders_read):
        assert collect_sorted_rows(open_table().read(), "key") == [
            (0,),
            (1,),
            (2,),
        ] and open_table().labels() == ["b0", "b1", "b2"]
        assert (
            len({path.split("/")[-2] for path in open_table().read().inputFiles()})
            == folders_read
        )

    for key in range(3):
        open_table().append(make_key_value_df(spark, ("x", key)), f"b{key}")
    with monkeypatch.context() as write_patch, pytest.raises(
        Exception, match="power cut"
    ):
        failing_df = (
            open_table()
            .read()
            .withColumn("value", F.expr("if(key = 2, raise_error('power cut'), value)"))
        )
        write_patch.setattr(AppendTable, "_compacted", lambda *_: failing_df)
        open_table().compact()
    assert_table_intact(folders_read=3)

    with monkeypatch.context() as cleanup_patch, pytest.raises(InterruptedError):
        stop_after_call(cleanup_patch, tables, "remove_own_folder", 1)
        open_table().compact()
    assert_table_intact(folders_read=1)
    assert open_table().compact() == [] and not list(tmp_path.glob("*-part-*"))


def test_folders_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, ("x", 1)), "earlier")
    monkeypatch.setattr(folders, "_own_folders", set())
    table.append(make_key_value_df(spark, ("x", 2)), "later")
    [reported_uri], [stale_dir] = table.compact(), tmp_path.glob("*-part-*")
    assert reported_uri == f"file:{stale_dir}" and "earlier" in stale_dir.name
    assert collect_sorted_rows(table.read(), "key") == [
        (1,),
        (2,),
    ] and stale_dir.name not in str(table.read().inputFiles())


def test_auto_compaction_deletes_old_parts_after_reader_grace_period(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(make_key_value_df(spark, ("a", 1), ("b", 2)), "first")
    table.merge(
        make_key_value_df(spark, ("c", 3)),
        "second",
        delete=make_key_value_df(spark, ("a", 1)),
    )
    table.merge(make_key_value_df(spark, ("d", 2)), "third")
    assert len(list(tmp_path.glob("*-part-*"))) == 3
    monkeypatch.setattr(tables, "READER_SECONDS", 0)
    table.merge(
        table.read().filter("key = 3").withColumn("value", F.upper("value")), "fourth"
    )
    assert len(list(tmp_path.glob("*-part-*"))) == 2
    table.compact()
    assert collect_sorted_rows(table.read()) == [
        ("C", 3),
        ("d", 2),
    ] and table.labels() == ["first", "second", "third", "fourth"]
    assert spark.read.parquet(*map(str, list_parquet_files(tmp_path))).count() == 2


def test_compaction_can_exclude_latest_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for key in range(3):
        table.append(make_key_value_df(spark, ("x", key)), f"b{key}")
    assert table.compact(keep_newest=True) == [] and len(list(tmp_path.glob("0*"))) == 2
    assert table.read().count() == 3 and collect_sorted_rows(
        table.read(except_label="b2"), "key"
    ) == [(0,), (1,)]


def test_interrupted_stream_resumes_after_compaction(
    spark, example_dir, tmp_path, monkeypatch
):
    inputs = Inputs(spark, example_dir)
    feeder = FileStreamFeeder(inputs, "offer_lines", tmp_path)
    job = ReportStream(
        SourcingRun(inputs.replacing(offer_lines=feeder.stream)), str(tmp_path / "out")
    )
    feeder.deliver((1, 1, "4000000000042", "x", "5", "30"))
    job.catch_up()
    feeder.deliver((1, 2, "4000000000042", "x", "5", "40"))
    stop_after_call(monkeypatch, AppendTable, "append", 1)
    with pytest.raises(Exception, match="power cut"):
        job.catch_up()
    assert job.compact() == [] and not list(tmp_path.glob("out/lines/*batch0*"))
    assert collect_sorted_rows(job.catch_up(), "qnty") == [("70",)]


def test_archive_command_archives_only_completed_months(spark, tmp_path, capsys):
    timestamps = [
        NEW_YEAR - timedelta(microseconds=1),
        NEW_YEAR,
        NEW_YEAR + timedelta(days=31),
    ]
    rows = [
        {"offer_id": 1, "row_pos": row_pos, "loaded_at": loaded_at}
        for row_pos, loaded_at in enumerate(timestamps)
    ]
    lines_path = (
        f"{write_tables(tmp_path / 'tables', offer_lines=rows)}/offer_lines.parquet"
    )
    assert list(split_by_month(spark.read.parquet(lines_path), date(2026, 1, 31))) == [
        "2025-12"
    ]
    for run_date, expected_count in (("2026-02-28", 2), ("2026-03-01", 3)):
        assert (
            main(
                [
                    "archive",
                    f"--out={tmp_path}",
                    f"--add={lines_path}",
                    "--compact",
                    f"--run-date={run_date}",
                ]
            )
            == 0
        )
        assert f"{expected_count} lines in" in capsys.readouterr().out
    assert len(list_parquet_files(tmp_path / "lines")) == 1
