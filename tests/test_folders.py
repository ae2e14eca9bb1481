from pathlib import Path
from types import SimpleNamespace

import pytest

from offerprep.storage.folders import (
    materialize,
    materialize_step,
    release,
    save_table,
    scratch_scope,
    get_shared_root,
)


def get_table_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_dir = get_table_folder(materialize(spark.range(3)))
        assert (
            inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch = materialize(spark.range(3))
    saved = save_table(spark.range(3), str(tmp_path / "saved"))
    folders = [get_table_folder(scratch), get_table_folder(saved)]
    release(scratch, saved)
    assert [folder.exists() for folder in folders] == [False, True]


def test_materialize_step_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    def run_step():
        df = materialize(spark.range(3))
        intermediate_dirs.append(get_table_folder(df))
        return df

    with scratch_scope(spark):
        result_dir = get_table_folder(materialize_step(spark, run_step))
        assert result_dir.exists() and not intermediate_dirs[0].exists()
    assert not result_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
