import pytest

from offerprep.llm.stages import run_stages
from offerprep.storage.folders import read_marker, write_marker
from tests.llm.corpus import documents
from tests.tables import collect_sorted_rows


class TwoStagePipeline:
    """Test pipeline that records which stages run. Set `failing` to make the second stage fail during its write."""

    def __init__(self, spark, work_dir):
        self.spark = spark
        self.folder = work_dir
        self.ran = []
        self.failing = False

    def add(self, *doc_ids):
        df = documents(self.spark, [(doc_id, "text") for doc_id in doc_ids]).selectExpr(
            "*", "1 AS _metadata"
        )
        df.write.mode("append").parquet(str(self.folder / "documents.parquet"))

    def run(self, settings=""):
        self.ran.clear()
        stages = [("odd", self._odd), ("tenfold", self._tenfold)]
        output_dirs = run_stages(
            self.spark, stages, str(self.folder), str(self.folder / "out"), settings
        )
        return [
            doc_id
            for doc_id, in collect_sorted_rows(
                self.spark.read.parquet(output_dirs["tenfold"])
            )
        ]

    def _odd(self, spark, docs, data_dir):
        self.ran.append("odd")
        return docs.filter("doc_id % 2 = 1")

    def _tenfold(self, spark, docs, data_dir):
        self.ran.append("tenfold")
        return docs.selectExpr(
            f"if({self.failing} AND doc_id = 3, raise_error('lost'), 10 * doc_id) AS doc_id"
        )


@pytest.fixture
def chain(spark, tmp_path):
    return TwoStagePipeline(spark, tmp_path)


def test_failed_run_resumes_from_incomplete_stage(chain):
    chain.add(1, 2, 3)
    chain.failing = True
    with pytest.raises(Exception, match="lost"):
        chain.run()
    chain.failing = False
    assert chain.run() == [10, 30] and chain.ran == ["tenfold"]
    assert chain.run() == [10, 30] and chain.ran == []


def test_changed_input_or_settings_rerun_all_stages(chain):
    chain.add()
    assert chain.run() == []
    chain.add(5)
    assert chain.run() == [50] and chain.ran == ["odd", "tenfold"]
    assert chain.run("other") == [50] and chain.ran == ["odd", "tenfold"]


def test_truncated_completion_marker_is_treated_as_missing(chain, spark):
    chain.add(1)
    chain.run()
    marker_path = str(chain.folder / "out/odd/_receipt")
    write_marker(spark, marker_path, read_marker(spark, marker_path)[:-3])
    assert chain.run() == [10] and chain.ran == ["odd", "tenfold"]
