from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from offerprep.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from offerprep.llm.quality import QualityFilter
from offerprep.llm.queries import WORD_VOCABULARY
from offerprep.llm.secret_scan import find_secrets
from offerprep.llm.token_files import read_token_files, write_token_files
from offerprep.llm.tokenizing import WordTokenizer, vocabulary_file
from offerprep.storage import folders
from tests.llm.corpus import SCHEMA, documents, sort_rows, read_document_rows, words
from tests.llm.test_mixing import reference_targets
from tests.tables import collect_sorted_rows
from tests.test_lost_tasks import fail_task_once


def collect_stage_results(spark, docs, work_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(work_dir)).write.parquet(str(work_dir / name))
        docs = results[name] = spark.read.parquet(str(work_dir / name))
    return results


def test_each_stage_transforms_input_and_full_run_matches_staged_run(
    spark, small_dir, tmp_path, library_encoding
):
    rows = read_document_rows(small_dir)
    original_id, text, *rest = max(
        rows, key=lambda row: (len(set(words(row[1]))), -row[0])
    )
    rows += [
        (900, "这不是任何已知的语言 " * 9),
        (901, text.replace(" ", "\t "), *rest),
        (902, f"{text} the", *rest),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_stage_results(spark, documents(spark, rows), tmp_path)

    language_filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in results.values()
    )
    assert set(language_filtered) == {row[0] for row in rows} - {900}
    assert (
        exact_deduped < language_filtered
        and 901 not in exact_deduped
        and 902 in exact_deduped
    )
    assert (
        near_deduped < exact_deduped
        and 902 not in near_deduped
        and original_id in near_deduped
    )
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2, 3}
    texts = {row[0]: row[1] for row in rows}
    encoding = library_encoding()
    expected = sorted(
        (
            doc_id,
            encoding.encode_ordinary(texts[doc_id]),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id in mixed.elements()
    )
    for encoded_df in (
        results["bpe_encoding"],
        corpus_pipeline.run(spark, str(tmp_path)),
    ):
        assert (
            collect_sorted_rows(encoded_df, "doc_id", "ids", "decoded_sha256")
            == expected
        )


def test_cli_saves_and_reuses_stage_outputs(spark, small_dir, tmp_path, capsys):
    args = ["--data", small_dir, "--out", str(tmp_path)]
    corpus_pipeline.main(args)
    stdout = capsys.readouterr().out
    assert [line.split(":")[0] for line in stdout.splitlines()] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert collect_sorted_rows(
        spark.read.parquet(stdout.split()[-1])
    ) == collect_sorted_rows(corpus_pipeline.run(spark, small_dir))
    corpus_pipeline.main(args)
    assert capsys.readouterr().out == stdout


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, request, tmp_path, table
):
    docs = request.getfixturevalue(table)
    *filtered_dfs, encoded_df = collect_stage_results(spark, docs, tmp_path).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert encoded_df.isEmpty() == docs.isEmpty()

    rows_with_letters = [
        row
        for row in collect_sorted_rows(docs, *SCHEMA.names)
        if any(map(str.isalpha, row[1] or ""))
    ]
    language_filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, *SCHEMA.names) for df in filtered_dfs
    )
    assert language_filtered == rows_with_letters and near_deduped == exact_deduped
    assert [row[:2] for row in exact_deduped] == sort_rows(
        {row[:2] for row in rows_with_letters}
    )
    sizes, targets = reference_targets(near_deduped)
    assert all(
        mixed.count(row) - targets[row[3]] // sizes[row[3]] in (0, 1)
        for row in near_deduped
    )
    assert set(mixed) <= set(near_deduped)
    assert collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256") == sort_rows(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text, *_ in mixed
    )


def test_native_operators_do_not_run_python_on_executors(spark, monkeypatch):
    plans, save_table = [], folders.save_table

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        folders, "save_table", lambda df, path: save_table(record_plan(df), path)
    )
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "string(id % 4) AS text", "'a' AS source"
    )
    for operator in (
        find_secrets,
        exact_duplicate_groups,
        drop_exact_duplicates,
        lambda df: QualityFilter(df).cleaned(),
    ):
        record_plan(operator(docs))
    assert len(plans) > 10 and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_token_files_are_complete_after_task_retries(spark, tmp_path, monkeypatch):
    save_table = folders.save_table
    monkeypatch.setattr(
        folders, "save_table", lambda df, path: save_table(fail_task_once(df), path)
    )
    docs = documents(spark, [(n, "the " * n) for n in range(40)])
    write_token_files(
        docs,
        WordTokenizer(vocabulary_file(WORD_VOCABULARY)),
        str(tmp_path),
        2,
        shard_tokens=50,
    )
    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert stored_rows == [(n, n * (n + 1) // 2, n + 1) for n in range(40)]
    assert (
        len(list(tmp_path.glob("*/*.tok")))
        == spark.read.parquet(str(tmp_path / "manifest")).count()
    )
