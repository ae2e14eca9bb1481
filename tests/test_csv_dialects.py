"""Tests for reading the locale-specific CSV dialects that spreadsheet applications export."""

import csv
import io
from decimal import Decimal
from itertools import product

import pytest

from offerprep.sources.exports import FILE_KINDS, scan_table
from tests.tables import collect_sorted_rows

DIALECTS = list(product(",;\t", ("utf-8", "utf-16-le", "utf-16-be")))


def save(path, rows, separator: str, encoding: str = "utf-8") -> None:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    path.write_bytes(f"\N{BYTE ORDER MARK}{buffer.getvalue()}".encode(encoding))


def headers(kind: str) -> list[str]:
    return [field.header for field in FILE_KINDS[kind]]


@pytest.mark.parametrize("multi_line", [None, False])
def test_dialect_is_detected_per_file(spark, tmp_path, multi_line):
    valid_rows = [["B1", "1,2", ""], ["Bé;\tש", "", "3"]]
    malformed_row = ["B2", "4", 'a,;\t"b', "ש"]
    (tmp_path / "exports").mkdir()
    for index, dialect in enumerate(DIALECTS):
        file_name = f"{index}.tsv" if dialect[0] == "\t" else f"{index}.csv"
        save(
            tmp_path / "exports" / file_name,
            [headers("lookup"), *valid_rows, malformed_row],
            *dialect,
        )
    rejects_path = str(tmp_path / "rejects")
    df = scan_table(
        spark,
        str(tmp_path / "exports"),
        "lookup",
        multi_line=multi_line,
        rejects=rejects_path,
    )
    assert collect_sorted_rows(df) == [("B1", "1,2", None)] * len(DIALECTS) + [
        ("Bé;\tש", None, "3")
    ] * len(DIALECTS)
    assert collect_sorted_rows(spark.read.parquet(rejects_path), "cells") == [
        (malformed_row,)
    ] * len(DIALECTS)


def test_decimal_comma_is_parsed_only_in_semicolon_delimited_files(spark, tmp_path):
    for name, separator in (("comma", ","), ("semicolon", ";")):
        save(
            tmp_path / f"{name}.csv",
            [headers("market"), [name, "1,5E3", 7, "12,34", "12.5", 1, 1]],
            separator,
        )
    assert collect_sorted_rows(
        scan_table(spark, str(tmp_path), "market"),
        "asin",
        "rank_current",
        "bb_current",
        "bb_avg30",
    ) == [
        ("comma", None, None, Decimal("12.5")),
        ("semicolon", 1500, Decimal("12.34"), Decimal("12.5")),
    ]


@pytest.mark.parametrize(("title", "splits"), [("a;b", True), ("two\nlines", False)])
def test_multiline_fields_are_detected_with_non_comma_separator(
    spark, tmp_path, configure, title, splits
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    save(
        tmp_path / "list.csv",
        [["brand", "title"], *[[n, title] for n in range(500)]],
        ";",
    )
    df = scan_table(spark, str(tmp_path), "restrictions")
    assert collect_sorted_rows(df) == sorted((str(n),) for n in range(500))
    assert (df.rdd.getNumPartitions() > 1) == splits
