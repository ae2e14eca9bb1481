import cProfile
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerprep.sources import xlsx
from tests.spreadsheets import workbook_from_xml, build_workbook

TEXTS = (
    st.none()
    | st.text()
    | st.sampled_from(
        ["1", "-2.5", "4E+12", "80+", "TRUE", "_x000D_", "&amp;", "</row>"]
    )
)


def read(content: bytes):
    header, rows = xlsx.read_first_sheet(content)
    return header, list(rows)


def outcome(content: bytes):
    try:
        return read(content)
    except (SyntaxError, ValueError) as error:
        return repr(error)


def replace_in_workbook(content: bytes, old: bytes, new: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        assert any(old in source.read(name) for name in source.namelist())
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(old, new))
    return buffer.getvalue()


def rename_sheet(content: bytes) -> bytes:
    return replace_in_workbook(content, b'name="Sheet1"', b'name="Prices"')


def count_read_calls(content: bytes) -> int:
    read(content)
    profiler = cProfile.Profile()
    profiler.runcall(read, content)
    return sum(entry.callcount for entry in profiler.getstats())


def test_fast_path_makes_fewer_function_calls_than_cells():
    content = build_workbook(
        ["header"] * 50, [[i, f"text {i}"] * 25 for i in range(200)]
    )
    assert read(content)[1] == [
        (i + 2, [str(i), f"text {i}"] * 25, "nt" * 25) for i in range(200)
    ]
    assert count_read_calls(content) < 50 * 200


@settings(max_examples=200)
@given(
    st.lists(TEXTS, max_size=4),
    st.lists(st.lists(st.tuples(TEXTS, st.sampled_from("ndbt")), max_size=4)),
)
def test_fast_path_matches_generic_parser(headers, rows):
    buffer = io.BytesIO()
    xlsx.write_sheet(
        buffer,
        headers,
        [
            ([text for text, _ in row], [cell_type for _, cell_type in row])
            for row in rows
        ],
    )
    assert read(buffer.getvalue()) == read(rename_sheet(buffer.getvalue()))


# These edits and corruptions are synthetic test cases.
@pytest.mark.parametrize(
    ("old", "new"),
    [
        (b"Alba", b"&#65;lba"),
        (b"Alba", b"A &nbsp;"),
        (b"Alba", b"A & B"),
        (b"Alba", b"\xff"),
        (b"Alba", b"\x01"),
        (b"Alba", b"a\r\nb"),
        (b"Alba", b"]]>"),
        (b"Alba", b"<![CDATA[</row>]]>"),
        (b"Alba</t></is>", b"Alba</v>"),
        (b"<v>7</v>", b"<f>3+4</f><v>7</v>"),
        (b"<v>7</v>", b"<v></v>"),
        (b'r="B2"', b'r="E2"'),
        (b'<row r="3">', b'<row r="2">'),
        (b'<row r="3">', b'<row r="9">'),
        (b"</worksheet>", b""),
        (b'<cellXfs count="3"><xf/>', b'<cellXfs count="3"><xf numFmtId="14"/>'),
    ],
)
def test_reader_matches_generic_parser_on_edited_or_corrupt_sheets(old, new):
    content = replace_in_workbook(
        build_workbook(["name", "stock"], [["Alba", 7], ["Brio", 8]]), old, new
    )
    assert outcome(content) == outcome(rename_sheet(content))


@pytest.mark.parametrize("block_bytes", [1, 7, 100])
def test_reads_rows_and_strings_across_block_boundaries(monkeypatch, block_bytes):
    monkeypatch.setattr(xlsx, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(xlsx, "_HELD_BYTES", 2_000)
    names = [f"בושם {i}" for i in range(30)]
    shared_strings_workbook = workbook_from_xml(
        "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in range(30)),
        "".join(f"<si><t>{name}</t></si>" for name in names),
    )
    expected = names[:1], [
        (row_pos, [name], "t") for row_pos, name in enumerate(names[1:], 2)
    ]
    assert (
        read(shared_strings_workbook)
        == read(build_workbook(names[:1], [[name] for name in names[1:]]))
        == expected
    )
