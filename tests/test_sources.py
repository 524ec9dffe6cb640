"""Tests for source readers, using synthetic and deliberately malformed documents."""

import csv
import io
import random
from math import nan

import pytest

from aidloom.errors import SchemaError
from aidloom.sources import csv_text
from aidloom.sources.csv_files import read_csv, read_csv_folder
from aidloom.sources.downloads import get_latest_downloads
from aidloom.sources.html_cells import extract_table_cells
from aidloom.sources.html_tables import extract_page_tables, explode_table_rows
from aidloom.sources.sheets import CellRange, header_problems, read_range
from aidloom.sources.tables import inline_table, read_with_schema
from tests.support import assert_rows, at, source


def documents(spark, **bodies):
    return inline_table(spark, list(bodies.items()), "file_path string, body string")


def page(table, first_div="<div><table><tr><td>legend</td></tr></table></div>"):
    return f"<table><tr><td>menu</table><div class=wide id='box'>{first_div}<div>{table}</div></div>"


def test_read_with_schema_widens_types_and_converts_nan_to_null(spark, tmp_path):
    path = str(tmp_path / "table")
    inline_table(
        spark, [("extra", nan, 1)], "note string, x double, id int"
    ).write.parquet(path)
    df = read_with_schema(spark, path, {"id": "bigint", "x": "double"})
    assert (df.dtypes, df.collect()) == (
        [("id", "bigint"), ("x", "double")],
        [(1, None)],
    )
    with pytest.raises(
        SchemaError,
        match="year is absent, expected int; note is string, expected double",
    ):
        read_with_schema(spark, path, {"year": "int", "note": "double"})


@pytest.mark.parametrize("lost", [None, *"abcdefghij"])
def test_read_with_schema_raises_if_any_file_is_missing_a_column(spark, tmp_path, lost):
    exprs = [
        "1",
        "1Y",
        "double('NaN')",
        "1.5BD",
        "string(NULL)",
        "id % 2 = 0",
        "DATE '2000-01-01'",
        "X'00'",
    ]
    df = (
        spark.range(2)
        .selectExpr(*exprs, "array('x')", "TIMESTAMP_NTZ '2000-01-01'")
        .toDF(*"abcdefghij")
    )
    for batch in (df, df.drop(str(lost)).limit(1), df, df):
        batch.write.mode("append").parquet(f"{tmp_path}/year=2000")
    schema = dict(df.dtypes) | {"b": "int", "d": "double", "year": "int"}
    if lost:
        with pytest.raises(SchemaError, match=f": {lost} is absent"):
            read_with_schema(spark, str(tmp_path), schema)
    else:
        assert read_with_schema(spark, str(tmp_path), schema).count() == 7


def test_selects_latest_download_even_if_body_is_null(spark):
    rows = [
        {"file_id": 9, "file_path": "a", "fetched_at": at("2024-01-01"), "body": "old"},
        {"file_id": 1, "file_path": "a", "body": None},
        {"file_id": 2, "file_path": "b", "body": "tied"},
        {"file_id": 3, "file_path": "b", "body": "wins"},
    ]
    files = source(spark, "stored_files", rows, fetched_at=at("2025-01-01"))
    assert_rows(
        get_latest_downloads(files).select("file_id", "body"), [(1, None), (3, "wins")]
    )


def test_parses_csv_lines_using_per_file_headers(spark):
    lines = [
        '\ufeff"b",a,b',
        '" x, ""y"" ", 1 ,ignored',
        " \t",
        'NA,"",',
        '"cut,2,3',
        "too,many,fields,here",
        '"a"b,2,3',
        ' "padded" ,"NA",3',
    ]
    files = documents(
        spark,
        one="\r\n".join(lines) + "\r\n",
        two="a\n7",
        bare="a,b",
        empty="",
        null=None,
    )
    parsed = csv_text.parse_csv_lines(files, {"first": "a", "second": "b"})
    expected = [
        ("one", 2, "1", 'x, "y"'),
        ("one", 4, None, None),
        ("one", 8, None, "padded"),
        ("two", 2, "7", None),
    ]
    assert_rows(
        parsed.filter("well_formed").select("file_path", "line_no", "first", "second"),
        expected,
    )
    assert_rows(
        csv_text.malformed_lines(parsed),
        [("one", line_no, lines[line_no - 1]) for line_no in (5, 6, 7)],
    )
    assert csv_text.count_data_lines(files) == 7


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(10)
    rows = [
        ["".join(rng.choices('a", \té', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["x", "y", "z"], *rows])
    parsed = csv_text.parse_csv_lines(
        documents(spark, file=buffer.getvalue()), {name: name for name in "xyz"}
    )
    expected = [
        (line_no, True, *(cell.strip() or None for cell in row))
        for line_no, row in enumerate(rows, 2)
    ]
    assert_rows(parsed.select("line_no", "well_formed", *"xyz"), expected)


def test_malformed_header_marks_all_lines_malformed(spark):
    assert_rows(
        csv_text.parse_csv_lines(documents(spark, file='a,"b\n1\n1,2')).select(
            "well_formed"
        ),
        [(False,)] * 2,
    )


def test_long_documents_and_fields_are_not_truncated(spark):
    count = 2 * csv_text.LINES_PER_BLOCK + 5
    body = "\n".join(
        [
            "n,text",
            *(f"{i},x" for i in range(2, count)),
            f'{count},"' + 'ab""' * 50_000 + '"',
        ]
    )
    rows = csv_text.parse_csv_lines(
        documents(spark, long=body), {"n": "n", "text": "text"}
    ).collect()
    assert sorted((row.line_no, row.n) for row in rows) == [
        (i, str(i)) for i in range(2, count + 1)
    ]
    assert max(rows, key=lambda row: row.line_no).text == 'ab"' * 50_000


def test_casts_csv_columns_by_header_name(spark, tmp_path):
    (tmp_path / "places.v2.csv").write_text(
        'No. of people,code,note\n 12.7 ,NA,"say ""hi"", then go"\nmany,BO,\n'
    )
    (tmp_path / "other.csv").write_text("id\n1\n")
    (tmp_path / "about.txt").write_text("not a table")
    path = str(tmp_path / "places.v2.csv")
    schema = {"code": "string", "No. of people": "int"}
    assert_rows(read_csv(spark, path, schema), [(None, 12), ("BO", None)])
    assert_rows(read_csv(spark, path, schema, missing=[""]), [("NA", 12), ("BO", None)])
    with pytest.raises(SchemaError, match="year"):
        read_csv(spark, path, {"year": "int"})
    tables = read_csv_folder(spark, str(tmp_path))
    assert sorted(tables) == ["other", "places.v2"]
    assert_rows(tables["places.v2"].select("note"), [('say "hi", then go',), (None,)])


def test_aligns_csv_files_with_different_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    assert_rows(read_csv(spark, str(tmp_path)), [(1, 2), (1, 2)])


def test_reads_cell_range_from_every_workbook(spark):
    rows = [
        ("a", "Data", 1, ["title"]),
        ("a", "Data", 2, ["x", " y ", "x", "x"]),
        ("a", "Data", 3, ["outside", "1", "2", "3"]),
        ("a", "Data", 4, []),
        ("a", "Data", 6, ["", "draft"]),
        ("a", "Notes", 3, ["", "note"]),
        ("b", "Data", 2, [None, "x", None, None, "y"]),
        ("b", "Data", 5, [None, "4", None, None, "5"]),
        ("c", "Data", 3, ["", "6"]),
    ]
    sheets = inline_table(
        spark,
        rows,
        "file_name string, sheet string, row_no bigint, cells array<string>",
    )
    cell_range = CellRange.of("Data!B2:D5")
    headers = {"first": "x", "second": "y"}
    assert_rows(
        read_range(sheets, cell_range, headers),
        [("a", 3, "2", "1"), ("a", 4, None, None), ("b", 5, "4", None)],
    )
    assert_rows(
        header_problems(sheets, cell_range, headers),
        [("b", True, ["y"]), ("c", False, ["x", "y"])],
    )


def test_parses_cell_range_address():
    assert CellRange.of("Estimates!A17:AV22000") == CellRange(
        "Estimates", 1, 17, 48, 22000
    )
    with pytest.raises(ValueError):
        CellRange.of("A1:B2")


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            page("<table><tr><th>a</th></tr><tr><td> <b>x</b> y\n</td></tr></table>"),
            [["a"], ["x y"]],
        ),
        (
            page("<TABLE><thead><tr><th>a<th>b<tbody><tr><td>1<td><tr><td>3</TABLE>"),
            [["a", "b"], ["1", ""], ["3"]],
        ),
        (
            page("<table><tr><td>&amp;lt; &#39;&eacute;&#x41; &lt;b&gt;</table>"),
            [["&lt; 'éA <b>"]],
        ),
        (
            page(
                '<table><tr><td title="a>b">x<br>y<!-- <td>no</td> --><![odd]></div></table>'
            ),
            [["xy"]],
        ),
        (
            page("<table><tr><td>a<table><tr><td>b</td></tr></table><td>c</table>"),
            [["ab", "c"]],
        ),
        (page("<p>intro<table><tr><td>1</table><table><tr><td>2</table>"), [["1"]]),
        (
            page(
                "<div><table><tr><td>deeper</table></div><table><tr><td>child</table>"
            ),
            [["child"]],
        ),
        (
            page(
                "<table><tr><td>x</table>",
                first_div="<div><div></div><div></div></div><hr>",
            ),
            [["x"]],
        ),
        (
            "<p>intro<section id=box><div></div><div><table><tr><td>x</table></div></section>",
            [["x"]],
        ),
        ("<p>intro<main id=box><p>a<div></div><p>b<div><table><tr><td>x", [["x"]]),
        (page("<table></table>"), []),
        (
            page("<table><tr><td>x</table>", first_div="")
            + "<div><table><tr><td>imprint</table></div>",
            None,
        ),
        ("<h1>Please try again later</h1>", None),
        (None, None),
    ],
)
def test_extracts_target_table_from_malformed_html(html, expected):
    assert extract_table_cells(html, "box", 2) == expected


def test_html_parser_does_not_raise_on_fuzzed_input():
    rng = random.Random(12)
    tags = [
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in ("div", "table", "tbody", "tr", "td", "p", "script")
    ]
    tokens = [
        *tags,
        "<",
        ">",
        "<!--",
        "<![",
        "<?",
        "&#",
        "&#x110000;",
        "&#" + "9" * 5000 + ";",
        "'",
        "text",
    ]
    for _ in range(3000):
        extract_table_cells(page("".join(rng.choices(tokens, k=12))), "box", 2)


def test_parses_table_rows_using_per_page_headers(spark):
    bodies = [
        page("<table><tr><th>A<th>B<tr><td>1<td>2<tr><td>3</table>"),
        page("<table><tr><th>B<tr><td></table>"),
        page("<table></table>"),
        None,
    ]
    pages = inline_table(spark, list(enumerate(bodies)), "file_id bigint, body string")
    df = explode_table_rows(extract_page_tables(pages, "box", 2), {"a": "A", "b": "B"})
    assert_rows(df, [(0, 1, "1", "2"), (0, 2, "3", None), (1, 1, None, "")])
