"""Tests for incremental ingestion of CSV deliveries, downloads and new aid releases. All data is synthetic."""

import hashlib
import os

import pytest

from aidloom import cli
from aidloom.jobs.definitions import render_sql
from aidloom.jobs.study.panel import panel_vintage_diff
from aidloom.plans.build import Build
from aidloom.plans.study import Study
from aidloom.sources.csv_dialect import Dialect
from aidloom.sources.csv_files import (
    read_csv_records,
    malformed_records,
    read_csv,
    select_valid_records,
)
from aidloom.sources.downloads import build_download_history, ingest_downloads
from aidloom.sources.schemas import SCHEMAS
from aidloom.sources.tables import source_path
from aidloom.storage.files import encode_path_segment
from aidloom.storage.results import read_result
from tests.support import (
    assert_rows,
    at,
    data_dir,
    connect_duckdb,
    get_file_mtimes,
    source,
    write_files,
)

CONFLICTS_CSV = (
    "year,conflict_id,type_of_conflict,gwno_a,gwno_b,intensity_level,location_name\n"
    '2000,1,3," 1, 2 ",NA,1,"Upper\n2,Valley"\n2001,2,3,1,,1\n2002,3,3,1,,1,\n2003,4,3,1,,1,Coast,x\n'
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_fields_are_preserved_exactly(spark, tmp_path, line_end):
    texts = [
        "one\ntwo",
        "a\r\nb\rc\n\nd",
        'say ""hi"", then \\',
        "#é😀\\n",
        "x,\n" * 400_000 + "end",
    ]
    records = (f'{i},"{text}"' for i, text in enumerate(texts))
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}no,text", *records, "", "9,bare", ""]
    actual = read_csv(
        spark,
        write_files(tmp_path, {"a.csv": line_end.join(lines)}),
        {"no": "int", "text": "string"},
    )
    assert_rows(
        actual,
        [*((i, text.replace('""', '"')) for i, text in enumerate(texts)), (9, "bare")],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_records_with_wrong_field_count_are_reported_or_rejected(
    spark, tmp_path, multiline
):
    short_record = f'2,"{"x," * 700_000}"'
    folder = write_files(
        tmp_path, {"a.csv": f'a,b,c\n1,,\n{short_record}\n3,"x""",y,\n4\n'}
    )
    records = read_csv_records(spark, folder, dialect=Dialect(multiline=multiline))
    assert_rows(select_valid_records(records).select("a"), [("1",)])
    malformed = malformed_records(records).collect()
    actual = [
        (os.path.basename(file), reason, text.strip())
        for file, _, reason, text in malformed
    ]
    assert_rows(
        actual,
        [
            ("a.csv", "short", short_record),
            ("a.csv", "long", '3,"x""",y,'),
            ("a.csv", "short", "4"),
        ],
    )
    with pytest.raises(Exception, match="a.csv has a record that is too short"):
        read_csv(spark, folder, dialect=Dialect(multiline=multiline)).count()


def test_build_reads_sources_from_downloads_folder(spark, tmp_path):
    files = {
        "conflicts.csv": CONFLICTS_CSV,
        "codes/a b+c.csv": "code\n7\n",
        "gdp/current/x.csv": "Year,Value\n2000,5\n1",
    }
    downloads = write_files(tmp_path / "in [1]", files)
    build = Build(
        spark, str(tmp_path / "no tables"), tmp_path / "out", downloads=downloads
    )
    build.run(["conflict_flags", "code_lists"])
    assert_rows(
        build["conflict_flags"], [(1, 2000, True), (2, 2000, True), (1, 2002, True)]
    )
    assert_rows(build["code_lists"], [("a b+c", 2, 1, "code", "7")])
    assert_rows(
        build["national_accounts"].select("file_path", "year", "amount"),
        [("gdp/current/x.csv", 2000, 5.0)],
    )
    assert build.report_sizes()["conflict_flags/malformed_records"] == 2


def test_ingestion_appends_only_new_files_and_preserves_bytes(spark, tmp_path):
    padded_text = "\N{ZERO WIDTH NO-BREAK SPACE} é\r\n"
    table_path = source_path(tmp_path, "stored_files")
    initial_files = {
        "20240101T000000/a/b.csv": padded_text,
        f"20240101T000000/{encode_path_segment('_50% + x')}": "",
    }
    folder = write_files(tmp_path / "in", initial_files)
    cli.main(["land", folder, "--data", str(tmp_path)])
    write_files(
        tmp_path / "in",
        {
            "20230312T023000.000001/a/b.csv": padded_text,
            "20250101T000000/a/b.csv": "new",
        },
    )
    history = build_download_history(ingest_downloads(spark, folder, table_path))
    expected_downloads = [
        ("a/b.csv", "2023-03-12 02:30:00.000001", padded_text, True, False),
        ("a/b.csv", "2024-01-01", padded_text, False, False),
        ("a/b.csv", "2025-01-01", "new", True, True),
        ("_50% + x", "2024-01-01", "", True, True),
    ]
    expected_history = [
        (
            path,
            at(fetched_at),
            len(text.encode()),
            hashlib.sha256(text.encode()).hexdigest(),
            *flags,
        )
        for path, fetched_at, text, *flags in expected_downloads
    ]
    assert_rows(history, expected_history)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        ingest_downloads(spark, folder, table_path).count() == 4
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_refresh_reads_only_new_aid_and_rewrites_only_years_with_changed_codes(
    spark, tmp_path
):
    source_dir = str(tmp_path / "raw data")
    out_dir = tmp_path / "out"
    countries = [
        {"name": name, "name_words": [name], "gwn": gwn}
        for gwn, name in enumerate(["arland", "borvia"], 1)
    ]
    for name, rows in {"crosswalk": countries, "corrections": [], "states": []}.items():
        source(spark, name, rows).write.parquet(source_path(source_dir, name))

    def ingest_and_refresh(*reports, mode="append"):
        """Write reports to the source and refresh; return the build and the number of fact table rows written."""
        rows = [
            dict(zip(("de_recipientcode", "recipient_name", "year"), report))
            for report in reports
        ]
        raw_df = source(
            spark,
            "aid_activities",
            rows,
            category=10,
            bi_multi=1,
            usd_commitment_defl=1.0,
        )
        raw_df.coalesce(1).write.mode(mode).parquet(
            source_path(source_dir, "aid_activities")
        )
        mtimes_before = get_file_mtimes(out_dir)
        build = Build(spark, source_dir, out_dir).run(["flows_tidy"])
        new_files = [
            str(file)
            for file in get_file_mtimes(out_dir).keys() - mtimes_before.keys()
            if file.match("rows/*/*.parquet")
        ]
        for table in ("flows_tidy", "aid_totals"):
            assert_rows(build[table], Study(spark, source_dir)[table].collect())
        return build, spark.read.parquet(*new_files).count()

    arland_reports = [("ARL", "Arland", year) for year in range(2000, 2010)]
    first_build, _ = ingest_and_refresh(
        *arland_reports, ("BOR", "Borvya", 2001), ("BOR", "?", None)
    )
    assert ingest_and_refresh(("ARL", "Arland", 2005))[1] == 1
    # The new spelling resolves BOR, so its two existing years (three rows in total) are re-keyed.
    third_build, n_written = ingest_and_refresh(("BOR", "Borvia", 2020))
    assert n_written == 1 + 3
    assert_rows(
        third_build["flows_tidy"].where("recipient_gwcode = 2").select("year"),
        [(2001,), (None,), (2020,)],
    )
    assert (
        read_result(spark, out_dir, "flows_tidy").count() == 14
        and first_build["flows_tidy"].count() == 12
    )
    assert (
        ingest_and_refresh(("ARL", "Arland", 1999), mode="overwrite")[0][
            "flows_tidy"
        ].count()
        == 1
    )


def test_csv_aid_source_is_refreshed_incrementally(spark, tmp_path):
    def ingest_and_refresh(filename, year):
        values = {
            "year": year,
            "category": 10,
            "bi_multi": 1,
            "de_recipientcode": "ARL",
            "recipient_name": "Arland",
        }
        columns = SCHEMAS["aid_activities"]
        text = (
            ",".join(columns)
            + "\n"
            + ",".join(str(values.get(column, "")) for column in columns)
        )
        folder = write_files(tmp_path / "in", {f"aid_activities.csv/{filename}": text})
        return Build(
            spark, data_dir("sf0.001"), tmp_path / "out", downloads=folder
        ).run(["flows_tidy"])["flows_tidy"]

    initial_df = ingest_and_refresh("a.csv", 2000)
    refreshed_df = ingest_and_refresh("b.csv", 2001)
    assert_rows(refreshed_df.select("year"), [(2000,), (2001,)])
    assert set(initial_df.inputFiles()) < set(refreshed_df.inputFiles())


def test_vintage_diff_matches_full_panel_comparison(spark, tmp_path):
    folder = data_dir("sf0.01")
    current_db = connect_duckdb(folder)
    earlier_db = connect_duckdb(folder)
    cutoffs = {
        "aid_activities": "reported_at < '2025-01-01'",
        "disasters": "entered_at < '2025-01-01'",
    }
    for name, predicate in (
        cutoffs
        | dict.fromkeys(
            ("indicators_long", "stored_files"), "fetched_at < '2026-01-02'"
        )
    ).items():
        earlier_db.read_parquet(source_path(folder, name)).filter(
            predicate
        ).create_view(name)
    tables = (
        db.sql(render_sql("analysis_panel")).df() for db in (earlier_db, current_db)
    )
    panels = (table.set_index(["gwcode", "year"]).sort_index() for table in tables)
    old, new = (
        panel.select_dtypes(["number", "bool"]).astype(float).stack(future_stack=True)
        for panel in panels
    )
    is_unchanged = (
        (old == new)
        | (old.isna() & new.isna())
        | ((old - new).abs() / old.abs().clip(lower=1) <= 1e-9)
    )
    actual = (
        panel_vintage_diff(spark, folder, str(tmp_path))
        .toPandas()
        .set_index(["gwcode", "year", "column_name"])
    )
    assert set(actual.index) == set(old.index[~is_unchanged]) and {
        "filled",
        "revised",
    } <= set(actual.change_kind)
    for values, panel in ((actual.old_value, old), (actual.new_value, new)):
        assert values.tolist() == pytest.approx(
            panel[actual.index].tolist(), nan_ok=True, abs=1e-6, rel=1e-9
        )
    assert read_result(spark, tmp_path, "earlier_panel").count() == len(old.unstack())
