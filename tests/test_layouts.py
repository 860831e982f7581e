"""Tests for CSV layout detection and normalization. Exports are synthetic, with some deliberately malformed lines."""

import pytest

from regsift.plans.intake import normalize_exports
from regsift.plans.migration import Migration
from regsift.queries.exports import normalize_export_files
from regsift.settings import MigrationSettings, Source
from regsift.sources.exports import (
    CsvFormat,
    ExportFolder,
    encode_lines,
    infer_encodings,
    restore_exports,
)
from regsift.sources.layouts import detect_layouts
from regsift.sources.tables import TABLE_SCHEMAS
from tests.support import (
    HEADER,
    to_multiset,
    collect_column,
    csv_line,
    make_df,
    write_tables,
)


@pytest.fixture
def inbox(spark, tmp_path):
    reordered_csv = ' entitytype ;Note;ENTITYNAME;EntityName\nTrust;x;"Müller; ""A""";other\nCompany'
    contents = {
        "latin.csv": reordered_csv.encode("latin-1"),
        "wide.csv": '\ufeffEntityName,EntityType\n\n 株式;会社 ,""\n"cut, short\na,b,c\nx"y,"'.encode(),
        "typeless.csv": f"{HEADER.replace('EntityType', 'Kind')}\n{csv_line()}".encode(),
        "blank.csv": b"  \n",
    }
    (tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    return ExportFolder(spark, str(tmp_path / "inbox"))


@pytest.fixture
def encodings(spark):
    return make_df(
        spark, [("latin.csv", "iso-8859-1")] * 2, "file_name string, encoding string"
    )


def test_fields_are_mapped_by_header_name(inbox, encodings, tmp_path):
    df = normalize_exports(inbox, str(tmp_path / "out"), encodings)
    assert to_multiset(
        df.select("file_name", "entity_id", "entity_name", "entity_type", "malformed")
    ) == {
        ("latin.csv", None, 'Müller; "A"', "Trust", False): 1,
        ("latin.csv", None, None, "Company", True): 1,
        ("wide.csv", None, " 株式;会社 ", None, False): 1,
        ("wide.csv", None, "cut, short", None, True): 1,
        ("wide.csv", None, "a", "b", True): 1,
        ("wide.csv", None, 'x"y', None, False): 1,
    }


def test_detects_layout_of_every_file(inbox, encodings):
    layouts = {row.file_name: row for row in detect_layouts(inbox, encodings).collect()}
    actual = {
        name: (row.delimiter, row.encoding, row.dropped_columns, row.set_aside)
        for name, row in layouts.items()
    }
    assert actual == {
        "latin.csv": (";", "ISO-8859-1", ["Note", "EntityName"], False),
        "wide.csv": (",", "UTF-8", [], False),
        "typeless.csv": (",", "UTF-8", ["Kind"], True),
        "blank.csv": (",", "UTF-8", [], True),
    }
    assert layouts["typeless.csv"].missing_columns == "EntityType"


def test_normalized_records_can_be_migrated(spark, inbox, encodings, tmp_path):
    for _ in range(2):
        normalize_exports(inbox, str(tmp_path / "out"), encodings)
    source = Source(str(tmp_path / "out" / "records"), "folder_table")
    migration = Migration(spark, MigrationSettings(source, str(tmp_path / "migrated")))
    migration.run(until="load")
    assert collect_column(migration.register.read(), "entity_name") == ['Müller; "A"']


def test_headerless_files_use_default_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(csv_line().replace(",", "|"))
    inbox = ExportFolder(
        spark, str(tmp_path / "a.csv"), CsvFormat(header=False, delimiter="|")
    )
    assert normalize_exports(inbox, str(tmp_path / "out")).collect() == [
        ("a.csv", *csv_line().split(","), False)
    ]


def test_exports_are_restored_as_latin1_with_utf8_fallback(spark, tmp_path):
    lines_df = make_df(
        spark,
        [("a", 1, "ü"), ("b", 1, "ü"), ("b", 2, "€")],
        TABLE_SCHEMAS["export_lines"],
    )
    restore_exports(encode_lines(lines_df, infer_encodings(lines_df)), str(tmp_path))
    assert [path.read_bytes() for path in sorted(tmp_path.glob("*/*/*.txt"))] == [
        b"\xfc\n",
        "ü\n€\n".encode(),
    ]


def test_latin1_characters_resembling_utf8_bom_are_preserved(spark, tmp_path):
    lines = [("a", 1, "ï»¿EntityID,EntityName,EntityType"), ("a", 2, "1,Ã¼,Trust")]
    df = normalize_export_files(spark, write_tables(tmp_path, export_lines=lines))
    assert df.select("entity_id", "entity_name").collect() == [(None, "Ã¼")]
