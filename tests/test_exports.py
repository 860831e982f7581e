"""Tests for reading and ingesting CSV files. The lines are synthetic, and many are deliberately malformed."""

import csv
import random
from collections import Counter

import pytest

from regsift.plans.intake import FileIngestion
from regsift.queries.exports import (
    check_export_files,
    ingest_checked_exports,
    read_csv_exports,
)
from regsift.queries.migration import migrate_csv_exports
from regsift.queries.streams import stream_csv_exports
from regsift.sinks.folder_table import FolderTable
from regsift.sources.exports import (
    CsvFormat,
    ExportFolder,
    check_headers,
    restore_exports,
)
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
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_export(inbox, file_name, *lines, encoding="utf-8"):
    (inbox / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding=encoding
    )


def expected_record(file_name, line):
    fields = next(csv.reader([line]))
    return (
        file_name,
        *[field or None for field in (fields + [""] * 13)[:13]],
        len(fields) != 13,
    )


def test_truncated_line_parsing_matches_stdlib_csv(spark, inbox):
    rng = random.Random(4)
    fields = ["", "a", " b ", "#", "c\t", "d\\", 'e"f', ' "g"']
    fields += [
        '""',
        '""""',
        '" "',
        '"\t"',
        '"h,i"',
        '"j,"',
        '"k""l"',
        '"""m"""',
        '"n\\"',
    ]
    full_lines = [
        ",".join(rng.choices(fields, k=num_fields))
        for num_fields in [13] * 40 + [14] * 10
    ]
    lines = [line[:end] for line in full_lines for end in range(len(line) + 1)]
    write_export(inbox, "cut.csv", HEADER, *lines)
    expected = Counter(
        expected_record("cut.csv", line) for line in lines if line.strip(" ")
    )
    actual = to_multiset(ExportFolder(spark, str(inbox)).records())
    assert (actual - expected, expected - actual) == ({}, {})


def test_tab_and_control_character_lines_are_not_treated_as_blank(spark, inbox):
    lines = ["\t", " \t ", "\x1a", "\x00", "\x0c", "\ufeff"]
    write_export(inbox, "a.csv", "\t", *lines)
    assert ExportFolder(spark, str(inbox)).records().collect() == [
        expected_record("a.csv", line) for line in lines
    ]


@pytest.mark.parametrize("lines_per_part", [7, 1000])
def test_reader_ingestion_stream_and_report_counts_match_file_check(
    spark, tmp_path, monkeypatch, lines_per_part
):
    monkeypatch.setattr("regsift.sources.exports.MIN_LINES_PER_PART", lines_per_part)
    body = [*[csv_line(entity_id=str(n)) for n in range(14)], "\t", "", "\x1a", "  "]
    headers = {
        "plain.csv": HEADER,
        "marked.csv": "\ufeff" + HEADER,
        "tab.csv": "\t",
        "mark.csv": "\ufeff",
    }
    lines = [
        (name, *line)
        for name, header in headers.items()
        for line in enumerate([header, *body], start=1)
    ]
    data_dir = write_tables(tmp_path / "data", export_lines=lines)
    output_dir = str(tmp_path / "out")

    counts = dict(
        check_export_files(spark, data_dir)
        .select("file_name", "record_count")
        .collect()
    )
    assert (
        counts
        == dict.fromkeys(headers, 16)
        == Counter(collect_column(read_csv_exports(spark, data_dir), "file_name"))
    )
    assert Counter(
        collect_column(ingest_checked_exports(spark, data_dir), "file_name")
    ) == {"plain.csv": 16, "marked.csv": 16}
    for _ in range(2):
        assert (
            dict(
                stream_csv_exports(spark, data_dir, output_dir)
                .select("file_name", "record_count")
                .collect()
            )
            == counts
        )
    migrate_csv_exports(spark, data_dir, output_dir)
    report_df = FolderTable(
        spark,
        f"{output_dir}/reports/rows",
        "section string, metric string, value double",
    ).read()
    assert collect_column(
        report_df.filter("section = 'summary' AND metric = 'total_records'"), "value"
    ) == [64]


def test_only_first_non_blank_line_is_treated_as_header(spark, inbox):
    write_export(inbox, "a b+%41.csv", "", "  ", csv_line(), HEADER, "", csv_line())
    expected = [expected_record("a b+%41.csv", line) for line in (HEADER, csv_line())]
    assert ExportFolder(spark, str(inbox)).records().collect() == expected


def test_malformed_flag_is_unaffected_by_column_pruning(spark, inbox):
    write_export(inbox, "a.csv", HEADER, "1,short", csv_line(), csv_line() + ",surplus")
    assert collect_column(ExportFolder(spark, str(inbox)).records(), "malformed") == [
        True,
        False,
        True,
    ]


def test_header_delimiter_and_encoding_are_configurable(spark, inbox):
    write_export(
        inbox,
        "a.csv",
        csv_line(entity_name="Müller").replace(",", "|"),
        encoding="latin-1",
    )
    df = ExportFolder(
        spark, str(inbox), CsvFormat(header=False, delimiter="|", encoding="ISO-8859-1")
    ).records()
    assert df.select("entity_name", "malformed").collect() == [("Müller", False)]


def test_file_split_across_partitions_has_one_header(spark, inbox, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_export(
        inbox,
        "a.csv",
        "\ufeff" + HEADER + "\r",
        *[csv_line(entity_id=str(n)) + "\r" for n in range(100)],
    )
    exports = ExportFolder(spark, str(inbox))
    assert check_headers(exports.headers()).collect() == [
        ("a.csv", 100, None, True, True)
    ]
    assert to_multiset(exports.records().select("entity_id", "last_update")) == {
        (str(n), "6/15/22"): 1 for n in range(100)
    }


def test_export_restored_in_parts_reads_as_one_file(spark, inbox):
    lines = [
        "",
        "",
        "",
        HEADER,
        *[csv_line(entity_id=str(n)) for n in range(10)],
        HEADER,
        "",
        "",
        " ",
    ]
    archive_df = make_df(
        spark,
        [("a/b.csv", *line) for line in enumerate(lines, start=1)],
        TABLE_SCHEMAS["export_lines"],
    )
    exports = restore_exports(archive_df, str(inbox), lines_per_part=3)
    assert to_multiset(exports.records()) == Counter(
        expected_record("a/b.csv", line) for line in lines[4:-3]
    )
    assert exports.headers().collect() == [("a/b.csv", HEADER, 11)]


@pytest.mark.parametrize("name", ["007", "", "_a/b c+%41=ü"])
def test_restored_exports_preserve_arbitrary_file_names(spark, inbox, name):
    archive_df = make_df(
        spark, [(name, 1, HEADER), (name, 2, csv_line())], TABLE_SCHEMAS["export_lines"]
    )
    exports = restore_exports(archive_df, str(inbox))
    assert (
        collect_column(exports.file_names(), "file_name")
        == collect_column(exports.records(only=[name]), "file_name")
        == [name]
    )


def test_ingestion_ledger_lists_each_file_once_with_rejection_reason(
    spark, inbox, tmp_path
):
    ingestion = FileIngestion(
        ExportFolder(spark, str(inbox)), str(tmp_path / "out"), files_per_lot=3
    )
    write_export(inbox, "good.csv", HEADER, csv_line())
    write_export(inbox, "header.csv", HEADER)
    write_export(inbox, "narrow.csv", HEADER.removesuffix(",LastUpdate"), csv_line())
    write_export(inbox, "shifted.csv", "Notes," + HEADER, csv_line())
    assert ingestion.run() == 4
    write_export(inbox, "later.csv", HEADER, csv_line())
    assert (ingestion.run(), ingestion.run()) == (1, 0)

    assert sorted(collect_column(ingestion.raw.read(), "file_name")) == [
        "good.csv",
        "later.csv",
    ]
    assert sorted(ingestion.ledger.read().select("file_name", "refusal").collect()) == [
        ("good.csv", None),
        ("header.csv", "no records"),
        ("later.csv", None),
        ("narrow.csv", "missing columns: LastUpdate"),
        ("shifted.csv", "columns out of order"),
    ]


def test_ingestion_resumes_batch_that_failed_after_ledger_write(
    spark, inbox, tmp_path, monkeypatch
):
    ingestion = FileIngestion(ExportFolder(spark, str(inbox)), str(tmp_path / "out"))
    write_export(inbox, "good.csv", HEADER, csv_line())
    original_append = FolderTable.append

    def fail_on_raw_append(table, rows, tag):
        if table == ingestion.raw:
            raise OSError("disk full")
        return original_append(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderTable, "append", fail_on_raw_append)
        ingestion.run()
    ingestion.run()
    assert ingestion.raw.read().count() == ingestion.ledger.read().count() == 1
