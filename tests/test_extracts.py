import csv
from datetime import date
from pathlib import Path

import pytest

from regsift.queries.migration import write_audit_copy
from regsift.queries.validation import quarantine_rejected_records
from regsift.schema import BUSINESS_COLUMNS, REGISTER_SCHEMA
from regsift.settings import DATE_FORMAT_CONF_KEY
from regsift.sinks.extracts import ExtractPublisher
from regsift.sources.exports import CsvFormat
from tests.support import to_multiset, collect_column, make_df, record, write_tables

# Synthetic edge cases for CSV quoting and escaping.
TEXTS = [None, "", " ", '""', '"', "a;b", ' "a" ', "a\\", '\\"', "\\N"]
TEXTS += ["a\nb", "a\r\nb", "a\r", "\t", "#", "株式", "\0"]


def register(spark, *rows):
    return make_df(
        spark,
        [{"entity_id": n, "entity_name": "A"} | row for n, row in enumerate(rows)],
        REGISTER_SCHEMA,
    )


def test_strings_round_trip_through_spark_and_stdlib_readers(spark, tmp_path):
    publisher = ExtractPublisher(
        spark, str(tmp_path), CsvFormat(delimiter=";"), "dd.MM.yyyy", rows_per_file=5
    )
    output_dir = publisher.publish(
        register(
            spark,
            *[{"industry": text, "last_update": date(987, 3, 4)} for text in TEXTS]
        )
    )
    assert collect_column(publisher.read().orderBy("entity_id"), "industry") == TEXTS
    assert set(collect_column(publisher.read(), "last_update")) == {"04.03.0987"}

    industry_by_id = {}
    for entry in publisher.manifest().collect():
        with open(Path(output_dir, entry.file), encoding="utf-8", newline="") as file:
            rows = list(csv.DictReader(file, delimiter=";"))
        assert (list(rows[0]), len(rows)) == (
            ["entity_id", *BUSINESS_COLUMNS],
            entry.file_rows,
        )
        industry_by_id |= {int(row["entity_id"]): row["industry"] for row in rows}
    assert industry_by_id == {n: text or "" for n, text in enumerate(TEXTS)}


def test_only_well_formed_country_codes_become_extract_names(spark, tmp_path):
    publisher = ExtractPublisher(spark, str(tmp_path))
    codes = ["US", "US", "USA", "us", "U", "US\n", "ÜS", "", None]
    publisher.publish(register(spark, *[{"country_code": code} for code in codes]))
    counts_df = publisher.read().select("extract_name", "manifest_rows")
    assert to_multiset(counts_df) == {("US", 2): 2, ("USA", 1): 1, ("other", 6): 6}


def test_only_successful_publish_replaces_previous_version(spark, tmp_path):
    publisher = ExtractPublisher(spark, str(tmp_path), CsvFormat(encoding="ISO-8859-1"))
    with pytest.raises(FileNotFoundError):
        publisher.read()
    publisher.publish(register(spark, {"country_code": "US"}))
    publisher.publish(register(spark, {"country_code": "DE", "entity_name": "Müller"}))
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        publisher.publish(register(spark, {"entity_name": "株式"}))
    assert publisher.read().select("extract_name", "entity_name").collect() == [
        ("DE", "Müller")
    ]
    publisher.publish(register(spark))
    assert publisher.read().isEmpty()


def test_audit_and_quarantine_outputs_use_session_date_format(
    spark, tmp_path, configure
):
    configure({DATE_FORMAT_CONF_KEY: "dd.MM.yyyy"})
    data_dir = write_tables(tmp_path / "data", legacy_entities=[record(status="?")])
    assert collect_column(write_audit_copy(spark, data_dir), "last_update") == [
        "15.06.2022"
    ]
    quarantine_rejected_records(spark, data_dir, str(tmp_path / "out"))
    assert any(
        "15.06.2022" in path.read_text() for path in tmp_path.glob("out/*/*.csv")
    )
