import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from regsift import files
from regsift.operators.reporting import summary
from regsift.plans.migration import STEPS, Migration
from regsift.plans.stages import Stages, select_source_columns
from regsift.rules import DedupRules, Rules
from regsift.schema import SOURCE_HEADERS
from regsift.settings import AUDIT_TRAILS, MigrationSettings, Source
from regsift.sinks.csv_copies import get_audit_copy
from regsift.sinks.folder_table import FolderTable
from regsift.sources.tables import table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    BLANK_RECORD,
    HEADER,
    collect_column,
    csv_line,
    make_raw_df,
    record,
    measure_rows_read,
    write_tables,
)

LINES = [
    csv_line(entity_id="1", status="y"),
    csv_line(entity_id="2", industry=" "),
    csv_line(
        entity_id=None,
        entity_name="Harbour Mills Ltd.",
        registration_number="AB1234567891",
    ),
    csv_line(
        entity_id="4",
        entity_name="Odd One",
        registration_number="CD1",
        entity_type="Club",
    ),
]
EXPECTED_SUMMARY = {
    "total_records": 4,
    "valid_records": 2,
    "rejected_records": 1,
    "duplicate_records": 1,
    "success_rate": 50,
}


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *LINES]))
    return MigrationSettings(
        Source(str(tmp_path / "export.csv")), str(tmp_path / "out")
    )


def reported(spark, settings, section):
    report_table = FolderTable(
        spark,
        f"{settings.folder('reports')}/rows",
        "section string, metric string, value double",
    )
    report_df = report_table.read()
    metrics = (
        report_df.filter(report_df.section == section)
        .select("metric", "value")
        .collect()
    )
    assert len(metrics) == len(dict(metrics))
    return dict(metrics)


def make_parquet_source(directory, rows):
    return Source(
        table_path(write_tables(directory, legacy_entities=rows), "legacy_entities"),
        "parquet",
    )


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_migration_loads_quarantines_and_reports(spark, settings, tmp_path):
    settings = replace(
        settings, audit=AUDIT_TRAILS, folders={"quarantine": str(tmp_path / "stewards")}
    )
    migration = Migration(spark, settings)
    assert migration.run() == list(STEPS)

    assert sorted(collect_column(migration.register.read(), "registration_number")) == [
        "AB1234567890",
        "AB1234567891",
    ]
    assert migration.quarantine.path.startswith(str(tmp_path / "stewards"))
    assert collect_column(migration.quarantine.read(), "rejection_reasons") == [
        "Invalid entity type"
    ]
    assert (
        get_audit_copy(spark, settings.folder("audit"), migration.run_time)
        .read()
        .count()
        == 3
    )
    changes_df, removed_df, crosswalk_df = (
        FolderTable(
            spark,
            f"{settings.folder('audit')}/{name}",
            "entity_id string, source_id string",
        ).read()
        for name in AUDIT_TRAILS[1:]
    )
    assert (changes_df.count(), collect_column(removed_df, "entity_id")) == (6, ["2"])
    assert sorted(collect_column(crosswalk_df, "source_id")) == ["1", "2", "4"]
    assert reported(spark, settings, "summary") == EXPECTED_SUMMARY
    fixes = reported(spark, settings, "fixes")
    assert (fixes["null_handling_count"], fixes["status_standardizations"]) == (1, 1)
    lines = [line.split() for line in migration.report_page().splitlines()]
    assert ["Invalid", "entity", "type", "1"] in lines and [
        "total_records",
        "4",
        "2",
        "-2",
        "-50.0%",
    ] in lines


@pytest.mark.parametrize("step", STEPS)
def test_restart_is_idempotent_after_failure_between_write_and_done_marker(
    spark, settings, monkeypatch, step
):
    settings = replace(settings, load="new_only", verify=step == "load")
    write_text = files.write_text

    def fail_on_done_marker(spark, path, text):
        if path.endswith(f"{step}.done"):
            raise OSError("power cut")
        write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_on_done_marker)
        Migration(spark, settings, "nightly").run()
    restarted = Migration(spark, settings, "nightly")
    assert not restarted.is_complete()
    assert restarted.run() == list(STEPS[STEPS.index(step) :])

    assert (restarted.register.read().count(), restarted.quarantine.read().count()) == (
        2,
        1,
    )
    assert reported(spark, settings, "summary") == EXPECTED_SUMMARY
    mtimes_before = snapshot_mtimes(settings.output)
    assert Migration(spark, settings, "nightly").run() == []
    assert snapshot_mtimes(settings.output) == mtimes_before


def test_restart_after_process_step_does_not_require_source(spark, settings, tmp_path):
    Migration(spark, settings, "nightly").run(until="process")
    Migration(
        spark, replace(settings, source=Source(str(tmp_path / "gone"))), "nightly"
    ).run()
    assert reported(spark, settings, "summary") == EXPECTED_SUMMARY


def test_restart_with_different_rules_raises(spark, settings):
    Migration(spark, settings, "nightly").run(until="process")
    with pytest.raises(ValueError, match="other rules"):
        Migration(spark, replace(settings, compat=True), "nightly").run()


@pytest.mark.parametrize(
    "change", [{"compat": True}, {"rules": Rules(dedup=DedupRules("fuzzy_match"))}]
)
def test_record_counts_reconcile_with_non_default_strategies(spark, settings, change):
    Migration(spark, replace(settings, **change)).run()
    expected = EXPECTED_SUMMARY | {
        "valid_records": 1,
        "duplicate_records": 2,
        "success_rate": 25,
    }
    assert reported(spark, settings, "summary") == expected


def test_compat_report_does_not_rescan_source_or_survivors(
    spark, settings, tmp_path, caplog
):
    # INFO logging would trigger an extra count of the register.
    caplog.set_level("WARNING", "regsift")
    migration = Migration(spark, replace(settings, compat=True))
    migration.run(until="process")

    def finish_migration():
        migration.run()
        return migration.register.read()

    rows_read = measure_rows_read(spark, finish_migration, tmp_path)
    report_df = FolderTable(
        spark, f"{settings.folder('reports')}/rows", "metric string"
    ).read()
    # The survivors are read once for the register and once for the quarantine.
    assert (
        rows_read
        == 2 * migration.survivors.read().count()
        + report_df.count()
        + migration.register.read().count()
    )
    assert reported(spark, settings, "summary")["total_records"] == len(LINES)


@pytest.mark.parametrize("compat", [False, True])
@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_tables()["legacy_entities"] * 2,
        [BLANK_RECORD, BLANK_RECORD, record(entity_id=None)],
        [],
    ],
    ids=["awkward and repeated", "no ids", "empty"],
)
def test_metrics_observed_on_write_match_metrics_recomputed_on_restart(
    spark, tmp_path, rows, compat
):
    source = make_parquet_source(tmp_path / "data", rows)
    full_settings, restart_settings = (
        MigrationSettings(source, str(tmp_path / name), compat=compat)
        for name in ("whole", "stopped")
    )
    Migration(spark, restart_settings, "nightly").run(until="process")
    reports = []
    for migration in (
        Migration(spark, full_settings),
        Migration(spark, restart_settings, "nightly"),
    ):
        migration.run()
        reports.append(migration.report_page().splitlines()[1:])
    assert reports[0] == reports[1]
    assert reported(spark, full_settings, "summary")["total_records"] == len(rows)


def test_stages_accept_source_header_names_and_can_skip_cleansing(spark):
    df = make_raw_df(
        spark, record(), record(), BLANK_RECORD, BLANK_RECORD
    ).withColumnsRenamed(SOURCE_HEADERS)
    stages = Stages(df, cleansing=False)
    assert collect_column(stages.accepted, "last_update") == ["6/15/22"]
    assert (
        collect_column(stages.rejected, "rejection_reasons")
        == ["Missing required fields"] * 2
    )
    assert summary(stages.counters).collect() == [(4, 1, 2, 1, 25.0)]


def test_error_lists_missing_source_columns(spark):
    with pytest.raises(ValueError, match="lacks the columns state, status"):
        select_source_columns(make_raw_df(spark, record()).drop("state", "status"))


def test_empty_source_raises_only_when_records_are_required(spark, settings, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="no records"):
        Migration(spark, replace(settings, require_records=True)).run()
    assert Migration(spark, settings).run(until="process") == ["process"]


def test_csv_copies_use_configured_date_format(spark, settings):
    migration = Migration(
        spark, replace(settings, date_format="dd.MM.yyyy", audit=["processed_data"])
    )
    migration.run(until="audit")
    audit_df = get_audit_copy(
        spark, settings.folder("audit"), migration.run_time
    ).read()
    assert set(collect_column(audit_df, "last_update")) == {"15.06.2022"}
    assert collect_column(
        spark.read.csv(migration.quarantine.path, header=True), "last_update"
    ) == ["15.06.2022"]
    assert collect_column(migration.quarantine.read(), "last_update") == [
        date(2022, 6, 15)
    ]


def test_logs_record_counts(spark, settings, caplog):
    with caplog.at_level("INFO", "regsift"):
        Migration(spark, settings).run()
    assert all(
        f"{metric} {value}" in caplog.text for metric, value in EXPECTED_SUMMARY.items()
    )
