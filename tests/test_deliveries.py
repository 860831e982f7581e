import logging
from dataclasses import replace
from datetime import date

import pytest

from regsift.plans.deliveries import DeliveryQualityGate
from regsift.plans.migration import RejectThresholdExceeded, Migration
from regsift.schema import UPDATE_SCHEMA
from regsift.settings import MigrationSettings, Source
from regsift.sinks.folder_table import FolderTable
from tests.support import HEADER, to_multiset, collect_column, csv_line, make_df, update

FIRST, SECOND = date(2025, 2, 1), date(2025, 2, 2)


@pytest.fixture
def updates(spark):
    at_threshold = [update(n, registration_number=f"A{n}") for n in range(4)] + [
        update(4, entity_type="Guild")
    ]
    duplicates = [at_threshold[0], at_threshold[1] | {"update_id": 5}]
    over_threshold = [
        update(10 + n, None, 2, registration_number=f"A{n}") for n in range(3)
    ]
    return make_df(
        spark,
        [*at_threshold, *duplicates, *over_threshold, update(13, None, 2, status="?")],
        UPDATE_SCHEMA,
    )


def test_delivery_is_held_only_above_reject_threshold(
    spark, updates, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    gate = DeliveryQualityGate(spark, str(tmp_path), max_rejected_percent=20)
    assert to_multiset(gate.run(updates)) == {
        ("portal", FIRST, 6, 1, 1, 4, "published", 4): 1,
        ("portal", SECOND, 0, 0, 0, 0, "empty", 0): 1,
        (None, FIRST, 0, 0, 0, 0, "empty", 0): 1,
        (None, SECOND, 4, 0, 1, 3, "held", 0): 1,
    }
    assert sorted(collect_column(gate.held.read(), "update_id")) == [10, 11, 12, 13]
    assert collect_column(gate.quarantine.read(), "rejection_reasons") == [
        "Invalid entity type"
    ]


def test_reruns_resume_failed_load_and_release_held_deliveries_once(
    spark, updates, tmp_path, monkeypatch
):
    gate = DeliveryQualityGate(spark, str(tmp_path), max_rejected_percent=20)
    original_append = FolderTable.append

    def fail_on_target_append(table, rows, tag):
        if table == gate.target:
            raise OSError("stopped")
        return original_append(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderTable, "append", fail_on_target_append)
        gate.run(updates)
    for threshold, expected_counts in (
        (20, [4, 1, 4]),
        (25, [7, 2, 4]),
        (25, [7, 2, 4]),
    ):
        DeliveryQualityGate(spark, str(tmp_path), threshold).run(updates)
        assert [
            table.read().count() for table in (gate.target, gate.quarantine, gate.held)
        ] == expected_counts


def test_migration_loads_nothing_above_reject_threshold(spark, tmp_path, caplog):
    lines = [csv_line(registration_number=f"A{n}") for n in (1, 1, 2, 3)] + [
        csv_line(entity_type="Guild")
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    settings = MigrationSettings(
        Source(str(tmp_path / "export.csv")), str(tmp_path), max_rejected_percent=24.9
    )
    migration = Migration(spark, settings, "run")
    with pytest.raises(RejectThresholdExceeded):
        migration.run()
    assert (
        migration.register.read().count(),
        migration.quarantine.read().count(),
        migration.is_complete(),
    ) == (0, 1, False)

    caplog.clear()
    with caplog.at_level(logging.INFO, "regsift"):
        Migration(spark, replace(settings, max_rejected_percent=25), "run").run()
    assert [message for message in caplog.messages if message.startswith("after ")] == [
        "after reading: 5 records",
        "after deduplication: 4 records, 1 removed",
        "after validation: 3 records, 1 rejected",
        "after loading: 3 records in the register",
    ]


def test_reject_threshold_must_be_valid_percentage():
    with pytest.raises(ValueError, match="between 0 and 100"):
        MigrationSettings(Source("inbox"), "output", max_rejected_percent=120)
