import uuid
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from regsift import files
from regsift.schema import BUSINESS_COLUMNS, QUARANTINE_COLUMNS
from regsift.sinks import folder_table
from regsift.sinks.csv_copies import get_quarantine_copy
from regsift.sinks.folder_table import FolderTable
from regsift.sources.tables import read_table
from tests.support import to_multiset, make_cleansed_df, collect_column, record

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def companies(spark, *names):
    rows = [record(entity_name=name, registration_number=None) for name in names]
    return make_cleansed_df(spark, *rows).select(*BUSINESS_COLUMNS)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(99).selectExpr("if(id < 98, id, raise_error('broken')) AS id"),
            "second",
        )
    assert sorted(collect_column(table.read(), "id")) == [0, 1]
    assert table.replace(table.read().selectExpr("id + 10 AS id"), "second")
    assert not table.append(spark.range(2), "first")
    assert sorted(collect_column(table.read(), "id")) == [10, 11]


def test_writes_apply_in_commit_order_regardless_of_mode_and_tag(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), "id bigint")
    for index, tag in enumerate(["z", "x-full-y", "y", "b", "a"]):
        assert (table.replace if index in (0, 2) else table.append)(
            spark.range(index, index + 1), tag
        )
    assert sorted(collect_column(table.read(), "id")) == [2, 3, 4]


def test_file_operations_per_write_stay_constant(spark, tmp_path, monkeypatch):
    table = FolderTable(spark, str(tmp_path), "id bigint")
    locate = files._locate
    operations = []
    monkeypatch.setattr(
        files, "_locate", lambda *args: operations[-1].append(args[1]) or locate(*args)
    )
    for batch in range(6):
        operations.append([])
        table.append(spark.range(1), f"batch-{batch}")
        assert len(table.live_folders()) == batch + 1
    assert len(operations[-1]) == len(operations[1]) and not any(
        "*" in path for path in operations[-1]
    )


@pytest.mark.parametrize("torn", ["", '{"attempt": "0000'])
def test_table_recovers_from_truncated_manifest(spark, tmp_path, torn):
    table = FolderTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "first")
    (tmp_path / "_manifest.json").write_text(torn)
    assert not table.append(spark.range(1), "first") and table.append(
        spark.range(1, 2), "second"
    )
    assert sorted(collect_column(table.read(), "id")) == [0, 1]


def test_compaction_preserves_rows_and_limits_folders_despite_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_table, "FOLD_AFTER", 3)
    table = FolderTable(spark, str(tmp_path), "id bigint")
    folder_counts = []
    for batch in range(13):
        if batch == 8:
            with pytest.raises(Exception, match="broken"):
                table.append_folding(
                    spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
                    "batch-8",
                )
            assert sorted(collect_column(table.read(), "id")) == list(range(8))
        assert table.append_folding(
            spark.range(batch, batch + 1, numPartitions=1), f"batch-{batch}"
        )
        assert not table.append_folding(spark.range(5), f"batch-{batch // 2}")
        folder_counts.append(len(table.live_folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert sorted(collect_column(table.read(), "id")) == list(range(13))
    (tmp_path / "_manifest.json").write_text("")
    assert (
        sorted(collect_column(table.read(), "id")) == list(range(13))
        and len(table.live_folders()) == 3
    )


@pytest.mark.parametrize("tag", ["", "..", "a/b", "*"])
def test_rejects_tags_that_are_unsafe_folder_names(spark, tmp_path, tag):
    with pytest.raises(ValueError, match="folder name"):
        FolderTable(spark, str(tmp_path), "id bigint").append(spark.range(1), tag)


def test_quarantine_round_trips_arbitrary_text_and_isolates_runs(spark, tmp_path):
    # Synthetic names that cover CSV serialization edge cases.
    names = [
        'a,"b"',
        '"',
        "back\\",
        '\\"',
        "\ttabs\t",
        "two\nlines",
        "cr\r\nlf\r",
        "\xa0",
        "#",
        "null",
        "n" * 70_000,
    ]
    cleansed_df = make_cleansed_df(
        spark, *[record(entity_id=name, entity_name=name) for name in [*names, None]]
    )
    rejected_df = cleansed_df.withColumn("rejection_reasons", F.lit("a; b")).select(
        *QUARANTINE_COLUMNS
    )
    today_sink, tomorrow_sink = (
        get_quarantine_copy(spark, str(tmp_path), NOON + timedelta(days))
        for days in (0, 1)
    )
    today_sink.write(rejected_df)
    today_sink.write(rejected_df)
    tomorrow_sink.write(rejected_df.limit(0))
    assert today_sink.path.endswith(
        "quarantine_validation_failed_20250301_120000_000000"
    )
    assert (
        to_multiset(today_sink.read()) == to_multiset(rejected_df)
        and tomorrow_sink.read().isEmpty()
    )
