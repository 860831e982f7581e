import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regsift.schema import REGISTER_SCHEMA, UPDATE_SCHEMA
from regsift.sinks import folder_table
from regsift.sinks.folder_table import FolderTable
from regsift.streaming.job import STATE_STORE_CONF, IncrementalAggregateTable, read_feed
from regsift.streaming.routing import UpdateRouter
from regsift.streaming.updates import (
    BestRecordTracker,
    QualityMonitor,
    ChangeDeduplicator,
    UpdateClassifier,
)
from tests.odd_tables import START
from tests.support import to_multiset, collect_column, make_df, record


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes updates to the inbox as one file and returns the inbox stream."""

    def write_updates(*updates):
        rows = [{"received_at": START} | update for update in updates]
        make_df(spark, rows, UPDATE_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        return read_feed(spark, str(tmp_path / "inbox"))

    return write_updates


@pytest.mark.parametrize("last_table", ["staging", "quarantine"])
def test_batch_failing_after_write_is_processed_exactly_once(
    spark, tmp_path, feed, monkeypatch, last_table
):
    job = UpdateRouter(spark, str(tmp_path / "job"))
    updates = [record(update_id=1), record(update_id=2, entity_type=None)]
    original_append = FolderTable.append

    def append_then_fail(table, df, tag):
        original_append(table, df, tag)
        if table.path.endswith(last_table):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTable, "append", append_then_fail)
        job.catch_up(feed(*updates))
    job.catch_up(feed(*updates, record(update_id=3)))
    routed_df = job.routed().select("update_id", "destination")
    assert sorted(routed_df.collect()) == [
        (1, "staging"),
        (2, "quarantine"),
        (3, "staging"),
    ]
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONF)


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path, feed):
    job = QualityMonitor(spark, str(tmp_path / "job"))
    query = job.start(feed(*[record(update_id=1)] * 3_000, record(update_id=2)))
    query.awaitTermination()
    assert collect_column(job.figures.read(), "update_count") == [2]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_null_and_empty_string_are_distinct_changes(spark, tmp_path, feed):
    job = ChangeDeduplicator(spark, str(tmp_path / "job"))
    job.catch_up(feed(record(update_id=1, state=None, state_code="")))
    job.catch_up(
        feed(
            record(update_id=2, state=None, state_code=""),
            record(update_id=3, state="", state_code=None),
        )
    )
    assert to_multiset(job.changes.read().select("state", "state_code")) == {
        (None, ""): 1,
        ("", None): 1,
    }


def test_only_higher_ranked_update_replaces_stored_record(spark, tmp_path, feed):
    job = BestRecordTracker(spark, str(tmp_path / "job"))
    best_records = []
    for update_id, overrides in [
        (5, {"industry": None}),
        (6, {"status": "Closed"}),
        (7, {"status": None}),
    ]:
        job.catch_up(feed(record(update_id=update_id, **overrides)))
        best_records += job.best.read().select("update_id", "is_valid").collect()
    assert best_records == [(5, True), (6, False), (6, False)]


def test_append_tables_are_compacted_as_batches_arrive(
    spark, tmp_path, feed, monkeypatch
):
    monkeypatch.setattr(folder_table, "FOLD_AFTER", 2)
    router = UpdateRouter(spark, str(tmp_path / "routes"))
    deduplicator = ChangeDeduplicator(spark, str(tmp_path / "resends"))
    classifier = UpdateClassifier(
        spark, str(tmp_path / "classes"), make_df(spark, [], REGISTER_SCHEMA)
    )
    for first_id in (1, 3):
        valid_update = record(update_id=first_id, entity_name=f"Mill {first_id}")
        stream = feed(
            valid_update,
            valid_update | {"update_id": first_id + 1, "entity_type": None},
        )
        for job in (router, deduplicator, classifier):
            job.catch_up(stream)
    tables = [
        router.staging,
        router.quarantine,
        deduplicator.changes,
        classifier.verdicts,
    ]
    assert [(table.read().count(), len(table.live_folders())) for table in tables] == [
        (2, 1),
        (2, 1),
        (4, 1),
        (4, 1),
    ]


def test_compaction_preserves_data_and_ignores_replayed_batches(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    sums = IncrementalAggregateTable(
        FolderTable(spark, str(tmp_path), "id bigint, n bigint"),
        sum_by_id,
        compact_after=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        sums.upsert(
            spark.range(batch_id + 1).selectExpr("id", "1L AS n"), f"batch-{batch_id}"
        )
    assert sorted(sums.read().collect()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert len(sums.table.live_folders()) == 2
