"""Streaming jobs that replay stored input in several batches, restarting between batches.

If ``output`` is not set, a job's input directory, checkpoint and tables last only for the application's lifetime.
"""

from pyspark.sql import DataFrame, SparkSession

from regsift.schema import QUARANTINE_COLUMNS
from regsift.settings import get_session_rules
from regsift.sources.tables import read_table
from regsift.streaming.job import MAX_BYTES_PER_BATCH, StreamJob
from regsift.streaming.replay import replay_exports, replay_feed
from regsift.streaming.routing import ExportRouter, UpdateRouter
from regsift.streaming.updates import (
    BestRecordTracker,
    QualityMonitor,
    ChangeDeduplicator,
    UpdateClassifier,
)
from regsift.workspace import create_temp_dir


def _replay(job: StreamJob, folder: str) -> None:
    replay_feed(
        job, read_table(job.spark, folder, "entity_updates"), f"{job.folder}/inbox"
    )


def stream_csv_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean, validate and route records as each export file arrives, and return counts per file."""
    job = ExportRouter(
        spark, output or create_temp_dir(spark, "stream"), get_session_rules(spark)
    )
    for exports in replay_exports(
        read_table(spark, folder, "export_lines"), f"{job.folder}/inbox", lots=3
    ):
        job.catch_up(exports.line_stream(MAX_BYTES_PER_BATCH))
    return job.counts_per_file()


def stream_validate_and_route(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean and validate the update stream, routing each update exactly once to staging or quarantine."""
    job = UpdateRouter(
        spark, output or create_temp_dir(spark, "stream"), get_session_rules(spark)
    )
    _replay(job, folder)
    return job.routed().select("update_id", "destination", *QUARANTINE_COLUMNS)


def stream_best_record_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each company's best record, producing the same result as batch deduplication."""
    job = BestRecordTracker(
        spark, output or create_temp_dir(spark, "stream"), get_session_rules(spark)
    )
    _replay(job, folder)
    return job.best.read()


def stream_drop_resent_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records that source systems resend under new update IDs, emitting each change once."""
    job = ChangeDeduplicator(
        spark, output or create_temp_dir(spark, "stream"), get_session_rules(spark)
    )
    _replay(job, folder)
    return job.changes.read()


def stream_quality_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain running daily metrics per source system: rejected updates, late updates and failures per rule."""
    job = QualityMonitor(
        spark, output or create_temp_dir(spark, "stream"), get_session_rules(spark)
    )
    _replay(job, folder)
    return job.figures.read()


def stream_classify_against_loaded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Classify each incoming update against the register as new, changed, stale or unchanged."""
    register_df = read_table(spark, folder, "loaded_entities")
    job = UpdateClassifier(
        spark,
        output or create_temp_dir(spark, "stream"),
        register_df,
        get_session_rules(spark),
    )
    _replay(job, folder)
    return job.verdicts.read()
