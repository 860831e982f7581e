"""Replay historical data through a streaming job for a backfill or a test run.

Data is delivered in batches (``lots``) and the job is restarted for each one, so a replay exercises
the same checkpoint and state recovery as a job scheduled hourly.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.operators.skew import lookup_join
from regsift.sources.exports import ExportFolder, restore_exports
from regsift.streaming.job import StreamJob, read_feed


def replay_feed(
    job: StreamJob, updates_df: DataFrame, inbox_path: str, lots: int = 3
) -> None:
    """Replay stored updates in arrival order, in batches that cover equal time intervals."""
    arrival_ts = F.unix_seconds("received_at")
    min_ts, max_ts = (
        ts or 0 for ts in updates_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    interval_seconds = (max_ts - min_ts) // lots + 1
    for start_ts in range(min_ts, max_ts + 1, interval_seconds):
        start, end = (
            F.timestamp_seconds(F.lit(ts))
            for ts in (start_ts, start_ts + interval_seconds)
        )
        updates_df.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        ).write.parquet(inbox_path, "append")
        job.catch_up(read_feed(job.spark, inbox_path))


def replay_exports(
    lines_df: DataFrame, inbox_path: str, lots: int
) -> Iterator[ExportFolder]:
    """Restore archived exports to an inbox in batches of complete files, yielding after each batch.

    Exports already in the inbox are skipped, so restarting a replay does not create duplicates.
    """
    inbox = ExportFolder(lines_df.sparkSession, inbox_path, in_parts=True)
    pending_df = lookup_join(lines_df, inbox.file_names(), ["file_name"], "left_anti")
    for bucket in range(lots):
        yield restore_exports(
            pending_df.filter(F.pmod(F.xxhash64("file_name"), F.lit(lots)) == bucket),
            inbox_path,
        )
