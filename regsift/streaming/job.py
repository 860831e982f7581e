"""Shared infrastructure for streaming jobs: checkpoints stored alongside outputs, and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regsift.operators.cleansing import cleanse
from regsift.operators.validation import validate
from regsift.rules import Rules
from regsift.schema import UPDATE_SCHEMA
from regsift.sinks.folder_table import FolderTable

MAX_BYTES_PER_BATCH = 64 * 1024**3

# Duplicates must be dropped however late they arrive, so no watermark can evict the state. Keep it
# on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read the update feed as a stream of Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(UPDATE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, regardless of how late duplicates arrive.

    Spark shuffles all rows with the same key to one task. Deduplicating within each Arrow batch first
    keeps a source that endlessly resends one update from overloading a state store partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config at startup and keeps them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint under one ``folder``.

    Spark replays the last micro-batch after a failure. Writes are tagged with the batch ID, so each
    table receives a batch exactly once, even if the job failed between two table writes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> bool:
        """Write a micro-batch with ``tag`` as its idempotency key. Return False if nothing was left to write."""

    def validated(self, stream_df: DataFrame) -> DataFrame:
        """Cleanse the records and add validation flags according to the job's rules."""
        return validate(cleanse(stream_df, self.rules.cleansing), self.rules.validation)

    def table(self, name: str, schema: str) -> FolderTable:
        """Return the job's output table with the given name."""
        return FolderTable(self.spark, f"{self.folder}/{name}", schema)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute', or with ``availableNow`` if none is given."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with _session_defaults(self.spark, STATE_STORE_CONF):
            return writer.foreachBatch(self._store_batch).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, f"batch-{batch_id}"):
            # Force evaluation: the state store only advances when the micro-batch is computed.
            batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A merge-on-read table with one row per key, for order-independent aggregates such as sums and minimums.

    Rewriting the table on every batch would have a cost proportional to its size. Instead, batches are
    appended and merged at read time, and the table is compacted every ``compact_after`` batches.
    """

    table: FolderTable
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def upsert(self, batch_df: DataFrame, tag: str) -> bool:
        """Merge a batch into the table. Return False if this tag has already been written."""
        if len(self.table.live_folders()) < self.compact_after:
            return self.table.append(self.merge(batch_df), tag)
        return self.table.replace(
            self.merge(batch_df.unionByName(self.table.read())), tag
        )

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        stored_df = self.table.read()
        return (
            stored_df if len(self.table.live_folders()) <= 1 else self.merge(stored_df)
        )
