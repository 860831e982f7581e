"""Jobs that incrementally maintain tables from the update feed. Results are independent of micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.functions.entity import company_key
from regsift.operators.dedup import survivorship_criteria
from regsift.operators.feed import daily_quality
from regsift.operators.grouping import select_best_per_group
from regsift.operators.register import classify_updates, current_rows
from regsift.operators.validation import get_enabled_checks
from regsift.rules import Rules
from regsift.schema import CLEAN_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA
from regsift.sinks.folder_table import FolderTable
from regsift.streaming.job import (
    IncrementalAggregateTable,
    StreamJob,
    deduplicate_stream,
)
from regsift.workspace import materialize


class ChangeDeduplicator(StreamJob):
    """Deduplicates changes by content, since source systems resend them under new update IDs."""

    @property
    def changes(self) -> FolderTable:
        """Output table of distinct changes, with their raw values."""
        return self.table(
            "changes", f"source_system string, changed_at timestamp, {SOURCE_SCHEMA}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep a 32-byte hash in state instead of the full record. JSON distinguishes nulls from empty strings.
        change = F.struct(
            "source_system",
            F.unix_micros("changed_at").alias("changed_at"),
            *SOURCE_COLUMNS,
        )
        digest = F.unhex(F.sha2(F.to_json(change), 256)).alias("digest")
        return deduplicate_stream(
            stream_df.select("source_system", "changed_at", *SOURCE_COLUMNS, digest),
            "digest",
        )

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        return self.changes.append_folding(batch_df.drop("digest"), tag)


class BestRecordTracker(StreamJob):
    """Tracks the surviving update for each company, matching a batch deduplication of the full feed."""

    columns = ("update_id", *SOURCE_COLUMNS, "is_valid")

    @property
    def best(self) -> IncrementalAggregateTable:
        """Output table with one cleansed update per company."""
        return IncrementalAggregateTable(
            self.table("best", f"update_id bigint, {CLEAN_SCHEMA}, is_valid boolean"),
            self._winners,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            self.validated(stream_df)
            .filter(company_key().isNotNull())
            .select(*self.columns)
        )

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        return self.best.upsert(batch_df, tag)

    def _winners(self, updates_df: DataFrame) -> DataFrame:
        keyed_df = updates_df.withColumn("company", company_key())
        criteria = survivorship_criteria(updates_df, self.rules.dedup.keep)
        survivors_df = select_best_per_group(
            keyed_df, ["company"], criteria, [*SOURCE_COLUMNS, "update_id", "is_valid"]
        )
        return survivors_df.select(*self.columns)


class QualityMonitor(StreamJob):
    """Maintains daily quality metrics per source system. Updates count toward their event date, however late."""

    @property
    def figures(self) -> IncrementalAggregateTable:
        """Output table with one row of counts per source system and change date."""
        counters = [
            "update_count",
            "rejected_count",
            *[c.counter for c in get_enabled_checks(self.rules.validation)],
            "late_count",
        ]
        schema = ", ".join(
            [
                "source_system string",
                "change_day date",
                *[f"{name} bigint" for name in counters],
            ]
        )

        def sum_counters(metrics_df: DataFrame) -> DataFrame:
            return metrics_df.groupBy("source_system", "change_day").agg(
                *[F.sum(name).alias(name) for name in counters]
            )

        return IncrementalAggregateTable(self.table("figures", schema), sum_counters)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Drop the source columns so validation results, not full records, are shuffled to the state store.
        return deduplicate_stream(
            self.validated(stream_df).drop(*SOURCE_COLUMNS), "update_id"
        )

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        return self.figures.upsert(daily_quality(batch_df, self.rules.validation), tag)


class UpdateClassifier(StreamJob):
    """Classifies each update once against a snapshot of the register taken when the job is created."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register_df: DataFrame,
        rules: Rules = Rules(),
    ) -> None:
        super().__init__(spark, folder, rules)
        self.current = materialize(current_rows(register_df), "current-rows")

    @property
    def verdicts(self) -> FolderTable:
        """Output table with one classification per update."""
        return self.table(
            "verdicts", "update_id bigint, loaded_id bigint, verdict string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.validated(deduplicate_stream(stream_df, "update_id"))

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        batch_df.persist()
        try:
            return self.verdicts.append_folding(
                classify_updates(batch_df, self.current, row_count=batch_df.count()),
                tag,
            )
        finally:
            batch_df.unpersist()
