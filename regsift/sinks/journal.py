"""The register's journal, which records merge history so that any update can be rolled back later."""

from pyspark.sql import DataFrame, SparkSession

from regsift.operators.skew import salted_join
from regsift.schema import BUSINESS_COLUMNS, BUSINESS_SCHEMA
from regsift.sinks.folder_table import FolderTable

VALUES_TYPE = f"struct<{BUSINESS_SCHEMA}>"


class UpdateJournal:
    """Four append-only tables whose size scales with the update feed rather than the register.

    updates: every valid update that was merged, with its source system and arrival time.
    origins: the ``original`` values of each row written by a merge; null if a merge inserted it.
    withdrawn: the IDs of withdrawn updates.
    reversals: each row deleted or restored by a rollback, with its before and after values.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        update_schema = f"update_id bigint, source_system string, received_at timestamp, {BUSINESS_SCHEMA}"
        reversal_schema = f"entity_id bigint, action string, before {VALUES_TYPE}, after {VALUES_TYPE}"
        self.updates = FolderTable(spark, f"{path}/updates", update_schema)
        self.origins = FolderTable(
            spark, f"{path}/origins", f"entity_id bigint, original {VALUES_TYPE}"
        )
        self.withdrawn = FolderTable(spark, f"{path}/withdrawn", "update_id bigint")
        self.reversals = FolderTable(spark, f"{path}/reversals", reversal_schema)

    def standing(self, updates_df: DataFrame) -> DataFrame:
        """Filter out withdrawn updates."""
        if not self.withdrawn.live_folders():
            return updates_df
        return salted_join(
            updates_df, self.withdrawn.read(), ["update_id"], "left_anti"
        )

    def note_updates(self, valid_updates_df: DataFrame, tag: str) -> DataFrame:
        """Record a merge's cleaned updates and return the rows first committed under ``tag``, even on a retry."""
        entries_df = valid_updates_df.select(
            "update_id", "source_system", "received_at", *BUSINESS_COLUMNS
        )
        self.updates.append(entries_df.distinct(), tag)
        return self.updates.read_write(tag)

    def note_origins(self, merged_df: DataFrame, tag: str) -> None:
        """Record the ``previous`` values of upserted rows that no earlier merge has written."""
        upserted_df = merged_df.filter("action != 'kept'").selectExpr(
            "entity_id", "previous AS original"
        )
        self.origins.append(
            upserted_df.join(self.origins.read(), "entity_id", "left_anti"), tag
        )

    def require_others_finished(self, register: FolderTable, tag: str) -> None:
        """Raise if an interrupted job with a different tag left the journal and register inconsistent."""
        incomplete_tags = (self.updates.tags() - self.origins.tags()) | (
            self.withdrawn.tags() - register.tags()
        )
        if blocking_tags := sorted(incomplete_tags - {tag}):
            raise RuntimeError(
                f"{', '.join(blocking_tags)} was stopped halfway; finish it under its run id first"
            )
