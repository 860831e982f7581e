"""Cleanse and validate incoming records, and route each to staging or quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.operators.validation import accepted, rejected
from regsift.rules import Rules
from regsift.schema import BUSINESS_SCHEMA, QUARANTINE_SCHEMA
from regsift.sinks.folder_table import FolderTable
from regsift.sources.exports import CsvFormat, parse_records
from regsift.streaming.job import StreamJob, deduplicate_stream


class _Router(StreamJob):
    """Appends valid records to ``staging`` and invalid records, with their rejection reasons, to ``quarantine``."""

    # Names and types of the lineage columns that identify a record's source.
    origin: dict[str, str]

    @property
    def staging(self) -> FolderTable:
        """Output table of valid records."""
        return self.table(
            "staging", f"{self._origin_schema()}, entity_id string, {BUSINESS_SCHEMA}"
        )

    @property
    def quarantine(self) -> FolderTable:
        """Output table of rejected records."""
        return self.table("quarantine", f"{self._origin_schema()}, {QUARANTINE_SCHEMA}")

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        batch_df.persist()
        try:
            wrote_staging = self.staging.append_folding(
                accepted(batch_df, *self.origin, "entity_id"), tag
            )
            rejected_df = rejected(batch_df, *self.origin, rules=self.rules.validation)
            wrote_quarantine = self.quarantine.append_folding(rejected_df, tag)
        finally:
            batch_df.unpersist()
        return wrote_staging or wrote_quarantine

    def routed(self) -> DataFrame:
        """Return the union of both tables, with a ``destination`` column identifying each row's table."""
        staging_df = self.staging.read().withColumn("destination", F.lit("staging"))
        quarantine_df = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return quarantine_df.unionByName(staging_df, allowMissingColumns=True)

    def _origin_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.origin.items()
        )


class UpdateRouter(_Router):
    """Routes the update feed, deduplicating redelivered updates by ``update_id``."""

    origin = {"update_id": "bigint"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.validated(deduplicate_stream(stream_df, "update_id"))


class ExportRouter(_Router):
    """Routes records from ``ExportFolder.line_stream``, retaining each record's source file name."""

    origin = {"file_name": "string", "malformed": "boolean"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = Rules(),
        csv: CsvFormat = CsvFormat(),
    ) -> None:
        super().__init__(spark, folder, rules)
        self.csv = csv

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, tag: str) -> bool:
        return super().store(self.validated(parse_records(batch_df, self.csv)), tag)

    def counts_per_file(self) -> DataFrame:
        """Count the total, valid, rejected and malformed records written for each file."""
        return (
            self.routed()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(F.col("destination") == "staging").alias("valid_count"),
                F.count_if(F.col("destination") == "quarantine").alias(
                    "rejected_count"
                ),
                F.count_if("malformed").alias("malformed_count"),
            )
        )
