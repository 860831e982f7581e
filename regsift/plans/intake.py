"""Exactly-once file ingestion into a raw table, and normalization of non-standard file layouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.schema import SOURCE_SCHEMA
from regsift.sinks.folder_table import FolderTable, overwrite_table
from regsift.sources.exports import ExportFolder, check_headers
from regsift.sources.layouts import detect_layouts, read_standardized_records

FILES_PER_BATCH = 5_000
LEDGER_SCHEMA = "lot bigint, file_name string, record_count bigint, refusal string"


class FileIngestion:
    """Validates new files in batches, records each in a ``ledger``, and appends the accepted ones to ``raw``.

    A batch is written to the ledger before its records are copied. If the job stops in between, the next
    run detects the incomplete batch and finishes it, so no file is lost or ingested twice.
    """

    def __init__(
        self, inbox: ExportFolder, output: str, files_per_lot: int = FILES_PER_BATCH
    ) -> None:
        self.inbox = inbox
        self.files_per_lot = files_per_lot
        self.ledger = FolderTable(inbox.spark, f"{output}/files", LEDGER_SCHEMA)
        self.raw = FolderTable(
            inbox.spark,
            f"{output}/raw",
            f"file_name string, {SOURCE_SCHEMA}, malformed boolean",
        )

    def run(self) -> int:
        """Process every file not yet in the ledger and return the number of files processed."""
        batch_id = len(self.ledger.live_folders())
        file_count = 0
        if batch_id:
            self._copy_records(batch_id)
        while file_names := self._unlisted_files():
            batch_id = batch_id + 1
            file_count = file_count + len(file_names)
            self.ledger.append(self._verdicts(file_names, batch_id), f"lot-{batch_id}")
            self._copy_records(batch_id)
            if len(file_names) < self.files_per_lot:
                break
        return file_count

    def _unlisted_files(self) -> list[str]:
        new_files_df = self.inbox.file_names().join(
            self.ledger.read(), "file_name", "left_anti"
        )
        return [
            row.file_name
            for row in new_files_df.orderBy("file_name").take(self.files_per_lot)
        ]

    def _verdicts(self, file_names: list[str], batch_id: int) -> DataFrame:
        files_df = self.inbox.spark.range(1).select(
            F.explode(F.lit(file_names)).alias("file_name")
        )
        headers_df = files_df.join(
            self.inbox.headers(only=file_names), "file_name", "left"
        ).fillna(0, ["record_count"])
        rejection_reason = (
            F.when(F.col("record_count") == 0, "no records")
            .when(
                F.isnotnull("missing_columns"),
                F.concat(F.lit("missing columns: "), "missing_columns"),
            )
            .when(~F.col("in_order"), "columns out of order")
        )
        return check_headers(headers_df, self.inbox.csv).select(
            F.lit(batch_id).cast("bigint").alias("lot"),
            "file_name",
            "record_count",
            rejection_reason.alias("refusal"),
        )

    def _copy_records(self, batch_id: int) -> None:
        tag = f"lot-{batch_id}"
        if not self.raw.has(tag):
            accepted_df = self.ledger.read_write(tag).filter(F.isnull("refusal"))
            self.raw.append(
                self.inbox.records(
                    only=[row.file_name for row in accepted_df.collect()]
                ),
                tag,
            )


def normalize_exports(
    inbox: ExportFolder, output: str, encodings_df: DataFrame | None = None
) -> DataFrame:
    """Write the ``detect_layouts`` results to ``layouts`` and the standardized records to ``records``.

    Both tables are overwritten on each run. Returns the stored records.
    """
    layouts_df = overwrite_table(
        detect_layouts(inbox, encodings_df), f"{output}/layouts"
    )
    return overwrite_table(
        read_standardized_records(inbox, layouts_df), f"{output}/records"
    )
