"""Jobs that read, validate and ingest the CSV exports archived in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from regsift.plans.intake import FileIngestion, normalize_exports
from regsift.sources.exports import (
    check_headers,
    encode_lines,
    find_headers,
    infer_encodings,
    restore_exports,
)
from regsift.sources.tables import read_table
from regsift.streaming.replay import replay_exports
from regsift.workspace import materialize, new_temp_path, create_temp_dir


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the exports as files and read their records, keeping and flagging malformed ones."""
    return restore_exports(
        read_table(spark, folder, "export_lines"), create_temp_dir(spark, "inbox")
    ).records()


def check_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check before a run that each export has records and all expected columns."""
    return check_headers(find_headers(read_table(spark, folder, "export_lines")))


def ingest_checked_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the exports in two batches, ingest valid files exactly once, and return the raw table."""
    output = output or new_temp_path(spark, "intake")
    for inbox in replay_exports(
        read_table(spark, folder, "export_lines"),
        create_temp_dir(spark, "inbox"),
        lots=2,
    ):
        FileIngestion(inbox, output).run()
    final_ingestion = FileIngestion(inbox, output)
    final_ingestion.run()
    return final_ingestion.raw.read()


def normalize_export_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalize exports with different delimiters, encodings and column orders to the standard layout.

    Exports are restored as Latin-1 if all their characters can be encoded in it, and as UTF-8 otherwise.
    """
    lines_df = read_table(spark, folder, "export_lines")
    encodings_df = materialize(infer_encodings(lines_df), "encodings")
    inbox = restore_exports(
        encode_lines(lines_df, encodings_df), create_temp_dir(spark, "inbox")
    )
    return normalize_exports(
        inbox, output or new_temp_path(spark, "normalized"), encodings_df
    )
