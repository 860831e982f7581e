"""CSV outputs for manual review: quarantined records for data stewards and per-run audit copies."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from regsift.schema import QUARANTINE_SCHEMA, SOURCE_SCHEMA

ISO_DATE = "yyyy-MM-dd"

# These options let strings round-trip unchanged, including surrounding whitespace and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run timestamp for use in a file name."""
    return run_time.strftime("%Y%m%d_%H%M%S_%f")


@dataclass(frozen=True)
class CsvCopy:
    """A per-run output folder, ``<root>/<name>_<run time>``, with one CSV file per task."""

    spark: SparkSession
    root: str
    name: str
    run_time: datetime
    schema: str
    date_format: str = ISO_DATE

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}_{format_run_timestamp(self.run_time)}"

    def write(self, df: DataFrame) -> None:
        """Write the CSV copy. A retry overwrites the same run's output without affecting other runs."""
        df.write.options(**CSV_OPTIONS, dateFormat=self.date_format).mode(
            "overwrite"
        ).csv(self.path)

    def read(self) -> DataFrame:
        """Read the stored CSV copy."""
        return read_csv_copy(self.spark, self.path, self.schema, self.date_format)


def read_csv_copy(
    spark: SparkSession, path: str, schema: str, date_format: str = ISO_DATE
) -> DataFrame:
    """Read a CSV copy, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, dateFormat=date_format, mode="FAILFAST")
        .csv(path)
    )


def get_quarantine_copy(
    spark: SparkSession,
    root: str,
    run_time: datetime,
    reason: str = "validation_failed",
    date_format: str = ISO_DATE,
) -> CsvCopy:
    """Return the ``CsvCopy`` for a run's rejected records, in a folder named after the quarantine reason."""
    return CsvCopy(
        spark, root, f"quarantine_{reason}", run_time, QUARANTINE_SCHEMA, date_format
    )


def get_audit_copy(
    spark: SparkSession,
    root: str,
    run_time: datetime,
    name: str = "processed_data",
    date_format: str = ISO_DATE,
) -> CsvCopy:
    """Return the ``CsvCopy`` for processed records and ``is_valid``. Source columns are read as raw text for audit."""
    return CsvCopy(
        spark, root, name, run_time, f"{SOURCE_SCHEMA}, is_valid boolean", date_format
    )
