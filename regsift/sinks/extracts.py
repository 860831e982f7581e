"""Register extracts for downstream systems: delimited files partitioned by country, with a manifest."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsift import files
from regsift.functions.numbers import total
from regsift.schema import BUSINESS_COLUMNS, LENGTH_LIMITS, text_schema
from regsift.sinks.csv_copies import CSV_OPTIONS, ISO_DATE
from regsift.sources.exports import CsvFormat
from regsift.workspace import materialize

MANIFEST_SCHEMA = (
    "extract_name string, file string, file_rows bigint, extract_rows bigint"
)
# Cap the file size: values may contain line breaks, so readers cannot split a file across tasks.
ROWS_PER_FILE = 1_000_000

_VERSION_DIGITS = 8


def extract_name() -> Column:
    """Return the country code if it is 2-3 uppercase ASCII letters, else 'other' (at most 18,253 distinct values)."""
    return F.when(
        F.col("country_code").rlike(r"\A[A-Z]{2,3}\z"), F.col("country_code")
    ).otherwise("other")


@dataclass(frozen=True)
class ExtractPublisher:
    """Manages versioned publications, each with ``extracts/extract_name=<name>/*.csv`` and a ``manifest``.

    The manifest is written last, as JSON Lines with one entry per file. The current publication is the latest
    whose manifest has a ``_SUCCESS`` marker. It atomically supersedes earlier versions, whose files are retained
    so that consumers can finish reading them. Concurrent writers are not supported.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """

    spark: SparkSession
    path: str
    csv: CsvFormat = CsvFormat()
    date_format: str = ISO_DATE
    rows_per_file: int = ROWS_PER_FILE

    def publish(self, register_df: DataFrame) -> str:
        """Write each row's ID and business columns, and return the new publication's folder.

        Raises if a character cannot be encoded or the written row count differs from the register's.
        In either case, the previous publication remains current.
        """
        latest_attempt = next(self._attempts(), "0")
        folder = f"{self.path}/publication-{int(latest_attempt[-_VERSION_DIGITS:]) + 1:0{_VERSION_DIGITS}d}"
        extract_df = register_df.select(
            "entity_id", *BUSINESS_COLUMNS, extract_name().alias("extract_name")
        )
        # Rebalancing keeps a small country in one task and splits a skewed one across several.
        writer = (
            self._encodable(extract_df)
            .hint("rebalance", "extract_name")
            .write.partitionBy("extract_name")
        )
        writer.options(**self._options, maxRecordsPerFile=self.rows_per_file).csv(
            f"{folder}/extracts"
        )

        file_path = F.concat(
            F.lit("extracts/extract_name="),
            "extract_name",
            F.lit("/"),
            "_metadata.file_name",
        )
        counts_df = (
            self._rows(folder)
            .groupBy("extract_name", file_path.alias("file"))
            .agg(F.count("*").alias("file_rows"))
        )
        counts_df = materialize(counts_df, "extract-files")
        if (written := counts_df.agg(total(F.col("file_rows"))).first()[0]) != (
            expected := register_df.count()
        ):
            raise RuntimeError(
                f"the files in {folder} hold {written} rows instead of {expected}"
            )
        # The window input is small: one row per file.
        manifest_df = counts_df.withColumn(
            "extract_rows", F.sum("file_rows").over(Window.partitionBy("extract_name"))
        )
        manifest_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).json(f"{folder}/manifest")
        return folder

    def current(self) -> str:
        """Return the current publication's folder. Raises ``FileNotFoundError`` if none has been committed."""
        for name in self._attempts():
            if files.exists(self.spark, f"{self.path}/{name}/manifest/_SUCCESS"):
                return f"{self.path}/{name}"
        raise FileNotFoundError(f"{self.path} holds no finished publication")

    def manifest(self, folder: str | None = None) -> DataFrame:
        """Read a publication's manifest, defaulting to the current publication."""
        return self.spark.read.schema(MANIFEST_SCHEMA).json(
            f"{folder or self.current()}/manifest"
        )

    def read(self) -> DataFrame:
        """Read the current publication, with unparsed dates and each extract's row count as ``manifest_rows``."""
        folder = self.current()
        counts_df = (
            self.manifest(folder)
            .groupBy("extract_name")
            .agg(F.max("extract_rows").alias("manifest_rows"))
        )
        return self._rows(folder).join(F.broadcast(counts_df), "extract_name", "left")

    def _attempts(self) -> Iterator[str]:
        return files.iter_names_descending(
            self.spark, f"{self.path}/publication-{'[0-9]' * _VERSION_DIGITS}"
        )

    @property
    def _options(self) -> dict[str, object]:
        format_options = {
            "header": self.csv.header,
            "sep": self.csv.delimiter,
            "encoding": self.csv.encoding,
        }
        return CSV_OPTIONS | format_options | {"dateFormat": self.date_format}

    def _rows(self, folder: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"entity_id bigint, {text_schema(BUSINESS_COLUMNS)}, extract_name string"
        )
        # Spark also reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
        return reader.options(
            **self._options, nullValue=uuid.uuid4().hex, mode="FAILFAST"
        ).csv(f"{folder}/extracts")

    def _encodable(self, df: DataFrame) -> DataFrame:
        """Round-trip strings through ``encode`` to fail on characters the CSV writer would replace with '?'."""
        encoding = self.csv.encoding.upper()
        if encoding == "UTF-8":
            return df
        return df.withColumns(
            {
                name: F.decode(F.encode(name, encoding), encoding)
                for name in LENGTH_LIMITS
            }
        )
