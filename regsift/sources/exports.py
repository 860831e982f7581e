"""Read and validate the legacy system's CSV exports, and restore them from the archive."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from regsift import files
from regsift.functions.text import join_labels
from regsift.operators.skew import BROADCAST_ROWS, lookup_join, get_shuffle_partitions
from regsift.rules import require_choice
from regsift.schema import SOURCE_COLUMNS, SOURCE_HEADERS, SOURCE_SCHEMA

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LATIN_1 = "ISO-8859-1"
ENCODINGS = ("UTF-8", "US-ASCII", LATIN_1)
MIN_LINES_PER_PART = 2_500
MAX_LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for exports. Each record is one line, and quotes in quoted fields are escaped by doubling.

    A line is blank if it is empty or contains only spaces. A byte order mark at the start of a file
    indicates the encoding and is not part of the first line.
    """

    header: bool = True
    delimiter: str = ","
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        require_choice("encoding", self.encoding.upper(), ENCODINGS)

    def decoded(self, line: Column) -> Column:
        """Decode a raw line, replacing invalid byte sequences with U+FFFD."""
        if self.encoding.upper() == LATIN_1:
            return F.decode(line.cast("binary"), LATIN_1)
        return F.make_valid_utf8(line)


def parse_records(
    lines_df: DataFrame, csv: CsvFormat = CsvFormat(), file_count: int | None = None
) -> DataFrame:
    """Drop the headers from the non-blank lines of complete files and parse the rest with ``parse_lines``."""
    return parse_lines(drop_headers(lines_df, csv, file_count), csv)


def drop_headers(
    lines_df: DataFrame, csv: CsvFormat = CsvFormat(), file_count: int | None = None
) -> DataFrame:
    """Drop each file's first line if the format has headers. Expects the non-blank lines of complete files.

    Spark's CSV source is avoided because it drops lines containing only tabs or control characters, and then
    mistakes a record for the header. One pass finds the position of each file's header and a second filters
    it out. Both passes must use the same file splits, so they run in a single plan. The exception is a
    streaming micro-batch, whose splits are fixed and whose ``file_count`` is unknown.
    """
    if not csv.header:
        return lines_df
    indexed_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    blocks_df = indexed_df.groupBy("file_path", "block_start").agg(
        F.min("place").alias("place")
    )
    headers_df = (
        blocks_df.groupBy("file_path")
        .agg(F.min_by("place", "block_start").alias("place"))
        .select("place")
    )
    if file_count is None:
        return lookup_join(indexed_df, headers_df, ["place"], "left_anti")
    headers_df = F.broadcast(headers_df) if file_count <= BROADCAST_ROWS else headers_df
    return indexed_df.join(headers_df, "place", "left_anti")


def parse_lines(lines_df: DataFrame, csv: CsvFormat = CsvFormat()) -> DataFrame:
    """Parse each ``line_text`` and return ``file_name``, the source columns and a ``malformed`` flag.

    Fields map to the schema by position. Lines without exactly 13 fields are flagged, not dropped.
    """
    # Spark would parse an opening quote at the very end of a line as the field's value.
    line = F.col("line_text")
    delimiter = rf"\Q{csv.delimiter}\E"
    field_pattern = rf'(?:"(?:[^"]|"")*+"|(?!")(?:(?!{delimiter}).)*+){delimiter}'
    ends_with_open_quote = line.endswith('"') & line.rlike(
        rf'(?s)\A(?:{field_pattern})*+"\z'
    )
    record = F.from_csv(
        F.when(ends_with_open_quote, F.concat(line, F.lit('"'))).otherwise(line),
        f"{SOURCE_SCHEMA}, malformed_line string",
        {
            "sep": csv.delimiter,
            "escape": '"',
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "malformed_line",
        },
    )
    return lines_df.select("file_name", record.alias("record")).selectExpr(
        "file_name",
        *[f"record.{name}" for name in SOURCE_COLUMNS],
        "record.malformed_line IS NOT NULL AS malformed",
    )


@dataclass(frozen=True)
class ExportFolder:
    """A landing directory for CSV exports.

    An export is either a single file or, with ``in_parts``, a partition directory ``export=<URL-encoded name>``
    of part files that each start with the header, as produced by a distributed write.
    """

    spark: SparkSession
    path: str
    csv: CsvFormat = CsvFormat()
    in_parts: bool = False

    def records(self, only: Sequence[str] | None = None) -> DataFrame:
        """Read all exports, or those named in ``only``, and parse their records with ``parse_lines``."""
        lines_df = self._decoded(self.undecoded_lines(only))
        return parse_records(lines_df, self.csv, len(lines_df.inputFiles()))

    def undecoded_lines(self, only: Sequence[str] | None = None) -> DataFrame:
        """Read the non-blank lines, leaving ``line_text`` in the file's original encoding."""
        source = replace(self, in_parts=False) if self._awaits_first_export() else self
        return source._lines(self.spark.read, only)

    def line_stream(self, max_bytes_per_batch: int) -> DataFrame:
        """Stream the non-blank lines of new files. Micro-batches hold complete files, as ``parse_records`` requires."""
        return self._decoded(
            self._lines(
                self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
            )
        )

    def file_names(self) -> DataFrame:
        """List the ``file_name`` of each export without reading file contents."""
        if self._awaits_first_export():
            return self.spark.range(0).selectExpr("string(id) AS file_name")
        schema = self._with_partitions(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files_df = self.spark.read.format("binaryFile").schema(schema).load(self.path)
        return self._named(files_df).select("file_name").distinct()

    def headers(self, only: Sequence[str] | None = None) -> DataFrame:
        """Return each export's ``file_name``, ``header`` and ``record_count``."""
        return resolve_headers(self._decoded(self.undecoded_lines(only)), self.csv)

    def _decoded(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.withColumn("line_text", self.csv.decoded(F.col("line_text")))

    def _awaits_first_export(self) -> bool:
        """Return whether ``in_parts`` is set but no subdirectory exists yet for Spark's partition discovery."""
        return self.in_parts and not any(
            files.iter_names_descending(self.spark, f"{self.path}/export=*")
        )

    def _lines(
        self,
        reader: DataFrameReader | DataStreamReader,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        lines_df = self._named(
            reader.schema(self._with_partitions("value string")).text(self.path), only
        ).select(
            "file_name",
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line_text"),
        )
        return lines_df.filter(F.trim("line_text") != "")

    def _with_partitions(self, schema: str) -> str:
        return f"{schema}, export string, part bigint" if self.in_parts else schema

    def _named(self, df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
        """Add a ``file_name`` column. Filtering on it prunes other files without opening them."""
        encoded_name = (
            F.col("export")
            if self.in_parts
            else F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        named_df = df.withColumn(
            "file_name", F.coalesce(F.url_decode(encoded_name), F.lit(""))
        )
        return (
            named_df
            if only is None
            else named_df.filter(F.col("file_name").isin(list(only)))
        )


def _first_non_blank_line() -> Column:
    return F.min(F.when(F.trim("line_text") != "", F.struct("line_no", "line_text")))


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return the first non-blank line per ``file_name`` as ``header``, and count the remaining non-blank lines."""
    return lines_df.groupBy("file_name").agg(
        _first_non_blank_line()["line_text"].alias("header"),
        F.greatest(F.count_if(F.trim("line_text") != "") - 1, F.lit(0)).alias(
            "record_count"
        ),
    )


def resolve_headers(lines_df: DataFrame, csv: CsvFormat = CsvFormat()) -> DataFrame:
    """Apply ``find_headers`` to the lines of an ``ExportFolder``. Headerless formats get the default header."""
    if not csv.header:
        default_header = F.lit(csv.delimiter.join(SOURCE_HEADERS.values()))
        return lines_df.groupBy("file_name").agg(
            default_header.alias("header"), F.count("*").alias("record_count")
        )
    parts_df = lines_df.select(
        F.struct("file_name", "file_path").alias("file_name"),
        F.struct("block_start", F.monotonically_increasing_id()).alias("line_no"),
        "line_text",
    )
    return (
        find_headers(parts_df)
        .groupBy(F.col("file_name.file_name"))
        .agg(
            F.min("header").alias("header"), F.sum("record_count").alias("record_count")
        )
    )


def check_headers(headers_df: DataFrame, csv: CsvFormat = CsvFormat()) -> DataFrame:
    """Validate each file's header, reporting missing columns, whether the order is correct, and whether it passed."""
    header = F.regexp_replace(
        F.coalesce("header", F.lit("")), rf"\A{BYTE_ORDER_MARK}", ""
    )
    actual = F.col("names")
    expected = list(SOURCE_HEADERS.values())
    results_df = headers_df.withColumn(
        "names", F.split(header, rf"\Q{csv.delimiter}\E")
    ).select(
        "file_name",
        "record_count",
        join_labels(
            ",", {name: ~F.array_contains(actual, name) for name in expected}
        ).alias("missing_columns"),
        (F.slice(actual, 1, len(expected)) == F.lit(expected)).alias("in_order"),
    )
    return results_df.withColumn(
        "passed", F.expr("missing_columns IS NULL AND record_count > 0")
    )


def infer_encodings(lines_df: DataFrame) -> DataFrame:
    """Infer the ``encoding`` per archived ``file_name``: Latin-1 if it covers every character, otherwise UTF-8."""
    has_non_latin1 = F.bool_or(F.col("line_text").rlike(r"[^\x00-\xFF]"))
    return lines_df.groupBy("file_name").agg(
        F.when(has_non_latin1, "UTF-8").otherwise(LATIN_1).alias("encoding")
    )


def encode_lines(lines_df: DataFrame, encodings_df: DataFrame) -> DataFrame:
    """Encode archived lines in their file's ``encoding``. ``restore_exports`` writes these bytes unchanged."""
    encoded_line = F.expr("string(encode(line_text, encoding))")
    return (
        lookup_join(lines_df, encodings_df, ["file_name"])
        .withColumn("line_text", encoded_line)
        .drop("encoding")
    )


def restore_exports(
    lines_df: DataFrame, path: str, lines_per_part: int | None = None
) -> ExportFolder:
    """Rebuild the original exports under ``path`` from archived lines (``file_name``, ``line_no``, ``line_text``).

    Large exports are split into part files, each with a copy of the header, so no task writes an entire export.
    """
    if lines_per_part is None:
        lines_per_part = min(
            max(
                lines_df.count() // (2 * get_shuffle_partitions(lines_df)),
                MIN_LINES_PER_PART,
            ),
            MAX_LINES_PER_PART,
        )
    parts_df = lines_df.select(
        F.url_encode("file_name").alias("export"),
        F.floor(F.col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    # Aggregate first so the window processes only one row per part.
    repeated_headers_df = (
        parts_df.groupBy("export", "part")
        .agg(_first_non_blank_line().alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("export")))
        .filter("first != header")
        .select("export", "part", "header.*")
    )
    # A byte order mark at the start of a file is stripped on read, so prepend a blank line to preserve it.
    blank_line = F.when(F.col("line_text").startswith(BYTE_ORDER_MARK), "\n").otherwise(
        ""
    )
    (
        parts_df.union(repeated_headers_df)
        .withColumn("line_text", F.concat(blank_line, "line_text"))
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("export", "part")
        .mode("append")
        .text(path)
    )
    return ExportFolder(lines_df.sparkSession, path, in_parts=True)
