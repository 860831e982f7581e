"""Read exports with varying delimiters, encodings and column orders, using their headers to detect the layout."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.text import join_labels
from regsift.operators.skew import lookup_join
from regsift.schema import SOURCE_HEADERS
from regsift.sources.exports import (
    BYTE_ORDER_MARK,
    ENCODINGS,
    CsvFormat,
    ExportFolder,
    resolve_headers,
    drop_headers,
)

ALTERNATE_DELIMITER = ";"
REQUIRED_COLUMNS = ("entity_name", "entity_type")

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)'


def _decoded(col_name: str) -> Column:
    """Decode a raw text column using each row's ``encoding``."""
    encoding = F.upper("encoding")
    branches = [
        F.when(encoding == name, CsvFormat(encoding=name).decoded(F.col(col_name)))
        for name in ENCODINGS
    ]
    return F.coalesce(
        *branches, F.raise_error(F.concat(F.lit("unsupported encoding "), "encoding"))
    )


def detect_layouts(
    inbox: ExportFolder, encodings_df: DataFrame | None = None
) -> DataFrame:
    """Detect each file's delimiter, encoding, missing and dropped columns, and whether to skip it (``set_aside``).

    ``encodings_df`` maps ``file_name`` to ``encoding``. Unlisted files use the inbox's encoding, and conflicting
    encodings for a file raise an error. The inbox's delimiter is used unless the header has more semicolons.
    Column matching ignores surrounding spaces and ASCII case. ``width`` is the header's column count, and
    ``places`` holds each source column's first 1-based position in the header, or 0 if it is absent.
    Files missing any of the ``REQUIRED_COLUMNS`` are flagged as ``set_aside``.
    """
    files_df = inbox.file_names().join(
        resolve_headers(inbox.undecoded_lines(), inbox.csv), "file_name", "left"
    )
    if encodings_df is None:
        files_df = files_df.withColumn("encoding", F.lit(inbox.csv.encoding))
    else:
        encoding_agg = F.concat_ws(" or ", F.collect_set(F.upper("encoding"))).alias(
            "encoding"
        )
        files_df = files_df.join(
            encodings_df.dropna(subset="encoding")
            .groupBy("file_name")
            .agg(encoding_agg),
            "file_name",
            "left",
        )
    files_df = files_df.fillna(
        {"header": "", "record_count": 0, "encoding": inbox.csv.encoding}
    )

    header = F.regexp_replace(_decoded("header"), rf"\A{BYTE_ORDER_MARK}", "")
    default_split, alt_split = (
        F.split(header, rf"\Q{delimiter}\E")
        for delimiter in (inbox.csv.delimiter, ALTERNATE_DELIMITER)
    )
    use_alt_delimiter = F.size(alt_split) > F.size(default_split)
    normalized_names = F.transform(
        "names",
        lambda name: F.translate(F.trim(name), ascii_uppercase, ascii_lowercase),
    )
    position_exprs = [
        F.array_position("keys", title.lower()).cast("int").alias(name)
        for name, title in SOURCE_HEADERS.items()
    ]
    positions = {name: F.col(f"places.{name}") for name in SOURCE_HEADERS}
    dropped_columns = F.filter(
        "names", lambda _, index: ~(index + 1).isin(*positions.values())
    )
    return (
        files_df.withColumn(
            "names",
            F.when(use_alt_delimiter, alt_split)
            .when(header != "", default_split)
            .otherwise(F.array()),
        )
        .withColumn("keys", normalized_names)
        .withColumn("places", F.struct(*position_exprs))
        .select(
            "file_name",
            F.when(use_alt_delimiter, ALTERNATE_DELIMITER)
            .otherwise(inbox.csv.delimiter)
            .alias("delimiter"),
            "encoding",
            "record_count",
            join_labels(
                ",", {SOURCE_HEADERS[name]: pos == 0 for name, pos in positions.items()}
            ).alias("missing_columns"),
            dropped_columns.alias("dropped_columns"),
            F.lit(0)
            .isin(*[positions[name] for name in REQUIRED_COLUMNS])
            .alias("set_aside"),
            F.size("names").alias("width"),
            "places",
        )
    )


def read_standardized_records(inbox: ExportFolder, layouts_df: DataFrame) -> DataFrame:
    """Read files not flagged as ``set_aside``, returning ``file_name``, the source columns and ``malformed``.

    Records whose field count differs from the header's are kept and flagged as malformed. Missing and empty
    fields become null. ``from_csv`` requires the same delimiter and column count for all rows, so fields are
    extracted with a regex instead, which handles any number of layouts in a single scan.
    """
    lines_df = inbox.undecoded_lines()
    lines_df = drop_headers(lines_df, inbox.csv, len(lines_df.inputFiles())).select(
        "file_name", "line_text"
    )
    valid_layouts_df = layouts_df.filter("NOT set_aside").select(
        "file_name", "delimiter", "encoding", "width", "places"
    )
    pattern = F.format_string(
        rf"(?s)\Q%1$s\E((?:{_QUOTED_FIELD_PATTERN})?+.*?)(?=\Q%1$s\E|\z)", "delimiter"
    )
    fields = F.regexp_extract_all(
        F.concat("delimiter", _decoded("line_text")), pattern, 1
    )
    aligned_df = (
        lookup_join(lines_df, valid_layouts_df, ["file_name"], "inner")
        .withColumn("fields", fields)
        .select(
            "file_name",
            *[
                F.get("fields", F.col(f"places.{name}") - 1).alias(name)
                for name in SOURCE_HEADERS
            ],
            (F.size("fields") != F.col("width")).alias("malformed"),
        )
    )
    return aligned_df.withColumns(
        {name: _parse_field(F.col(name)) for name in SOURCE_HEADERS}
    )


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
