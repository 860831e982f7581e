"""Corpus tables and the conventions shared by all corpus operators.

Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Operators that pass through
input columns pack them into one struct to avoid name collisions with intermediate columns.
A result column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.sources.tables import table_path

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(corpus_dir, name))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_key() -> Column:
    """Build a ``key`` that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    digest = F.xxhash64(sanitized_text()).alias("digest")
    return F.struct(F.isnull("doc_id").alias("nameless"), document_id(), digest).alias(
        "key"
    )


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return total text bytes plus a per-row overhead, so batches sized from it also have bounded row counts."""
    return (
        docs.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64)
        ).first()[0]
        or 0
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns of ``docs`` into a struct named ``row``."""
    return F.struct(docs["*"]).alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``result_cols``."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )
