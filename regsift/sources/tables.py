"""Read the Parquet tables in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.schema import REGISTER_SCHEMA, SOURCE_SCHEMA, UPDATE_SCHEMA

TABLE_SCHEMAS = {
    "legacy_entities": SOURCE_SCHEMA,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "entity_updates": UPDATE_SCHEMA,
    "loaded_entities": REGISTER_SCHEMA,
    "name_mappings": "old_name string, new_name string",
    "value_mappings": "field_name string, source_value string, target_value string",
    "steward_fixes": "fix_id bigint, entity_id string, field_name string, new_value string, fixed_at timestamp",
    "reviewed_pairs": "pair_id bigint, left_entity_id string, right_entity_id string, is_match boolean",
    "quality_rules": (
        "rule_id bigint, rule_set string, field_name string, rule_kind string, "
        "allowed_values array<string>, max_length int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` derived from the Parquet file path and row index, which distinguishes even duplicate rows.

    Unlike a generated ID, it is deterministic across scans and retries.
    """
    return df.withColumn(
        "row_id",
        F.struct(
            F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
        ),
    )
