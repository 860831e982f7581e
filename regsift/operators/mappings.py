"""Apply mapping tables maintained by data stewards, and detect unmapped values and conflicts.

Value and name mappings are first normalized to a common schema: ``field_name``, ``lookup_key``
(trimmed and upper-cased) and ``target`` (trimmed).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.similarity import similarity
from regsift.functions.text import blank_to_null, lookup_key
from regsift.operators.grouping import explode_rows, select_best_per_group
from regsift.operators.skew import broadcast_if_small, lookup_join, salted_join
from regsift.workspace import materialize

# Source fields that support value mappings, and the output column for each.
MAPPED_FIELDS = {
    "country": "country_code",
    "state": "state_code",
    "entity_type": "entity_type",
    "status": "status",
    "industry": "industry",
}


def get_valid_value_mappings(value_mappings: DataFrame) -> DataFrame:
    """Normalize value mappings and drop invalid ones. An empty target is valid and clears the value."""
    mappings = value_mappings.filter(F.col("field_name").isin(*MAPPED_FIELDS)).select(
        "field_name",
        lookup_key("source_value").alias("lookup_key"),
        F.trim("target_value").alias("target"),
    )
    return mappings.dropna()


def get_valid_name_mappings(name_mappings: DataFrame) -> DataFrame:
    """Normalize company rename mappings and drop invalid ones."""
    return name_mappings.select(
        F.lit("entity_name").alias("field_name"),
        lookup_key("old_name").alias("lookup_key"),
        blank_to_null("new_name").alias("target"),
    ).dropna()


def deduplicate_mappings(mappings: DataFrame) -> DataFrame:
    """Keep the smallest target per field and key to prevent join fan-out."""
    return mappings.groupBy("lookup_key", "field_name").agg(
        F.min("target").alias("target")
    )


def find_mapping_conflicts(mappings: DataFrame) -> DataFrame:
    """Return keys with multiple distinct targets, along with the target that deduplication keeps."""
    return (
        mappings.groupBy("field_name", "lookup_key")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("target").alias("target_count"),
            F.min("target").alias("winning_target"),
        )
        .filter("target_count > 1")
    )


def map_values(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Standardize the mapped fields. Unmapped values are only trimmed."""
    deduped = deduplicate_mappings(mappings)
    broadcast = broadcast_if_small(deduped)
    for source, column in MAPPED_FIELDS.items():
        lookup = (
            (deduped if broadcast is None else broadcast)
            .filter(F.col("field_name") == source)
            .drop("field_name")
        )
        keyed = records.withColumn("lookup_key", lookup_key(source))
        joined = (
            salted_join(keyed, lookup, ["lookup_key"])
            if broadcast is None
            else keyed.join(lookup, "lookup_key", "left")
        )
        records = joined.withColumn(
            column, blank_to_null(F.coalesce("target", column))
        ).drop("lookup_key", "target")
    return records


def map_names(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Apply a single rename hop. Keep the trimmed original as ``source_name`` and flag matches in ``mapped``."""
    keyed = records.withColumns(
        {
            "source_name": blank_to_null("entity_name"),
            "lookup_key": lookup_key("entity_name"),
        }
    )
    return (
        salted_join(
            keyed, deduplicate_mappings(mappings).drop("field_name"), ["lookup_key"]
        )
        .withColumns(
            {
                "entity_name": F.coalesce("target", "source_name"),
                "mapped": F.isnotnull("target"),
            }
        )
        .drop("lookup_key", "target")
    )


def resolve_chains(mappings: DataFrame) -> DataFrame:
    """Resolve each rename chain to its ``final_name`` and number of ``hops``, or mark it ``cyclic``.

    Uses pointer jumping, which doubles the hops covered per iteration. The unresolved key closest to the
    end of its chain always resolves, so if an iteration makes no progress, all remaining keys lead to cycles.
    """
    renames = materialize(deduplicate_mappings(mappings).drop("field_name"), "renames")
    count = renames.count()
    keys = renames.select(
        F.col("lookup_key").alias("next_key"), F.lit(True).alias("is_key")
    )
    paths = salted_join(
        renames.withColumn("next_key", F.upper("target")),
        keys,
        ["next_key"],
        row_count=count,
    ).select(
        "lookup_key",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.when(
            F.col("is_key") & (F.col("next_key") != F.col("lookup_key")),
            F.col("next_key"),
        ).alias("next_key"),
    )

    resolved = []
    while True:
        paths = materialize(paths, "rename-paths")
        resolved.append(paths.filter(F.isnull("next_key")))
        unresolved = paths.filter(F.isnotnull("next_key"))
        previous_count, count = count, unresolved.count()
        all_paths = reduce(DataFrame.union, resolved, unresolved)
        if count in (0, previous_count):
            break
        successors = all_paths.selectExpr(
            "lookup_key AS next_key", "struct(target, hops, next_key) AS onward"
        )
        paths = salted_join(
            unresolved, successors, ["next_key"], "inner", row_count=count
        ).selectExpr(
            "lookup_key",
            "onward.target",
            "hops + onward.hops AS hops",
            "onward.next_key",
        )

    is_resolved = F.isnull("next_key")
    return all_paths.select(
        F.col("lookup_key").alias("name_key"),
        F.when(is_resolved, F.col("target")).alias("final_name"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def find_unmapped_values(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return unmapped values with their ``row_count`` and ``share`` of the field's non-null values."""
    value_counts = (
        records.select(
            explode_rows(
                *[
                    {"field_name": F.lit(name), "value": lookup_key(name)}
                    for name in MAPPED_FIELDS
                ]
            )
        )
        .filter(F.isnotnull("value"))
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    # Safe to broadcast: one row per mapped field.
    totals = F.broadcast(
        value_counts.groupBy("field_name").agg(F.sum("row_count").alias("field_rows"))
    )
    mapped_keys = mappings.selectExpr(
        "field_name", "lookup_key AS value", "true AS covered"
    ).distinct()
    # The optimizer would push an anti join below the aggregation, forcing a separate scan for the totals.
    return (
        value_counts.join(mapped_keys, ["field_name", "value"], "left")
        .filter("covered IS NULL")
        .join(totals, "field_name")
        .selectExpr(
            "field_name", "value", "row_count", "row_count / field_rows AS share"
        )
    )


def find_nearest_mappings(values: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the field's most similar lookup key and its target for each distinct ``field_name`` and ``value``.

    There is no similarity threshold, so candidate keys cannot be pruned. Partial aggregation keeps
    only the best match per value, so the candidate pairs are never shuffled.
    """
    candidates = lookup_join(
        values.select("field_name", "value"),
        deduplicate_mappings(mappings),
        ["field_name"],
    )
    scored = candidates.withColumn("similarity", similarity("value", "lookup_key"))
    nearest = select_best_per_group(
        scored,
        ["value", "field_name"],
        [-F.col("similarity")],
        ["lookup_key", "target", "similarity"],
    )
    return nearest.selectExpr(
        "field_name",
        "value",
        "lookup_key AS nearest_key",
        "nullif(target, '') AS suggested_target",
        "similarity",
    )
