"""Pairwise record comparison and evaluation of the fuzzy score against labelled pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.numbers import share, total
from regsift.functions.similarity import max_length, similarity
from regsift.functions.text import placeholder_to_null
from regsift.operators.dedup import survivorship_criteria
from regsift.operators.grouping import select_best_per_group
from regsift.operators.sieve import split_by_hash_filter
from regsift.operators.skew import salted_join
from regsift.schema import BUSINESS_COLUMNS, SOURCE_COLUMNS

# Possible agreement levels for each column, strongest first.
AGREEMENT_LEVELS = {name: ("equal", "different") for name in BUSINESS_COLUMNS} | {
    "entity_name": ("equal", "typo", "similar", "related", "different"),
    "registration_number": ("equal", "typo", "consecutive", "different"),
    "contact_email": ("equal", "same_domain", "different"),
}


def pair_records(
    pairs: DataFrame, records: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Attach the best record for each source id as ``left`` and ``right``, dropping pairs with an unknown id.

    Both ids are looked up in a single join, so records are deduplicated and shuffled only once. Most
    records that no pair references are filtered out before the shuffle.
    """
    payload_columns = list(dict.fromkeys([*SOURCE_COLUMNS, *columns]))
    ids = pairs.unpivot(
        ["pair_id", "is_match"],
        ["left_entity_id", "right_entity_id"],
        "end",
        "entity_id",
    )
    id_hash = F.xxhash64("entity_id")
    referenced, _ = split_by_hash_filter(
        records.filter(F.isnotnull("entity_id")),
        id_hash,
        ids.select(id_hash.alias("hash")),
    )
    deduped = select_best_per_group(
        referenced, ["entity_id"], survivorship_criteria(records), payload_columns
    )
    joined = salted_join(
        ids,
        deduped.select("entity_id", F.struct(*columns).alias("record")),
        ["entity_id"],
        "inner",
    )
    sides = [
        F.max(F.when(F.col("end").startswith(side), F.col("record"))).alias(side)
        for side in ("left", "right")
    ]
    return (
        joined.groupBy("pair_id", "is_match")
        .agg(*sides)
        .dropna(subset=["left", "right"])
    )


def normalize_alphanumeric(text: Column) -> Column:
    """Uppercase the text and strip non-alphanumeric characters, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]", ""), F.lit(""))


def _agreement_level(column: str) -> Column:
    left, right = F.col(f"left.{column}"), F.col(f"right.{column}")
    partial_levels = {}
    if column == "entity_name":
        left, right = normalize_alphanumeric(left), normalize_alphanumeric(right)
        name_score = F.col("name_similarity")
        partial_levels = {
            "typo": name_score >= 0.9,
            "similar": name_score >= 0.75,
            "related": name_score >= 0.5,
        }
    elif column == "registration_number":
        left, right = normalize_alphanumeric(
            placeholder_to_null(left)
        ), normalize_alphanumeric(placeholder_to_null(right))
        left_prefix, right_prefix = (
            F.substr(number, F.lit(1), F.length(number) - 2) for number in (left, right)
        )
        partial_levels = {
            "consecutive": left_prefix == right_prefix,
            "typo": similarity(left, right) >= 0.75,
        }
    elif column == "contact_email":
        partial_levels = {
            "same_domain": F.substring_index(left, "@", -1)
            == F.substring_index(right, "@", -1)
        }
    else:
        left, right = F.upper(left.cast("string")), F.upper(right.cast("string"))

    level = F.when(left == right, "equal")
    for name, condition in partial_levels.items():
        level = level.when(condition, name)
    return level.when(left != right, "different")


def compare_pairs(record_pairs: DataFrame) -> DataFrame:
    """Replace the two records with an agreement level per business column, or null if either value is missing.

    All levels are symmetric, so downstream results don't depend on left/right order.
    """
    names = [
        normalize_alphanumeric(F.col(f"{side}.entity_name"))
        for side in ("left", "right")
    ]
    return (
        record_pairs.withColumn("name_similarity", similarity(*names))
        .withColumns({name: _agreement_level(name) for name in AGREEMENT_LEVELS})
        .drop("left", "right", "name_similarity")
    )


def evaluate_threshold_grid(
    record_pairs: DataFrame,
    name_weights: Sequence[int] = range(0, 101, 10),
    thresholds: Sequence[int] = range(50, 96, 5),
) -> DataFrame:
    """Evaluate the fuzzy score against ``is_match`` for each name weight and threshold, both in percent.

    Pairs are pre-aggregated by their name and number similarities, stored as exact fractions, so only
    the aggregated counts are exploded across the grid.
    """
    fractions = {}
    for field, (left, right) in {
        "name": [F.upper(f"{side}.entity_name") for side in ("left", "right")],
        "number": [
            F.upper(placeholder_to_null(f"{side}.registration_number"))
            for side in ("left", "right")
        ],
    }.items():
        fractions[f"{field}_same"] = F.coalesce(
            max_length(left, right) - F.levenshtein(left, right), F.lit(0)
        )
        fractions[f"{field}_length"] = F.greatest(max_length(left, right), F.lit(1))
    counts = (
        record_pairs.filter(F.isnotnull("is_match"))
        .withColumns(fractions)
        .groupBy("is_match", *fractions)
        .count()
    )

    sentinel_row = record_pairs.sparkSession.sql(
        "SELECT 0L AS count"
    )  # Ensures a full grid even for empty input.
    predicted = F.expr(
        "name_weight_pct * name_same * number_length + (100 - name_weight_pct) * number_same * name_length"
        " >= threshold_pct * name_length * number_length"
    )
    actual = F.col("is_match")
    pair_count = F.col("count")
    grid = (
        counts.unionByName(sentinel_row, allowMissingColumns=True)
        .withColumn("name_weight_pct", F.explode(F.lit(list(name_weights))))
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .groupBy("name_weight_pct", "threshold_pct")
        .agg(
            total(F.when(predicted & actual, pair_count)).alias("true_positives"),
            total(F.when(predicted & ~actual, pair_count)).alias("false_positives"),
            total(F.when(~predicted & actual, pair_count)).alias("false_negatives"),
        )
    )
    numerator = 2 * F.col("true_positives")
    return grid.withColumn(
        "f1",
        share(
            numerator, numerator + F.col("false_positives") + F.col("false_negatives")
        ),
    )
