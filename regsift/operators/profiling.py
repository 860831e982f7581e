"""Pre-migration data profiling: completeness, value lengths, date formats and key integrity."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.dates import in_order, find_matching_pattern
from regsift.functions.numbers import total
from regsift.functions.text import blank_to_null
from regsift.operators.cleansing import parse_column_date
from regsift.operators.grouping import explode_rows
from regsift.operators.skew import with_group_aggregates
from regsift.operators.validation import within_length_limits
from regsift.rules import CleansingRules, ValidationRules
from regsift.schema import DATE_COLUMNS, LENGTH_LIMITS
from regsift.workspace import materialize

# These settings typically keep distinct count error within 1% and quantile rank error within 0.1%.
HLL_PRECISION_BITS = 14
QUANTILE_ACCURACY = 1_000


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row of metrics per ``column_name`` from a single scan, even if the input is empty."""
    return df.select(
        explode_rows(
            *[{"column_name": F.lit(name), **build_metrics(name)} for name in columns]
        )
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count null or empty, space-only and populated values in each string column."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "total_records": F.count("*"),
            "non_null_count": F.count(name),
            "non_empty": F.count_if(F.col(name) != ""),
            "filled_count": F.count_if(F.trim(name) != ""),
        }

    return aggregate_per_column(df, df.columns, build_metrics).selectExpr(
        "column_name",
        "total_records",
        "non_null_count",
        "total_records - non_empty AS null_or_empty_count",
        "non_empty - filled_count AS spaces_only_count",
        "filled_count",
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Estimate each string column's cardinality and length distribution using fixed-size, mergeable sketches."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "value_count": F.count(name),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_sketch_agg(name, HLL_PRECISION_BITS)
            ),
            "quantiles": F.percentile_approx(
                F.length(name), [0.5, 0.99], QUANTILE_ACCURACY
            ),
            "max_length": F.max(F.length(name)),
        }

    trimmed = df.select(*[blank_to_null(name).alias(name) for name in df.columns])
    return aggregate_per_column(trimmed, df.columns, build_metrics).selectExpr(
        "column_name",
        "value_count",
        "distinct_estimate",
        "quantiles[0] AS median_length",
        "quantiles[1] AS p99_length",
        "max_length",
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Return non-null values with a relative frequency of at least ``support``, and their exact ``row_count``.

    The first pass finds candidates with a fixed-size sketch and the second counts only those,
    which avoids shuffling the long tail of unique values.
    """
    sketch = df.freqItems(list(columns), support)
    # Safe to broadcast: at most 1 / support rows per column.
    candidates = sketch.select(
        explode_rows(
            *[
                {"column_name": F.lit(name), "items": F.col(f"{name}_freqItems")}
                for name in columns
            ]
        )
    ).select(
        "column_name",
        F.explode("items").alias("value"),
        F.lit(True).alias("is_candidate"),
    )
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("is_candidate"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "all_rows", F.expr("sum(row_count) OVER (PARTITION BY column_name)")
        )
    )
    return counts.filter(
        F.isnotnull("value") & (F.col("row_count") / F.col("all_rows") >= support)
    ).drop("all_rows")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that are duplicated after trimming, with their total and distinct row counts."""
    versions = (
        df.withColumn(key, blank_to_null(key))
        .filter(F.isnotnull(key))
        .groupBy(*df.columns)
        .count()
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def profile_date_formats(
    records: DataFrame, rules: CleansingRules = CleansingRules()
) -> DataFrame:
    """Count values per format in both raw date columns, and how many have an ambiguous day/month order.

    Dates have low cardinality, so values are aggregated first to avoid parsing the same string repeatedly.
    """
    value_counts = (
        records.select(
            explode_rows(
                *[
                    {"column_name": F.lit(name), "text": blank_to_null(name)}
                    for name in DATE_COLUMNS
                ]
            )
        )
        .groupBy("column_name", "text")
        .count()
    )
    text = F.col("text")
    patterns = in_order(rules.date_patterns["incorporation_date"], "month_first")
    matched_pattern = find_matching_pattern(text, patterns, rules.year_pivot)
    parsed = value_counts.select(
        "column_name",
        "count",
        F.when(text.isNull(), "missing")
        .otherwise(F.coalesce(matched_pattern, F.lit("unreadable")))
        .alias("pattern"),
        *[
            parse_column_date(text, "incorporation_date", rules, order).alias(order)
            for order in ("month_first", "day_first")
        ],
    )
    return parsed.groupBy("column_name", "pattern").agg(
        F.sum("count").alias("value_count"),
        F.sum(
            F.when(
                F.col("month_first") != F.col("day_first"), F.col("count")
            ).otherwise(0)
        ).alias("ambiguous_count"),
        F.min("month_first").alias("earliest"),
        F.max("month_first").alias("latest"),
    )


def count_length_overflows(
    records: DataFrame, limits: Mapping[str, int] = LENGTH_LIMITS
) -> DataFrame:
    """Return the number of over-length values and the maximum length for each column in ``limits``."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "length_limit": F.lit(limits[name]),
            "overflow_rows": F.count_if(F.col(name) > limits[name]),
            "longest": F.coalesce(F.max(name), F.lit(0)),
        }

    return aggregate_per_column(
        records.select(*[F.length(name).alias(name) for name in limits]),
        list(limits),
        build_metrics,
    )


def check_integrity(
    df: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Count relational constraint violations: duplicate ids, nulls in required columns and over-length values."""
    has_null = F.array_contains(
        F.array(F.lit(False), *map(F.isnull, rules.required)), True
    )
    counts_by_id = df.groupBy("entity_id").agg(
        F.count("entity_id").alias("rows"),
        F.count_if(has_null).alias("null_required"),
        F.count_if(~within_length_limits(rules.max_lengths)).alias("over_length"),
    )
    counts = counts_by_id.agg(
        F.count_if(F.col("rows") > 1).alias("repeated_id"),
        *[total(name).alias(name) for name in ("null_required", "over_length")],
    )
    return counts.unpivot([], None, "check_name", "violations").withColumn(
        "passed", F.col("violations") == 0
    )


def find_state_country_mismatches(records: DataFrame) -> DataFrame:
    """Return state and country code pairs where the country is not the most frequent one for that state.

    Ties are broken by the smallest country code.
    """
    pair_counts = (
        records.groupBy("state_code", "country_code")
        .agg(F.count("*").alias("row_count"))
        .dropna()
    )
    with_top_country = with_group_aggregates(
        materialize(pair_counts, "places"),
        ["state_code"],
        usual_country=F.min_by(
            "country_code", F.struct(-F.col("row_count"), "country_code")
        ),
        usual_rows=F.max("row_count"),
    )
    return with_top_country.filter("country_code != usual_country")
