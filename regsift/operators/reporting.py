"""Migration metrics and reports.

Each source record gets counter columns holding its contribution to each metric. Deduplication sums
them as part of its own aggregation, so the source is read only once and all reports derive from a
single row of counters. Calling ``observe`` on the source would be simpler, but a shuffle map stage
double-counts when it is retried after an executor is lost. Rows are therefore observed only in the
final stage of a write, where Spark counts each task once.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regsift.functions.entity import completeness
from regsift.functions.numbers import percentage, total
from regsift.operators.grouping import explode_rows, combine_totals
from regsift.operators.validation import get_enabled_checks
from regsift.rules import ValidationRules
from regsift.schema import DATE_COLUMNS, MONITORED_COLUMNS, SOURCE_COLUMNS

# Maps each report metric to the column whose standardized values it counts.
STANDARDIZATIONS = {
    "countrycode_standardizations": "country_code",
    "statecode_standardizations": "state_code",
    "status_standardizations": "status",
    "industry_standardizations": "industry",
}
FIX_METRICS = ("null_handling_count", "date_format_fixes", *STANDARDIZATIONS)
COMPARED_METRICS = ("total_records", *MONITORED_COLUMNS)
COUNTER_COLUMNS = (*[f"before_{name}" for name in COMPARED_METRICS], *FIX_METRICS)


def with_counter_columns(cleaned_df: DataFrame) -> DataFrame:
    """Replace the ``raw_*`` columns of cleaned records with ``COUNTER_COLUMNS``."""
    blank_count_expr = " + ".join(
        f"int(trim(raw_{name}) <=> '')" for name in SOURCE_COLUMNS
    )
    return cleaned_df.selectExpr(
        *SOURCE_COLUMNS,
        "1 AS before_total_records",
        *[f"if(raw_{name} != '', 1, 0) AS before_{name}" for name in MONITORED_COLUMNS],
        f"{blank_count_expr} AS null_handling_count",
        f"int(coalesce({', '.join(DATE_COLUMNS)}) IS NOT NULL) AS date_format_fixes",
        *[
            f"int(NOT {name} <=> nullif(trim(raw_{name}), '')) AS {metric}"
            for metric, name in STANDARDIZATIONS.items()
        ],
    )


def observation_to_df(spark: SparkSession, observation: Observation) -> DataFrame:
    """Return the metrics observed during a completed write as a single-row DataFrame."""
    return spark.createDataFrame(pa.Table.from_pylist([observation.get]))


def _compute_aggregates(
    df: DataFrame,
    aggregates: Sequence[str],
    write: Callable[[DataFrame], object] | None,
) -> DataFrame:
    if write is None:
        return df.selectExpr(*aggregates)
    observation = Observation()
    write(df.observe(observation, *map(F.expr, aggregates)))
    return observation_to_df(df.sparkSession, observation)


def compute_run_counters(
    survivors_df: DataFrame,
    rules: ValidationRules = ValidationRules(),
    source_df: DataFrame | None = None,
    write: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Compute a run's counters from validated survivors that carry their duplicate groups' counter totals.

    If the survivors do not account for every source record, also pass ``source_df`` with its counter columns.
    If given, ``write`` is called immediately and must write the survivors, which are counted during the write.
    """
    source_aggs = [f"coalesce(sum({name}), 0) AS {name}" for name in COUNTER_COLUMNS]
    survivor_aggs = [
        "count_if(is_valid) AS after_total_records",
        *[
            f"count_if(is_valid AND {name} IS NOT NULL) AS after_{name}"
            for name in MONITORED_COLUMNS
        ],
        "count_if(NOT is_valid) AS rejected_records",
        *[
            f"count_if(NOT is_valid AND NOT {check.flag}) AS {check.counter}"
            for check in get_enabled_checks(rules)
        ],
    ]
    if source_df is None:
        return _compute_aggregates(survivors_df, [*source_aggs, *survivor_aggs], write)
    return combine_totals(
        source_df.selectExpr(*source_aggs),
        _compute_aggregates(survivors_df, survivor_aggs, write),
    )


def _build_summary_metrics() -> dict[str, Column]:
    read, loaded, rejected = map(
        F.col, ("before_total_records", "after_total_records", "rejected_records")
    )
    return {
        "total_records": read,
        "valid_records": loaded,
        "rejected_records": rejected,
        "duplicate_records": read - loaded - rejected,
        "success_rate": percentage(loaded, read, 2),
    }


def summary(counters_df: DataFrame) -> DataFrame:
    """Return one row with the read, loaded, rejected and duplicate record counts and the percentage loaded."""
    return counters_df.select(
        *[value.alias(name) for name, value in _build_summary_metrics().items()]
    )


def compute_before_after_counts(counters_df: DataFrame) -> DataFrame:
    """Compare the counts of records and populated values between the source and the loaded data."""
    counts = [
        {
            "metric": F.lit(name),
            "before_count": F.col(f"before_{name}"),
            "after_count": F.col(f"after_{name}"),
        }
        for name in COMPARED_METRICS
    ]
    change = F.col("after_count") - F.col("before_count")
    return counters_df.select(explode_rows(*counts)).withColumns(
        {"change": change, "change_pct": percentage(change, F.col("before_count"), 1)}
    )


def build_quality_report(
    counters_df: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Build the full quality report in long format: ``section``, ``metric`` and ``value``."""
    summary_metrics = _build_summary_metrics()
    sections = {
        "summary": {name: name for name in summary_metrics},
        "fixes": {name: name for name in FIX_METRICS},
        "reasons": {check.reason: check.counter for check in get_enabled_checks(rules)},
        "before": {name: f"before_{name}" for name in COMPARED_METRICS},
        "after": {name: f"after_{name}" for name in COMPARED_METRICS},
    }
    row_exprs = [
        f"'{section}', '{metric}', double({counter})"
        for section, metrics in sections.items()
        for metric, counter in metrics.items()
    ]
    return (
        counters_df.withColumns(summary_metrics)
        .selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (section, metric, value)"
        )
        .filter("section != 'reasons' OR value > 0")
    )


def summarize_by_country_and_type(
    cleaned_df: DataFrame, survivors_df: DataFrame
) -> DataFrame:
    """Compute record counts by outcome and mean completeness per country and type, per country, and overall.

    The duplicate count is the total minus the survivors, which avoids joining records to their groups.
    """
    keys = ("country_code", "entity_type")
    source_stats_df = cleaned_df.groupBy(*keys).agg(
        F.count("*").alias("records"), F.sum(completeness()).alias("points")
    )
    survivor_stats_df = survivors_df.groupBy(*keys).agg(
        F.count("*").alias("survivors"), F.count_if("is_valid").alias("loaded")
    )
    stats_df = source_stats_df.unionByName(survivor_stats_df, allowMissingColumns=True)

    levels = [
        {
            "level": F.lit("country_type"),
            "country_code": F.col("country_code"),
            "entity_type": F.col("entity_type"),
        },
        {
            "level": F.lit("country"),
            "country_code": F.col("country_code"),
            "entity_type": F.lit(None),
        },
        {
            "level": F.lit("all"),
            "country_code": F.lit(None),
            "entity_type": F.lit(None),
        },
    ]
    grand_total_placeholder_df = cleaned_df.sparkSession.sql("SELECT 'all' AS level")
    return (
        stats_df.select(
            explode_rows(*levels), "records", "points", "survivors", "loaded"
        )
        .unionByName(grand_total_placeholder_df, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(
            total("records").alias("total_records"),
            total("loaded").alias("loaded_records"),
            (total("survivors") - total("loaded")).alias("rejected_records"),
            (total("records") - total("survivors")).alias("duplicate_records"),
            (F.sum("points") / F.sum("records")).alias("mean_completeness"),
        )
    )
