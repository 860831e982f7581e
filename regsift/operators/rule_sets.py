"""Validation against rule sets stored in a table rather than in settings.

A rule has a ``rule_id``, a ``rule_set``, a ``field_name`` and a ``rule_kind``: required, allowed
(with ``allowed_values``) or max_length (with ``max_length``).
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regsift.functions.numbers import share
from regsift.operators.grouping import explode_rows, ensure_row_id
from regsift.operators.skew import lookup_join
from regsift.schema import SOURCE_COLUMNS

MAX_INLINE_RULES = 200
MAX_INLINE_VALUES = 200


def with_skip_reason(rules: DataFrame) -> DataFrame:
    """Add a ``skip_reason`` column explaining why a rule cannot be applied, or null if it can."""
    kind = F.col("rule_kind")
    return rules.withColumn(
        "skip_reason",
        F.when(~F.col("field_name").isin(*SOURCE_COLUMNS), "unknown field")
        .when(~kind.isin("required", "allowed", "max_length"), "unknown kind")
        .when((kind == "allowed") & F.isnull("allowed_values"), "no allowed values")
        .when((kind == "max_length") & F.isnull("max_length"), "no maximum length"),
    )


def _violates_rule(
    value: Column, kind: Column, allowed_values: Column, max_length: Column
) -> Column:
    return (
        F.when(value.isNull(), kind == "required")
        .when(kind == "allowed", ~F.array_contains(allowed_values, value))
        .when(kind == "max_length", F.length(value) > max_length)
    )


def find_rule_violations(
    records: DataFrame, rules: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and failed rule set: the ``keep`` columns, ``rule_set`` and sorted ``failed_rules``.

    A small rules table is inlined as a single projection to avoid a shuffle. A large one is joined to
    the unpivoted field values.
    """
    valid_rules_df = (
        with_skip_reason(rules)
        .filter(F.isnull("skip_reason"))
        .withColumn("allowed_values", F.array_compact("allowed_values"))
    )
    truncated_df = valid_rules_df.withColumn(
        "allowed_values", F.slice("allowed_values", 1, MAX_INLINE_VALUES + 1)
    )
    rule_rows = truncated_df.take(MAX_INLINE_RULES + 1)
    texts = records.withColumns(
        {name: F.col(name).cast("string") for name in SOURCE_COLUMNS}
    )
    if 0 < len(rule_rows) <= MAX_INLINE_RULES and all(
        len(rule.allowed_values or ()) <= MAX_INLINE_VALUES for rule in rule_rows
    ):
        return _check_inline(texts, rule_rows, keep)
    return _check_by_join(texts, valid_rules_df, keep)


def _check_inline(texts: DataFrame, rules: list[Row], keep: Sequence[str]) -> DataFrame:
    failures = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        allowed_values = F.lit(rule.allowed_values or []).cast("array<string>")
        is_violation = _violates_rule(
            F.col(rule.field_name),
            F.lit(rule.rule_kind),
            allowed_values,
            F.lit(rule.max_length),
        )
        failures[rule.rule_set].append(
            F.when(is_violation, F.lit(rule.rule_id).cast("bigint"))
        )
    rule_set_results = [
        {"rule_set": F.lit(name), "failed_rules": F.array(*ids)}
        for name, ids in failures.items()
    ]
    return (
        texts.select(*keep, explode_rows(*rule_set_results))
        .filter(F.array_max("failed_rules").isNotNull())
        .withColumn("failed_rules", F.array_compact("failed_rules"))
    )


def _check_by_join(
    texts: DataFrame, rules: DataFrame, keep: Sequence[str]
) -> DataFrame:
    field_values = explode_rows(
        *[{"field_name": F.lit(name), "value": F.col(name)} for name in SOURCE_COLUMNS]
    )
    return (
        lookup_join(
            ensure_row_id(texts).select("row_id", *keep, field_values),
            rules,
            ["field_name"],
            "inner",
        )
        .filter(
            _violates_rule(
                *map(F.col, ("value", "rule_kind", "allowed_values", "max_length"))
            )
        )
        .groupBy("row_id", *keep, "rule_set")
        .agg(F.sort_array(F.collect_list("rule_id")).alias("failed_rules"))
        .drop("row_id")
    )


def compute_failure_rates(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's failure count and rate, and how many records fail only that rule in its rule set."""
    failures_df = (
        find_rule_violations(records, rules)
        .select(
            F.explode("failed_rules").alias("rule_id"),
            (F.size("failed_rules") == 1).alias("sole"),
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("failed_rows"), F.count_if("sole").alias("sole_failures")
        )
    )
    return (
        with_skip_reason(rules)
        .select("rule_id", "rule_set", F.isnotnull("skip_reason").alias("skipped"))
        .join(failures_df, "rule_id", "left")
        .fillna(0, ["failed_rows", "sole_failures"])
        .withColumn("failure_rate", share(F.col("failed_rows"), F.lit(records.count())))
    )
