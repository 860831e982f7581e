"""Deduplication to one record per company."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from regsift.functions.entity import company_key, completeness, spelling_key
from regsift.functions.numbers import total
from regsift.functions.ordering import (
    desc_nulls_last_criteria,
    text_desc_nulls_last_criteria,
    asc_nulls_last_criteria,
)
from regsift.functions.text import placeholder_to_null
from regsift.matching.fuzzy import match_groups, with_spelling
from regsift.operators.grouping import Criteria, select_best_per_group
from regsift.operators.skew import salted_join
from regsift.rules import DedupRules, require_choice
from regsift.workspace import materialize


def survivorship_criteria(
    records: DataFrame, keep: str = "most_complete"
) -> list[Column]:
    """Return the sort criteria that determine which duplicate is kept.

    most_complete: most populated columns, then the latest update, then the longest name.
    first, last: the lexicographically smallest or largest source id, then as most_complete.
    latest: the latest update only.

    Remaining ties are broken by the record's columns, starting with the id. For uncleansed records,
    ``last_update`` is compared as a string.
    """
    source_id = F.col("entity_id")
    last_update = F.col("last_update")
    if isinstance(records.schema["last_update"].dataType, DateType):
        latest = desc_nulls_last_criteria(F.unix_date(last_update))
    else:
        latest = text_desc_nulls_last_criteria(last_update)
    if keep == "latest":
        return latest
    most_complete = [
        -completeness(),
        *latest,
        *desc_nulls_last_criteria(F.length("entity_name")),
    ]
    if keep == "first":
        return [*asc_nulls_last_criteria(source_id), *most_complete]
    if keep == "last":
        return [*text_desc_nulls_last_criteria(source_id), *most_complete]
    return most_complete


def deduplicate(
    records: DataFrame,
    rules: DedupRules = DedupRules(),
    summed: Sequence[str] = (),
    totals: Observation | None = None,
) -> DataFrame:
    """Return the surviving records unchanged, with the size of each duplicate group as ``group_rows``.

    composite: one record per number, or per name for records without a number.
    exact_match: one per number and name, for records that have both.
    number_and_name: one per number and name, using null-safe equality.
    fuzzy_match: one per group of similar spellings; placeholder numbers count as missing.
    surviving_ids: the exact_match survivors that share a source id with a composite survivor.

    Records with no deduplication key are never merged. The ``summed`` columns must hold integers and are
    summed over each duplicate group. Only surviving_ids can drop entire groups, so it is the only strategy
    that accepts ``totals``, an observation that reports the sums over all input records.
    """
    if totals is not None and not rules.drops_whole_groups:
        raise ValueError(
            f"{rules.strategy} reports no totals; add up the survivors' sums instead"
        )
    if rules.strategy == "surviving_ids":
        survivors = _deduplicate_by_surviving_ids(records, rules, summed, totals)
    elif rules.strategy == "fuzzy_match":
        survivors = _deduplicate_fuzzy(records, rules, summed)
    else:
        survivors = _select_survivors(
            _with_group_key(records, rules),
            survivorship_criteria(records, rules.keep),
            summed,
        )
    return survivors.selectExpr(
        *[f"`{name}`" for name in records.columns], "group_rows"
    )


def deduplicate_within(
    records: DataFrame, scope: Sequence[str], rules: DedupRules = DedupRules()
) -> DataFrame:
    """Deduplicate separately for each combination of the ``scope`` columns, treating null as its own value.

    Only strategies that derive the group key from a single record are supported.
    """
    require_choice(
        "strategy", rules.strategy, ("composite", "exact_match", "number_and_name")
    )
    survivors = _select_survivors(
        _with_group_key(records, rules),
        survivorship_criteria(records, rules.keep),
        scope=scope,
    )
    return survivors.selectExpr(
        *[f"`{name}`" for name in records.columns], "group_rows"
    )


def compare_survivorship_rules(
    records: DataFrame, preferences: Sequence[str]
) -> DataFrame:
    """Return the composite survivors for each ``keep_preference``, using one scan and one aggregation."""
    criteria_by_preference = {
        keep: survivorship_criteria(records, keep) for keep in preferences
    }
    survivors = _select_survivors(
        records.withColumn("_group", company_key()), criteria_by_preference
    )
    return survivors.select(F.col("best_by").alias("keep_preference"), *records.columns)


def _with_group_key(records: DataFrame, rules: DedupRules) -> DataFrame:
    """Add the strategy's deduplication key as the string column ``_group``, null for records that are never merged."""
    composite_key = company_key()
    exact_key = spelling_key("registration_number", "entity_name")
    keys = {
        "composite": composite_key,
        "exact_match": exact_key,
        "number_and_name": F.coalesce(exact_key, composite_key),
    }
    return records.withColumn("_group", keys[rules.strategy])


def _select_survivors(
    records: DataFrame,
    criteria: Criteria,
    summed: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the best record per ``_group`` plus all records with a null key, in one scan and one shuffle.

    Null keys would all be shuffled to one task. To avoid that skew, each such record is grouped only with its
    exact duplicates in the same input partition, and those groups are exploded back into rows afterwards.
    """
    null_key_salt = F.expr("if(_group IS NULL, struct(spark_partition_id(), *), NULL)")
    best = select_best_per_group(
        records.withColumn("_copies", null_key_salt),
        [*scope, "_group", "_copies"],
        criteria,
        summed=summed,
    )
    repeat_count = "if(_copies IS NULL, 1, int(group_rows))"
    per_row_values = {
        name: F.expr(f"`{name}` DIV {repeat_count}") for name in (*summed, "group_rows")
    }
    return best.selectExpr(
        "*", f"explode(array_repeat(true, {repeat_count})) AS _repeat"
    ).withColumns(per_row_values)


def _deduplicate_fuzzy(
    records: DataFrame, rules: DedupRules, summed: Sequence[str]
) -> DataFrame:
    """Deduplicate by spelling in one shuffle, then regroup only the survivors that have a fuzzy match."""
    criteria = survivorship_criteria(records, rules.keep)
    with_spellings = with_spelling(records)
    record_key, group_key = (
        spelling_key(f"{name}.number", f"{name}.name") for name in ("spelling", "group")
    )
    groups = match_groups(records, rules.match).filter("group_spellings > 1")
    groups = groups.select(record_key.alias("_spelling"), group_key.alias("_group"))

    keyed = with_spellings.filter(F.isnotnull("spelling")).withColumn(
        "_spelling", record_key
    )
    best = select_best_per_group(
        keyed, ["_spelling"], criteria, records.columns, summed
    ).join(groups, "_spelling", "left")
    # The generator stops the filters below from being pushed into the join, so both branches reuse the same shuffle.
    best = best.withColumn("_group", F.explode(F.array("_group")))
    matched = best.filter(F.isnotnull("_group")).withColumnRenamed(
        "group_rows", "_rows"
    )
    merged = select_best_per_group(
        matched, ["_group"], criteria, records.columns, [*summed, "_rows"]
    )

    fallback_key = company_key(placeholder_to_null("registration_number")).alias(
        "_group"
    )
    fallback_survivors = _select_survivors(
        with_spellings.filter(F.isnull("spelling")).select(
            *records.columns, fallback_key
        ),
        criteria,
        summed,
    )
    branches = (
        best.filter(F.isnull("_group")),
        merged.withColumn("group_rows", F.col("_rows")),
        fallback_survivors,
    )
    return reduce(
        DataFrame.union, [df.select(*records.columns, "group_rows") for df in branches]
    )


def _deduplicate_by_surviving_ids(
    records: DataFrame,
    rules: DedupRules,
    summed: Sequence[str],
    totals: Observation | None,
) -> DataFrame:
    # A company's best record is also the best in its exact_match group, so it is always among the candidates.
    candidates = deduplicate(records, replace(rules, strategy="exact_match"), summed)
    if totals is not None:
        candidates = candidates.observe(
            totals, *[total(name).alias(name) for name in summed]
        )
    candidates = materialize(candidates, "candidates")
    composite_survivors = deduplicate(
        candidates.drop("group_rows", *summed), replace(rules, strategy="composite")
    )
    with_id = candidates.filter("entity_id IS NOT NULL")
    return salted_join(
        with_id,
        composite_survivors.select("entity_id").distinct(),
        ["entity_id"],
        "left_semi",
    )
