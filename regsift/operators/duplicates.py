"""Duplicate group analysis for composite deduplication: audit trails, field conflicts and golden records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.entity import company_key, completeness, key_kind, key_value
from regsift.functions.numbers import count_true, percentage, total
from regsift.functions.ordering import sort_key
from regsift.functions.similarity import similarity
from regsift.operators.dedup import survivorship_criteria
from regsift.operators.grouping import (
    explode_rows,
    select_best_per_group,
    ensure_row_id,
)
from regsift.operators.skew import with_group_aggregates
from regsift.operators.slices import rank_within_groups, range_partition_and_sort
from regsift.operators.validation import rejection_reasons
from regsift.rules import DedupRules, ValidationRules
from regsift.schema import BUSINESS_COLUMNS, LABEL_COLUMNS, SOURCE_COLUMNS
from regsift.workspace import materialize


def _with_survivor_sort_key(
    records: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    keep: str = "most_complete",
) -> DataFrame:
    """Add the ``company`` key and ``standing``, a sort key that orders the survivor first."""
    return records.withColumns(
        {
            "company": company_key(),
            "standing": sort_key(survivorship_criteria(records, keep), columns),
        }
    )


def _pair_with_survivor(
    records: DataFrame, *extra_columns: str, keep: str = "most_complete"
) -> DataFrame:
    """Pair each record (``own``) with the ``survivor`` of its ``company``.

    Both are structs of the sort key, the row id and ``extra_columns``.
    """
    entry = F.struct("standing", "row_id", *extra_columns)
    entries = _with_survivor_sort_key(ensure_row_id(records), keep=keep).select(
        "company", entry.alias("own")
    )
    paired = with_group_aggregates(entries, ["company"], survivor=F.min("own"))
    return paired.withColumn("survivor", F.expr("if(company IS NULL, own, survivor)"))


def build_audit_trail(records: DataFrame) -> DataFrame:
    """Return each removed duplicate with its survivor's id, match type and deciding survivorship criterion."""
    paired = _pair_with_survivor(
        records.withColumn("completeness", completeness()), "completeness"
    )
    duplicate = F.col("own.standing.record")
    survivor = F.col("survivor.standing.record")
    match_kind = (
        F.when(duplicate["registration_number"].isNull(), "name")
        .when(duplicate["entity_name"] == survivor["entity_name"], "exact")
        .otherwise("registration")
    )
    deciding_criterion = (
        F.when(
            F.col("own.completeness") != F.col("survivor.completeness"), "completeness"
        )
        .when(
            ~duplicate["last_update"].eqNullSafe(survivor["last_update"]), "last_update"
        )
        .when(
            ~F.length(duplicate["entity_name"]).eqNullSafe(
                F.length(survivor["entity_name"])
            ),
            "name_length",
        )
        .when(~duplicate["entity_id"].eqNullSafe(survivor["entity_id"]), "entity_id")
        .when(duplicate != survivor, "other_columns")
        .otherwise("identical")
    )
    return paired.filter("own.row_id != survivor.row_id").select(
        *[duplicate[name].alias(name) for name in LABEL_COLUMNS],
        survivor["entity_id"].alias("survivor_id"),
        match_kind.alias("match_kind"),
        deciding_criterion.alias("lost_on"),
    )


def dispositions(validated: DataFrame, rules: DedupRules = DedupRules()) -> DataFrame:
    """Return each record's disposition (loaded, rejected or duplicate) and whether its company was loaded."""
    if rules.strategy != "composite":
        raise ValueError("dispositions explain only the composite strategy")
    disposition = (
        F.when(F.col("own.row_id") != F.col("survivor.row_id"), "duplicate")
        .when(F.col("own.is_valid"), "loaded")
        .otherwise("rejected")
    )
    return _pair_with_survivor(validated, "is_valid", keep=rules.keep).select(
        *[f"own.standing.record.{name}" for name in LABEL_COLUMNS],
        disposition.alias("disposition"),
        "own.is_valid",
        (F.isnotnull("company") & F.col("survivor.is_valid")).alias("company_loaded"),
    )


def rank_in_groups(records: DataFrame) -> DataFrame:
    """Rank records within each match group: registration number and name, number only, and name (if no number)."""
    partitioned = range_partition_and_sort(
        _with_survivor_sort_key(records), "company", F.col("standing"), LABEL_COLUMNS
    )
    ranked = rank_within_groups(
        partitioned, "company", {"in_company": [], "in_spelling": ["entity_name"]}
    )
    has_number = F.isnotnull("registration_number")
    has_name = F.isnotnull("entity_name")
    return ranked.select(
        *LABEL_COLUMNS,
        F.when(has_number & has_name, F.col("in_spelling")).alias("rank_exact"),
        F.when(has_number, F.col("in_company")).alias("rank_registration"),
        F.when(~has_number & has_name, F.col("in_company")).alias("rank_name"),
    )


def _aggregate_company_names(records: DataFrame) -> DataFrame:
    """Return one row per company and name, with its ``row_count`` and the sort key of its top-ranked record.

    The sort key omits the columns after the name because they cannot affect which name survives.
    """
    return (
        _with_survivor_sort_key(records, ("entity_id", "entity_name"))
        .groupBy("company", "entity_name")
        .agg(F.min("standing").alias("standing"), F.count("*").alias("row_count"))
    )


def summarize_removals(records: DataFrame) -> DataFrame:
    """Return a one-row summary: counts before and after, removals by match type, dedup rate and largest group size."""
    companies = (
        _aggregate_company_names(records)
        .groupBy("company")
        .agg(
            F.min(F.struct("standing", "entity_name", "row_count")).alias("winner"),
            F.sum("row_count").alias("size"),
        )
    )
    group_size = F.col("size")
    has_null_key = F.isnull("company")
    has_number = key_kind() == "registration"
    exact_match_count = F.when(
        F.isnotnull("winner.entity_name"), F.col("winner.row_count")
    ).otherwise(1)
    original_count = total(group_size)
    final_count = total(F.when(has_null_key, group_size).otherwise(1))
    return companies.agg(
        original_count.alias("original_records"),
        final_count.alias("final_records"),
        total(F.when(has_number, exact_match_count - 1)).alias("exact_removed"),
        total(F.when(has_number, group_size - exact_match_count)).alias(
            "registration_removed"
        ),
        total(F.when(~has_null_key & ~has_number, group_size - 1)).alias(
            "name_removed"
        ),
        percentage(original_count - final_count, original_count, 2).alias("dedup_rate"),
        F.coalesce(
            F.max(F.when(has_null_key, 1).otherwise(group_size)), F.lit(0)
        ).alias("largest_group"),
    )


def find_suspect_merges(
    records: DataFrame, similarity_threshold: float = 0.625
) -> DataFrame:
    """Find names that share the survivor's registration number but have low similarity to its name."""
    names = _aggregate_company_names(records.filter(F.isnotnull("registration_number")))
    names = materialize(names, "names-per-number")
    return (
        with_group_aggregates(
            names, ["company"], survivor_name=F.min_by("entity_name", "standing")
        )
        .filter("entity_name != survivor_name")
        .select(
            key_value().alias("registration_number"),
            "entity_name",
            "survivor_name",
            similarity(F.upper("entity_name"), F.upper("survivor_name")).alias(
                "name_similarity"
            ),
            "row_count",
        )
        .filter(F.col("name_similarity") < similarity_threshold)
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Return each company's survivor, filling each null from the highest-ranked duplicate that has a value.

    Only the top-ranked record of each null pattern can contribute. Reducing to those first limits
    ``collect_list`` to 2 ** 10 records per company, regardless of group size.
    """
    null_pattern = F.concat(
        *[F.when(F.isnull(name), "-").otherwise("x") for name in BUSINESS_COLUMNS]
    )
    companies = (
        _with_survivor_sort_key(records)
        .filter(F.isnotnull("company"))
        .groupBy("company", null_pattern)
        .agg(F.min("standing").alias("standing"), F.count("*").alias("_rows"))
        .groupBy("company")
        .agg(
            F.sort_array(F.collect_list("standing"))["record"].alias("ranked"),
            F.sum("_rows").alias("group_rows"),
        )
    )
    survivor = F.col("ranked")[0]
    merged = companies.withColumns(
        {name: F.get(F.array_compact(f"ranked.{name}"), 0) for name in BUSINESS_COLUMNS}
    )
    return merged.select(
        survivor["entity_id"].alias("entity_id"),
        *BUSINESS_COLUMNS,
        "group_rows",
        count_true(
            survivor[name].isNull() & F.isnotnull(name) for name in BUSINESS_COLUMNS
        ).alias("gaps_filled"),
    )


def find_field_conflicts(records: DataFrame) -> DataFrame:
    """Report conflicts per company and column: the distinct count, most frequent value and survivor's value."""
    sort_keys = (
        _with_survivor_sort_key(records)
        .filter(F.isnotnull("company"))
        .select("company", "standing")
    )
    members = with_group_aggregates(
        sort_keys, ["company"], survivor=F.min("standing"), group_rows=F.count("*")
    )
    field_rows = [
        {
            "column_name": F.lit(name),
            "value": F.expr(f"string(standing.record.{name})"),
            "kept_value": F.expr(f"string(survivor.record.{name})"),
        }
        for name in BUSINESS_COLUMNS
    ]
    counts = (
        members.filter("group_rows > 1")
        .select("company", explode_rows(*field_rows))
        .filter(F.isnotnull("value"))
        .groupBy("company", "column_name", "kept_value", "value")
        .count()
    )
    modes = select_best_per_group(
        counts,
        ["company", "column_name"],
        [-F.col("count")],
        ["value", "count", "kept_value"],
    )
    return modes.filter("group_rows > 1").select(
        key_kind().alias("key_kind"),
        key_value().alias("key_value"),
        "column_name",
        F.col("group_rows").alias("value_count"),
        F.col("value").alias("commonest_value"),
        F.col("count").alias("commonest_rows"),
        "kept_value",
    )


def find_recoverable_companies(
    validated: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return the top-ranked valid record, if any, for each company whose survivor was rejected.

    ``rejected_id`` and ``rejection_reasons`` identify the survivor it would replace and why that was rejected.
    """
    entry = F.struct("standing", rejection_reasons(rules))
    companies = (
        _with_survivor_sort_key(validated)
        .groupBy("company")
        .agg(
            F.min(entry).alias("survivor"),
            F.min(F.when(F.col("is_valid"), F.col("standing"))).alias("stand_in"),
        )
        .filter(
            "company IS NOT NULL AND survivor.rejection_reasons IS NOT NULL AND stand_in IS NOT NULL"
        )
    )
    return companies.selectExpr(
        *[f"stand_in.record.{name}" for name in ("entity_id", *BUSINESS_COLUMNS)],
        "survivor.standing.record.entity_id AS rejected_id",
        "survivor.rejection_reasons",
    )
