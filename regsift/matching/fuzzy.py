"""Fuzzy record matching on the weighted similarity of names and registration numbers.

Matching runs on distinct *spellings*, structs of an uppercased ``number`` and ``name``, so a company
with a billion records in five spellings is deduplicated to five rows. The threshold is checked with
integer arithmetic, so there are no false positives. Pairs and groups are also complete.
``find_best_matches`` and ``find_similar_names`` trade some recall for scalability: they may miss a
few long names that differ in many positions.
"""

from fractions import Fraction
from math import lcm
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.similarity import bounded_edit_distance, max_length, similarity
from regsift.functions.text import lookup_key, placeholder_to_null
from regsift.matching.components import describe_components
from regsift.matching.edit_join import find_close_pairs
from regsift.operators.grouping import explode_rows, select_best_per_group
from regsift.operators.sieve import split_by_hash_filter
from regsift.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    salted_join,
    with_group_aggregates,
)
from regsift.rules import MatchRules
from regsift.workspace import materialize

# Maximum names per number for direct pairwise comparison; larger groups use a keyed join.
FEW_NAMES = 32
# The equivalent limit on numbers per name. A keyed join would generate hundreds of keys per number.
FEW_NUMBERS = 32

_MAX_TEXT_LENGTH = 2**31
_PAIR_MEMBER_EXPR = "struct(side, number, name, tag)"


def with_spelling(records: DataFrame) -> DataFrame:
    """Add a ``spelling`` column, which is null if the name or number is missing or the number is a placeholder."""
    number = placeholder_to_null(lookup_key("registration_number"))
    name = lookup_key("entity_name")
    spelling = F.struct(number.alias("number"), name.alias("name"))
    return records.withColumn(
        "spelling", F.when(number.isNotNull() & name.isNotNull(), spelling)
    )


def _distinct_spellings(records: DataFrame, **aggregates: Column) -> DataFrame:
    spellings = (
        with_spelling(records).filter(F.isnotnull("spelling")).groupBy("spelling")
    )
    return spellings.agg(*[value.alias(name) for name, value in aggregates.items()])


class _Weights(NamedTuple):
    """Name and number weights and the maximum loss allowed by the threshold, scaled to integers."""

    name: int
    number: int
    allowed_loss: int

    @classmethod
    def of(cls, rules: MatchRules) -> "_Weights":
        name, threshold = (
            Fraction(value).limit_denominator(10_000)
            for value in (rules.name_weight, rules.threshold)
        )
        scale = lcm(name.denominator, threshold.denominator)
        return cls(
            int(name * scale), int((1 - name) * scale), int((1 - threshold) * scale)
        )


def find_similar_spellings(
    spellings: DataFrame, rules: MatchRules = MatchRules(), exact: bool = True
) -> DataFrame:
    """Return the ``spelling`` pairs that meet the threshold, as ``left`` and ``right``, with their scores.

    See ``find_close_pairs`` for the input's ``side`` column. ``loss`` sorts in the opposite order to the
    score, but equal fractions always tie exactly. An input ``tag`` is returned as ``left_tag`` and ``right_tag``.

    Numbers are matched first because they are short and selective, and names are compared only for
    close number pairs. A *hub*, a number with many names, enters that search as a single row with a
    null name. Its names are matched afterwards, approximately unless ``exact`` is set.
    """
    if "tag" not in spellings.columns:
        return find_similar_spellings(
            spellings.withColumn("tag", F.lit(0)), rules, exact
        ).drop("left_tag", "right_tag")
    weights = _Weights.of(rules)
    spellings = spellings.select("side", "spelling.*", "tag")
    pairs = materialize(
        _find_close_number_pairs(spellings, weights), "number-pairs", "zstd"
    )

    has_hub = F.expr("left.name IS NULL OR right.name IS NULL")
    candidates = pairs.filter(~has_hub)
    if not pairs.filter(has_hub).isEmpty():
        candidates = candidates.union(
            _find_close_name_pairs(spellings, pairs.filter(has_hub), weights, exact)
        )
    score = rules.name_weight * F.col("name_similarity") + rules.number_weight * F.col(
        "number_similarity"
    )
    return _filter_by_threshold(candidates, weights).withColumn("score", score)


def _find_close_number_pairs(spellings: DataFrame, weights: _Weights) -> DataFrame:
    """Return pairs ``left``, ``right`` with close numbers, each with ``side``, ``number``, ``name`` and ``tag``.

    Hubs have a null name and tag. A number pair that uses the entire loss budget leaves no edits for
    the name, so that expensive search is restricted to spellings with identical names.
    """
    hubs = materialize(
        spellings.groupBy("side", "number").count().filter(F.col("count") > FEW_NAMES),
        "hub-numbers",
    )
    null_columns = {
        name: F.lit(None).cast(spellings.schema[name].dataType)
        for name in ("name", "tag")
    }
    hubs = hubs.select("side", "number").withColumns(null_columns)
    entries = hubs.unionByName(
        lookup_join(
            spellings, hubs.drop(*null_columns), ["side", "number"], "left_anti"
        )
    )
    shared_names = _filter_shared_names(spellings)

    def build_join_input(df: DataFrame, scope: Column, max_loss: float) -> DataFrame:
        return df.select(
            "side",
            scope.alias("scope"),
            F.col("number").alias("text"),
            F.lit(max_loss / weights.number).alias("tolerance"),
            F.col("name").alias("companion"),
            F.lit(weights.allowed_loss / weights.name).alias("companion_tolerance"),
            "tag",
        )

    max_loss_if_names_differ = max(
        0.0, weights.allowed_loss - weights.name / _MAX_TEXT_LENGTH
    )
    frequent_names = shared_names.filter(F.col("holders") > FEW_NUMBERS).repartition(
        get_shuffle_partitions(spellings), "name", "number"
    )
    texts = build_join_input(entries, F.lit(""), max_loss_if_names_differ).union(
        build_join_input(frequent_names, F.col("name"), weights.allowed_loss)
    )
    side_exprs = [
        f"struct({side}.side, {side}.text AS number, {side}.companion AS name, {side}.tag) AS {side}"
        for side in ("left", "right")
    ]
    hub_self_pairs = hubs.filter("side = 0").selectExpr(
        "struct(*) AS left", "struct(*) AS right"
    )
    rare_name_pairs = _find_same_name_pairs(
        shared_names.filter(F.col("holders") <= FEW_NUMBERS), weights
    )
    return (
        find_close_pairs(texts, balanced=True)
        .selectExpr(*side_exprs)
        .union(hub_self_pairs)
        .union(rare_name_pairs)
    )


def _filter_shared_names(spellings: DataFrame) -> DataFrame:
    """Keep spellings that can pair with another of the same name, adding the name's frequency as ``holders``.

    Most names are unique, so prefiltering on their hashes avoids shuffling the full strings.
    """
    aggs = {
        "holders": F.count("*"),
        "first_side": F.min("side"),
        "last_side": F.max("side"),
    }
    can_pair = "holders > 1 AND first_side + last_side = 0"
    name_hash = F.xxhash64("name")
    hash_stats = spellings.groupBy(name_hash.alias("hash")).agg(
        *[value.alias(name) for name, value in aggs.items()]
    )
    candidates, _ = split_by_hash_filter(
        spellings, name_hash, hash_stats.filter(can_pair)
    )
    counted = with_group_aggregates(
        materialize(candidates, "likely-namesakes", "zstd"), ["name"], **aggs
    )
    return materialize(counted.filter(can_pair), "namesakes", "zstd")


def _find_same_name_pairs(spellings: DataFrame, weights: _Weights) -> DataFrame:
    """Self-join on name and keep pairs with close numbers. Expects at most ``FEW_NUMBERS`` spellings per name."""
    left, right = (
        spellings.selectExpr("name", f"{_PAIR_MEMBER_EXPR} AS {side}")
        for side in ("left", "right")
    )
    pairs = left.join(right.hint("merge"), "name").filter(
        "left.side + right.side = 0 AND left < right"
    )
    max_edits = F.floor(
        weights.allowed_loss
        * max_length("left.number", "right.number")
        / weights.number
    )
    return pairs.filter(
        bounded_edit_distance("left.number", "right.number", max_edits) >= 0
    ).select("left", "right")


def _find_close_name_pairs(
    spellings: DataFrame, hub_pairs: DataFrame, weights: _Weights, exact: bool
) -> DataFrame:
    """Expand number pairs that involve a hub into spelling pairs whose names are within tolerance.

    A hub's names are searched twice, regardless of how many close numbers it has: once against each other,
    and once against the combined names of those numbers, using the tolerance left by the closest number.
    """
    left, right = (f"struct({side}.side, {side}.number)" for side in ("left", "right"))
    number_loss = weights.number * (1 - similarity("left.number", "right.number"))
    scopes = hub_pairs.select(
        F.expr(
            f"struct(if(left.name IS NULL, {left}, {right}) AS hub, {left} = {right} AS alone) AS scope"
        ),
        F.expr(f"if(left.name IS NULL, {right}, {left}) AS other"),
        ((weights.allowed_loss - number_loss) / weights.name).alias("tolerance"),
    )
    scopes = with_group_aggregates(scopes, ["scope"], tolerance=F.max("tolerance"))
    sides = explode_rows(
        {"holder": F.col("scope.hub"), "end": F.expr("if(scope.alone, 0, -1)")},
        {"holder": F.col("other"), "end": F.expr("if(scope.alone, 0, 1)")},
    )
    scope_lookup = (
        scopes.select("scope", "tolerance", sides)
        .select("scope", "tolerance", "end", "holder.*")
        .distinct()
    )
    names = lookup_join(
        spellings, scope_lookup, ["number", "side"], "inner"
    ).selectExpr(
        "scope",
        "end AS side",
        "name AS text",
        "tolerance",
        f"{_PAIR_MEMBER_EXPR} AS spelling",
    )
    return find_close_pairs(names, exact).selectExpr(
        "left.spelling AS left", "right.spelling AS right"
    )


def _filter_by_threshold(candidates: DataFrame, weights: _Weights) -> DataFrame:
    """Return distinct candidates that meet the threshold, bounding the name distance by the remaining edit budget."""
    pair_metrics = candidates.select(
        F.least("left", "right").dropFields("side").alias("left"),
        F.greatest("left", "right").dropFields("side").alias("right"),
        max_length("left.name", "right.name").alias("name_length"),
        max_length("left.number", "right.number").alias("number_length"),
        F.levenshtein("left.number", "right.number").alias("number_edits"),
    )
    remaining_loss = (
        f"{weights.allowed_loss} * number_length - {weights.number} * number_edits"
    )
    name_budget = F.expr(
        f"({remaining_loss}) * name_length DIV ({weights.name} * number_length)"
    )
    # The generator blocks filter pushdown below the shuffle, so the distance is computed once, across all partitions.
    name_edits = F.explode(
        F.array(bounded_edit_distance("left.name", "right.name", name_budget))
    )
    return (
        pair_metrics.repartition(get_shuffle_partitions(pair_metrics), "left", "right")
        .distinct()
        .withColumn("name_edits", name_edits)
        .filter("name_edits >= 0")
        .selectExpr(
            *[
                f"struct({side}.number, {side}.name) AS {side}"
                for side in ("left", "right")
            ],
            *[f"{side}.tag AS {side}_tag" for side in ("left", "right")],
            "1 - name_edits / name_length AS name_similarity",
            "1 - number_edits / number_length AS number_similarity",
            f"({weights.name} * number_length * name_edits + {weights.number} * name_length * number_edits)"
            " / (name_length * number_length) AS loss",
        )
    )


def match_pairs(records: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """Return pairs of distinct spellings within a table that likely refer to the same company."""
    return find_similar_spellings(
        materialize(_distinct_spellings(records, side=F.lit(0)), "spellings", "zstd"),
        rules,
    )


def match_groups(records: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """Assign each ``spelling`` a ``group``: the smallest spelling in its connected component of matches."""
    spellings = _distinct_spellings(records, side=F.lit(0), weight=F.count("*"))
    spellings = materialize(
        spellings.withColumn("tag", F.monotonically_increasing_id()),
        "spellings",
        "zstd",
    )
    edges = find_similar_spellings(spellings, rules).selectExpr(
        "left_tag AS a", "right_tag AS b"
    )
    return describe_components(
        spellings.selectExpr("spelling AS node", "tag", "weight"), edges, "tag"
    ).selectExpr(
        "node AS spelling",
        "smallest AS group",
        "node_count AS group_spellings",
        "total_weight AS group_rows",
    )


def find_best_matches(
    incoming: DataFrame, register: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add the ``loaded_id`` and ``score`` of the best qualifying register match, if any, to each incoming row.

    Ties are broken by smallest id. Spellings with an exact match in the register skip the fuzzy search.
    """
    columns = [
        F.col(name).cast("string") for name in ("entity_name", "registration_number")
    ]
    existing = register.select(*columns, F.lit(1).alias("side"), "entity_id")
    combined = existing.unionByName(
        incoming.select(*columns, F.lit(-1).alias("side")), allowMissingColumns=True
    )
    spellings = _distinct_spellings(
        combined, side=F.max("side"), wanted=F.min("side") < 0, tag=F.min("entity_id")
    )
    spellings = materialize(spellings, "spellings", "zstd")

    fuzzy_matches = find_similar_spellings(
        spellings, rules, exact=False
    ).withColumnRenamed("right_tag", "loaded_id")
    best_fuzzy_matches = select_best_per_group(
        fuzzy_matches, ["left"], [F.col("loss")], ["loaded_id", "score"]
    )
    matches = spellings.filter("wanted AND side = 1").selectExpr(
        "spelling", "tag AS loaded_id", "1.0D AS score"
    )
    matches = matches.union(best_fuzzy_matches.select("left", "loaded_id", "score"))
    return salted_join(with_spelling(incoming), matches, ["spelling"]).drop("spelling")


def find_similar_names(
    records: DataFrame, threshold: float = 0.85, exact: bool = False
) -> DataFrame:
    """Return pairs of distinct uppercased names that meet the threshold. A few may be missed unless ``exact``."""
    names = records.select(F.upper("entity_name").alias("text")).dropna().distinct()
    texts = names.withColumns(
        {"scope": F.lit(""), "side": F.lit(0), "tolerance": F.lit(1 - threshold)}
    )
    return find_close_pairs(texts, exact).select(
        F.col("left.text").alias("left_name"),
        F.col("right.text").alias("right_name"),
        (1 - F.col("distance") / max_length("left.text", "right.text")).alias(
            "similarity"
        ),
    )
