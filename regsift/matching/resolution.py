"""Entity resolution: clustering records into companies with a trained match model.

Records with identical business values form one *profile*. Candidate pairs come from the sorted neighbourhood method
(Hernández and Stolfo, 1995): profiles that share a blocking key are sorted, and each is paired with the next few.
The cost is therefore linear in the number of records, regardless of block size. A company with many profiles is linked
transitively through neighbours. The model scores the candidates, and each connected component of matches is a company.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsift.functions.entity import company_key
from regsift.functions.numbers import total
from regsift.functions.ordering import sort_key
from regsift.functions.text import placeholder_to_null
from regsift.matching.comparisons import (
    compare_pairs,
    normalize_alphanumeric,
    pair_records,
)
from regsift.matching.components import connected_components
from regsift.matching.learning import MatchModel, evaluate_matches
from regsift.operators.dedup import survivorship_criteria
from regsift.operators.grouping import ensure_row_id
from regsift.operators.sieve import split_by_hash_filter
from regsift.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    salted_join,
    with_group_aggregates,
)
from regsift.operators.slices import rank_within_groups, range_partition_and_sort
from regsift.schema import BUSINESS_COLUMNS, SOURCE_COLUMNS
from regsift.workspace import materialize

NEIGHBOURS = 4
NAME_PREFIX_LENGTH = 4
BLOCK_KINDS = ("number", "name", "domain", "founded")
STRETCH_ROWS = 50_000
ROWS_PER_TASK = 250_000
PARTS_PER_TASK = 16


def resolve_companies(
    records: DataFrame, model: MatchModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Assign each cleaned record a ``company_id`` and flag the best record per company as ``is_survivor``.

    Source ids are not used for matching. A record with neither name nor number gets its own company,
    even if it has exact duplicates.
    """
    profile_json = F.when(
        company_key().isNotNull(), F.to_json(F.struct(*BUSINESS_COLUMNS))
    )
    profile_hash = F.unhex(
        F.md5(F.coalesce(profile_json, F.to_json(F.struct("row_id"))))
    )
    profiles = ensure_row_id(records).select(
        *SOURCE_COLUMNS, "row_id", profile_hash.alias("node")
    )
    profiles = materialize(profiles, "profiled", "zstd")
    edges = generate_candidate_pairs(
        profiles.filter(company_key().isNotNull()), neighbours, model
    )
    return _with_companies(
        profiles, materialize(connected_components(edges), "companies")
    )


def _with_companies(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Assign company ids and flag survivors. Single-record companies do not need to be shuffled."""
    node_hash = F.xxhash64("node")
    duplicate_hashes = materialize(
        profiles.groupBy(node_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated",
    )
    candidates, singletons = split_by_hash_filter(
        profiles, node_hash, duplicate_hashes.union(components.select(node_hash))
    )
    rank_key = sort_key(
        survivorship_criteria(profiles), [*SOURCE_COLUMNS, "row_id"]
    ).alias("merit")
    clustered = salted_join(candidates, components, ["node"]).select(
        F.coalesce("component", "node").alias("node"), rank_key
    )
    ranked = with_group_aggregates(clustered, ["node"], best=F.min("merit"))
    ranked = ranked.select(
        "node",
        "best",
        *[f"merit.record.{name}" for name in (*SOURCE_COLUMNS, "row_id")],
    )

    def select_output(df: DataFrame, survivor_expr: str) -> DataFrame:
        return df.selectExpr(
            *SOURCE_COLUMNS,
            "lower(hex(node)) AS company_id",
            f"{survivor_expr} AS is_survivor",
        )

    return select_output(ranked, "row_id <=> best.record.row_id").union(
        select_output(singletons, "true")
    )


def generate_candidate_pairs(
    profiles: DataFrame, neighbours: int = NEIGHBOURS, model: MatchModel | None = None
) -> DataFrame:
    """Return the distinct node pairs ``a``, ``b`` that are at most ``neighbours`` positions apart in any block.

    Duplicate profiles count once. If ``model`` is given, pairs are scored in the partition that generates
    them and only matches are kept.
    """
    window = Window.partitionBy("part", "block", "stretch").orderBy("order", "node")
    entries = _build_block_entries(profiles, neighbours).withColumn(
        "previous", F.lag("node").over(window)
    )
    entries = entries.filter("NOT node <=> previous").withColumn(
        "left", F.struct("node", *BUSINESS_COLUMNS)
    )
    neighbourhood = F.array(
        *[F.lead("left", offset).over(window) for offset in range(neighbours + 1)]
    )
    exploded = entries.select("left", neighbourhood.alias("nearby")).select(
        "left", F.explode("nearby").alias("right")
    )
    pairs = exploded.filter("left.node != right.node").selectExpr(
        "least(left.node, right.node) AS a",
        "greatest(left.node, right.node) AS b",
        "left",
        "right",
    )
    if model is not None:
        # The generator blocks predicate pushdown, which would re-evaluate each comparison once per agreement level.
        prediction = F.explode(F.array("predicted_match")).alias("is_match")
        pairs = (
            model.score(compare_pairs(pairs))
            .select("a", "b", prediction)
            .filter("is_match")
        )
    return pairs.select("a", "b").distinct()


def _with_blocking_key(entries: DataFrame) -> DataFrame:
    """Add the blocking key ``block`` (null if a value is missing) and sort key ``order`` for each entry's ``kind``."""
    name = normalize_alphanumeric(F.col("entity_name"))
    number = normalize_alphanumeric(placeholder_to_null("registration_number"))
    founded = F.col("incorporation_date").cast("string")
    domain = F.substring_index("contact_email", "@", -1)
    blocking_rules = {
        "number": (number, [name, founded]),
        "name": (name, [founded, number]),
        "domain": (domain, [name, founded, number]),
        "founded": (
            F.concat(founded, F.left(name, F.lit(NAME_PREFIX_LENGTH))),
            [name, number],
        ),
    }
    keys = [
        F.when(F.col("kind") == kind, key) for kind, (key, _) in blocking_rules.items()
    ]
    sort_keys = [
        F.when(F.col("kind") == kind, F.array(*sort_cols))
        for kind, (_, sort_cols) in blocking_rules.items()
    ]
    return entries.withColumns(
        {
            "block": F.concat("kind", F.lit(":"), F.coalesce(*keys)),
            "order": F.coalesce(*sort_keys),
        }
    )


def _build_block_entries(profiles: DataFrame, neighbours: int) -> DataFrame:
    """Assign profiles to blocks and hash-partition them into parts of bounded size, dropping most singleton blocks."""
    entries = profiles.select(
        F.explode(F.lit(list(BLOCK_KINDS))).alias("kind"), *BUSINESS_COLUMNS, "node"
    )
    # Use a generator so the blocking key is computed once rather than in every filter and join condition.
    keyed = _with_blocking_key(entries).select(
        *entries.columns, F.explode(F.array("block")).alias("block")
    )
    keyed = keyed.filter(F.isnotnull("block")).select(
        *entries.columns, F.xxhash64("block").alias("hash")
    )
    block_sizes = materialize(
        keyed.groupBy("hash").count().filter("count > 1"), "block-sizes"
    )
    entry_count, max_block_size = block_sizes.agg(
        total(F.col("count")), F.max("count")
    ).first()

    candidates, _ = split_by_hash_filter(keyed, F.col("hash"), block_sizes)
    candidates = candidates.withColumn("stretch", F.lit(0).cast("bigint"))
    if max_block_size and max_block_size > STRETCH_ROWS:
        hot_keys = block_sizes.filter(F.col("count") > STRETCH_ROWS).select("hash")
        chunks = _split_blocks_with_overlap(
            lookup_join(keyed, hot_keys, ["hash"], "left_semi").distinct(), neighbours
        )
        candidates = lookup_join(
            candidates, hot_keys, ["hash"], "left_anti"
        ).unionByName(chunks)
    num_partitions = max(get_shuffle_partitions(profiles), entry_count // ROWS_PER_TASK)
    partition_key = F.pmod(
        F.xxhash64("hash", "stretch"), F.lit(PARTS_PER_TASK * num_partitions)
    ).alias("part")
    return _with_blocking_key(
        candidates.select(partition_key, "stretch", *entries.columns).repartition(
            num_partitions, "part"
        )
    )


def _split_blocks_with_overlap(entries: DataFrame, neighbours: int) -> DataFrame:
    """Split sorted blocks into chunks that overlap by ``neighbours`` rows, so no pair is lost at a boundary."""
    sorted_entries = range_partition_and_sort(
        _with_blocking_key(entries), "block", F.struct("order", "node"), entries.columns
    )
    chunk_ids = f"sequence(greatest(place - {neighbours}, 0) DIV {STRETCH_ROWS}, place DIV {STRETCH_ROWS})"
    return rank_within_groups(sorted_entries, "block", {"place": []}).selectExpr(
        *entries.columns, f"explode({chunk_ids}) AS stretch"
    )


def evaluate_resolution(resolved: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run ``evaluate_matches`` on reviewed pairs, predicting a match when both records share a ``company_id``."""
    paired = pair_records(pairs, resolved, ["company_id"])
    return evaluate_matches(
        paired.withColumn("predicted_match", F.col("left") == F.col("right"))
    )
