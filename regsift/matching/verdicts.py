"""Merging of companies that reviewers confirmed as duplicates, unless their verdicts conflict."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsift.functions.entity import company_key, key_kind, key_value
from regsift.functions.text import placeholder_to_null
from regsift.matching.comparisons import pair_records
from regsift.matching.components import connected_components
from regsift.operators.dedup import survivorship_criteria
from regsift.operators.grouping import select_best_per_group
from regsift.operators.skew import salted_join
from regsift.schema import SOURCE_COLUMNS
from regsift.workspace import materialize


class ReviewOutcome(NamedTuple):
    """Result of applying review verdicts.

    companies: each company's ``outcome`` (alone, merged or disputed), cluster size and surviving company.
    survivors: the best record of each surviving company.
    disputes: the verdicts within each disputed ``cluster``, for further review.
    """

    companies: DataFrame
    survivors: DataFrame
    disputes: DataFrame


def merge_by_verdicts(records: DataFrame, pairs: DataFrame) -> ReviewOutcome:
    """Merge the companies in cleaned records according to reviewed pairs of source ids.

    Confirmed matches link companies transitively into clusters. Each cluster is merged into the company with
    the best record, unless a reviewer marked two of its companies as a non-match. Records with neither number
    nor name have no company key and are excluded.
    """
    keyed = records.withColumn("company", company_key()).filter(F.isnotnull("company"))
    best = select_best_per_group(
        keyed, ["company"], survivorship_criteria(records), SOURCE_COLUMNS
    ).drop("group_rows")
    verdicts = materialize(_map_verdicts_to_companies(records, pairs), "verdicts")
    clusters = connected_components(
        verdicts.filter("is_match").selectExpr(
            "left_company AS a", "right_company AS b"
        )
    )
    clusters = clusters.selectExpr("node AS company", "component AS cluster")
    companies = materialize(
        best.join(clusters, "company", "left"), "reviewed-companies"
    )

    clustered = companies.filter(F.isnotnull("cluster"))
    cluster_verdicts = materialize(
        _filter_intra_cluster_verdicts(verdicts, clustered), "inner-verdicts"
    )
    disputed = cluster_verdicts.filter("NOT is_match").select("cluster").distinct()
    cluster_survivors = select_best_per_group(
        clustered,
        ["cluster"],
        survivorship_criteria(records),
        [*SOURCE_COLUMNS, "company"],
    )
    cluster_outcomes = cluster_survivors.join(
        disputed.withColumn("disputed", F.lit(True)), "cluster", "left"
    ).selectExpr(
        "cluster",
        "if(disputed, 'disputed', 'merged') AS outcome",
        "group_rows AS cluster_companies",
        "if(disputed, NULL, company) AS kept",
    )
    resolved = salted_join(companies, cluster_outcomes, ["cluster"]).fillna(
        {"outcome": "alone", "cluster_companies": 1}
    )
    resolved = resolved.withColumn("kept", F.coalesce("kept", "company"))
    return ReviewOutcome(
        companies=resolved.select(
            key_kind().alias("key_kind"),
            key_value().alias("key_value"),
            "outcome",
            "cluster_companies",
            key_kind("kept").alias("kept_kind"),
            key_value("kept").alias("kept_value"),
        ),
        survivors=resolved.filter("kept = company").select(*SOURCE_COLUMNS),
        disputes=salted_join(cluster_verdicts, disputed, ["cluster"], "left_semi").join(
            pairs.drop("is_match"), "pair_id"
        ),
    )


def _map_verdicts_to_companies(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return verdicts between distinct companies, skipping placeholder numbers as unrelated companies share them."""

    def build_company_key(side: str) -> Column:
        number = F.col(f"{side}.registration_number")
        is_placeholder = number.isNotNull() & placeholder_to_null(number).isNull()
        return F.when(
            ~is_placeholder, company_key(number, f"{side}.entity_name")
        ).alias(f"{side}_company")

    paired = pair_records(
        pairs.filter(F.isnotnull("is_match")),
        records,
        ["registration_number", "entity_name"],
    )
    verdicts = paired.select(
        "pair_id", "is_match", build_company_key("left"), build_company_key("right")
    )
    return verdicts.filter("left_company != right_company")


def _filter_intra_cluster_verdicts(
    verdicts: DataFrame, clustered: DataFrame
) -> DataFrame:
    for side in ("left", "right"):
        clusters = clustered.selectExpr(
            f"company AS {side}_company", f"cluster AS {side}_cluster"
        )
        verdicts = salted_join(verdicts, clusters, [f"{side}_company"], "inner")
    return verdicts.filter("left_cluster = right_cluster").selectExpr(
        "left_cluster AS cluster", "pair_id", "is_match"
    )
