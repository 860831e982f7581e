"""Record linkage by shared names and registration numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.functions.text import placeholder_to_null
from regsift.matching.components import describe_components
from regsift.operators.skew import salted_join, with_group_aggregates
from regsift.workspace import materialize


def link_by_shared_keys(records: DataFrame) -> DataFrame:
    """Add the ``cluster_tag`` and ``cluster_rows`` of each record's connected component.

    Tags are 'N:' + name and 'R:' + number, upper-cased, and a cluster is identified by its smallest tag.
    Records with neither a name nor a non-placeholder number are dropped.

    No record pairs are generated. Each record maps to its first tag, and names that share a number are linked
    to the smallest of them, so the graph size is bounded by the distinct name and number combinations.
    """
    name_tag = F.concat(F.lit("N:"), F.upper("entity_name"))
    number_tag = F.concat(
        F.lit("R:"), F.upper(placeholder_to_null("registration_number"))
    )
    tagged = records.withColumn("node", F.coalesce(name_tag, number_tag)).filter(
        F.isnotnull("node")
    )
    tag_counts = materialize(
        tagged.groupBy("node", number_tag.alias("number")).count(), "tags"
    )

    with_number = tag_counts.filter(F.isnotnull("number"))
    edges = with_group_aggregates(with_number, ["number"], b=F.min("node")).selectExpr(
        "node AS a", "b"
    )
    nodes = tag_counts.groupBy("node").agg(F.sum("count").alias("weight"))
    clusters = describe_components(nodes, edges.filter("a != b")).selectExpr(
        "node", "smallest AS cluster_tag", "total_weight AS cluster_rows"
    )
    return salted_join(tagged, clusters, ["node"], "inner").drop("node")


def suggest_numbers(records: DataFrame) -> DataFrame:
    """Suggest missing registration numbers for names that have exactly one distinct number in other records.

    Names and numbers are compared upper-cased, and placeholders count as missing. ``rows_lacking`` counts the
    records missing the number, and ``rows_with`` those that have it. Names with multiple numbers are skipped.
    """
    normalized = records.select(
        F.upper("entity_name").alias("name_key"),
        F.upper(placeholder_to_null("registration_number")).alias("number"),
    )
    name_stats = normalized.groupBy("name_key").agg(
        F.when(F.min("number") == F.max("number"), F.min("number")).alias(
            "suggested_number"
        ),
        F.count_if(F.isnull("number")).alias("rows_lacking"),
        F.count("number").alias("rows_with"),
    )
    return name_stats.dropna().filter("rows_lacking > 0")
