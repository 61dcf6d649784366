"""Ownership hierarchies and duplicate detection for the affiliate roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallyback.functions.text import lower_case
from tallyback.operators.graph import connected_components, find_roots
from tallyback.operators.joins import with_group_size
from tallyback.operators.similarity import build_single_edit_edges
from tallyback.workspace import materialize


def parent_monthly_summary(summary: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Roll up monthly affiliate totals to the direct parent, including its top affiliate by rebate amount."""
    affiliate_counts = (
        affiliates.filter("affiliate_id IS NOT NULL")
        .groupBy(
            coalesce("unified_parent_id", "affiliate_id").alias("unified_parent_id")
        )
        .agg(count("*").alias("roster_shops"))
    )
    parent_totals = summary.groupBy("unified_parent_id", "rebate_month").agg(
        count("*").alias("active_shops"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_rebate_amount").alias("total_rebate_amount"),
        expr(
            "min_by(affiliate_id, struct(-total_rebate_amount, affiliate_id)) AS top_affiliate_id"
        ),
    )
    return parent_totals.join(affiliate_counts, "unified_parent_id", "left").selectExpr(
        "unified_parent_id",
        "rebate_month",
        "active_shops",
        "coalesce(roster_shops, 0) AS roster_shops",
        "transaction_count",
        "total_rebate_amount",
        "top_affiliate_id",
    )


def ownership_roots(affiliates: DataFrame) -> DataFrame:
    """Resolve each affiliate's ultimate parent at any depth, flagging circular ownership."""
    valid_affiliates = affiliates.filter("affiliate_id IS NOT NULL")
    roots = find_roots(
        valid_affiliates.selectExpr("affiliate_id AS node", "parent_id AS parent")
    )
    return with_group_size(roots, "root", "group_size").selectExpr(
        "node AS affiliate_id",
        "root AS root_id",
        "int(depth) AS depth",
        "group_size",
        "root IS NULL AS is_circular",
    )


def duplicate_shop_clusters(affiliates: DataFrame) -> DataFrame:
    """Cluster affiliates in the same state whose names are connected by single-character edits.

    An affiliate enrolled twice has transactions under one ID and appears silent under the other.
    """
    names = materialize(
        affiliates.filter(
            "affiliate_id IS NOT NULL AND normalized_name != '' AND state != ''"
        )
        .select("affiliate_id", lower_case("state"), "normalized_name")
        .toDF("node", "block", "text")
    )
    components = connected_components(build_single_edit_edges(names))
    clusters = with_group_size(components, "component", "cluster_size")
    return clusters.join(names, "node").selectExpr(
        "node AS affiliate_id",
        "text AS normalized_name",
        "component AS cluster_id",
        "cluster_size",
    )
