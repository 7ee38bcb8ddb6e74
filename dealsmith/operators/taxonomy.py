"""Category taxonomy and display labels: parents, children, lookups in both directions.

The taxonomy and label tables are small, fixed-size dimensions; joins against them are broadcast
when Catalyst's size estimate allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Parent categories the catalogue focuses on by default.
FOCUS_PARENTS = ("shop-goods", "eat-drink", "outings")


def taxonomy_edges(nodes: DataFrame) -> DataFrame:
    """Distinct ``(slug, parent)`` edges: listing rows with a parent; repeated listings once."""
    return (
        nodes.where(F.col("parent_slug").isNotNull())
        .select("slug", F.col("parent_slug").alias("parent"))
        .distinct()
    )


def build_taxonomy(nodes: DataFrame) -> DataFrame:
    """One row per parent with the sorted distinct list of its child slugs.

    Parents are the listed roots and every value used as a parent; a childless root gets [].
    """
    has_parent = F.col("parent_slug").isNotNull()
    return (
        nodes.select(
            F.coalesce("parent_slug", "slug").alias("parent"),
            F.when(has_parent, F.col("slug")).alias("child"),
        )
        .groupBy("parent")
        .agg(F.array_sort(F.collect_set("child")).alias("children"))
    )


def list_subcategories(nodes: DataFrame) -> DataFrame:
    """Every child slug with its parent; roots are not listed."""
    return taxonomy_edges(nodes).select("slug", "parent")


def restrict_taxonomy(nodes: DataFrame, focus: Sequence[str] = FOCUS_PARENTS) -> DataFrame:
    """The edges whose parent is one of the ``focus`` parents."""
    return taxonomy_edges(nodes).where(F.col("parent").isin(list(focus))).select("parent", "slug")


def assign_parent_category(
    deals: DataFrame, nodes: DataFrame, slug_col: str = "sub_category", parent_col: str = "parent"
) -> DataFrame:
    """Add the parent of each record's slug; records whose slug is no child slug are dropped."""
    edges = taxonomy_edges(nodes).select(
        F.col("slug").alias("_edge_slug"), F.col("parent").alias(parent_col)
    )
    joined = deals.join(
        edges, deals[slug_col] == F.col("_edge_slug"), "inner"
    )
    return joined.drop("_edge_slug")


def child_slugs(nodes: DataFrame) -> DataFrame:
    """The distinct child slugs, as a one-column ``slug`` table."""
    return taxonomy_edges(nodes).select("slug").distinct()


def with_labels(
    df: DataFrame, labels: DataFrame, slug_col: str, label_col: str = "label"
) -> DataFrame:
    """Add the display label of ``slug_col``; an unlabelled slug shows as itself."""
    lookup = labels.select(F.col("slug").alias("_label_slug"), F.col("label").alias("_label"))
    joined = df.join(lookup, df[slug_col] == F.col("_label_slug"), "left")
    return joined.withColumn(label_col, F.coalesce(F.col("_label"), F.col(slug_col))).drop(
        "_label_slug", "_label"
    )


def label_categories(deals: DataFrame, labels: DataFrame) -> DataFrame:
    """Each distinct non-null ``sub_category`` of the deals with its display label."""
    slugs = deals.where(F.col("sub_category").isNotNull()).select(
        F.col("sub_category").alias("slug")
    ).distinct()
    return with_labels(slugs, labels, "slug").select("slug", "label")


def slugs_with_label(labels: DataFrame, label: str) -> DataFrame:
    """The slugs carrying exactly ``label`` (all of them when a label is shared)."""
    return labels.where(F.col("label") == F.lit(label)).select("slug").distinct()


def filter_by_label(
    deals: DataFrame, labels: DataFrame, label: str, slug_col: str = "sub_category"
) -> DataFrame:
    """Records whose slug carries exactly ``label``; an unknown label matches nothing."""
    slugs = slugs_with_label(labels, label).withColumnRenamed("slug", "_label_slug")
    return deals.join(
        slugs, deals[slug_col] == F.col("_label_slug"), "left_semi"
    )


def category_typeahead(labels: DataFrame) -> DataFrame:
    """Every display label once, for the search box's type-ahead."""
    return labels.select("label").distinct()
