"""Cluster near-duplicate rows into connected components from pairwise links.

Input rows must be materialized, with a unique ``row`` number and a content ``digest``; rows that
cannot be linked have a null digest. Exact duplicates form a digest group, and only one representative
row, its ``node``, is compared with others. Tasks emit link counts and a spanning forest of the links
they find, so a cluster of n rows never expands to n * n pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattfold.llm.arrays import sum_by_group
from wattfold.llm.scratch import store
from wattfold.operators.components import connected_components
from wattfold.operators.joins import join_skewed

# A node, its task-local component root, and the number of rows linked to it within that task.
LINK_SUMMARY_FIELDS = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)
LINK_SUMMARY_SCHEMA = from_arrow_schema(LINK_SUMMARY_FIELDS)


def group_by_digest(df: DataFrame, id_column: str, *shared_columns: str) -> DataFrame:
    """Return one row per digest with its ``node``, row count (``copies``), ``first`` row and shared columns."""
    sort_key = F.struct(
        F.isnull(id_column).alias("unnamed"), F.col(id_column).alias("id"), "row"
    )
    return (
        df.where(F.col("digest").isNotNull())
        .groupBy("digest", *shared_columns)
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )


def summarize_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce a task's links, each given once as a pair of indices into ``nodes``, to one row per linked node."""
    degrees = sum_by_group(left, row_counts[right], len(nodes)) + sum_by_group(
        right, row_counts[left], len(nodes)
    )
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return pa.table(
        [nodes, nodes[order[roots[ranks]]], degrees], LINK_SUMMARY_FIELDS
    ).filter(degrees > 0)


def with_roots(digest_groups: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in each digest group's connected component (its own node if unlinked)."""
    roots = connected_components(link_summaries.select("node", "root"))
    return digest_groups.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def label_components(
    df: DataFrame, id_column: str, digest_groups: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` (true only for its first row)."""
    degrees = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes = with_roots(digest_groups, link_summaries).join(degrees, "node", "left")
    nodes = store(nodes.select("digest", "root", "first", n_links.alias("n_links")))
    representatives = nodes.groupBy("root").agg(F.min("first").alias("first"))
    labels = store(
        join_skewed(nodes.drop("first"), representatives, ["root"], small=False)
    )
    has_digest = F.col("digest").isNotNull()
    labeled = join_skewed(df.where(has_digest), labels, ["digest"], small=False).select(
        *df.columns,
        "n_links",
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
    return labeled.union(
        df.where(~has_digest).select("*", F.lit(0), id_column, F.lit(True))
    )
