"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import ScratchDir, materialize

HOPS_PER_ITERATION = 4


def connected_components(
    nodes: DataFrame, node_col: str, edge_list: DataFrame
) -> DataFrame:
    """Add `group_id`, the minimum id reachable from each row's `node_col` via the two-column `edge_list`.

    Each node takes its minimum lower-id neighbour as its parent, the resulting trees are flattened by
    pointer jumping, and each tree is contracted to a single node. Both loops take a logarithmic number
    of iterations regardless of path length, and no component is ever collected into a single task.
    """
    with ScratchDir(nodes.sparkSession) as scratch:
        roots = None
        edges, num_edges = _canonicalize_edges(edge_list.toDF("high", "low"), scratch)
        while num_edges:
            parents = edges.groupBy(F.col("high").alias("child")).agg(
                F.min("low").alias("root")
            )
            roots = _compress_paths(
                parents if roots is None else roots.unionByName(parents), scratch
            )
            edges, num_edges = _canonicalize_edges(
                _follow_pointers(_follow_pointers(edges, "high", roots), "low", roots),
                scratch,
            )
        labelled = nodes.withColumn("group_id", F.col(node_col))
        return materialize(
            labelled if roots is None else _follow_pointers(labelled, "group_id", roots)
        )


def _canonicalize_edges(edges: DataFrame, scratch: ScratchDir) -> tuple[DataFrame, int]:
    """Drop self-loops, orient edges from high to low id and deduplicate. Return the edges and their count."""
    endpoints = F.greatest("high", "low").alias("high"), F.least("high", "low").alias(
        "low"
    )
    saved, metrics = scratch.save_measured(
        edges.filter("high != low").select(*endpoints).distinct(), n=F.count("*")
    )
    return saved, metrics["n"]


def _follow_pointers(
    df: DataFrame, column: str, pointers: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Replace each id in `column` with its parent in `pointers`, leaving ids without a parent unchanged."""
    parents = pointers.select(
        F.col("child").alias(column), F.col("root").alias("_next")
    )
    joined = lookup_join(df, parents, column, skew_of=skew_of)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _compress_paths(pointers: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Point every child in a forest directly at the root of its tree."""
    pointers = scratch.save(pointers)
    while True:
        updated = pointers
        for _ in range(HOPS_PER_ITERATION):
            updated = _follow_pointers(
                updated.withColumn("previous", F.col("root")),
                "root",
                pointers,
                skew_of=pointers,
            )
        updated, metrics = scratch.save_measured(
            updated, moved=F.count_if(F.col("root") != F.col("previous"))
        )
        pointers = updated.drop("previous")
        if not metrics["moved"]:
            return pointers
