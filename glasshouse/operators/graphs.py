"""Hierarchy traversal and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.lookup import can_broadcast, join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.scratch import materialize, materialize_all

# When the known walks can be broadcast, extra hops per iteration are much cheaper than extra iterations.
_HOPS_WITHOUT_SHUFFLE = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` links from every unique `node` to any depth, using pointer doubling.

    Returns per node:

    - outcome: 'root' if the walk ends at a node without a parent, 'dangling' if it ends at one whose
      parent does not exist, 'cycle' if it never ends (the other columns are then null);
    - top and depth: the last node of the walk and the number of hops to it;
    - parent: the missing parent of a dangling walk;
    - path, if the input has a `path` column: its values from the top down, joined with '/'.

    Each iteration at least doubles the length of every active walk and materializes only those walks.
    """
    walks = materialize(
        nodes.withColumns(
            {
                "top": F.col("node"),
                "depth": F.lit(0),
                "outcome": F.when(F.isnull("parent"), "root"),
            }
        )
    )
    is_resolved = F.isnotnull("outcome")
    resolved_dfs = [walks.filter(is_resolved)]
    while True:
        active_walks = walks.filter(~is_resolved)
        known_walks = union_all([*resolved_dfs, active_walks])
        is_broadcastable = can_broadcast(known_walks)
        for _ in range(_HOPS_WITHOUT_SHUFFLE if is_broadcastable else 1):
            active_walks = _extend_walks(active_walks, known_walks, is_broadcastable)
        walks = materialize(active_walks)
        resolved_dfs.append(walks.filter(is_resolved))
        resolved_count, active_count = walks.agg(
            F.count_if(is_resolved), F.count_if(~is_resolved)
        ).first()
        # The finite walk nearest its top always resolves in the next iteration, so no progress means only cycles remain.
        if not resolved_count or not active_count:
            return union_all(
                [
                    *resolved_dfs,
                    walks.filter(~is_resolved).select(
                        "node", F.lit("cycle").alias("outcome")
                    ),
                ]
            )


def _extend_walks(
    walks: DataFrame, known_walks: DataFrame, is_broadcastable: bool
) -> DataFrame:
    """Extend each active walk with the known walk of its current parent."""
    parent_walks = known_walks.select(
        F.col("node").alias("parent"), F.struct(*known_walks.columns).alias("onward")
    )
    update_exprs = {
        "parent": "if(onward IS NULL, parent, onward.parent)",
        "top": "coalesce(onward.top, top)",
        "depth": "depth + coalesce(onward.depth + 1, 0)",
        "outcome": "coalesce(outcome, if(onward IS NULL, 'dangling', onward.outcome))",
        "path": "concat_ws('/', onward.path, path)",
    }
    joined = join_lookup(
        walks,
        parent_walks,
        ["parent"],
        spread_by=["node"],
        stored=True,
        fits=is_broadcastable,
    )
    return joined.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in walks.columns)
    )


def build_star_edges(members: DataFrame) -> DataFrame:
    """Build edges (node, other) from each node that shares a `key` to the lowest node with that key."""
    min_nodes = (
        members.groupBy("key")
        .agg(F.min("node").alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    joined = join_lookup(
        members, min_nodes, ["key"], "inner", spread_by=["node"], counted_in="members"
    )
    return joined.select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the endpoints of edges (node, other) with `component`, the lowest node they are connected to.

    The lowest node of each component is omitted. Each iteration points every node at its lowest neighbour
    and contracts the resulting trees; two iterations at least halve the number of nodes with edges.
    """
    labels = edges.select("node", F.col("other").alias("component")).filter(
        F.lit(False)
    )
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        parent_links = edges.groupBy("node").agg(F.min("other").alias("parent"))
        new_labels = find_roots(parent_links).select(
            "node", F.col("parent").alias("component")
        )
        labels, edges = materialize_all(
            _relabel_nodes(labels, "component", new_labels).unionByName(new_labels),
            _canonicalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "node", new_labels), "other", new_labels
                )
            ),
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher to the lower node, and drop self-loops and duplicates."""
    oriented = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return oriented.filter(F.col("node") != F.col("other")).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_merged_into")
    )
    joined = join_lookup(df, label_lookup, [column], spread_by=df.columns, stored=True)
    return joined.withColumn(column, F.coalesce("_merged_into", column)).select(
        df.columns
    )
