"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.joins import join_with_salt_counts, compute_lookup_salt_counts
from stakefile.runtime import checkpoint_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every bigint node linked to another by the edges `a`, `b`.

    Each component is labelled with one of its node ids. Every iteration merges each node into its
    lowest-ranked neighbour, which removes a constant fraction of the nodes even from long chains.
    Once no edges remain, the merges are replayed in reverse to propagate the labels back.
    """
    graph = checkpoint_to_storage(_normalize_edges(edges))
    iterations: list[tuple[DataFrame, DataFrame | None]] = []
    while graph.count():
        min_neighbour_sql = f"min_by(near, {_node_rank_sql('near', len(iterations))})"
        merges = checkpoint_to_storage(
            graph.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(*to_aliased_columns(merged=min_neighbour_sql, degree="count(*) DIV 2"))
        )
        salt_counts = compute_lookup_salt_counts(merges, "node", "degree")
        iterations.append((merges.drop("degree"), salt_counts))
        for endpoint in ("a", "b"):
            joined = join_with_salt_counts(
                graph,
                merges.selectExpr(f"node AS {endpoint}", "merged"),
                endpoint,
                salt_counts,
            )
            graph = joined.drop(endpoint).withColumnRenamed("merged", endpoint)
        graph = checkpoint_to_storage(_normalize_edges(graph))

    labels = graph.toDF("node", "component")
    for merges, salt_counts in reversed(iterations):
        joined = join_with_salt_counts(
            merges, labels.withColumnRenamed("node", "merged"), "merged", salt_counts
        )
        labels = joined.selectExpr("node", "coalesce(component, merged) AS component")
    return checkpoint_to_storage(labels)


def _node_rank_sql(node: str, iteration: int) -> str:
    """Return a SQL expression that ranks nodes without ties.

    Each ranking is used for two iterations, which is enough to collapse any star. The first ranks
    by node id, because stars are usually centred on their smallest id.
    """
    return node if iteration < 2 else f"xxhash64({iteration // 2}, {node})"


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
