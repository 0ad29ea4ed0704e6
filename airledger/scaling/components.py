"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from airledger.sources.scratch import materialize


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each ``node_col`` value.

    ``edges`` has two columns of node IDs. Each iteration relabels every node with the ID that has the lowest
    seeded hash among itself and its neighbours, then drops self-loops. The graph shrinks by a constant fraction
    per iteration in expectation, so even a long chain converges in a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = _normalize_edges(edges.toDF("a", "b"))
    label_mappings = []
    while not remaining_edges.isEmpty():
        labels = materialize(
            _propagate_labels(remaining_edges, seed=len(label_mappings))
        )
        label_mappings.append(labels)
        remaining_edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(remaining_edges, "a", labels), "b", labels)
        )

    labelled = nodes.withColumn("component", col(node_col))
    if not label_mappings:
        return labelled
    final_labels = label_mappings.pop()
    while label_mappings:
        final_labels = _relabel_nodes(label_mappings.pop(), "name", final_labels)
    return _relabel_nodes(labelled, "component", final_labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a), a AS name), struct(xxhash64({seed}, b), b AS name))"
    candidate_labels = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidate_labels.groupBy("node").agg(expr("min(offer).name AS name"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {column}", "name AS _new")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .select(df.columns)
    )
