"""Connected components, each labelled with its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import map_partitions
from airledger.scaling.components import with_connected_component
from airledger.scaling.skew import with_group_aggregates
from airledger.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for each id in a materialized edge table with columns ``a`` and ``b``.

    A graph that fits in one task is processed there with union-find. Larger graphs use distributed graph
    contraction, which gives the same result.
    """
    if edges_df.count() <= LINKS_PER_TASK:
        return materialize(
            map_partitions(
                edges_df.select("a", "b").coalesce(1),
                _merge_partition_components,
                "node long, component_id long",
            )
        )
    nodes_df = edges_df.selectExpr("explode(array(a, b)) AS node").distinct()
    labelled_df = materialize(
        with_connected_component(nodes_df, "node", edges_df.select("a", "b"))
    )
    components_df = with_group_aggregates(
        labelled_df, ["component"], F.min("node").alias("component_id")
    )
    return materialize(components_df.select("node", "component_id"))


def merge_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Update ``labels`` in place for new edges between ``a`` and ``b``. Each label is the smallest reachable node."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


def _merge_partition_components(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        labels = np.arange(len(nodes))
        merge_components(labels, *endpoints)
        yield nodes, nodes[labels]
