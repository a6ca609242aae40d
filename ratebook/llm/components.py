"""Connected components of a document graph."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.operators.graphs import connected_components
from ratebook.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its component's minimum node (``least``), omitting the minimum itself.

    ``edges`` is a materialized edge list with columns ``node`` and ``other``. Each task first
    contracts a bounded partition of the edges into star graphs. If there are multiple
    partitions, their star graphs are then merged.
    """
    n_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _contract_edges, "node long, other long"
    )
    if n_partitions > 1:
        return connected_components(star_edges)
    return materialize(star_edges.withColumnRenamed("other", "least"))


def find_min_reachable_nodes(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find the minimum node reachable from each 0-indexed node, by hooking and pointer jumping."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[
            find_min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
