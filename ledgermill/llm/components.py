"""Connected components by local contraction.

Each task finds the components within its partition of the edges. Each node is then merged into the
local root with the lowest priority value among those assigned to it, and the remaining edges form
a smaller, contracted graph. Priorities are random, so even a long path shrinks by a constant factor
per iteration. No step needs all edges of a node together, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ledgermill.llm.frames import store
from ledgermill.operators.keys import skew_safe_join


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``component`` (lowest reachable id)."""
    labels_df = _label_components(edges_df.select("a", "b"), edges_per_task, seed=0)
    min_nodes_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    return skew_safe_join(labels_df, min_nodes_df, ["label"]).select(
        "node", "component"
    )


def _label_components(edges_df: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label`` shared by all nodes in its component."""
    edges_df = store(edges_df)
    n_partitions = edges_df.count() // edges_per_task + 1
    priority_columns = [
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority") for endpoint in "ab"
    ]
    partitioned_df = edges_df.repartition(n_partitions).select("*", *priority_columns)
    forests_df = store(
        partitioned_df.mapInArrow(
            _build_spanning_forest, "node bigint, root bigint, priority bigint"
        )
    )
    if n_partitions == 1:
        return forests_df.select("node", col("root").alias("label"))

    labels_df = store(
        forests_df.groupBy("node").agg(min_by("root", "priority").alias("label"))
    )
    root_edges_df = (
        forests_df.join(labels_df, "node")
        .select("label", "root")
        .distinct()
        .toDF("a", "node")
    )
    contracted_df = skew_safe_join(
        root_edges_df, labels_df.toDF("node", "b"), ["node"]
    ).filter(col("a") != col("b"))
    contracted_df = contracted_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    final_labels_df = _label_components(contracted_df, edges_per_task, seed + 1).toDF(
        "label", "final"
    )
    joined_df = skew_safe_join(labels_df, final_labels_df, ["label"], "left")
    return store(joined_df.select("node", coalesce("final", "label").alias("label")))


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges[endpoint].to_numpy() for endpoint in "ab"])
    endpoint_priorities = np.concatenate(
        [edges[f"{endpoint}_priority"].to_numpy() for endpoint in "ab"]
    )
    # The hash is a bijection on a single integer, so priorities uniquely identify nodes.
    priority, first_indices, node_indices = np.unique(
        endpoint_priorities, return_index=True, return_inverse=True
    )
    parent = np.arange(len(priority))
    pairs = node_indices.reshape(2, -1)
    while pairs.size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        pairs = parent[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priority[parent]}
    )
