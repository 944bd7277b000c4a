"""Traversal of graphs in which every node has at most one successor.

Unbounded traversals use pointer doubling, so a chain of n nodes takes about log2(n) joins and is
never collected into one task. Each iteration is materialized to the shared scratch directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from ledgermill.operators.keys import skew_safe_join
from ledgermill.workspace import materialize


def follow_links(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each start node, with its 0-based ``step``.

    ``links`` has one row per ``node``, with its ``successor`` and a ``mark``. ``start_nodes`` has
    the first ``node`` of each traversal and its ``limit``; its other columns identify the traversal
    and are preserved. A traversal stops at a node with no successor, at a node whose mark is at or
    above the limit, or before revisiting a node. A null mark or limit never stops it.
    """
    visited = active = start_nodes.withColumn("step", lit(0))
    not_self_loop = col("node") != col("successor")
    jumps = materialize(links.select("node", "successor", "mark").filter(not_self_loop))
    stride = 1
    while True:
        advanced = _advance(active, jumps, stride)
        state = materialize(
            advanced.unionByName(_double_jumps(jumps), allowMissingColumns=True)
        )
        active = state.filter(col("step").isNotNull()).select(*visited.columns)
        new_nodes = active.filter(col("step") >= stride)
        jumps = state.filter(col("step").isNull()).select(*jumps.columns)
        visited = visited.unionByName(new_nodes)
        stride *= 2
        if new_nodes.filter(col("step") == stride - 1).isEmpty():
            return visited


def follow_links_within_groups(
    start_nodes: DataFrame, links: DataFrame, group: Column
) -> DataFrame:
    """Compute ``follow_links`` in one pass. Groups must be small, with no links between them."""
    links_by_node = map_from_entries(
        collect_list(struct("node", struct("successor", "mark")))
    )
    groups = links.groupBy(group.alias("_group")).agg(links_by_node.alias("_links"))

    def extend_path(path: Column, _: Column) -> Column:
        link = try_element_at("_links", element_at(path, -1))
        below_limit = coalesce(link["mark"] < col("limit"), lit(True))
        can_extend = below_limit & ~array_contains(path, link["successor"])
        return when(can_extend, array_append(path, link["successor"])).otherwise(path)

    path = coalesce(
        aggregate(map_keys("_links"), array("node"), extend_path), array("node")
    )
    joined = skew_safe_join(
        start_nodes.withColumn("_group", group), groups, ["_group"], "left"
    )
    return joined.select(
        *start_nodes.drop("node").columns, posexplode(path).alias("step", "node")
    )


def _advance(visited: DataFrame, jumps: DataFrame, stride: int) -> DataFrame:
    """Return the visited nodes that can jump ``stride`` steps, plus the new nodes they reach.

    A traversal can only revisit a node if it has a cycle, in which case all its nodes have a jump.
    The rows that match a jump are therefore enough to detect revisits. Unmatched rows cannot have a
    longer jump either, so they are dropped from later iterations.
    """
    traversal_cols = visited.drop("step", "node").columns
    source = struct("step", "node")
    target = struct(
        (col("step") + stride).alias("step"), col("successor").alias("node")
    )
    return (
        visited.join(jumps, "node")
        .filter(coalesce(col("mark") < col("limit"), lit(True)))
        .select(*traversal_cols, inline(array(source, target)))
        .groupBy(*traversal_cols, "node")
        .agg(F.min("step").alias("step"))
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Double each jump's stride, keeping the maximum mark on its path, excluding the target."""
    first_hop = jumps.withColumnRenamed("successor", "via")
    second_hop = jumps.withColumnsRenamed({"node": "via", "mark": "later_mark"})
    max_mark = greatest("mark", "later_mark").alias("mark")
    return first_hop.join(second_hop, "via").select("node", "successor", max_mark)


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each node in a forest.

    ``forest`` has one row per ``node``, with its ``parent`` and a ``parent_is_root`` flag. Every
    non-root parent must also appear as a node, and the graph must be acyclic.
    """
    paths = materialize(
        forest.select(
            "node",
            "parent",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            col("parent_is_root").alias("arrived"),
        )
    )
    resolved = paths.filter(col("arrived"))
    while not (unresolved := paths.filter(~col("arrived"))).isEmpty():
        next_hops = resolved.unionByName(unresolved).select(
            col("node").alias("via"), "root", col("depth").alias("further"), "arrived"
        )
        depth = (col("depth") + col("further")).alias("depth")
        paths = materialize(
            unresolved.select("node", "parent", "depth", col("root").alias("via"))
            .join(next_hops, "via")
            .select("node", "parent", "root", depth, "arrived")
        )
        resolved = resolved.unionByName(paths.filter(col("arrived")))
    return resolved.drop("arrived")
