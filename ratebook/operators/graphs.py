"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage to truncate the lineage, so losing an executor
costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize


def compute_shortest_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its shortest-path ``depth`` from a root, or null if unreachable.

    ``nodes`` has ``node`` and ``is_root``. ``edges`` has ``source`` and ``target`` nodes, and
    the source's ``position`` if it is likely to be part of a long chain (otherwise null).

    Each iteration relaxes the edges of nodes whose depth improved, until convergence, so the
    result is exact. Pointer jumping avoids one iteration per hop on long chains: each node keeps
    a shortcut from each direction and doubles its length every iteration. Shortcuts start at the
    node's sources with the min and max position or, if none has a position, at its min and max
    source. That choice affects only the number of iterations.
    """
    edges = materialize(
        edges.filter("source <> target").withColumnRenamed("target", "node")
    )
    first_source = "min_by(source, struct(position IS NULL, position, source))"
    last_source = "max_by(source, struct(position, source))"
    shortcuts = edges.groupBy("node").agg(
        expr(f"struct({first_source} AS origin, 1L AS length) AS from_behind"),
        expr(f"struct({last_source} AS origin, 1L AS length) AS from_ahead"),
    )
    initial_depths = nodes.selectExpr(
        "node", "IF(is_root, 0L, NULL) AS depth", "is_root AS improved"
    )
    state = materialize(initial_depths.join(shortcuts, "node", "left"))
    while not state.filter("improved").isEmpty():
        state = materialize(_relax_depths(state, edges))
    return state.selectExpr("node", "int(depth) AS depth")


def _relax_depths(state: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = state.filter("improved").selectExpr(
        "node AS source", "depth + 1 AS depth"
    )
    candidate_depths = (
        edges.join(frontier, "source").groupBy("node").agg(expr("min(depth) AS best"))
    )
    origins = state.selectExpr(
        "node AS origin", "struct(depth, from_behind, from_ahead) AS there"
    )
    next_state = state.join(candidate_depths, "node", "left")
    for shortcut in ("from_behind", "from_ahead"):
        length = f"try_add({shortcut}.length, there.{shortcut}.length)"
        updates = {
            "best": expr(
                f"least(best, depth, try_add(there.depth, {shortcut}.length))"
            ),
            shortcut: expr(f"struct(there.{shortcut}.origin, {length} AS length)"),
        }
        # Most origins eventually become null. Use the node as their join key to avoid null skew.
        join_condition = (
            f"nvl({shortcut}.origin, node) = origin AND {shortcut}.origin IS NOT NULL"
        )
        next_state = next_state.join(origins, expr(join_condition), "left")
        next_state = next_state.withColumns(updates).drop("origin", "there")
    improved = "best IS DISTINCT FROM depth AS improved"
    return next_state.selectExpr(
        "node", improved, "best AS depth", "from_behind", "from_ahead"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``least``, omitting the minimum itself.

    ``edges`` has ``node`` and ``other``, in either order. The algorithm alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increase the edge count and shorten long chains geometrically.
    """
    directed_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        directed_edges = materialize(directed_edges.distinct())
        if _has_converged(directed_edges):
            return directed_edges.withColumnRenamed("other", "least")
        directed_edges = _small_star(materialize(_large_star(directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    return join_lookup(edges, min_neighbours, ["other"]).selectExpr(
        "node", "nvl(least, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return join_lookup(edges, min_neighbours, ["node"]).selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has a single edge to a smaller node or only edges to larger ones."""
    return (
        edges.selectExpr("stack(2, node, true, other, false) AS (node, is_upper_end)")
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(is_upper_end) AS is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
