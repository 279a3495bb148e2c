"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected two-column edge list with the minimum node in its ``component``.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Each step is a per-node minimum and a join, so no adjacency list is built.
    Self-loops and edges with a null endpoint are ignored.
    """
    edges_df = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.union(edges_df.select("other", "other").distinct()).toDF(
        "node", "component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(other)").withColumnRenamed(
        "node", "other"
    )
    return (
        lookup(edges, min_neighbours, ["other"])
        .selectExpr("node", "coalesce(lowest, other) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(other)")
    joined_df = lookup(edges, min_neighbours, ["node"], nulls_match=True)
    return joined_df.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, downward)")
    degrees = aggregate(endpoints, ["node"], downward="sum(downward)", links="count(*)")
    return degrees.where("downward > 0 AND links > 1").isEmpty()


def roll_up_hierarchy(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up non-null ``measures`` over a hierarchy of unique ``node`` values and their ``parent``.

    Returns each node's totals over itself and its descendants, its ``root`` and its ``depth`` below
    that root. A parent must be an existing node or null. Nodes whose ancestor path reaches a cycle
    have a null root and depth, and count once towards each node in that cycle.

    Uses pointer jumping: each iteration doubles the distance covered and keeps one row per node.
    """
    state = nodes.selectExpr(
        "node",
        "parent AS ahead",
        "node AS least_seen",
        "IF(parent IS NULL, node, NULL) AS root",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        f"struct({', '.join(measures)}) AS own",
        *measures,
    )
    state = materialize(state)
    target_count = None
    converged = False
    while not converged:
        state = materialize(_pointer_jump(state, measures))
        progress = state.where("ahead IS NOT NULL").selectExpr(
            "count(DISTINCT ahead)", "count_if(lowered)"
        )
        previous_target_count, (target_count, updated_count) = (
            target_count,
            progress.first(),
        )
        converged = target_count == 0 or (
            target_count == previous_target_count and updated_count == 0
        )
    if target_count:
        state = _aggregate_cycles(state, measures)
    return state.selectExpr(
        "node", "root", "IF(ahead IS NULL, depth, NULL) AS depth", *measures
    )


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its ``ahead`` ancestor, then advance ``ahead`` to that ancestor's pointer."""
    ancestors = state.selectExpr(
        "node AS ahead", "struct(ahead, least_seen, root, depth) AS beyond"
    )
    subtotals = aggregate(
        state, ["ahead"], **{f"_handed_{name}": f"sum({name})" for name in measures}
    )
    joined_df = lookup(
        lookup(state, subtotals.withColumnRenamed("ahead", "node"), ["node"]),
        ancestors,
        ["ahead"],
    )
    return joined_df.selectExpr(
        "node",
        "beyond.ahead AS ahead",
        "least(least_seen, beyond.least_seen) AS least_seen",
        "beyond.least_seen < least_seen AS lowered",
        "coalesce(root, beyond.root) AS root",
        "depth + coalesce(beyond.depth, 0) AS depth",
        "own",
        *(f"{name} + coalesce(_handed_{name}, 0) AS {name}" for name in measures),
    )


def _aggregate_cycles(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign each node in a cycle the totals of all nodes that reach that cycle.

    After convergence, the remaining pointer targets are exactly the cycle nodes, and their
    ``least_seen`` value identifies the cycle.
    """
    subtotals = aggregate(
        state, ["ahead"], **{name: f"sum(own.{name})" for name in measures}
    )
    cycle_nodes = lookup(
        subtotals.withColumnRenamed("ahead", "node"),
        state.select("node", "least_seen"),
        ["node"],
        "inner",
    )
    cycle_totals = aggregate(
        cycle_nodes,
        ["least_seen"],
        **{f"_loop_{name}": f"sum({name})" for name in measures},
    )
    totals = lookup(
        cycle_nodes.select("node", "least_seen"), cycle_totals, ["least_seen"]
    ).drop("least_seen")
    return lookup(state, totals, ["node"]).withColumns(
        {name: coalesce(f"_loop_{name}", name) for name in measures}
    )
