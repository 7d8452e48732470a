"""Iterative graph algorithms for hierarchies, dependencies and connected components of any depth.

Every operator takes a two-column edge DataFrame. Each iteration checkpoints to a scratch table and drops the one it
supersedes, so losing an executor costs at most one iteration. The distance covered can double with each iteration,
so long chains converge quickly. There is no iteration limit.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.skew import is_small, lookup_join
from waybill.storage import ScratchTables

# Distances around a cycle double indefinitely, so cap them to prevent overflow.
_INFINITE_DISTANCE = 2**31 - 1
# Edges only shortcut through nodes with at most this many unresolved dependencies. Nodes with a higher fan-out are
# deferred until enough dependencies resolve, which takes more iterations but keeps the edge count from exploding.
_SKIP_WIDTH = 16
# Once the links are broadcast, an extra pointer jump needs no shuffle and is much cheaper than another iteration.
_BROADCAST_JUMPS = 7
# Each transitive closure iteration shuffles all known pairs anyway, so a few new paths per pair add little cost.
_PATHS_PER_PAIR = 4
_MAX_STRIDE = 1024


def climb(links: DataFrame) -> DataFrame:
    """Find each node's root from (node, parent) links, one per node. Returns node, top and steps.

    `top` is the root: the first ancestor with no parent. `top` and `steps` are null for nodes in or below a cycle.
    """
    initial_state = links.toDF("node", "top").withColumns(
        {"steps": F.lit(1).cast("bigint"), "done": F.lit(False)}
    )
    scratch = ScratchTables()
    pending_metric = F.count_if(~F.col("done"))
    state, pending_count = scratch.store_measuring(initial_state, pending_metric)
    prev_count = None
    # Every acyclic path resolves at least one node per iteration, so no progress means only cycles remain.
    while pending_count not in (0, prev_count):
        prev_state = state
        next_hops = state.toDF("top", "next_top", "next_steps", "next_done")
        prev_count = pending_count
        for _ in range(_BROADCAST_JUMPS if is_small(next_hops) else 1):
            state = lookup_join(state, next_hops, ["top"]).selectExpr(
                "node",
                "coalesce(next_top, top) AS top",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_done, true) AS done",
            )
        state, pending_count = scratch.store_measuring(state, pending_metric)
        scratch.discard(prev_state)
    return state.selectExpr(
        "node", "if(done, top, NULL) AS top", "if(done, steps, NULL) AS steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge to another node with its component's minimum ID. Returns node and component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never add edges, until every component is a star centred on its minimum node.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    scratch = ScratchTables()
    state, changed_count = scratch.store_measuring(
        oriented_edges.distinct(), F.count("*")
    )
    while changed_count:
        stale_tables = [state]
        large_star_edges = _large_star(state)
        if not is_small(state):
            stale_tables.append(large_star_edges := scratch.store(large_star_edges))
        state, changed_count = scratch.store_measuring(
            _small_star(large_star_edges), F.count_if("moved")
        )
        scratch.discard(*stale_tables)
    roots = state.select("other").distinct().selectExpr("other AS node", "other")
    return state.select("node", "other").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = lookup_join(edges.select("node", "other"), min_neighbours, ["other"])
    return joined.selectExpr(
        "node", "coalesce(lowest, other) AS other", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    updated_edges = lookup_join(edges, min_neighbours, ["node"], "inner").selectExpr(
        "if(other = lowest, node, other) AS node",
        "lowest AS other",
        "moved OR other != lowest AS moved",
    )
    return updated_edges.groupBy("node", "other").agg(F.max("moved").alias("moved"))


def dependency_depths(dependencies: DataFrame) -> DataFrame:
    """Compute the longest path length from each node with an outgoing (node, needed) edge. Returns node and depth.

    The depth is null for nodes that are in a cycle or transitively depend on one.
    """
    # A null `needed` marks a fully resolved path.
    edges = dependencies.toDF("node", "needed").withColumn(
        "steps", F.lit(1).cast("bigint")
    )
    scratch = ScratchTables()
    stale_tables = []
    pending_deps = F.col("waits")
    prev_count = None
    while True:
        nodes = edges.groupBy("node").agg(
            F.count("needed").alias("waits"), F.max("steps").alias("steps")
        )
        state, (pending_count, max_fanout) = scratch.store_measuring(
            edges.unionByName(nodes, allowMissingColumns=True),
            F.struct(F.count_if(pending_deps > 0), F.max(pending_deps)),
        )
        scratch.discard(*stale_tables)
        stale_tables = [state]
        edges = state.filter(pending_deps.isNull()).drop("waits")
        nodes = state.filter(pending_deps.isNotNull())
        # In a DAG, some pending node depends only on resolved nodes and resolves next, so no progress implies a cycle.
        if pending_count in (0, prev_count):
            return nodes.selectExpr("node", "if(waits = 0, steps, NULL) AS depth")
        next_hops, prev_count = edges, pending_count
        if max_fanout > _SKIP_WIDTH:
            high_fanout_nodes = nodes.filter(pending_deps > _SKIP_WIDTH).select("node")
            self_loops = high_fanout_nodes.selectExpr(
                "node", "node AS needed", "0L AS steps"
            )
            next_hops = lookup_join(
                edges, high_fanout_nodes, ["node"], "left_anti"
            ).unionByName(self_loops)
        extended = lookup_join(
            edges, next_hops.toDF("needed", "further", "more_steps"), ["needed"]
        ).selectExpr(
            "node",
            "further AS needed",
            f"least(steps + coalesce(more_steps, 0), {_INFINITE_DISTANCE}) AS steps",
        )
        edges = extended.groupBy("node", "needed").agg(F.max("steps").alias("steps"))


def reachable(edges: DataFrame) -> DataFrame:
    """Return the transitive closure with shortest path lengths, excluding self-pairs: node, reached and hops.

    Each iteration extends only the frontier and stores only new pairs. It always follows direct edges, and also
    follows longer paths as long as the join output stays within a small multiple of the known pair count.
    """
    scratch = ScratchTables()
    pair_cols = ["node", "reached"]
    hops = F.col("hops")
    direct_edges = (
        edges.toDF(*pair_cols)
        .filter("node != reached")
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    metrics = F.struct(F.max(hops), F.count("*"))
    new_pairs, (max_hops, pair_count) = scratch.store_measuring(direct_edges, metrics)
    known, depth = new_pairs, 1
    # Any shortest path longer than the current search depth passes through a node at exactly that depth.
    while max_hops == depth:
        frontier = new_pairs.filter(hops == depth)
        stride = _stride(
            frontier, known, min(depth, _MAX_STRIDE), _PATHS_PER_PAIR * pair_count
        )
        next_hops = known.filter(hops <= stride).toDF("reached", "further", "more_hops")
        extended = lookup_join(frontier, next_hops, ["reached"], "inner")
        extended = extended.filter("node != further").selectExpr(
            "node", "further AS reached", "hops + more_hops AS hops"
        )
        shortest_paths = (
            known.union(extended).groupBy(*pair_cols).agg(F.min(hops).alias("hops"))
        )
        new_pairs, (max_hops, new_count) = scratch.store_measuring(
            shortest_paths.filter(hops > depth), metrics
        )
        known = known.union(new_pairs)
        pair_count = pair_count + new_count
        depth = depth + stride
    return known


def _stride(
    frontier: DataFrame, known: DataFrame, longest: int, most_paths: int
) -> int:
    """Return the largest stride up to `longest` that expands the frontier to at most `most_paths` rows (minimum 1)."""
    if longest == 1:
        return 1
    incoming = frontier.groupBy("reached").count().toDF("node", "arriving")
    outgoing = (
        known.filter(F.col("hops") <= longest)
        .groupBy("node", "hops")
        .agg(F.count("*").alias("leaving"))
    )
    path_counts = dict(
        outgoing.join(incoming, "node")
        .groupBy("hops")
        .agg(F.expr("sum(arriving * leaving)"))
        .collect()
    )
    return max(
        1,
        sum(
            total <= most_paths
            for total in accumulate(
                path_counts.get(hop + 1, 0) for hop in range(longest)
            )
        ),
    )
