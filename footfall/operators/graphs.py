"""Graph algorithms as iterative joins. Checkpoints in the shared directory limit recomputation after executor loss."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.operators.joins import skew_aware_join, measure_size
from footfall.session import MIN_SPLIT_ROWS, get_setting
from footfall.workspace import checkpoint_eagerly, scratch_space

# PageRank iterations per Spark query. The edges are shuffled only once per query.
_STEPS_PER_CHECKPOINT = 8
# The BFS depth at which to start building shortcut edges, and the per-node limit on shortcuts of each length.
_PLAIN_BFS_STEPS = 8
_MAX_SHORTCUTS = 4


class _Graph:
    """A weighted graph prepared for iterative message passing.

    An edge's ``share`` is its fraction of the outgoing weight of ``src``. Each node also has a zero-share
    self-loop, flagged by ``stays``, so an iteration needs only one join and one aggregation. The edges of
    high-degree nodes are salted to spread them across tasks.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        edges_per_salt = get_setting(nodes.sparkSession, MIN_SPLIT_ROWS)
        self_loops = nodes.select(col("node").alias("src"), col("node").alias("dst"))
        edges = checkpoint_eagerly(
            edges.unionByName(self_loops, allowMissingColumns=True)
        )
        outgoing_stats = edges.groupBy("src").agg(
            F.sum("weight").alias("leaving"),
            ceil(count("*") / edges_per_salt).alias("parts"),
        )
        self.edges = checkpoint_eagerly(
            skew_aware_join(
                edges, outgoing_stats, ["src"], spread_by=["dst"], how="inner"
            ).select(
                "src",
                "dst",
                "parts",
                pmod(xxhash64("dst"), "parts").alias("part"),
                col("weight").isNull().alias("stays"),
                col("leaving").isNull().alias("is_dead_end"),
                coalesce(col("weight") / col("leaving"), lit(0.0)).alias("share"),
            )
        )
        self.nodes = self.edges.where("stays").select(col("src").alias("node"), "parts")
        self.size, max_salts = self.nodes.agg(count("*"), F.max("parts")).first()
        self._has_hubs = (max_salts or 1) > 1

    def step(self, values: DataFrame, *aggregates: Column) -> DataFrame:
        """Send each node's row along its outgoing edges and aggregate the messages by destination."""
        messages = values.withColumnRenamed("node", "src")
        join_keys = ["src"]
        if self._has_hubs:
            messages = messages.withColumn(
                "part", explode(sequence(lit(0), col("parts") - 1))
            )
            join_keys = ["src", "part"]
        received = self.edges.join(
            messages.drop("parts").hint("shuffle_hash"), join_keys
        )
        return received.groupBy(col("dst").alias("node")).agg(
            _self_value_agg("parts").alias("parts"), *aggregates
        )


def _self_value_agg(column: str) -> Column:
    """Return an aggregate for ``_Graph.step`` that reads a node's own value from its self-loop."""
    return F.max(when(col("stays"), col(column)))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` over edges ``(src, dst, weight)``; dangling nodes teleport uniformly.

    At convergence, a node's score exceeds its incoming contributions by the same amount at every node. If this
    implied teleport term varies by a factor of at most ``1 + tolerance``, the relative error of every score is
    provably within ``tolerance``. This is the stopping criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    graph = _Graph(nodes, edges)
    scores = graph.nodes.withColumn("score", lit(1.0))
    teleport = 1 - damping
    total_score = 1.0
    convergence_aggs = [
        _self_value_agg("score").alias("before"),
        _self_value_agg("is_dead_end").alias("stuck"),
    ]
    while graph.size:
        score = (F.sum(col("score") * col("share")) * damping + teleport).alias("score")
        for _ in range(_STEPS_PER_CHECKPOINT - 1):
            scores = graph.step(scores, score)
        checkpointed = checkpoint_eagerly(graph.step(scores, score, *convergence_aggs))
        implied_teleport = col("before") - col("score") + teleport
        min_teleport, max_teleport, total_score, dangling_score = checkpointed.agg(
            F.min(implied_teleport),
            F.max(implied_teleport),
            F.sum("score"),
            F.sum(col("score") * col("stuck").cast("int")),
        ).first()
        scores = checkpointed.drop("before", "stuck")
        if 0 < min_teleport and max_teleport <= min_teleport * (1 + tolerance):
            break
        teleport = (total_score - damping * (total_score - dangling_score)) / graph.size
    return scores.select("node", (col("score") / total_score).alias("score"))


def compute_shortest_distances(
    nodes: DataFrame, edges: DataFrame, start: str
) -> DataFrame:
    """Compute the minimum hop count along directed edges from ``start`` to each ``node``; null if unreachable.

    Uses a breadth-first search that checkpoints only its frontier. In deep searches, edges into settled nodes are
    pruned and low-degree nodes get shortcuts of 2, 4, 8, ... hops, so a chain takes O(log n) iterations. A node
    first reached via a shortcut re-enters the frontier if a shorter path is found, so distances stay exact.
    """
    nodes = checkpoint_eagerly(nodes)
    edges = shortcuts = checkpoint_eagerly(
        edges.selectExpr("src", "dst", "1 AS length")
    )
    visited = checkpoint_eagerly(
        nodes.where(col("node") == start).withColumn("distance", lit(0))
    )
    frontier = measure_size(visited.withColumnRenamed("node", "src"))
    for step in itertools.count(1):
        if not frontier.count:
            break
        if step % _PLAIN_BFS_STEPS == 0:
            visited = checkpoint_eagerly(_nearest(visited))
        if step == _PLAIN_BFS_STEPS:
            edges = shortcuts = checkpoint_eagerly(
                skew_aware_join(
                    edges,
                    visited.selectExpr("node AS dst"),
                    ["dst"],
                    ["src"],
                    "left_anti",
                )
            )
        elif (
            step > _PLAIN_BFS_STEPS
            and 1 << (step - _PLAIN_BFS_STEPS) <= shortcuts.count()
        ):
            shortcuts = _build_two_hop_edges(shortcuts)
            edges = edges.unionByName(shortcuts)
        reached = skew_aware_join(
            edges, frontier, ["src"], spread_by=["dst"], how="inner"
        )
        improved = checkpoint_eagerly(
            _nearest(
                reached.selectExpr("dst AS node", "distance + length AS distance")
            ).join(
                visited.toDF("known", "before"),
                expr("node = known AND before <= distance"),
                "left_anti",
            )
        )
        visited = visited.union(improved)
        frontier = measure_size(improved.withColumnRenamed("node", "src"))
    return nodes.join(_nearest(visited), "node", "left")


def _nearest(reached: DataFrame) -> DataFrame:
    return reached.groupBy("node").agg(F.min("distance").alias("distance"))


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    """Combine consecutive edge pairs into shortcuts where the source and middle nodes have low out-degree."""
    low_degree_nodes = (
        edges.groupBy("src").count().where(col("count") <= _MAX_SHORTCUTS).select("src")
    )
    edges = checkpoint_eagerly(
        skew_aware_join(edges, low_degree_nodes, ["src"], ["dst"], "left_semi")
    )
    second_hops = measure_size(edges.selectExpr("src AS dst", "dst AS beyond"))
    two_hop_paths = skew_aware_join(
        edges, second_hops, ["dst"], ["src"], "inner"
    ).where("src != beyond")
    return checkpoint_eagerly(
        two_hop_paths.selectExpr(
            "src", "beyond AS dst", "2 * length AS length"
        ).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(src, dst)`` with its ``component`` (smallest node) and its ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node merges into the neighbour with the smallest hash. The graph shrinks by a constant
    factor per iteration on average, so even a long chain needs only O(log n) iterations.
    """
    root_mappings = []
    with scratch_space(edges.sparkSession) as save:
        for seed in itertools.count():
            edges = save(_symmetrize_edges(edges), "contracted-edges")
            hashed_src, hashed_dst = (
                struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
                for endpoint in ("src", "dst")
            )
            mapping = measure_size(
                checkpoint_eagerly(
                    edges.groupBy("src").agg(
                        F.min(least(hashed_src, hashed_dst))["node"].alias("root")
                    )
                )
            )
            if not mapping.count:
                break
            root_mappings.append(mapping.rows)
            # Map both endpoints to their roots: each pass relabels src and then reverses the edge.
            edges = edges.where(col("src") < col("dst"))
            for _ in range(2):
                edges = skew_aware_join(
                    edges, mapping, ["src"], spread_by=["dst"]
                ).selectExpr("dst AS src", "root AS dst")

    roots = root_mappings.pop() if root_mappings else mapping.rows
    for previous_mapping in reversed(root_mappings):
        resolved = skew_aware_join(
            previous_mapping,
            roots.selectExpr("src AS root", "root AS final"),
            ["root"],
            spread_by=["src"],
        )
        roots = resolved.select("src", coalesce("final", "root").alias("root"))
    components = roots.groupBy("root").agg(
        F.min("src").alias("component"), count("*").alias("size")
    )
    return skew_aware_join(roots, components, ["root"], spread_by=["src"]).selectExpr(
        "src AS node", "component", "size"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.where(col("src") != col("dst")).select(inline(directions)).distinct()
