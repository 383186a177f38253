"""Iterative graph algorithms built from joins and aggregations over an edge table ``(src, dst)``.

No step collects adjacency lists, so there is no limit on node degree. Each iteration is saved to
the shared checkpoint directory, and every algorithm runs until convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pantrylens.operators.relational import broadcast_if_small, skew_join
from pantrylens.sources.scratch import Snapshots, materialize

# Number of PageRank steps between convergence checks.
STEPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it.

    Nodes that are their own label are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a long chain converges in roughly O(log n) iterations.
    """
    snapshots = Snapshots("components")
    oriented_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    edges, num_changed = snapshots.save_and_measure(oriented_edges, count("*"))
    while num_changed:
        updated_edges = _small_star(_large_star(edges))
        edges, num_changed = snapshots.save_and_measure(
            updated_edges, count_if("moved")
        )
    return edges.selectExpr("src AS node", "dst AS component")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component label: the smallest node connected to it, including itself."""
    labels = connected_components(edges).toDF(node_col, output_col)
    return nodes.join(labels, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "lowest")
    return skew_join(edges, min_neighbours, ["dst"], "left").selectExpr(
        "src", "coalesce(lowest, dst) AS dst", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("lowest"))
    return (
        skew_join(edges, min_neighbours, ["src"])
        .selectExpr(
            "IF(dst = lowest, src, dst) AS src",
            "lowest AS dst",
            "moved OR dst != lowest AS moved",
        )
        .groupBy("src", "dst")
        .agg(bool_or("moved").alias("moved"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``hops`` for each node of a forest ``(node, parent)``.

    A root is its own parent. Uses pointer jumping: each iteration replaces a node's ancestor with
    that ancestor's ancestor, doubling the distance covered.
    """
    snapshots = Snapshots("ancestors")
    paths = parents.selectExpr(
        "node",
        "parent AS root",
        "bigint(node != parent) AS hops",
        "node = parent AS arrived",
    )
    while True:
        paths, num_unresolved = snapshots.save_and_measure(
            paths, count_if(~col("arrived"))
        )
        if not num_unresolved:
            return paths.drop("arrived")
        ancestor_paths = paths.toDF("root", "next_root", "next_hops", "next_arrived")
        paths = paths.join(ancestor_paths, "root").selectExpr(
            "node",
            "next_root AS root",
            "hops + next_hops AS hops",
            "next_arrived AS arrived",
        )


def trace_lineage(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root``, ``hops`` and ``descendants`` count, given each node's ``parent``.

    A root has a null parent, and every other parent must exist as a node. Nodes that lead into a
    cycle have no root and are omitted.

    After iteration ``k``, each node stores its ancestor at distance ``2 ** k`` and the size of its
    subtree within less than that distance, which it then adds to the ancestor's size. A tree has
    nodes at every depth up to its height, so once an iteration resolves no new nodes, all
    remaining nodes lead into cycles.
    """
    snapshots = Snapshots("lineage")
    state = parents.selectExpr(
        "node",
        "nvl(parent, node) AS ancestor",
        "bigint(parent IS NOT NULL) AS hops",
        "parent IS NULL AS arrived",
        "1L AS family",
    )
    prev_num_unresolved = None
    while True:
        state, num_unresolved = snapshots.save_and_measure(
            state, count_if(~col("arrived"))
        )
        if num_unresolved in (0, prev_num_unresolved):
            output_exprs = [
                "node",
                "ancestor AS root",
                "hops",
                "family - 1 AS descendants",
            ]
            return state.filter("arrived").selectExpr(*output_exprs)
        prev_num_unresolved = num_unresolved
        unresolved = state.filter("NOT arrived")
        ancestors = state.selectExpr(
            "node AS ancestor", "struct(ancestor, hops, arrived) AS next"
        )
        advanced = unresolved.join(ancestors, "ancestor").selectExpr(
            "node",
            "next.ancestor",
            "hops + next.hops AS hops",
            "next.arrived",
            "family",
        )
        size_increments = (
            unresolved.groupBy("ancestor").agg(F.sum("family")).toDF("node", "gain")
        )
        state = (
            state.filter("arrived")
            .unionByName(advanced)
            .join(size_increments, "node", "left")
            .withColumn("family", col("family") + zeroifnull("gain"))
            .drop("gain")
        )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``previous`` for all nodes reachable from ``start_nodes``.

    Edges must have a non-negative ``length``. Each iteration relaxes only the outgoing edges of
    nodes improved in the previous one. A path is replaced only by a strictly shorter one, so
    ``previous`` never forms a cycle.
    """
    edges = materialize(edges.select("src", "dst", "length"), "edges")
    snapshots = Snapshots("routes")
    paths = start_nodes.selectExpr(
        "node", "0D AS distance", "nullif(node, node) AS previous", "true AS improved"
    )
    while True:
        paths, num_improved = snapshots.save_and_measure(paths, count_if("improved"))
        if not num_improved:
            return paths.drop("improved")
        candidate_paths = edges.join(
            paths.filter("improved"), expr("src = node")
        ).selectExpr(
            "dst AS node",
            "distance + length AS distance",
            "src AS previous",
            "true AS improved",
        )
        paths = (
            paths.withColumn("improved", lit(False))
            .unionByName(candidate_paths)
            .groupBy("node")
            .agg(F.min(struct("distance", "improved", "previous")).alias("best"))
            .select("node", "best.distance", "best.previous", "best.improved")
        )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with a ``weight``.

    Scores are positive and sum to 1. The random walk follows an edge with probability ``damping``;
    otherwise, and at dangling nodes, it teleports to a random node. Iteration stops when the L1
    change over a pass is at most ``tolerance`` times the total score.

    The teleport term is held constant during a pass so that its steps run as a single job. Any
    constant gives the same scores up to a scale factor, which the final normalization removes.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = skew_join(edges, out_weights, ["src"]).select(
        col("src").alias("node"),
        "dst",
        (damping * col("weight") / col("out")).alias("share"),
    )
    # Partition by destination so that most of each step's aggregation happens before the shuffle.
    transitions = materialize(transitions.hint("rebalance", "dst"), "links")
    state = nodes.join(out_weights.toDF("node", "out"), "node", "left").select(
        "node",
        when(isnull("out"), 1.0).otherwise(1 - damping).alias("jumping"),
        lit(0.0).alias("before"),
        lit(1.0).alias("score"),
    )

    snapshots = Snapshots("scores")
    metrics = [
        F.sum("score"),
        expr("sum(abs(score - before))"),
        expr("avg(score * jumping)"),
    ]
    while True:
        state, total_score, delta, teleport = snapshots.save_and_measure(
            state, *metrics
        )
        if delta <= tolerance * total_score:
            return state.select(
                "node", try_divide("score", lit(total_score)).alias("score")
            )
        score = zeroifnull("inflow") + teleport
        inflow_sum = F.sum(col("share") * score).alias("inflow")
        inflows = state.select("node", (col("score") - teleport).alias("inflow"))
        for _ in range(STEPS_PER_PASS):
            contributions = skew_join(
                transitions, broadcast_if_small(inflows, state), ["node"], "left"
            )
            inflows = (
                contributions.groupBy("dst")
                .agg(inflow_sum)
                .withColumnRenamed("dst", "node")
            )
        state = state.join(inflows, "node", "left").select(
            "node", "jumping", col("score").alias("before"), score.alias("score")
        )
