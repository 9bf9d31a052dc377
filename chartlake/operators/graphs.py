"""Graph algorithms implemented as iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import skew_join
from chartlake.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, identified by its smallest node.

    ``edges`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate until each
    component is a star (Kiveris et al., 2014), so a long chain converges in a logarithmic number of
    iterations. A node's neighbours are only aggregated to their minimum, never collected.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        oriented_edges = materialize(oriented_edges.distinct())
        if _is_star_forest(oriented_edges):
            return oriented_edges.selectExpr("high AS node", "low AS component")
        oriented_edges = _small_star(_large_star(oriented_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined_df = skew_join(edges, min_neighbours, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = skew_join(edges, min_neighbours, ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, ``weight_in`` and ``weight_out``.

    ``nodes`` must not contain nulls; ``edges`` has one row per ``source`` and ``target``, with
    a ``weight``. Dangling nodes (no outgoing edges) distribute their score across all nodes.

    A virtual node with a null ID holds the total score of the dangling nodes. Its edges
    redistribute that score along with the teleport term, so each iteration is one join and one
    aggregation, with nothing collected to the driver in between.
    """
    endpoints = edges.selectExpr("stack(2, source, 0L, weight, target, weight, 0L)")
    degrees = materialize(
        nodes.selectExpr("node", "0L AS weight_in", "0L AS weight_out")
        .union(endpoints)
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    node_count, dangling_count = degrees.selectExpr(
        "count(*)", "count_if(weight_out = 0)"
    ).first()
    if not node_count:
        return degrees.withColumn("score", F.lit(0.0))

    sources = degrees.selectExpr("node AS source", "weight_out")
    targets = degrees.selectExpr("node AS target", "weight_out = 0 AS is_dead_end")
    enriched_edges = skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    )
    edge_transitions = enriched_edges.selectExpr(
        "source",
        "explode(if(is_dead_end, array(target, NULL), array(target))) AS target",
        "weight / weight_out AS share",
    )
    virtual_node = degrees.sparkSession.range(1).select(
        F.lit(None), F.lit(dangling_count / node_count)
    )
    scores = (
        degrees.select("node", F.lit(1 / node_count))
        .union(virtual_node)
        .toDF("source", "score")
    )
    virtual_transitions = scores.selectExpr("NULL", "source", "score")
    transitions = materialize(edge_transitions.union(virtual_transitions))

    updated_score = F.expr(
        f"sum(share * ({damping}D * score + if(source IS NULL, {1 - damping}D, 0)))"
    )
    for iteration in range(1, iterations + 1):
        contributions = skew_join(transitions, scores, ["source"], nulls_match=True)
        scores = (
            contributions.groupBy("target").agg(updated_score).toDF("source", "score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return degrees.join(scores.withColumnRenamed("source", "node"), "node")
