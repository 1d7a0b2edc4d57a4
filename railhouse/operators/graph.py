"""Graph algorithms implemented as iterative joins and aggregations over an edge list.

Intermediate results are checkpointed to shared storage every few iterations, which truncates
lineage and limits recomputation after executor loss. Messages to a node are combined map-side, and
the edges of a high-degree node are split across several tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.operators.joins import skew_join
from railhouse.scratch import checkpoint_frame, materialize_parquet

_PAGERANK_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label to ``nodes(node)``, given undirected ``edges(source, target)``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node is relabelled as a
    nearby node with a low hash, and the resulting self-loops are dropped. Reseeding the hash each
    iteration contracts any graph, even a long path, in a logarithmic number of iterations.
    """
    label_maps = []
    remaining_edges = _canonicalize_edges(edges)
    for seed in count():
        if remaining_edges.isEmpty():
            break
        label_map = materialize_parquet(_contraction_labels(remaining_edges, seed))
        label_maps.append(label_map)
        remaining_edges = _canonicalize_edges(
            remaining_edges.join(label_map.toDF("source", "new_source"), "source")
            .join(label_map.toDF("target", "new_target"), "target")
            .selectExpr("new_source AS source", "new_target AS target")
        )

    # A label is always a node in its own component, so labels never collide across components.
    labels = nodes.withColumn("component", F.col("node"))
    for label_map in label_maps:
        labels = labels.join(
            label_map.toDF("component", "renamed"), "component", "left"
        ).select(*nodes.columns, F.coalesce("renamed", "component").alias("component"))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize_parquet(ordered.distinct())


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hash neighbour, or that neighbour's own if it hashes lower.

    Looking two hops ahead contracts a hub and all its spokes at once, regardless of the hub's hash.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbours = (
        edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        .groupBy("node")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("near"))
    )
    label = F.when(hash_node("near") < hash_node("far"), F.col("near")).otherwise(
        F.col("far")
    )
    two_hops = skew_join(min_neighbours, min_neighbours.toDF("near", "far"), "near")
    return two_hops.select("node", label.alias("name"))


def membership_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a PageRank ``score`` per ``member`` from distinct ``memberships(member, club)``.

    Scores start at 1. In each iteration, members distribute their score evenly across their clubs,
    and clubs redistribute their total evenly across their members. Using the bipartite graph keeps
    the cost linear in the number of memberships; member-to-member edges would be quadratic.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    memberships = materialize_parquet(memberships)
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    club_sizes = memberships.groupBy("club").agg(F.count("*").alias("size"))
    # A club's degree-1 members always have equal scores, so iterate on one representative.
    contributors = (
        skew_join(memberships, degrees, "member")
        .groupBy("club", F.expr("if(degree > 1, member, NULL)"))
        .agg(F.expr("min(member) AS member"), F.expr("sum(1 / degree) AS given"))
    )
    weights = materialize_parquet(
        skew_join(contributors, club_sizes, "club").selectExpr(
            "member", "club", "given / size AS weight"
        )
    )
    score = ((1 - damping) + damping * F.sum("payout")).alias("score")
    contribution = F.expr("sum(score * weight) AS payout")

    contributions = weights.groupBy("club").agg(F.sum("weight").alias("payout"))
    for iteration in range(1, iterations):
        scores = skew_join(weights, contributions, "club").groupBy("member").agg(score)
        contributions = (
            skew_join(weights, scores, "member").groupBy("club").agg(contribution)
        )
        if iteration % _PAGERANK_ITERATIONS_PER_CHECKPOINT == 0:
            contributions = checkpoint_frame(contributions)
    return skew_join(memberships, contributions, "club").groupBy("member").agg(score)
