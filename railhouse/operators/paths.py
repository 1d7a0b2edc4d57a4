"""Shortest paths in graphs that, like railways, are mostly long chains between junctions."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from railhouse.operators.joins import skew_join
from railhouse.operators.rows import cached
from railhouse.scratch import scratch_folder, materialize_parquet
from railhouse.sources.tables import write_parquet

_HOPS_PER_STEP = 6
_EDGES_PER_SHARD = 1_000_000


def shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to each ``node`` reachable from ``origins(node, distance)``.

    ``edges(source, target, cost)`` are directed and costs must be non-negative. Chains of degree-2
    nodes are contracted first, in O(log(chain length)) iterations. Distances between junctions are
    then relaxed until convergence, and a final join computes those of the nodes within chains.
    """
    origins = materialize_parquet(_min_distance_per_node(origins))
    grouped_edges = edges.filter("source <> target").groupBy("source", "target")
    contracted = _contract_chains(
        materialize_parquet(grouped_edges.agg(F.min("cost").alias("cost"))), origins
    )
    junction_distances = _expand_frontier(
        origins, contracted.filter("to_junction AND source <> target")
    )
    chain_paths = skew_join(
        contracted.filter("NOT to_junction"),
        junction_distances.toDF("source", "so_far"),
        "source",
    )
    chain_distances = _min_distance_per_node(
        chain_paths.selectExpr("target AS node", "so_far + cost AS distance")
    )
    return junction_distances.unionByName(chain_distances)


def _contract_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Extend each edge backwards until its ``source`` is a junction (an origin, or degree > 2).

    Any other node has at most two neighbours, so a path leaving by one must have entered from the
    other, stored in ``before``. Each iteration prepends the path ending in that incoming edge,
    doubling the number of edges covered (pointer jumping).
    """
    undirected_expr = "stack(2, source, target, target, source) AS (node, neighbour)"
    adjacency = edges.selectExpr(undirected_expr).distinct()
    nodes = (
        adjacency.groupBy("node")
        .agg(F.count("*"), F.min("neighbour"), F.max("neighbour"))
        .toDF("node", "degree", "one", "other")
        .join(origins, "node", "left")
        .selectExpr(
            "node", "one", "other", "degree > 2 OR distance IS NOT NULL AS junction"
        )
    )
    edges_with_source = skew_join(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    )
    targets = nodes.selectExpr("node AS target", "junction AS to_junction")
    paths = skew_join(edges_with_source, targets, "target")
    paths = paths.selectExpr(
        "source",
        "target",
        "cost",
        "to_junction",
        "source AS last_stop",
        "if(junction, NULL, if(target = one, other, one)) AS before",
    ).filter("before IS NULL OR before <> target")

    is_unresolved = F.col("before").isNotNull()
    prev_unresolved_count = None
    while True:
        folder = scratch_folder(edges.sparkSession, "runs")
        paths, unresolved_count = _materialize_and_count(paths, folder, is_unresolved)
        # Paths that never resolve lie on a cycle with no junction, which no origin can reach.
        if unresolved_count in (0, prev_unresolved_count):
            return paths.filter(~is_unresolved).select(
                "source", "target", "cost", "to_junction"
            )
        predecessors = paths.selectExpr(
            "last_stop AS before",
            "target AS source",
            "struct(source, before, cost) AS earlier",
        )
        extended = paths.join(predecessors, ["before", "source"]).selectExpr(
            "earlier.source",
            "target",
            "earlier.cost + cost AS cost",
            "to_junction",
            "last_stop",
            "earlier.before",
        )
        paths = paths.filter(~is_unresolved).unionByName(extended)
        prev_unresolved_count = unresolved_count


def _expand_frontier(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax edges from newly updated nodes, several hops per iteration, until convergence.

    Edges are partitioned once, so only the frontier is shuffled. Only improved distances are
    appended to the results.
    """
    spark = origins.sparkSession
    # Zero-cost self-loops carry each hop's distances into the next, so several hops form a single
    # linear query plan whose last step includes the results of them all.
    self_loops_expr = "stack(2, source, target, cost, target, target, cost * 0) AS (node, target, cost)"
    steps = materialize_parquet(edges.selectExpr(self_loops_expr).distinct())
    shard_count = F.ceil(F.count("*") / _EDGES_PER_SHARD).alias("shards")
    shards_per_node = steps.groupBy("node").agg(shard_count)

    with cached(_shard_by_node(steps, shards_per_node)) as sharded:
        # Spark only knows a cached DataFrame's partitioning once it has been materialized.
        update_count = sharded.count()
        distances, frontier, folders = (
            origins,
            origins.join(shards_per_node, "node"),
            [],
        )
        while update_count:
            for _ in range(_HOPS_PER_STEP):
                frontier = _hop(frontier, sharded)
            candidates = materialize_parquet(frontier)
            unimproved = (
                distances.toDF("node", "known")
                .join(candidates, "node")
                .filter("known <= distance")
            )
            improved = candidates.join(unimproved, "node", "left_anti")
            folders.append(scratch_folder(spark, "distances"))
            frontier, update_count = _materialize_and_count(
                improved, folders[-1], F.lit(True)
            )
            # Read all updates in one scan so the query plan does not grow with each iteration.
            updates = spark.read.schema(frontier.schema).parquet(*folders)
            distances = origins.unionByName(updates.drop("shards"))
    return _min_distance_per_node(distances)


def _hop(frontier: DataFrame, sharded: DataFrame) -> DataFrame:
    return (
        frontier.selectExpr(
            "node", "distance", "explode(sequence(0L, shards - 1)) AS shard"
        )
        .join(sharded, ["node", "shard"])
        .groupBy(F.expr("target AS node"), F.expr("target_shards AS shards"))
        .agg(F.expr("min(distance + cost) AS distance"))
    )


def _shard_by_node(steps: DataFrame, shards_per_node: DataFrame) -> DataFrame:
    """Partition edges by source node, salting high-degree nodes across several shards."""
    shard = F.expr("pmod(xxhash64(target), shards)")
    salted = skew_join(steps, shards_per_node, "node").withColumn("shard", shard)
    with_target_shards = skew_join(
        salted.drop("shards"), shards_per_node.toDF("target", "target_shards"), "target"
    )
    return with_target_shards.repartition("node", "shard").sortWithinPartitions(
        "node", "shard"
    )


def _materialize_and_count(
    df: DataFrame, folder: str, condition: Column
) -> tuple[DataFrame, int]:
    """Write ``df`` to a new folder; return it reloaded, with the count matching ``condition``."""
    observation = Observation()
    materialized = write_parquet(
        df.observe(observation, F.count_if(condition).alias("rows")), folder
    )
    return materialized, observation.get["rows"]


def _min_distance_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("distance").alias("distance"))
