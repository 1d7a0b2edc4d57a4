"""Test the graph reports against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from railhouse.analytics import connectivity
from railhouse.operators import paths
from railhouse.operators.graph import connected_components
from railhouse.operators.paths import shortest_distances
from railhouse.operators.rows import report_frame
from railhouse.plans.connectivity import fastest_times_from_hub
from railhouse.plans.defaults import MAIN_HUB
from railhouse.plans.service import LINK_RUNNING_TIMES_SQL
from railhouse.sources.tables import read_star
from tests.support import (
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    make_star,
    get_physical_plan,
)


def dijkstra(origins, edges):
    outgoing = defaultdict(list)
    for source, target, cost in edges:
        outgoing[source].append((target, cost))
    distances = {}
    queue = sorted((0, origin) for origin in origins)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for target, cost in outgoing[node]:
                heapq.heappush(queue, (distance + cost, target))
    return distances


class InMemoryNetwork:
    """In-memory graph of a star schema's active station-line links."""

    def __init__(self, star):
        self.star = star
        self.names = {
            row.station_id: row.station_name for row in star.stations.collect()
        }
        line_ids = {row.line_id for row in star.lines.collect()}
        self.service = {
            (link.station_id, link.line_id)
            for link in star.station_lines.collect()
            if link.effective_to is None
            and link.station_id in self.names
            and link.line_id in line_ids
        }
        self.rides = [
            (a, b, 1) for a, x in self.service for b, y in self.service if x == y
        ]


@pytest.fixture(scope="module", params=["sample", "awkward", "chain", "no service"])
def network(spark, request, awkward_dir):
    if request.param == "sample":
        return InMemoryNetwork(read_star(spark, get_data_dir("sf0.01")))
    if request.param == "awkward":
        return InMemoryNetwork(read_star(spark, awkward_dir))
    # Line n runs from station n to n + 1. An expired link, an unknown line and an unknown station
    # would each connect station 20 to the chain if they were not filtered out.
    links = [(station, line) for line in range(1, 10) for station in (line, line + 1)]
    links += [(1, 1), (20, 99), (1, 99), (77, 1), (77, 11), (20, 11), (21, 11)]
    links += [(None, 1), (1, None)]
    rows = [(link_id, *link) for link_id, link in enumerate(links)]
    rows.append((100, 20, 1, None, date(2001, 1, 1), date(2002, 1, 1)))
    star = make_star(
        spark,
        stations=[
            (n, None, MAIN_HUB if n in (1, 22) else "Halt") for n in range(1, 24)
        ],
        lines=[(n, f"Line {n}") for n in range(1, 13)],
        station_lines=rows if request.param == "chain" else [],
    )
    return InMemoryNetwork(star)


def test_connected_components_group_mutually_reachable_stations(network):
    expected = {}
    for station in sorted(network.names):
        if station not in expected:
            component = dijkstra([station], network.rides)
            expected |= {
                member: (member, station, len(component)) for member in component
            }
    assert_same_rows(
        connectivity.find_connected_components(network.star), expected.values()
    )


def test_min_rides_starts_from_all_stations_matching_origin_name(network):
    origins = [station for station, name in network.names.items() if name == MAIN_HUB]
    rides = dijkstra(origins, network.rides)
    expected = [(station, rides.get(station)) for station in network.names]
    assert_same_rows(connectivity.compute_min_rides(network.star, MAIN_HUB), expected)


def test_station_pagerank_matches_bipartite_reference(network):
    degrees = Counter(station for station, _ in network.service)
    line_sizes = Counter(line for _, line in network.service)
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(20):
        line_scores = Counter()
        for station, line in network.service:
            line_scores[line] += scores[station] / degrees[station]
        scores = dict.fromkeys(degrees, 0.15)
        for station, line in network.service:
            scores[station] += 0.85 * line_scores[line] / line_sizes[line]
    assert_same_rows(
        connectivity.compute_station_pagerank(network.star), scores.items()
    )


def test_each_long_chain_contracts_to_one_component(spark):
    edges = (
        spark.range(2000)
        .filter("id <> 1500")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    components_df = connected_components(spark.range(2002).toDF("node"), edges)
    assert_same_rows(
        components_df.groupBy("component").count().select("count"),
        [(1501,), (500,), (1,)],
    )


def test_shortest_distances_minimize_cost_not_hop_count(spark):
    rng = random.Random(1)
    edges = [(n, n + 1, 1) for n in range(14)] + [
        (0, 14, 50),
        (14, 15, 0),
        (15, 14, 0),
        (99, 0, 1),
    ]
    edges += [(rng.randrange(40), rng.randrange(40), 30) for _ in range(60)]
    origins_df = report_frame(spark, [(0, 0)], "node int, distance int")
    edges_df = report_frame(spark, edges, "source int, target int, cost int")

    assert_same_rows(
        shortest_distances(origins_df, edges_df), dijkstra([0], edges).items()
    )


def test_shortest_distances_handle_chains_cycles_dead_ends_and_sharded_hub(
    spark, monkeypatch
):
    monkeypatch.setattr(paths, "_EDGES_PER_SHARD", 2)
    rng = random.Random(2)
    routes = [
        [0, *range(10 * n, 10 * n + rng.randrange(6)), n % 7] for n in range(1, 12)
    ]
    routes += [
        [3, 200, 201, 202],
        [300, 301, 302, 300],
        [400, 401, 402, 403, 400],
        [500, 501],
    ]
    links = [
        pair
        for route in routes
        for path in (route, route[::-1])
        for pair in zip(path, path[1:])
    ]
    links = [(a, b) for a, b in links if a >= 200 or rng.random() < 0.85]
    edges = [(a, b, rng.randrange(9)) for a, b in links]
    origins = [0, 201, 401, 999]
    origins_df = report_frame(
        spark, [(node, 0) for node in origins], "node int, distance int"
    )
    edges_df = report_frame(spark, edges, "source int, target int, cost int")

    assert_same_rows(
        shortest_distances(origins_df, edges_df), dijkstra(origins, edges).items()
    )


def test_hop_does_not_shuffle_edges(spark, monkeypatch):
    session = spark.newSession()
    original_hop = paths._hop
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_hop(frontier, edges):
        plans.append(get_physical_plan(original_hop(frontier, edges)))
        return original_hop(frontier, edges)

    monkeypatch.setattr(paths, "_hop", spy_hop)
    complete_graph = session.range(16).selectExpr(
        "id div 4 AS source", "id % 4 AS target", "1 AS cost"
    )
    shortest_distances(
        session.range(1).selectExpr("id AS node", "0 AS distance"), complete_graph
    )

    *_, sort_node, filter_node, _ = (
        plans[0].partition("InMemoryTableScan")[0].splitlines()
    )
    assert "SortMergeJoin" in plans[0] and "Exchange" not in sort_node + filter_node


def test_long_chain_runs_far_fewer_jobs_than_hops(spark):
    bidirectional_expr = "stack(2, id, id + 1, id + 1, id) AS (source, target)"
    chain_df = spark.range(4999).selectExpr(bidirectional_expr, "3 AS cost")
    origins_df = report_frame(spark, [(0, 0)], "node bigint, distance int")
    spark.sparkContext.setJobGroup("long chain", "")
    try:
        distances = shortest_distances(origins_df, chain_df).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert_same_rows(distances, [(node, 3 * node) for node in range(5000)])
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 150


@pytest.mark.parametrize(
    ("folder", "at_least"), [("sf0.001", 51), ("sf0.01", 51), ("awkward", 6)]
)
def test_fastest_times_match_dijkstra_on_observed_links(
    spark, awkward_dir, folder, at_least
):
    data_dir = awkward_dir if folder == "awkward" else get_data_dir(folder)
    links = connect_duckdb(data_dir).sql(LINK_RUNNING_TIMES_SQL).fetchall()
    expected = dijkstra(
        [MAIN_HUB], [(source, target, time) for source, target, _, time in links]
    )

    assert len(expected) >= at_least
    assert_same_rows(fastest_times_from_hub(spark, data_dir), expected.items())
