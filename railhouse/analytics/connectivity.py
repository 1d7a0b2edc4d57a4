"""Graph analytics for the rail network: connected components, shortest paths and centrality.

The station-line graph is bipartite, with no pairwise station edges, so a line's edge count is linear
in its stations. Only interchanges connect lines, so the iterations exclude all other stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.coverage import IS_CURRENT, get_valid_links
from railhouse.analytics.service import running_times
from railhouse.operators.graph import connected_components, membership_pagerank
from railhouse.operators.joins import skew_join
from railhouse.operators.paths import shortest_distances
from railhouse.operators.rows import report_frame
from railhouse.scratch import materialize_parquet
from railhouse.sources.tables import StarSchema


def get_current_station_lines(star: StarSchema) -> DataFrame:
    """Return distinct current station-line pairs whose station and line both exist."""
    return (
        get_valid_links(star)
        .filter(IS_CURRENT)
        .select("station_id", "line_id")
        .distinct()
    )


def find_connected_components(star: StarSchema) -> DataFrame:
    """Label each station with its connected component's id (the minimum station id) and size."""
    station_lines_df = materialize_parquet(get_current_station_lines(star))
    min_line_df = station_lines_df.groupBy("station_id").agg(
        F.min("line_id").alias("node")
    )
    edges_df = skew_join(station_lines_df, min_line_df, "station_id").selectExpr(
        "line_id AS source", "node AS target"
    )
    nodes_df = min_line_df.groupBy("node").agg(
        F.min("station_id").alias("lowest_station"), F.count("*").alias("stations")
    )
    labelled_df = materialize_parquet(connected_components(nodes_df, edges_df))
    components_df = labelled_df.groupBy("component").agg(
        F.min("lowest_station").alias("component_id"),
        F.sum("stations").alias("component_size"),
    )
    station_components_df = skew_join(
        min_line_df, skew_join(labelled_df, components_df, "component"), "node"
    )
    return star.stations.join(station_components_df, "station_id", "left").selectExpr(
        "station_id",
        "coalesce(component_id, station_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def compute_min_rides(star: StarSchema, origin_name: str) -> DataFrame:
    """Return the fewest rides to each station from any named ``origin_name``; null if unreachable."""
    station_lines_df = materialize_parquet(get_current_station_lines(star))
    is_origin = F.col("station_name") == origin_name
    line_node = _make_node_id("line_id", is_line=True)
    station_node = _make_node_id("station_id", is_line=False)

    interchanges_df = station_lines_df.groupBy("station_id").count().filter("count > 1")
    interchange_links_df = skew_join(
        station_lines_df, interchanges_df, "station_id", "left_semi"
    )
    alighting_edges_df = interchange_links_df.select(
        line_node, station_node, F.lit(0)
    ).toDF("source", "target", "cost")
    boarding_edges_df = alighting_edges_df.selectExpr(
        "target AS source", "source AS target", "1 AS cost"
    )
    source_nodes_df = station_lines_df.join(
        star.stations.filter(is_origin), "station_id", "left_semi"
    ).select(line_node.alias("node"), F.lit(1).alias("distance"))
    line_distances_df = (
        shortest_distances(
            source_nodes_df, alighting_edges_df.unionByName(boarding_edges_df)
        )
        .filter("node.is_line")
        .selectExpr("node.id AS line_id", "distance")
    )
    reachable_df = (
        station_lines_df.join(line_distances_df, "line_id")
        .groupBy("station_id")
        .agg(F.min("distance").alias("n"))
    )
    return star.stations.join(reachable_df, "station_id", "left").select(
        "station_id", F.when(is_origin, 0).otherwise(F.col("n")).alias("rides")
    )


def _make_node_id(id_column: str, is_line: bool) -> Column:
    """Build a composite node key from the node type and id, since line and station ids can collide."""
    return F.struct(F.lit(is_line).alias("is_line"), F.col(id_column).alias("id"))


def compute_shortest_travel_times(archive: DataFrame, origin_name: str) -> DataFrame:
    """Return the shortest running time to each reachable station, ignoring transfer time."""
    edges_df = running_times(archive).selectExpr(
        "from_station AS source", "to_station AS target", "running_seconds AS cost"
    )
    origin_df = report_frame(
        archive.sparkSession, [(origin_name, 0)], "node string, distance bigint"
    )
    return shortest_distances(origin_df, edges_df).toDF(
        "station_name", "travel_seconds"
    )


def compute_station_pagerank(
    star: StarSchema, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each currently served station, normalized to a mean score of 1."""
    memberships_df = get_current_station_lines(star).toDF("member", "club")
    return membership_pagerank(memberships_df, iterations, damping).toDF(
        "station_id", "score"
    )
