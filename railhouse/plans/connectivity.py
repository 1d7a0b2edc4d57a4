"""Graph analytics on the rail network."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import connectivity
from railhouse.plans.defaults import MAIN_HUB
from railhouse.sources.tables import read_star, read_table


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by current lines."""
    return connectivity.find_connected_components(read_star(spark, data_dir))


def fewest_rides_from_hub(
    spark: SparkSession, data_dir: str, station: str = MAIN_HUB
) -> DataFrame:
    """Compute the minimum number of rides from ``station`` to every station."""
    return connectivity.compute_min_rides(read_star(spark, data_dir), station)


def fastest_times_from_hub(
    spark: SparkSession, data_dir: str, station: str = MAIN_HUB
) -> DataFrame:
    """Compute shortest travel times from ``station`` to all stations using archived train moves."""
    return connectivity.compute_shortest_travel_times(
        read_table(spark, data_dir, "arrival_archive"), station
    )


def station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each served station in the current network."""
    return connectivity.compute_station_pagerank(read_star(spark, data_dir))
