"""Monthly ridership seasonality: indexes, profiles and clustering."""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.analytics.facts import ALL_PERIODS, join_date_dimension
from railhouse.scratch import checkpoint_frame
from railhouse.sources.tables import StarSchema

MONTHS = range(1, 13)

_FINE_CLUSTERS_PER_GROUP = 4


def get_monthly_ridership(
    star: StarSchema, period_filter: Column | str = ALL_PERIODS
) -> DataFrame:
    """Return the maximum positive total per known station, year and month as ``figure``.

    Taking the maximum ignores duplicate rows and adjustments. It also limits each station to one
    row per month, which bounds the size of windows partitioned by station.
    """
    return (
        join_date_dimension(star, period_filter)
        .filter("month BETWEEN 1 AND 12 AND total_entry_exit > 0")
        .groupBy("station_id", "year", "month")
        .agg(F.max("total_entry_exit").alias("figure"))
        .join(star.stations, "station_id", "left_semi")
    )


def compute_seasonal_index(star: StarSchema) -> DataFrame:
    """Compute each calendar month's ratio to the station's monthly mean, over complete years."""
    months_in_year = F.count("*").over(Window.partitionBy("station_id", "year"))
    station_total = F.sum("passengers").over(Window.partitionBy("station_id"))
    return (
        get_monthly_ridership(star)
        .repartition("station_id")
        .withColumn("months", months_in_year)
        .filter(F.col("months") == len(MONTHS))
        .groupBy("station_id", "month")
        .agg(F.count("*").alias("complete_years"), F.sum("figure").alias("passengers"))
        .withColumn(
            "seasonal_index", F.col("passengers") * float(len(MONTHS)) / station_total
        )
    )


def build_seasonal_profiles(star: StarSchema, year: int) -> DataFrame:
    """Return monthly shares and the peak month for stations with all twelve months of ``year``."""
    monthly_aggs_sql = ", ".join(
        f"max(figure) FILTER (WHERE month = {month})" for month in MONTHS
    )
    return (
        get_monthly_ridership(star, F.col("year") == year)
        .groupBy("station_id")
        .agg(
            F.expr(f"array({monthly_aggs_sql}) AS figures"),
            F.expr("sum(figure) AS total"),
            F.expr("count(*) AS months"),
        )
        .filter(F.col("months") == len(MONTHS))
        .selectExpr(
            "station_id",
            "cast(array_position(figures, array_max(figures)) AS int) AS peak_month",
            "transform(figures, figure -> figure / total) AS profile",
        )
    )


def cluster_by_seasonality(
    star: StarSchema, year: int = 2021, num_groups: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stations by seasonal profile, independent of ridership volume.

    K-means can converge to a local optimum with two patterns in one cluster. To mitigate this, fit
    several times as many clusters as requested, then merge the centroids using Ward's criterion.
    """
    profiles = checkpoint_frame(build_seasonal_profiles(star, year))
    if profiles.isEmpty():
        return profiles.selectExpr("station_id", "peak_month", "0 AS cluster_id")
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_groups * _FINE_CLUSTERS_PER_GROUP, seed=seed, solver="row"
    ).fit(features)
    cluster_to_group = merge_clusters(
        model.clusterCenters(), model.summary.clusterSizes, num_groups
    )
    return model.transform(features).select(
        "station_id",
        "peak_month",
        F.get(F.lit(cluster_to_group), "prediction").alias("cluster_id"),
    )


def merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], num_groups: int
) -> list[int]:
    """Merge clusters using Ward's criterion and return the group id of each input cluster."""
    groups = [[index] for index in range(len(centroids)) if sizes[index]]

    def compute_sse(indexes: list[int]) -> float:
        points = np.array(centroids)[indexes]
        weights = np.array(sizes)[indexes]
        deviations = points - np.average(points, axis=0, weights=weights)
        return weights @ (deviations**2).sum(axis=1)

    while len(groups) > num_groups:
        target_group, source_group = min(
            combinations(groups, 2),
            key=lambda pair: compute_sse(pair[0] + pair[1])
            - compute_sse(pair[0])
            - compute_sse(pair[1]),
        )
        groups.remove(source_group)
        target_group.extend(source_group)
    cluster_to_group = {
        index: group_id for group_id, indexes in enumerate(groups) for index in indexes
    }
    return [cluster_to_group.get(index, 0) for index in range(len(centroids))]
