"""Reports on line and service coverage across stations.

A link is a row in the station-line bridge table; it is current if it has no end date. Links may be
duplicated, expired or orphaned, so each report states which ones it includes. Distinct counts use
two-stage aggregation, by pair and then by line or station, to spread a hot line across all tasks.
Name lists are sorted by code point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.numbers import percentage
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import count_matches
from railhouse.sources.tables import StarSchema

IS_CURRENT = "effective_to IS NULL"
LIST_SEPARATOR = ", "

# Maps station flag columns to service display names.
SERVICE_LABELS = {
    "has_london_underground": "London Underground",
    "has_elizabeth_line": "Elizabeth Line",
    "has_overground": "London Overground",
    "has_dlr": "DLR",
    "has_night_tube": "Night Tube",
}


def get_valid_links(star: StarSchema) -> DataFrame:
    """Enrich links with the line and station attributes used in reports, dropping orphans."""
    lines_df = star.lines.select("line_id", "line_name", "line_color")
    stations_df = star.stations.select(
        "station_id", "station_name", "network_id", "has_night_tube"
    )
    return skew_join(
        skew_join(star.station_lines, stations_df, "station_id"), lines_df, "line_id"
    )


def station_summary(star: StarSchema) -> DataFrame:
    """Return each station with its network, service flags and current lines."""
    networks_df = star.networks.select("network_id", "network_name", "network_type")
    return (
        _with_current_lines(star.stations, star)
        .join(networks_df, "network_id", "left")
        .select(
            "station_id",
            "station_name",
            "nlc_code",
            "network_name",
            "network_type",
            *SERVICE_LABELS,
            "is_active",
            "number_of_lines",
            "lines_served",
        )
    )


def interchange_hubs(star: StarSchema, min_lines: int = 3) -> DataFrame:
    """Return stations with at least ``min_lines`` current lines, ignoring the interchange flag."""
    return (
        _with_current_lines(star.stations, star)
        .filter(F.col("number_of_lines") >= min_lines)
        .select("station_id", "station_name", "number_of_lines", "lines_served")
    )


def night_stations(star: StarSchema) -> DataFrame:
    """Return night-service stations with their other service flags and current lines."""
    other_flags = [flag for flag in SERVICE_LABELS if flag != "has_night_tube"]
    return _with_current_lines(star.stations.filter("has_night_tube"), star).select(
        "station_id", "station_name", *other_flags, "number_of_lines", "lines_served"
    )


def _with_current_lines(stations_df: DataFrame, star: StarSchema) -> DataFrame:
    """Add the count of current line ids, including orphans, and the list of matched line names."""
    line_names = F.sort_array(F.collect_set("line_name"))
    lines_served_df = (
        star.station_lines.filter(f"{IS_CURRENT} AND line_id IS NOT NULL")
        .select("station_id", "line_id")
        .distinct()
        .join(star.lines.select("line_id", "line_name"), "line_id", "left")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("number_of_lines"),
            F.when(
                F.size(line_names) > 0, F.array_join(line_names, LIST_SEPARATOR)
            ).alias("lines_served"),
        )
    )
    return stations_df.join(lines_served_df, "station_id", "left").fillna(
        {"number_of_lines": 0}
    )


def line_stats(star: StarSchema) -> DataFrame:
    """Count distinct station ids by category for each line, including orphans and empty lines."""
    night_stations_df = star.stations.filter("has_night_tube").select(
        "station_id", "has_night_tube"
    )
    links_df = skew_join(
        star.station_lines.dropna(subset="station_id"),
        night_stations_df,
        "station_id",
        "left",
    )
    return star.lines.join(
        _count_stations_by_line(links_df, "line_id"), "line_id", "left"
    ).selectExpr(
        "line_name",
        "line_color",
        "coalesce(stations, 0) AS number_of_stations",
        "coalesce(night_stations, 0) AS night_tube_stations",
        "coalesce(interchanges, 0) AS interchange_stations",
    )


def summarize_line_service(star: StarSchema) -> DataFrame:
    """Summarize stations, interchanges and night coverage per line.

    Includes all valid links, whether current or expired.
    """
    return _count_stations_by_line(
        get_valid_links(star), "line_id", "line_name", "line_color"
    ).select(
        "line_name",
        "line_color",
        F.col("stations").alias("total_stations"),
        F.col("interchanges").alias("interchange_count"),
        F.col("night_stations").alias("night_tube_count"),
        percentage("night_stations", "stations").alias("night_tube_coverage_pct"),
    )


def night_coverage(star: StarSchema) -> DataFrame:
    """Return each line's night-service coverage percentage, by distinct station and by link.

    Both use the distinct station count as the denominator, so duplicate links can push
    ``row_coverage_pct`` above 100.
    """
    return _count_stations_by_line(get_valid_links(star), "line_name").select(
        "line_name",
        F.col("stations").alias("total_stations"),
        F.col("night_stations").alias("night_tube_stations"),
        F.col("night_links").alias("night_tube_rows"),
        percentage("night_stations", "stations").alias("coverage_pct"),
        percentage("night_links", "stations").alias("row_coverage_pct"),
    )


def _count_stations_by_line(links_df: DataFrame, *line_keys: str) -> DataFrame:
    """Compute distinct counts per line by pre-aggregating per station; null flags count as false."""
    return (
        links_df.groupBy(*line_keys, "station_id")
        .agg(
            F.expr("count_if(has_night_tube) AS night_links"),
            F.expr("bool_or(is_interchange) AS is_interchange"),
        )
        .groupBy(*line_keys)
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("count_if(is_interchange) AS interchanges"),
            F.expr("count_if(night_links > 0) AS night_stations"),
            F.expr("sum(night_links) AS night_links"),
        )
    )


def line_coverage(star: StarSchema) -> DataFrame:
    """Count links and distinct station ids, including orphans, for each line that has links."""
    counts_df = star.station_lines.groupBy("line_id").agg(
        F.count("station_id").alias("number_of_stations"),
        F.count_distinct("station_id").alias("unique_stations"),
    )
    return counts_df.join(star.lines, "line_id").select(
        "line_name", "line_color", "number_of_stations", "unique_stations"
    )


def stations_per_line(star: StarSchema) -> DataFrame:
    """Count distinct station ids for each line that has links."""
    return line_coverage(star).selectExpr(
        "line_name", "line_color", "unique_stations AS station_count"
    )


def list_stations_by_line(star: StarSchema) -> DataFrame:
    """Return each line's current station count and station names, with one entry per link."""
    return _aggregate_member_names(
        get_valid_links(star).filter(IS_CURRENT),
        "line_name",
        "station_id",
        "station_name",
    ).toDF("line_name", "station_count", "stations")


def list_lines_by_interchange(star: StarSchema) -> DataFrame:
    """Return the line count and line names per interchange name, with one entry per link."""
    return _aggregate_member_names(
        get_valid_links(star).filter("is_interchange"),
        "station_name",
        "line_id",
        "line_name",
    ).toDF("station_name", "number_of_lines", "line_names")


def _aggregate_member_names(
    links_df: DataFrame, group_key: str, id_col: str, name_col: str
) -> DataFrame:
    """Return each group's distinct member count and sorted member names, with one entry per link.

    Duplicate links are reduced to counts before ``collect_list``, so a task buffers each member
    only once and its memory use is bounded by the output size.
    """

    def repeat_name(member: Column) -> Column:
        return F.repeat(
            F.concat(F.lit(LIST_SEPARATOR), member[name_col]), member["links"]
        )

    members = F.sort_array(F.collect_list(F.struct(name_col, "links")))
    joined_names = F.array_join(F.transform(members, repeat_name), "")
    return (
        links_df.groupBy(group_key, id_col, name_col)
        .agg(F.count("*").cast("int").alias("links"))
        .groupBy(group_key)
        .agg(F.count("*"), F.substr(joined_names, F.lit(len(LIST_SEPARATOR) + 1)))
    )


def major_interchanges(star: StarSchema, min_lines: int = 3, n: int = 20) -> DataFrame:
    """Return the top ``n`` station names by distinct interchange line ids, including orphans."""
    return (
        star.station_lines.filter("is_interchange")
        .join(star.stations.select("station_id", "station_name"), "station_id")
        .groupBy("station_name")
        .agg(F.count_distinct("line_id").alias("number_of_lines"))
        .filter(F.col("number_of_lines") >= min_lines)
        .orderBy(F.desc("number_of_lines"), "station_name")
        .limit(n)
    )


def service_distribution(star: StarSchema) -> DataFrame:
    """Count stations for each of the five services. A station may count towards several."""
    service_conditions = {
        (label,): F.col(flag) for flag, label in SERVICE_LABELS.items()
    }
    return count_matches(
        star.stations, service_conditions, ["service_type", "station_count"]
    )


def stations_on_line(star: StarSchema, line_name: str) -> DataFrame:
    """Return the station name for each link on a line, including expired and duplicate links."""
    return (
        _get_line_links(star, line_name)
        .join(star.stations, "station_id")
        .select("station_name")
    )


def stations_served_by(star: StarSchema, line_name: str) -> DataFrame:
    """Return one full dimension row per station that the line serves or has served."""
    station_ids_df = _get_line_links(star, line_name).select("station_id").distinct()
    return star.stations.join(station_ids_df, "station_id", "left_semi")


def _get_line_links(star: StarSchema, line_name: str) -> DataFrame:
    line_df = star.lines.filter(F.col("line_name") == line_name)
    return star.station_lines.join(line_df, "line_id", "left_semi")


def network_line_counts(star: StarSchema) -> DataFrame:
    """Count valid links per network and line; stations without a network are grouped under null."""
    return (
        get_valid_links(star)
        .groupBy("network_id", "line_name")
        .count()
        .join(star.networks.select("network_id", "network_name"), "network_id", "left")
        .groupBy("network_name", "line_name")
        .agg(F.sum("count").alias("station_count"))
    )
