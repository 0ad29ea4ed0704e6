"""Detect cities that report duplicate measurements without declaring a shared grid cell."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.scaling.components import with_connected_component
from airledger.scaling.matching import SeriesIndex
from airledger.scaling.skew import with_group_aggregates
from airledger.sources.scratch import materialize

COMPARED_MEASURES = ("pm2_5", "us_aqi")


def find_identical_pairs(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Find city pairs in different cells whose PM2.5 and AQI match on every shared hour (null-safe equality)."""
    index = SeriesIndex(facts, cities, COMPARED_MEASURES)
    return index.city_pairs(index.identical()).drop("equal_hours")


def count_identical_pairs(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return a single-row count of ``find_identical_pairs``, computed from group sizes without enumerating pairs."""
    index = SeriesIndex(facts, cities, COMPARED_MEASURES)
    endpoint_counts = reduce(
        DataFrame.union,
        (
            _count_pair_endpoints(pairs, members)
            for pairs, members in index.identical_in_bulk()
        ),
    )
    return endpoint_counts.selectExpr("coalesce(sum(ends), 0) div 2 AS pairs")


def _count_pair_endpoints(pairs: DataFrame, members: DataFrame) -> DataFrame:
    cell_counts = members.groupBy("series", "aqi_grid").count()
    pairs_with_counts = (
        pairs.join(
            members.groupBy("series").count().toDF("series_b", "in_b"), "series_b"
        )
        .join(cell_counts.toDF("series_a", "aqi_grid", "in_cell_a"), "series_a")
        .join(
            cell_counts.toDF("series_b", "aqi_grid", "in_cell_b"),
            ["series_b", "aqi_grid"],
            "left",
        )
    )
    # Pairs within a series are counted from both endpoints, so cross-series pairs are doubled to match.
    return pairs_with_counts.selectExpr(
        "in_cell_a * (in_b - coalesce(in_cell_b, 0)) * if(series_a = series_b, 1, 2) AS ends"
    )


def propose_cells(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Group declared cells transitively wherever their cities report identical series.

    The graph's nodes are cells and series rather than cities. Only series that match across cells are included.
    """
    index = SeriesIndex(facts, cities, COMPARED_MEASURES)
    identical_series = materialize(
        index.identical_links().select("series_a", "series_b")
    )
    linked_members = index.members.join(
        identical_series.selectExpr("explode(array(*)) AS series"),
        "series",
        "left_semi",
    )
    edges = identical_series.selectExpr(
        "'series ' || series_a", "'series ' || series_b"
    ).union(linked_members.selectExpr("'series ' || series", "'cell ' || aqi_grid"))
    nodes = cities.selectExpr("city_id", "aqi_grid", "'cell ' || aqi_grid AS node")
    members = materialize(with_connected_component(nodes, "node", edges))
    return with_group_aggregates(
        members,
        ["component"],
        expr("min(city_id) AS group_id"),
        expr("count(*) AS group_cities"),
        expr("count(DISTINCT aqi_grid) AS group_cells"),
    ).drop("component", "node")


def find_near_duplicates(
    facts: DataFrame, cities: DataFrame, min_hours: int = 48, min_percent: int = 80
) -> DataFrame:
    """Find city pairs in different cells whose PM2.5 matches on most hours where both have a value.

    Reported counts are exact, and every qualifying pair of two sparse series is found. Other pairs are missed only
    if they match on none of the many hour triples probed for either city. Recall does not depend on the number
    or similarity of other cities.
    """
    index = SeriesIndex(facts.filter("pm2_5 IS NOT NULL"), cities, ["pm2_5"])
    similar_pairs = index.agreeing_somewhere(min_hours * min_percent // 100).filter(
        f"shared_hours >= {min_hours} AND 100 * equal_hours >= {min_percent} * shared_hours"
    )
    return index.city_pairs(similar_pairs).drop("cell_a", "cell_b")
