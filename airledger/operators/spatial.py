"""Spatial analysis of cities: proximity joins, clustering and imputation from neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date, when

from airledger.functions.categories import population_or_zero
from airledger.functions.geo import has_valid_coordinates, position
from airledger.functions.numeric import within
from airledger.operators.star import join_city_dimension
from airledger.scaling.components import with_connected_component
from airledger.scaling.proximity import clique, find_clique_edges, join_within_distance
from airledger.scaling.ranking import first_row_per_key
from airledger.scaling.skew import with_group_aggregates
from airledger.settings import Settings
from airledger.sources.scratch import materialize


def nearby_cities(cities: DataFrame, settings: Settings) -> DataFrame:
    """Find city pairs within one cell width. Where ``same_cell`` is false, a shared cell may need declaring."""
    located_cities = (
        _with_spatial_position(cities)
        .filter("position IS NOT NULL")
        .select("city_id", "aqi_grid", "position")
    )
    cities_a, cities_b = (
        located_cities.toDF(f"city_{side}", f"cell_{side}", f"position_{side}")
        for side in "ab"
    )
    return (
        join_within_distance(cities_a, cities_b, settings.cell_km)
        .filter("city_a < city_b")
        .selectExpr("city_a", "city_b", "distance_km", "cell_a = cell_b AS same_cell")
    )


def find_proximity_clusters(cities: DataFrame, settings: Settings) -> DataFrame:
    """Cluster cities into built-up areas: connected components with edges no longer than one cell width."""
    points = _with_graph_node(
        _with_spatial_position(cities).withColumn("step", lit(0)), settings.cell_km
    )
    members = with_connected_component(
        points, "node", _build_node_edges(points, settings.cell_km, max_steps=0)
    )
    return with_group_aggregates(
        materialize(members.select("city_id", "population", "component")),
        ["component"],
        expr("min(city_id) AS cluster_id"),
        expr("count(*) AS cluster_cities"),
        F.sum(population_or_zero()).alias("cluster_population"),
    ).drop("component", "population")


def find_regional_episodes(
    facts: DataFrame, cities: DataFrame, settings: Settings, aqi_threshold: float = 150
) -> DataFrame:
    """Group city-days above ``aqi_threshold`` into episodes, linking neighbours on the same or adjacent dates."""
    exceedance_hours = facts.filter(col("us_aqi") > aqi_threshold)
    exceedance_days = exceedance_hours.groupBy("city_id", "date_key").agg(
        F.max("us_aqi").alias("peak")
    )
    city_days = join_city_dimension(
        exceedance_days, _with_spatial_position(cities), "position"
    ).withColumn("step", unix_date("date_key"))
    points = materialize(_with_graph_node(city_days, settings.neighbour_km))

    # A city without coordinates has no neighbours, but its own consecutive exceedance days are still linked.
    unlocated_points = points.filter("position IS NULL")
    previous_day = unlocated_points.selectExpr(
        "city_id", "step + 1 AS step", "node AS before"
    )
    same_city_edges = unlocated_points.join(previous_day, ["city_id", "step"]).select(
        "before", "node"
    )
    edges = _build_node_edges(points, settings.neighbour_km, max_steps=1).union(
        same_city_edges
    )

    return (
        with_connected_component(points, "node", edges)
        .groupBy("component")
        .agg(
            expr("min(date_key) AS first_date"),
            expr("min(struct(date_key, city_id)).city_id AS first_city"),
            expr("max(date_key) AS last_date"),
            expr("count(DISTINCT city_id) AS cities"),
            expr("count(*) AS city_days"),
            expr("max(peak) AS peak_aqi"),
        )
        .drop("component")
    )


def impute_from_neighbours(
    facts: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Impute missing PM2.5 values from nearby cells in the same hour, weighted by inverse squared distance.

    Only the nearest city in each cell is used as a donor. Both sides of the join are deduplicated by position,
    so co-located cities do not cause join fan-out.
    """
    hourly = materialize(facts.select("city_id", "observed_at", "pm2_5"))
    enriched = join_city_dimension(
        hourly, _with_spatial_position(cities), "aqi_grid", "position"
    )
    missing_readings = enriched.filter("pm2_5 IS NULL").selectExpr(
        "city_id", "observed_at", "position AS position_a"
    )
    site_hour_key = ["observed_at", "position_a"]

    valid_readings = enriched.filter(within("pm2_5", settings.pm2_5_range)).filter(
        "position IS NOT NULL"
    )
    donors = first_row_per_key(
        valid_readings, ["observed_at", "aqi_grid", "position"], ["city_id"]
    )
    nearby_donors = join_within_distance(
        missing_readings.select(*site_hour_key).dropna().distinct(),
        donors.withColumnRenamed("position", "position_b"),
        settings.neighbour_km,
        on=["observed_at"],
    )
    estimates = (
        first_row_per_key(
            nearby_donors, [*site_hour_key, "aqi_grid"], ["distance_km", "city_id"]
        )
        .withColumn("weight", expr("1 / pow(greatest(distance_km, 1D), 2)"))
        .groupBy(*site_hour_key)
        .agg(
            expr("count(*) AS donors"),
            expr("sum(weight * pm2_5) / sum(weight) AS estimate"),
        )
    )
    return missing_readings.join(estimates, site_hour_key, "left").selectExpr(
        "city_id", "observed_at", "coalesce(donors, 0) AS donors", "estimate"
    )


def _with_spatial_position(cities: DataFrame) -> DataFrame:
    return cities.withColumn("position", when(has_valid_coordinates(), position()))


def _with_graph_node(points: DataFrame, radius_km: float) -> DataFrame:
    """Add each point's graph node: its clique, or a singleton node if it has no position."""
    node = expr("struct(clique, if(position IS NULL, city_id, '') AS alone)")
    return points.withColumn("clique", clique(radius_km)).withColumn("node", node)


def _build_node_edges(points: DataFrame, radius_km: float, max_steps: int) -> DataFrame:
    edges = find_clique_edges(
        points.filter("position IS NOT NULL"), radius_km, max_steps
    )
    return edges.selectExpr(
        *(f"struct({side} AS clique, '' AS alone) AS {side}" for side in "ab")
    )
