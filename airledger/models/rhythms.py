"""K-means clustering of cities by their normalised daily PM2.5 profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    expr,
    size,
    struct,
    when,
)

from airledger.functions.numeric import round_scaled
from airledger.settings import Settings
from airledger.sources.scratch import materialize

HOURS = 24

# Clustering has converged once at most this fraction of cities would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

# Distances between profiles below this tolerance are floating-point noise.
DISTANCE_TOLERANCE = 1e-9

Centroids = dict[int, list[float]]


def normalised_daily_profiles(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return the mean-normalised hourly profile and ``peak_hour`` of each city with data for all local hours."""
    hourly = (
        facts.filter(
            (col("pm2_5") > settings.pm2_5_range[0])
            & (col("pm2_5") <= settings.pm2_5_range[1])
        )
        .groupBy("city_id", expr("hour_of_day_local AS hour"))
        .agg(avg("pm2_5").alias("mean"))
    )
    return (
        hourly.withColumn("depth", -round_scaled(col("mean"), 6))
        .groupBy("city_id")
        .agg(
            expr("min(struct(depth, hour)).hour AS peak_hour"),
            expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            expr("avg(mean) AS average"),
        )
        .filter(size("means") == HOURS)
        .selectExpr(
            "city_id", "peak_hour", "transform(means, mean -> mean / average) AS shape"
        )
    )


def profile_clusters(
    facts: DataFrame, settings: Settings, num_clusters: int = 4
) -> DataFrame:
    """Run k-means on ``normalised_daily_profiles`` and return each city's cluster and ``distance`` to its centroid.

    Clusters are initialised by bucketing cities on peak hour, so no random seed is needed. Every iteration reduces
    within-cluster variance, so the loop terminates with a result at least as good as the initial assignment.
    """
    profiles = materialize(normalised_daily_profiles(facts, settings))
    assignment = expr(f"peak_hour * {num_clusters} div {HOURS}")
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    if not centroids:
        return profiles.selectExpr(
            "city_id", "peak_hour", "0L AS cluster_no", "0D AS distance"
        )

    while True:
        seeds = centroids | _seed_for_empty_cluster(profiles, centroids, num_clusters)
        new_assignment = _nearest_centroid(seeds)["cluster_no"]
        new_centroids, reassigned_fraction = _update_centroids(
            profiles, new_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(new_centroids) <= len(
            centroids
        ):
            break
        assignment, centroids = new_assignment, new_centroids

    distances = (
        when(col("cluster_no") == cluster_no, _distance_to_centroid(centroid))
        for cluster_no, centroid in centroids.items()
    )
    return (
        profiles.withColumn("cluster_no", assignment)
        .withColumn("distance", coalesce(*distances))
        .drop("shape")
    )


def _update_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each cluster and the fraction of cities that were reassigned."""
    cluster_stats = (
        profiles.select(
            "shape",
            assignment.alias("cluster_no"),
            previous_assignment.alias("previous"),
        )
        .groupBy("cluster_no")
        .agg(
            expr(
                f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS))}) AS centre"
            ),
            expr("count(*) AS cities"),
            expr("count_if(cluster_no != previous) AS moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.cities for row in cluster_stats), 1
    )
    return {row.cluster_no: row.centre for row in cluster_stats}, reassigned_fraction


def _seed_for_empty_cluster(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Seed the first empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = [
        cluster_no for cluster_no in range(num_clusters) if cluster_no not in centroids
    ]
    if not empty_clusters:
        return {}
    farthest = (
        profiles.withColumn("distance", _nearest_centroid(centroids)["distance"])
        .orderBy(desc("distance"), "city_id")
        .first()
    )
    return (
        {empty_clusters[0]: farthest.shape}
        if farthest.distance > DISTANCE_TOLERANCE
        else {}
    )


def _distance_to_centroid(centroid: list[float]) -> Column:
    diffs_sql = f"zip_with(shape, array({', '.join(f'{value!r}D' for value in centroid)}), (a, b) -> a - b)"
    return expr(f"sqrt(aggregate({diffs_sql}, 0D, (total, gap) -> total + gap * gap))")


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        struct(
            _distance_to_centroid(centroid).alias("distance"),
            expr(f"{cluster_no}L AS cluster_no"),
        )
        for cluster_no, centroid in centroids.items()
    )
    return array_min(array(*candidates))
