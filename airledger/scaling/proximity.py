"""Distance joins and distance-based clustering using a 3D grid index."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from airledger.functions.geo import chord_km, distance_km
from airledger.scaling.skew import salted_join
from airledger.sources.scratch import materialize

# Safety margin for floating-point error at cube boundaries.
_MARGIN = 1 + 1e-9


def join_within_distance(
    left: DataFrame, right: DataFrame, max_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose ``position_a`` (left) and ``position_b`` (right) are at most ``max_km`` apart.

    Adds ``distance_km``; ``on`` lists additional equi-join keys. Grid cubes are as wide as the search sphere, so
    each left row probes eight cubes. Only right rows in a probed cube are materialized and joined.
    """
    radius = chord_km(max_km) * _MARGIN
    probes = _with_offsets(left, 0, 1).withColumn(
        "_cube",
        array(
            *(
                expr(f"floor((position_a.{a} - {radius}D) / {2 * radius}D) + _d{a}")
                for a in "xyz"
            )
        ),
    )
    targets = right.withColumn(
        "_cube", array(*(expr(f"floor(position_b.{a} / {2 * radius}D)") for a in "xyz"))
    )
    probes = materialize(probes.select(*left.columns, "_cube"))
    keys = [*on, "_cube"]
    return (
        salted_join(
            probes,
            materialize(
                targets.join(probes.select(keys).distinct(), keys, "left_semi")
            ),
            keys,
        )
        .withColumn("distance_km", distance_km("position_a", "position_b"))
        .filter(col("distance_km") <= max_km)
        .drop("_cube")
    )


def clique(max_km: float) -> Column:
    """Return a row's grid cube and ``step``, with cubes sized so any two positions in one are within ``max_km``."""
    cube_size = chord_km(max_km) / math.sqrt(3) / _MARGIN
    return struct(
        *(expr(f"floor(position.{a} / {cube_size}D) AS {a}") for a in "xyz"), "step"
    )


def find_clique_edges(
    points: DataFrame, max_km: float, max_steps: int = 0
) -> DataFrame:
    """Return the pairs of ``clique`` values that have points at most ``max_km`` and ``max_steps`` apart.

    Clustering needs only one matching pair of points per pair of cubes. Most cube pairs are confirmed by one
    sample point from each cube, or pruned by their bounding boxes. For the rest, only points within ``max_km``
    of the other cube's bounding box are compared.
    """
    positions = points.select("clique", "position").distinct()
    low, high = (
        struct(*(agg_fn(f"position.{a}").alias(a) for a in "xyz"))
        for agg_fn in (F.min, F.max)
    )
    cubes = positions.groupBy("clique").agg(
        low.alias("low"), high.alias("high"), F.min("position").alias("sample")
    )

    neighbour_key = expr(
        "struct(a.x + _dx AS x, a.y + _dy AS y, a.z + _dz AS z, a.step + _steps AS step)"
    )
    candidates = materialize(
        _with_offsets(cubes.toDF("a", "low_a", "high_a", "sample_a"), -2, 2)
        .withColumn("_steps", expr(f"explode(sequence({-max_steps}, {max_steps}))"))
        .withColumn("b", neighbour_key)
        .filter("a < b")
        .join(cubes.toDF("b", "low_b", "high_b", "sample_b"), "b")
        .filter(_boxes_within_distance("low_a", "high_a", "low_b", "high_b", max_km))
        .withColumn("sure", distance_km("sample_a", "sample_b") <= max_km)
        .select("a", "b", "low_a", "high_a", "low_b", "high_b", "sure")
    )
    confirmed = candidates.filter("sure").select("a", "b")
    unresolved = candidates.filter("NOT sure")

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        return (
            unresolved.join(positions.toDF(side, "position"), side)
            .filter(
                _boxes_within_distance(
                    "position",
                    "position",
                    f"low_{other_side}",
                    f"high_{other_side}",
                    max_km,
                )
            )
            .selectExpr("a", "b", f"position AS position_{side}")
        )

    point_pairs = salted_join(
        get_candidate_points("a", "b"), get_candidate_points("b", "a"), ["a", "b"]
    )
    return confirmed.union(
        point_pairs.filter(distance_km("position_a", "position_b") <= max_km).select(
            "a", "b"
        )
    )


def _with_offsets(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    for axis in "xyz":
        df = df.withColumn(
            f"_d{axis}", expr(f"explode(sequence({min_offset}, {max_offset}))")
        )
    return df


def _boxes_within_distance(
    low_a: str, high_a: str, low_b: str, high_b: str, max_km: float
) -> Column:
    squared_gaps = (
        f"pow(greatest({low_a}.{a} - {high_b}.{a}, {low_b}.{a} - {high_a}.{a}, 0D), 2)"
        for a in "xyz"
    )
    return expr(f"sqrt({' + '.join(squared_gaps)})") <= chord_km(max_km) * _MARGIN
