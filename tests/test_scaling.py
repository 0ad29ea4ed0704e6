"""Check the distributed algorithms against brute-force implementations on random synthetic data."""

import math
import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from airledger.operators import gaps, guidelines, spatial, twins, versions
from airledger.quality import feed_faults
from airledger.scaling import skew
from airledger.scaling.components import with_connected_component
from airledger.scaling.matching import SeriesIndex
from airledger.scaling.ranking import with_global_row_number
from airledger.scaling.series import find_hourly_runs, with_sequence_columns
from airledger.session import create_small_dataframe
from tests import awkward
from tests.building import (
    SETTINGS,
    ago,
    cities,
    city,
    facts,
    reading,
    collect_sorted_rows,
    series,
    make_typed_readings,
)
from tests.comparing import assert_tables_equal


@pytest.fixture(params=[False, True], ids=["plain", "crowded"])
def crowding(request, monkeypatch):
    """Run a test twice: with the default skew threshold, then with one low enough to trigger skew handling."""
    if request.param:
        monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_global_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = with_global_row_number(spark.range(500).repartition(3), [desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(numbered_df) == [
        (row_number, 500 - row_number) for row_number in range(1, 501)
    ]
    assert with_global_row_number(spark.range(0), ["id"]).isEmpty()


def test_sequence_columns_match_with_and_without_time_blocks(spark):
    rng = random.Random(2)
    rows = [
        (key, ago(t / 2), rng.choice([None, t]))
        for key in "ab"
        for t in rng.sample(range(200), 60)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time timestamp_ntz, value int"
    )
    expected_df, blockwise_df = (
        with_sequence_columns(df, ["key"], "time", ["value"], hours)
        for hours in (None, 3)
    )
    assert sorted(map(str, blockwise_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize("block_hours", [1, 5, 1000])
def test_hourly_runs_are_independent_of_block_size(spark, block_hours):
    rows = series("a", ago(40), [1.0] * 7 + [None] + [1.0] * 3 + [2.0] * 4) + series(
        "a", ago(24), [2.0] * 9
    )
    rows += [reading("a", ago(19.5), pm2_5=2.0)]
    runs_df = find_hourly_runs(
        facts(spark, rows), col("pm2_5"), "pm2_5", 4, block_hours
    )
    assert collect_sorted_rows(
        runs_df, "first_hour", "run_hours", "total", "peak_at"
    ) == [
        (ago(40), 7, 7.0, ago(40)),
        (ago(29), 4, 8.0, ago(29)),
        (ago(24), 5, 10.0, ago(24)),
        (ago(19), 4, 8.0, ago(19)),
    ]


@pytest.mark.parametrize(
    "operator", [versions.reading_history, versions.revision_summary]
)
def test_skew_handling_preserves_version_history(spark, monkeypatch, operator):
    hot_key_rows = [
        reading("hot", ago(5), ago(minute / 60), pm2_5=float(minute // 100 % 2))
        for minute in range(0, 900, 7)
    ]
    readings_df = make_typed_readings(spark, awkward.readings() + hot_key_rows)
    expected_df = operator(readings_df)
    monkeypatch.setattr(versions, "MAX_ROWS_PER_CITY_HOUR", 3)
    assert_tables_equal(operator(readings_df), expected_df, 1e-9)


def test_skew_joins_match_regular_joins(spark, crowding):
    left_df, right_df = (
        spark.range(30).selectExpr("least(id % 10, 3) AS key", f"id % 4 AS {side}")
        for side in "ab"
    )
    assert collect_sorted_rows(
        skew.salted_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))
    cross_group_df = skew.join_across_groups(
        left_df, right_df, "key", "b", expr("a != b")
    )
    assert collect_sorted_rows(cross_group_df, "key", "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key").filter("a != b")
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(300, 350)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(45)]
    components_df = with_connected_component(
        spark.range(520),
        "id",
        create_small_dataframe(spark, edges, "a bigint, b bigint"),
    )
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert {
        node: min(group) for group in members.values() for node in group
    } == find_connected_components(range(520), edges)


def test_nearby_cities_and_clusters_match_brute_force_including_pole_and_antimeridian(
    spark, crowding
):
    rng = random.Random(4)
    coords = [(rng.uniform(30, 31), rng.uniform(31, 32)) for _ in range(40)]
    coords += [
        (lat + rng.uniform(0, 0.03), lon + rng.uniform(0, 0.03))
        for lat, lon in coords
        for _ in range(3)
    ]
    coords += [
        (rng.uniform(-0.2, 0.2), rng.choice([-1, 1]) * rng.uniform(179.8, 180))
        for _ in range(20)
    ]
    coords += [
        (rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(20)
    ] + coords[:5]
    city_coords = {f"c{i:03}": point for i, point in enumerate(coords)}
    expected_pairs = [
        (a, b)
        for a, b in combinations(city_coords, 2)
        if haversine(city_coords[a], city_coords[b]) <= 11
    ]
    cities_df = cities(
        spark,
        "nowhere",
        *(
            city(city_id, lat=lat, lon=lon)
            for city_id, (lat, lon) in city_coords.items()
        ),
    )

    assert (
        collect_sorted_rows(
            spatial.nearby_cities(cities_df, SETTINGS), "city_a", "city_b"
        )
        == expected_pairs
    )
    clusters_df = spatial.find_proximity_clusters(cities_df, SETTINGS)
    assert dict(
        collect_sorted_rows(clusters_df, "city_id", "cluster_id")
    ) == find_connected_components([*city_coords, "nowhere"], expected_pairs)


def test_duplicate_detection_matches_brute_force_on_series_with_gaps(spark, crowding):
    rng = random.Random(5)
    signals = [
        {h: (rng.choice([None, 1.0, 2.0]), rng.choice([None, 1.0])) for h in range(40)}
        for _ in range(4)
    ]
    histories = {}
    for i in range(40):
        signal, start, density = (
            rng.choice(signals),
            rng.randrange(35),
            rng.choice([0.3, 0.8, 1.0]),
        )
        observed_hours = [
            h
            for h in range(start, min(40, start + rng.randrange(1, 30)))
            if rng.random() < density
        ]
        histories[f"c{i:02}"] = {h: signal[h] for h in observed_hours}
    histories.update({f"copy{i}": histories[f"c0{i % 3}"] for i in range(6)})
    grid_cells = {
        city_id: rng.choice([city_id, city_id, "x", "y"]) for city_id in histories
    }

    expected = []
    for a, b in combinations(sorted(histories), 2):
        shared_hours = histories[a].keys() & histories[b].keys()
        if (
            grid_cells[a] != grid_cells[b]
            and shared_hours
            and all(histories[a][h] == histories[b][h] for h in shared_hours)
        ):
            expected.append((a, b, grid_cells[a], grid_cells[b], len(shared_hours)))

    rows = [
        reading(city_id, ago(hour), pm2_5=pm2_5, us_aqi=us_aqi)
        for city_id, history in histories.items()
        for hour, (pm2_5, us_aqi) in history.items()
    ]
    inputs = facts(spark, rows), cities(
        spark, *(city(city_id, aqi_grid=cell) for city_id, cell in grid_cells.items())
    )
    assert collect_sorted_rows(twins.find_identical_pairs(*inputs)) == expected
    assert twins.count_identical_pairs(*inputs).first()[0] == len(expected)
    edges = [pair[:2] for pair in expected] + [
        (a, b) for a, b in combinations(grid_cells, 2) if grid_cells[a] == grid_cells[b]
    ]
    assert dict(
        collect_sorted_rows(twins.propose_cells(*inputs), "city_id", "group_id")
    ) == find_connected_components(grid_cells, edges)


def test_shared_outage_does_not_inflate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    histories = {f"c{i:02}": [None] * 12 + [float(i)] * 12 for i in range(60)}
    histories["twin"] = histories["c07"][:-1]
    rows = [
        row
        for city_id, values in histories.items()
        for row in series(city_id, ago(37), values)
    ]

    with patch.object(
        SeriesIndex, "_compared", autospec=True, side_effect=SeriesIndex._compared
    ) as compare_spy:
        pairs_df = twins.find_identical_pairs(
            facts(spark, rows), cities(spark, *histories)
        )
    assert collect_sorted_rows(pairs_df, "city_a", "city_b") == [("c07", "twin")]
    assert compare_spy.call_args.args[1].count() == 1


def test_grouping_duplicate_series_uses_bounded_comparisons_per_city(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    city_ids = [f"c{i:02}" for i in range(40)]
    rows = [
        row
        for length, city_id in enumerate(city_ids, 1)
        for row in series(city_id, ago(49), [None] * length)
    ]

    with patch.object(
        SeriesIndex, "_compared", autospec=True, side_effect=SeriesIndex._compared
    ) as compare_spy:
        groups_df = twins.propose_cells(facts(spark, rows), cities(spark, *city_ids))
    assert set(collect_sorted_rows(groups_df, "group_id", "group_cities")) == {
        ("c00", 40)
    }
    assert sum(call.args[1].count() for call in compare_spy.call_args_list) < 4 * len(
        city_ids
    )


def test_counting_identical_pairs_with_varying_coverage_uses_bounded_comparisons_per_city(
    spark,
):
    coverage_mask = np.random.default_rng(6).random((2000, 48)) > 0.08
    coverage_mask[:3, 6:] = coverage_mask[3:6, :30] = False
    city_ids = [f"c{i}" for i in range(len(coverage_mask))]
    grid_cells = np.minimum(np.arange(len(city_ids)), 1990)
    rows = [
        reading(city_ids[i], ago(int(hour)))
        for i, hour in zip(*np.nonzero(coverage_mask))
    ]
    rows += series("working", ago(47), [None] * 4 + [1.0] * 60)
    cities_df = cities(
        spark,
        "working",
        *(
            city(city_id, aqi_grid=f"cell {cell}")
            for city_id, cell in zip(city_ids, grid_cells)
        ),
    )

    with patch.object(
        SeriesIndex, "_compared", autospec=True, side_effect=SeriesIndex._compared
    ) as compare_spy:
        pair_count = twins.count_identical_pairs(facts(spark, rows), cities_df).first()[
            0
        ]
    assert (
        pair_count
        == np.count_nonzero(
            coverage_mask @ coverage_mask.T & (grid_cells[:, None] != grid_cells)
        )
        // 2
    )
    assert sum(call.args[1].count() for call in compare_spy.call_args_list) < 4 * len(
        city_ids
    )


def test_finds_near_duplicates_in_large_cluster_and_between_sparse_series(spark):
    rng = np.random.default_rng(7)
    cluster_values = np.where(
        rng.random((400, 96)) < 0.05, rng.random((400, 96)), np.arange(96.0)
    )
    rows = [
        row
        for i, values in enumerate(cluster_values)
        for row in series(f"c{i:03}", ago(99), values.tolist())
    ]
    intervals = {"whole": 1, "every other": 2, "every third": 3}
    for city_id, interval in intervals.items():
        rows += series(
            city_id,
            ago(400),
            [None if hour % interval else 500.0 + hour for hour in range(300)],
        )

    actual = collect_sorted_rows(
        twins.find_near_duplicates(
            facts(spark, rows), cities(spark, *{row[0] for row in rows})
        )
    )
    equal_hours = (cluster_values[:, None] == cluster_values).sum(axis=2)
    similar_pairs = zip(*np.nonzero(np.triu(equal_hours >= 77, 1)))
    expected = {
        (f"c{a:03}", f"c{b:03}", 96, equal_hours[a, b]) for a, b in similar_pairs
    }
    assert set(actual[:-3]) <= expected and len(actual[:-3]) >= 0.999 * len(expected)
    shared_hours = {
        ("every other", "every third"): 50,
        ("every other", "whole"): 150,
        ("every third", "whole"): 100,
    }
    expected_sparse = [(*pair, hours, hours) for pair, hours in shared_hours.items()]
    assert actual[-3:] == expected_sparse


@pytest.mark.parametrize("rows_per_slice", [200, 1], ids=["plain", "salted"])
def test_finds_near_duplicates_across_sampling_intervals(spark, rows_per_slice):
    feeds = {"every 2": (2, 0.0), "every 5": (5, 0.0), "unrelated": (5, 0.5)}
    rows = []
    for city_id, (interval, offset) in feeds.items():
        rows += series(
            city_id,
            ago(700),
            [None if hour % interval else hour + offset for hour in range(600)],
        )
    with patch("airledger.scaling.skew.ROWS_PER_SLICE", rows_per_slice):
        pairs_df = twins.find_near_duplicates(facts(spark, rows), cities(spark, *feeds))
    assert collect_sorted_rows(pairs_df) == [("every 2", "every 5", 60, 60)]


def test_median_and_mad_are_exact_on_large_input(spark):
    values = np.random.default_rng(8).lognormal(size=40_000)
    schema = "city_id string, observed_at timestamp_ntz, pm2_5 double"
    readings_df = create_small_dataframe(
        spark, [("a", ago(0), value) for value in values], schema
    )
    spike = feed_faults.detect_spikes(readings_df.repartition(3)).first()
    assert (spike.city_median, spike.city_mad) == (
        np.median(values),
        np.median(np.abs(values - np.median(values))),
    )


def test_fills_multi_decade_gap_with_hourly_rows(spark):
    filled_df = gaps.fill_gaps(
        facts(
            spark,
            [reading("a", ago(490_000), pm2_5=1.0), reading("a", ago(0), pm2_5=2.0)],
        )
    )
    counts_df = filled_df.selectExpr(
        "count(*)", "count(DISTINCT observed_at)", "count(pm2_5)"
    )
    assert collect_sorted_rows(counts_df) == [(490_001, 490_001, 2)]


def test_near_duplicates_require_minimum_overlap_and_match_ratio(spark):
    signal = [float(hour) for hour in range(60)]
    histories = {
        "origin": signal,
        "four fifths": [
            value + 100 * (hour % 5 == 0) for hour, value in enumerate(signal)
        ],
        "less": [value + 200 * (hour < 13) for hour, value in enumerate(signal)],
        "short": signal[:47] + [None] * 13,
    }
    rows = [
        row
        for city_id, values in histories.items()
        for row in series(city_id, ago(70), values)
    ]
    pairs_df = twins.find_near_duplicates(facts(spark, rows), cities(spark, *histories))
    assert collect_sorted_rows(pairs_df) == [("four fifths", "origin", 60, 48)]


@pytest.mark.parametrize("absurd", [3e7, 1e30, 9.97e36, 1e300])
def test_extreme_outlier_affects_rolling_mean_only_within_24_hour_window(spark, absurd):
    rows = series("a", ago(30), [absurd] + [15.0] * 24 + [15.1, 24e30])
    means = collect_sorted_rows(
        guidelines.compute_rolling_means(facts(spark, rows), SETTINGS),
        "observed_at",
        "mean_pm2_5",
        "above_pm2_5",
    )
    assert [above for *_, above in means] == [True] * 24 + [False, True, True]
    assert (means[0][1], means[1][1], means[24][1], means[26][1]) == (
        absurd,
        (absurd + 15) / 2,
        15.0,
        24e30 / 24,
    )
