"""Compare each built-in query with its DuckDB reference SQL on the provided, edge-case and empty datasets."""

from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import product

import pytest

from airledger.queries import (
    analysis,
    analysis_sql,
    jobs,
    jobs_sql,
    quality,
    quality_sql,
)
from airledger.queries.catalog import named_queries
from tests import awkward
from tests.building import write_snapshot
from tests.comparing import query_duckdb, assert_tables_equal, sorted_rows

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if not query.__module__.endswith(".models")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# These queries use unrounded floating-point sums and need a tolerance. All other results must match exactly.
INEXACT_QUERIES = {
    "forecast_error",
    "gap_fill",
    "nearby_cities",
    "neighbour_estimate",
    "pm25_spikes",
    "pollution_episodes",
    "region_daily_rollup",
    "revision_summary",
    "weather_correlation",
    "weather_regression",
    "weekend_by_region",
    "worst_month",
}

# These queries fail if there is no log file or no response to extract. All others must handle empty tables.
QUERIES_REQUIRING_INPUT = {
    "backfill_run",
    "build_and_publish",
    "extract_run",
    "full_refresh",
    "raw_scan",
    "rebuild_equality",
    "warehouse_build",
    "warehouse_test",
}
EMPTY_INPUT_QUERIES = [
    name for name in STATEMENTS if name not in QUERIES_REQUIRING_INPUT
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_snapshot(spark, tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_snapshot(
        spark, tmp_path_factory.mktemp("empty"), {"check_rules": awkward.RULES}
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for all selected test cases. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, input_dir: str):
        return QUERIES[name](spark.newSession(), input_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    ]
    cases = [
        (case["name"], request.getfixturevalue(case["tables"])) for case in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables, name",
    [
        *product(["data_dir", "awkward_dir"], STATEMENTS),
        *product(["empty_dir"], EMPTY_INPUT_QUERIES),
    ],
)
def test_query_agrees_with_sql(request, results, tables, name):
    input_dir = request.getfixturevalue(tables)
    expected = query_duckdb(STATEMENTS[name], input_dir)
    assert_tables_equal(
        results[name, input_dir].result(),
        expected,
        1e-9 if name in INEXACT_QUERIES else 0.0,
    )


def test_compaction_report_agrees_with_sql_and_saves_space(spark, folder):
    report_df = jobs.compact_partitions(spark, folder)
    assert_tables_equal(
        report_df.drop("bytes_before", "bytes_after"),
        query_duckdb(jobs_sql.COMPACTED_FILE_CONTENTS, folder),
    )
    assert report_df.filter(
        "outcome = 'untouched' AND bytes_before != bytes_after"
    ).isEmpty()
    assert report_df.filter(
        "outcome != 'untouched' AND bytes_before <= bytes_after"
    ).isEmpty()


def test_quality_report_agrees_with_sql(spark, folder):
    assert_tables_equal(
        quality.quality_report(spark, folder).drop("note"),
        query_duckdb(quality_sql.CHECK_RESULTS, folder),
    )


def test_near_duplicate_search_has_no_false_positives_and_high_recall(spark, folder):
    actual = set(sorted_rows(quality.near_twin_search(spark, folder)))
    expected = set(sorted_rows(query_duckdb(quality_sql.ALL_NEAR_TWINS, folder)))
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_overlap_estimates_are_within_tolerance(spark, folder):
    estimated = sorted_rows(quality.approx_log_overlap(spark, folder))
    exact = sorted_rows(query_duckdb(quality_sql.EXACT_LOG_OVERLAP, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = query_duckdb(analysis_sql.SORTED_MONTHLY_PM25, folder).to_pylist()
    sorted_values_by_group = {
        (group["governorate"], group["year_month"]): group["ascending"]
        for group in groups
    }
    estimates = analysis.approx_pm25_quantiles(spark, folder).collect()
    assert {(row.governorate, row.year_month): row.cell_hours for row in estimates} == {
        group: len(values) for group, values in sorted_values_by_group.items()
    }
    for row in estimates:
        values = sorted_values_by_group[row.governorate, row.year_month]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )
