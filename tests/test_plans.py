"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from airledger.plans import warehouse as building
from airledger.plans.landing import ParsedLog, land
from airledger.plans.refresh import Site
from airledger.queries import analysis, history, jobs, landing, serving, warehouse
from airledger.queries.snapshot import Snapshot
from tests.building import payloads, make_response
from tests.comparing import assert_tables_equal


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_plan_text(setting):
    setting("spark.sql.maxMetadataStringLength", 2000)


def test_versions_are_deduplicated_before_shuffle_and_time_filter_is_pushed_down(
    spark, data_dir
):
    plan = get_final_plan(warehouse.mart_daily_city(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(observed_at", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def build_with_plans(spark, data_dir) -> tuple[dict, dict[str, str]]:
    with patch.object(building, "store", side_effect=building.store) as store_spy:
        tables = jobs.prepare_job(Snapshot(spark, data_dir)).run("transform").tables
    stored_dfs = {call.args[1].name: call.args[0] for call in store_spy.mock_calls}
    return tables, {
        name: df._jdf.queryExecution().executedPlan().toString()
        for name, df in stored_dfs.items()
    }


def test_build_shuffles_readings_once_unless_city_hour_key_is_skewed(spark, data_dir):
    tables, plans = build_with_plans(spark, data_dir)
    assert [
        len(re.findall(r"\bExchange ", plans[name]))
        for name in ("stg_readings", "fact_hourly")
    ] == [1, 0]

    with patch.object(ParsedLog, "is_flooded", return_value=True):
        skewed_tables, plans = build_with_plans(spark, data_dir)
    assert re.search(
        r"WindowGroupLimit .* Partial", plans["stg_readings"].rpartition("Exchange ")[2]
    )
    assert_tables_equal(skewed_tables["fact_hourly"], tables["fact_hourly"])


def test_pm2_5_query_prunes_other_measure_columns(spark, data_dir):
    assert "pm10" not in get_final_plan(analysis.weekend_by_region(spark, data_dir))


def test_each_line_is_parsed_once(spark, data_dir):
    plan = get_final_plan(landing.raw_day_lookup(spark, data_dir))
    plain_scans = plan.count(".jsonl.0")
    archive_scans = plan.count(".jsonl.gz.0")
    assert (plain_scans, archive_scans) == (1, 1)
    assert plan.count("from_json") == plan.count("FileScan text") == 2


def test_hourly_arrays_are_exploded_after_single_shuffle(spark, data_dir):
    for query in (landing.payload_to_rows, landing.ingest_batch):
        plan = get_final_plan(query(spark, data_dir))
        assert plan.count("Exchange") == 1 and plan.index("posexplode") < plan.index(
            "Exchange"
        )


@pytest.mark.parametrize(
    "query", [history.coverage_gaps, history.gap_fill, history.reading_history]
)
def test_history_queries_scan_log_once(spark, data_dir, query):
    assert get_final_plan(query(spark, data_dir)).count("raw_readings.parquet") == 1


@pytest.mark.parametrize(
    "query", [serving.headline_kpis, serving.cell_trend_series, analysis.nearby_cities]
)
def test_queries_require_no_broadcast_or_cross_join(spark, data_dir, setting, query):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian|EvalPython", get_final_plan(query(spark, data_dir))
    )


def test_landing_shuffles_responses_before_exploding_them(spark, root):
    site = Site(root)
    hourly_data = {"time": ["2025-11-09T05:00", "2025-11-10T05:00"]}
    responses_df = payloads(
        spark,
        [
            make_response(1, "a", "air", hourly_data),
            make_response(2, "a", "weather", hourly_data),
        ],
    )
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as write_spy:
        assert land(responses_df, site.raw, site.skipped_fetches).dates == [
            "2025-11-09",
            "2025-11-10",
        ]
    plan = get_final_plan(write_spy.call_args.args[0]._df)
    assert plan.count("Exchange") == 1 and plan.index("posexplode") < plan.index(
        "Exchange"
    )
