"""Test materialization and shuffles in change point detection, using synthetic cities."""

from datetime import datetime
from unittest.mock import patch

from airledger.models import shifts
from airledger.operators import staging
from airledger.queries.snapshot import Snapshot
from tests.building import (
    SETTINGS,
    ago,
    cities,
    city,
    facts,
    reading,
    collect_sorted_rows,
    series,
    write_snapshot,
)
from tests.comparing import assert_tables_equal


def test_series_is_materialized_as_one_row_regardless_of_length(spark):
    start = datetime(2025, 9, 1)
    facts_df = facts(spark, series("a", start, [10.0] * 20 * 24 + [80.0] * 20 * 24))
    with patch.object(
        shifts, "materialize", side_effect=shifts.materialize
    ) as materialize_spy:
        change_points_df = shifts.detect_change_points(
            facts_df, cities(spark, "a"), SETTINGS
        )
    assert collect_sorted_rows(
        change_points_df.filter("shifted"), "city_id", "aspect", "days_before"
    ) == [(None, "level", 20)]
    # 2 aspects (level, spread) x 2 scopes (city, network) x 2 segments.
    assert max(call.args[0].count() for call in materialize_spy.mock_calls) == 8


def test_facts_by_city_shuffles_once_unless_skew_requires_deduplicating_first(
    spark, tmp_path, monkeypatch
):
    rows = [
        reading("busy", ago(9), ago(hour), pm2_5=float(hour)) for hour in range(9)
    ] + series("a", ago(3), [1.0, 2.0])
    snapshot = Snapshot(
        spark,
        write_snapshot(
            spark,
            tmp_path,
            {"raw_readings": rows, "city_registry": [city("a"), city("busy")]},
        ),
    )

    def get_daily_count_plan() -> str:
        facts_df = snapshot.facts_by_city("raw_readings")
        assert_tables_equal(facts_df, snapshot.observed_facts())
        return (
            facts_df.groupBy("city_id", "date_key")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert get_daily_count_plan().count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(staging, "MAX_ROWS_PER_CITY", 5)
    assert get_daily_count_plan().count("Exchange hashpartitioning") == 2
