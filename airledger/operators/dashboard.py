"""Dashboard datasets, precomputed from the marts so that pages only have to render them.

Air quality is measured per grid cell, so charts have one series per cell and means count each cell once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc_nulls_last,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from airledger.functions.numeric import exact_mean, round_half_up
from airledger.scaling.ranking import first_row_per_key, with_global_row_number
from airledger.scaling.skew import with_group_aggregates
from airledger.settings import Settings

COLOR_SLOTS = 8


def ascending(*columns: str) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def worst_first() -> list[Column]:
    return [desc_nulls_last("us_aqi"), *ascending("city_name", "city_id")]


def trend_order() -> list[Column]:
    return ascending("date_key", "city_name", "city_id")


def profile_order() -> list[Column]:
    return ascending("city_name", "hour_of_day_local", "aqi_grid")


def recent_daily_means(daily: DataFrame, settings: Settings) -> DataFrame:
    """Return the daily means for the last ``trend_days`` dates, including today."""
    recent = daily.filter(col("date_key") > settings.days_ago(settings.trend_days))
    return recent.select(
        "city_id", "city_name", "aqi_grid", "date_key", "avg_pm2_5", "avg_us_aqi"
    )


def trend_feed(daily: DataFrame, settings: Settings) -> DataFrame:
    """Add a sort position to ``recent_daily_means`` and format the result for publishing."""
    numbered = with_global_row_number(
        recent_daily_means(daily, settings), trend_order()
    )
    return numbered.drop("city_id").withColumn(
        "date_key", col("date_key").cast("string")
    )


def profile_points(profile: DataFrame) -> DataFrame:
    return profile.select("city_name", "aqi_grid", "hour_of_day_local", "avg_pm2_5")


def current_readings(latest: DataFrame) -> DataFrame:
    """Rank the latest readings by descending AQI. Rows flagged ``shared_cell`` are not independent measurements."""
    readings = latest.select(
        "city_id",
        "city_name",
        "aqi_grid",
        "observed_at",
        "pm2_5",
        "us_aqi",
        "aqi_category",
        "temperature_c",
    )
    ranked = with_global_row_number(readings, worst_first())
    flagged = with_group_aggregates(
        ranked, ["aqi_grid"], expr("count(*) > 1 AS shared_cell")
    )
    return flagged.select(*ranked.columns, "shared_cell")


def headline_figures(latest: DataFrame, health: DataFrame) -> DataFrame:
    """Return one row with the warehouse size, the city with the highest current AQI and the mean AQI across cells.

    If cities in a cell have different values because their latest hours differ, the mean uses the lowest AQI.
    """
    cells = (
        latest.filter("us_aqi IS NOT NULL")
        .groupBy("aqi_grid")
        .agg(
            expr("min(us_aqi) AS lowest"),
            expr(
                "min(struct(-us_aqi AS depth, city_name IS NULL AS unnamed, city_name)) AS worst"
            ),
        )
    )
    metrics = cells.agg(
        expr("min(worst).city_name AS worst_city"),
        round_half_up(expr("-min(worst).depth")).alias("worst_aqi"),
        round_half_up(exact_mean("lowest")).alias("mean_aqi"),
        expr("count(*) AS cells"),
    )
    warehouse_size = health.select(struct("fact_rows", "cities")).scalar()
    return metrics.withColumn("size", warehouse_size).select("size.*", *metrics.columns)


def cell_members(*feeds: DataFrame) -> DataFrame:
    """Return the distinct (grid cell, city name) pairs across all feeds."""
    return reduce(
        DataFrame.union, (feed.select("aqi_grid", "city_name") for feed in feeds)
    ).distinct()


def cell_labels(members: DataFrame) -> DataFrame:
    """Concatenate each cell's sorted city names into a ``label`` and count them in ``name_count``."""
    names = members.groupBy("aqi_grid").agg(
        sort_array(collect_set("city_name")).alias("names")
    )
    return names.selectExpr(
        "aqi_grid",
        "array_join(names, ' / ') AS label",
        "bigint(size(names)) AS name_count",
    )


def with_series_index(labels: DataFrame) -> DataFrame:
    """Index cells in label order so that their colours are stable across charts and runs."""
    numbered = with_global_row_number(labels, ascending("label", "aqi_grid"))
    return numbered.selectExpr(
        *labels.columns,
        "sort_pos - 1 AS series_index",
        f"(sort_pos - 1) % {COLOR_SLOTS} AS color_slot",
    )


def trend_chart_series(
    daily_means: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Return one point per cell and date in ``recent_daily_means``, with the date count and the PM2.5 guideline."""
    dates = daily_means.select(collect_set("date_key")).scalar()
    series = _dense_series(
        daily_means, labels, "date_key", dates, ascending("city_name", "city_id")
    )
    return series.withColumnRenamed("points", "date_count").withColumn(
        "guideline", lit(settings.pm2_5_guideline)
    )


def profile_chart_series(profile: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one point per cell and local hour."""
    hours_of_day = expr("sequence(0L, 23L)")
    return _dense_series(
        profile, labels, "hour_of_day_local", hours_of_day, ascending("city_name")
    ).drop("points")


def city_means_sql(daily_table: str = "mart_daily_city") -> str:
    """Return the SQL query for ``city_ranking``, which users can also run directly against the warehouse views."""
    mean_sql = "try_divide(sum(round(avg_pm2_5 * 1e4)), count(avg_pm2_5) * 1e4)"
    return f"SELECT city_name, round({mean_sql} * 10) / 10 AS pm25 FROM {daily_table} GROUP BY city_name"


def city_ranking(daily: DataFrame) -> DataFrame:
    """Rank city names by the unweighted mean of their daily PM2.5 means, highest first."""
    means = daily.sparkSession.sql(city_means_sql("{daily}"), daily=daily)
    return with_global_row_number(
        means, [desc_nulls_last("pm25"), *ascending("city_name")]
    )


def _dense_series(
    df: DataFrame,
    labels: DataFrame,
    axis_col: str,
    ticks: Column,
    order_by: list[Column],
) -> DataFrame:
    """Return one row per cell and tick with the first value by ``order_by``, or null. ``ticks`` should be small."""
    values_by_cell = (
        first_row_per_key(df, ["aqi_grid", axis_col], order_by)
        .groupBy("aqi_grid")
        .agg(
            map_from_entries(collect_list(struct(axis_col, "avg_pm2_5"))).alias(
                "by_tick"
            )
        )
    )
    return (
        values_by_cell.join(labels, "aqi_grid")
        .withColumn("ticks", ticks)
        .withColumn(axis_col, explode("ticks"))
        .selectExpr(
            "aqi_grid",
            "label",
            axis_col,
            f"try_element_at(by_tick, {axis_col}) AS avg_pm2_5",
            "cast(size(ticks) AS bigint) AS points",
        )
    )
