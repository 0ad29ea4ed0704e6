"""Cross-city aggregations over observed facts.

Cities in the same grid cell share a measurement. Means and quantiles therefore first aggregate to one value
per cell and hour, to avoid weighting each cell by the number of cities it contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    percentile_approx,
    row_number,
    try_divide,
)

from airledger.functions.categories import population_or_zero
from airledger.functions.numeric import round_scaled
from airledger.functions.temporal import year_month
from airledger.operators.star import with_calendar, join_city_dimension
from airledger.scaling.ranking import first_row_per_key, with_global_row_number
from airledger.settings import Settings

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def cell_hours(facts: DataFrame, cities: DataFrame, *area_columns: str) -> DataFrame:
    """Aggregate non-null PM2.5 by area, cell and hour into ``total``, ``values``, ``lowest`` and mean ``pm2_5``."""
    return (
        join_city_dimension(
            facts.filter("pm2_5 IS NOT NULL"), cities, *area_columns, "aqi_grid"
        )
        .groupBy(*area_columns, "aqi_grid", "date_key", "observed_at")
        .agg(
            expr("sum(pm2_5) AS total"),
            expr("count(*) AS values"),
            expr("min(pm2_5) AS lowest"),
        )
        .withColumn("pm2_5", expr("total / values"))
    )


def weekend_by_region(
    facts: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute mean PM2.5 on weekdays and weekends per governorate."""
    return (
        with_calendar(cell_hours(facts, cities, "governorate"), settings)
        .groupBy("governorate", "is_weekend")
        .agg(expr("count(*) AS cell_hours"), expr("avg(pm2_5) AS avg_pm2_5"))
    )


def rank_months_by_pm25(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank UTC months by mean PM2.5, comparing at six decimals so floating-point error does not reorder them."""
    monthly_stats = (
        cell_hours(facts, cities)
        .groupBy(year_month("date_key").alias("year_month"))
        .agg(
            expr("count(*) AS cell_hours"),
            expr("count(DISTINCT date_key) AS days_observed"),
            expr("avg(pm2_5) AS avg_pm2_5"),
        )
    )
    return with_global_row_number(
        monthly_stats, [round_scaled(col("avg_pm2_5"), 6).desc(), "year_month"]
    )


def compute_daily_rollup(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up daily PM2.5 by governorate and network. A cell spanning governorates counts once for the network."""
    cell_hour_key = ["aqi_grid", "date_key", "observed_at"]
    cell_hour_means = (
        join_city_dimension(
            facts.filter("pm2_5 IS NOT NULL"), cities, "governorate", "aqi_grid"
        )
        .groupingSets(
            [["governorate", *cell_hour_key], cell_hour_key],
            "governorate",
            *cell_hour_key,
        )
        .agg(
            expr(
                "if(grouping(governorate) = 0, 'governorate', 'network') AS area_level"
            ),
            expr("avg(pm2_5) AS pm2_5"),
        )
    )
    return cell_hour_means.groupBy("area_level", "governorate", "date_key").agg(
        expr("count(DISTINCT aqi_grid) AS cells"),
        expr("count(*) AS cell_hours"),
        expr("avg(pm2_5) AS avg_pm2_5"),
        expr("max(pm2_5) AS max_pm2_5"),
    )


def compute_monthly_quantiles(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute approximate PM2.5 quantiles per governorate and month, using mergeable sketches to avoid a sort."""
    approx_quantiles = percentile_approx(
        "lowest", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        cell_hours(facts, cities, "governorate")
        .groupBy("governorate", year_month("date_key").alias("year_month"))
        .agg(
            expr("count(*) AS cell_hours"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def rank_worst_days(facts: DataFrame, cities: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each governorate's ``top_n`` cell-days by peak AQI, deduplicated across a cell-day's cities and hours."""
    order_by = [desc("us_aqi"), "observed_at", "city_id"]
    aqi_facts = join_city_dimension(
        facts.filter("us_aqi IS NOT NULL"), cities, "governorate", "aqi_grid"
    )
    return (
        first_row_per_key(aqi_facts, ["governorate", "aqi_grid", "date_key"], order_by)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("governorate").orderBy(*order_by)),
        )
        .filter(col("place") <= top_n)
        .selectExpr(
            "governorate",
            "cast(place AS bigint) AS sort_pos",
            "aqi_grid",
            "city_id",
            "observed_at",
            "us_aqi",
        )
    )


def compute_population_exposure(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute person-hours per day, city size band and AQI category.

    Cities that share a cell are all counted, because each has its own population.
    """
    daily_total = F.sum("person_hours").over(Window.partitionBy("date_key"))
    return (
        join_city_dimension(facts, cities, "size_band", "population")
        .groupBy("date_key", "size_band", "aqi_category")
        .agg(
            expr("count(*) AS city_hours"),
            F.sum(population_or_zero()).alias("person_hours"),
        )
        .withColumn("day_share", try_divide("person_hours", daily_total))
    )
