"""Category bands and default values for measurements and registry fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# US AQI categories and their inclusive upper bounds.
AQI_CATEGORIES = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for sensitive groups": 150,
    "Unhealthy": 200,
    "Very unhealthy": 300,
    "Hazardous": float("inf"),
}

# City size bands and their minimum populations. All other cities get the default band.
SIZE_BANDS = {"mega": 4_000_000, "large": 1_000_000}
DEFAULT_SIZE_BAND = "mid"


def aqi_category(aqi_col: str = "us_aqi") -> Column:
    """Return the category for an AQI value, or null if the value is null."""
    when_clauses = " ".join(
        f"WHEN {aqi_col} <= double('{upper}') THEN '{label}'"
        for label, upper in AQI_CATEGORIES.items()
    )
    return expr(f"CASE {when_clauses} END")


def size_band(population_col: str = "population") -> Column:
    when_clauses = " ".join(
        f"WHEN {population_col} >= {lower} THEN '{label}'"
        for label, lower in SIZE_BANDS.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{DEFAULT_SIZE_BAND}' END")


def measurement_cell() -> Column:
    """Return a registry row's grid cell, falling back to ``city_id`` if ``aqi_grid`` is null or empty."""
    return expr("coalesce(nullif(aqi_grid, ''), city_id)")


def population_or_zero() -> Column:
    """Return the population for use in sums, treating null and negative values as zero."""
    return expr("greatest(population, 0L)")
