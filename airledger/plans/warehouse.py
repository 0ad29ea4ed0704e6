"""Build and store the eight warehouse tables, and register them as SQL views."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from airledger.operators import marts, star
from airledger.operators.staging import latest_versions, latest_versions_by_date
from airledger.schemas import READING_KEY
from airledger.session import run_concurrently, create_small_dataframe
from airledger.settings import Settings
from airledger.sources.files import Location
from airledger.sources.releases import ReleaseStore
from airledger.sources.scratch import materialize, store

TABLES = (
    "stg_readings",
    "dim_city",
    "dim_date",
    "fact_hourly",
    "mart_daily_city",
    "mart_latest_city",
    "mart_hourly_profile",
    "mart_health",
)

# Additional SQL view names for two of the tables.
SQL_ALIASES = {
    "fact_hourly_air_quality": "fact_hourly",
    "mart_pipeline_health": "mart_health",
}

# Schema sidecar: a partitioned table loses its partition column's position, and an empty one has no schema to infer.
_COLUMNS = "_columns.ddl"

# Marker written once a release's staged readings are complete. It identifies their source log.
_STAGED_FROM = "_staged_from"

# Materialization strategy applied to each table: (name, rows) -> DataFrame used by downstream tables.
Materializer = Callable[[str, DataFrame], DataFrame]


def keep_nothing(name: str, rows: DataFrame) -> DataFrame:
    """Leave every table lazy, so that a single query computes only what it needs."""
    return rows


def keep_facts(name: str, rows: DataFrame) -> DataFrame:
    """Materialize only the fact table, for reuse by queries that each need a subset of the other tables."""
    return materialize(rows) if name == "fact_hourly" else rows


def keep_facts_and_marts(name: str, rows: DataFrame) -> DataFrame:
    return materialize(rows) if name.startswith(("fact_", "mart_")) else rows


def derive_tables(
    readings: DataFrame,
    registry: DataFrame,
    settings: Settings,
    materializer: Materializer = keep_nothing,
    stage_readings: Callable[[DataFrame], DataFrame] = latest_versions,
    get_time_range: Callable[[], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Derive all eight tables from typed readings. Independent tables are materialized concurrently.

    ``get_time_range`` returns the min and max ``observed_at`` once the staged readings are materialized, which
    avoids an extra scan for the date dimension.
    """
    dfs: dict[str, DataFrame] = {}
    layers = (
        {
            "stg_readings": lambda: stage_readings(readings),
            "dim_city": lambda: star.build_city_dimension(registry),
        },
        {
            "dim_date": lambda: star.date_dimension(
                get_time_range() if get_time_range else dfs["stg_readings"], settings
            ),
            "fact_hourly": lambda: star.build_hourly_facts(
                dfs["stg_readings"], dfs["dim_city"], settings
            ),
        },
        {
            "mart_daily_city": lambda: marts.build_daily_city(
                dfs["fact_hourly"], dfs["dim_city"], settings
            ),
            "mart_latest_city": lambda: marts.build_latest_city(
                dfs["fact_hourly"], dfs["dim_city"], settings
            ),
            "mart_hourly_profile": lambda: marts.build_hourly_profile(
                dfs["fact_hourly"], dfs["dim_city"], settings
            ),
            "mart_health": lambda: marts.health(dfs["fact_hourly"], settings),
        },
    )

    def build(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return materializer(name, builder())

    for layer in layers:
        dfs.update(
            zip(
                layer,
                run_concurrently(
                    readings.sparkSession,
                    [partial(build, *item) for item in layer.items()],
                ),
            )
        )
    return dfs


def register_sql_views(
    tables: Mapping[str, DataFrame],
    models: Mapping[str, str] | None = None,
    materializer: Materializer = keep_nothing,
) -> dict[str, DataFrame]:
    """Register the tables and user-defined SQL ``models`` as temp views. A model may reference earlier models."""
    registered = dict(tables)
    for view, name in {**{name: name for name in tables}, **SQL_ALIASES}.items():
        tables[name].createOrReplaceTempView(view)
    for name, statement in (models or {}).items():
        if (
            name in registered
            or name in SQL_ALIASES
            or not re.fullmatch(r"[a-z][a-z0-9_]*", name)
        ):
            raise ValueError(f"{name!r} cannot be the name of a model")
        registered[name] = materializer(
            name, tables["fact_hourly"].sparkSession.sql(statement)
        )
        registered[name].createOrReplaceTempView(name)
    return registered


class Warehouse:
    """The stored tables. A build replaces them atomically, so readers never see tables from different builds."""

    def __init__(self, root: Location) -> None:
        self.releases = ReleaseStore(root)

    def build(
        self,
        readings: DataFrame,
        registry: DataFrame,
        settings: Settings,
        models: Mapping[str, str] | None = None,
        may_be_flooded: bool = True,
        origin: str | None = None,
    ) -> dict[str, DataFrame]:
        """Rebuild and store all tables from typed readings, register them as SQL views and return them.

        If no city-hour is a hot key, pass ``may_be_flooded=False`` to save a shuffle. The result is the same.
        ``origin`` identifies the input, so that ``left_staged`` can recover it if this build is interrupted.
        """
        staged_df = latest_versions_by_date(readings, may_be_flooded)
        return self.build_from_staged(staged_df, registry, settings, models, origin)

    def build_from_staged(
        self,
        staged_df: DataFrame,
        registry: DataFrame,
        settings: Settings,
        models: Mapping[str, str] | None = None,
        origin: str | None = None,
        is_stored: bool = False,
    ) -> dict[str, DataFrame]:
        """Like ``build``, but from readings already deduplicated by city-hour and clustered by date.

        If ``is_stored`` is set, ``staged_df`` is copied into the release but facts are built from the original:
        copying merges small files, which would give each task more rows to sort.
        """
        stored_tables: dict[str, DataFrame] = {}
        bounds = Observation()

        def observe_time_range(rows: DataFrame) -> DataFrame:
            return rows.observe(
                bounds,
                *(
                    expr(f"string({agg}(observed_at)) AS {agg}")
                    for agg in ("min", "max")
                ),
            )

        def get_time_range() -> DataFrame:
            bounds_df = create_small_dataframe(
                folder.spark,
                [(ts,) for ts in bounds.get.values()],
                "observed_at string",
            )
            return bounds_df.coalesce(1).selectExpr(
                "cast(observed_at AS timestamp_ntz) AS observed_at"
            )

        def materialize_table(name: str, rows: DataFrame) -> DataFrame:
            stored_tables[name] = self.store_table(folder, name, rows)
            if origin and name == "stg_readings":
                (folder / _STAGED_FROM).write_text(origin)
            return (
                staged_df
                if is_stored and name == "stg_readings"
                else stored_tables[name]
            )

        with self.releases.draft() as folder:
            tables = derive_tables(
                staged_df,
                registry,
                settings,
                materialize_table,
                observe_time_range,
                get_time_range,
            )
            return register_sql_views(tables | stored_tables, models, materialize_table)

    def left_staged(self, origin: str) -> DataFrame | None:
        """Return the readings that an interrupted build finished staging from ``origin``, if any."""
        folder = self.releases.stopped()
        if (
            folder
            and (folder / _STAGED_FROM).exists()
            and (folder / _STAGED_FROM).read_text() == origin
        ):
            return _read_table(folder / "stg_readings")
        return None

    def open(self) -> dict[str, DataFrame]:
        """Load the tables from the last completed build and register them as SQL views."""
        folder = self.releases.require_current()
        names = (entry.name for entry in folder.entries() if entry.is_folder)
        return register_sql_views({name: _read_table(folder / name) for name in names})

    def store_table(self, folder: Location, name: str, rows: DataFrame) -> DataFrame:
        """Write a table to ``folder`` and return the stored DataFrame.

        Facts are partitioned by date and sorted by city and hour, so marts can partially aggregate before shuffling.
        The write itself needs no shuffle, because each staged file already covers only a few dates.
        """
        if name != "fact_hourly":
            return store(rows, folder / name)
        stored_df = store(
            rows.sortWithinPartitions("date_key", *READING_KEY),
            folder / name,
            "date_key",
        )
        (folder / name / _COLUMNS).write_text(rows.schema.toDDL())
        return stored_df


def _read_table(location: Location) -> DataFrame:
    if not (location / _COLUMNS).exists():
        return location.spark.read.parquet(location.path)
    schema = StructType.fromDDL((location / _COLUMNS).read_text())
    return (
        location.spark.read.schema(schema).parquet(location.path).select(schema.names)
    )
