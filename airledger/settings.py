"""Run configuration. This is the only module in the library that reads the system clock."""

import tomllib
from dataclasses import dataclass, field, fields
from datetime import date, datetime, time, timedelta, timezone


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, like all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Settings:
    """The reference time and thresholds shared by all steps of a run.

    ``as_of`` separates observations from forecasts: any later hour is in the future. Setting it
    once makes a run reproducible and keeps its tables consistent with each other.
    """

    as_of: datetime = field(default_factory=utc_now)

    # Local time zone and weekend days of the monitored cities.
    local_zone: str = "Africa/Cairo"
    weekend_days: tuple[str, ...] = ("Friday", "Saturday")

    # The ingestion schedule and the time windows that depend on it.
    refresh_hours: int = 6
    refetch_days: int = 2
    backfill_days: int = 30
    keep_plain_days: int = 4
    trend_days: int = 14

    # WHO 2021 guideline levels for 24-hour means, in µg/m³.
    pm2_5_guideline: float = 15.0
    pm10_guideline: float = 45.0

    # Data quality thresholds. Both ranges are inclusive.
    pm2_5_range: tuple[float, float] = (0.0, 2000.0)
    temperature_range: tuple[float, float] = (-20.0, 60.0)
    fresh_hours: int = 36
    reporting_hours: int = 48
    min_reporting_cities: int = 6
    max_null_share: float = 0.2

    # Measurement grid cell width, and the maximum distance between neighbouring cities.
    cell_km: float = 11.0
    neighbour_km: float = 50.0

    # Incrementally updated tables bucket each date by city into this many files, and rewrite only the buckets
    # affected by a batch. Allow roughly one bucket per 20,000 cities.
    city_buckets: int = 4

    # Free-text data source attribution, published with every release.
    attribution: str = ""

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse settings from TOML whose keys match the field names. Omitted fields keep their defaults."""
        overrides, defaults = tomllib.loads(text), cls()
        if unknown_keys := overrides.keys() - {f.name for f in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{
                name: _coerce_setting(getattr(defaults, name), value, name)
                for name, value in overrides.items()
            }
        )

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(timezone.utc).replace(tzinfo=None)
            )

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def first_plain_day(self) -> date:
        """The archive cutoff: earlier dates are closed and their raw files may be archived."""
        return self.days_ago(self.keep_plain_days - 1)

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def midnight(self, days_ago: int) -> datetime:
        return datetime.combine(self.days_ago(days_ago), time())

    def hours_ago(self, hours: int) -> datetime:
        return self.as_of - timedelta(hours=hours)


def _coerce_setting(default: object, value: object, name: str) -> object:
    """Coerce a setting to the type of its default, raising ValueError if the types are incompatible."""
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_setting(default[0], item, name) for item in value)
    if isinstance(default, float) and type(value) is int:
        return float(value)
    if type(value) is not type(default):
        raise ValueError(f"setting {name} must look like {default!r}, not {value!r}")
    return value
