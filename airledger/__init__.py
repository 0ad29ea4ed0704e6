"""A Spark warehouse for hourly air-quality and weather readings."""

from airledger.settings import Settings

__all__ = ["Settings"]
