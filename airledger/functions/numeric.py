"""Deterministic arithmetic whose results do not depend on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

_LIMB_THRESHOLDS = (2.0**20, 2.0**56, 2.0**92)


def finite_or_null(name: str) -> Column:
    """Replace NaN and positive or negative infinity with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs({name}) < double('infinity'), {name}, null)")


def within(name: str, bounds: tuple[float, float]) -> Column:
    """Check that the column is within the inclusive bounds. Returns null for null input."""
    return col(name).between(*bounds)


def split_into_limbs(name: str) -> list[str]:
    """Return SQL expressions that split the column into four limbs whose sums do not depend on row order.

    Typical values fit entirely in the first limb, a fixed-point integer in units of 1e-4. The next two are integer
    multiples of the power-of-two thresholds at which extreme values are split. The last is the remaining double; its
    sum is exact up to 4e43, which exceeds any single-precision fill value. Unlike decimals, limbs need no per-row
    allocation and support any magnitude.
    """
    small, medium, large = (f"{threshold!r}D" for threshold in _LIMB_THRESHOLDS)
    return [
        _to_fixed_point(f"if(abs({name}) < {small}, {name}, {name} % {small})"),
        f"if(abs({name}) >= {small}, bigint({name} % {medium} / {small}), 0L)",
        f"if(abs({name}) >= {medium}, bigint({name} % {large} / {medium}), 0L)",
        f"if(abs({name}) >= {large}, {name} - {name} % {large}, 0D)",
    ]


def mean_of_limbs(limb_sums: Sequence[str], count: str) -> Column:
    """Compute the mean from SQL for the ``split_into_limbs`` sums and the value count; null if there are no values."""
    units, small, medium, large = limb_sums
    high_sum = f"({large} + {medium} * {_LIMB_THRESHOLDS[1]!r}D + {small} * {_LIMB_THRESHOLDS[0]!r}D)"
    return expr(
        f"""if(abs({high_sum}) < 9e11, try_divide({high_sum} * 1e4 + {units}, {count} * 1e4),
                                     try_divide({high_sum} + {units} / 1e4, {count}))"""
    )


def exact_mean(name: str) -> Column:
    """Return an aggregate expression for the mean of the non-null values, each rounded to four decimal places."""
    return mean_of_limbs(
        [f"sum({limb})" for limb in split_into_limbs(name)], f"count({name})"
    )


def round_scaled(value: Column, places: int) -> Column:
    """Round by scaling in double precision. ``round(value, places)`` uses the decimal string and differs at 1.005."""
    scale = 10.0**places
    return F.round(value * scale) / scale


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded towards positive infinity."""
    return floor(value + 0.5)


def _to_fixed_point(value: str) -> str:
    """Return SQL that converts a value to an integer in units of 1e-4.

    The addend is the largest double below 0.5, so fractions just under a half are not rounded away from zero.
    """
    return f"bigint({value} * 1e4 + signum({value}) * 0.49999999999999994D)"
