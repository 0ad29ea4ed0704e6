"""Window operations on time series, computed per time block and combined across block boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    nullifzero,
    row_number,
    sequence,
    struct,
)

from airledger.functions.temporal import epoch_micros, hours, slot_number

WEEK_HOURS = 168

_MICROS_PER_HOUR = 3_600_000_000


class Lookback:
    """Trailing window aggregates over facts, looking back at most ``max_lookback_hours``.

    Each city is partitioned into blocks seven times that long. The last rows of each block are copied into the
    next as lookback context, so about one row in seven is shuffled twice.
    """

    def __init__(self, max_lookback_hours: int) -> None:
        self._own_block = slot_number("observed_at", 7 * max_lookback_hours)
        self._last_block = slot_number(
            f"observed_at + INTERVAL {max_lookback_hours} HOURS", 7 * max_lookback_hours
        )
        self._series = Window.partitionBy("city_id", "_block").orderBy("_micros")

    def value(self, column: str, hours_ago: int) -> Column:
        """Return the value exactly ``hours_ago`` hours earlier, or null if there is no fact at that time."""
        offset_micros = -hours_ago * _MICROS_PER_HOUR
        return F.max(column).over(
            self._series.rangeBetween(offset_micros, offset_micros)
        )

    def total_and_count(
        self, column: str, window_hours: int, ending_hours_ago: int = 0
    ) -> tuple[Column, Column]:
        """Return the sum and count of non-null values in the window ``(start, end]``.

        Both are differences of running totals, because Spark would recompute a sliding frame for every row.
        """
        end_frame, start_frame = self._running(window_hours, ending_hours_ago)
        total = F.sum(column).over(end_frame) - coalesce(
            F.sum(column).over(start_frame), lit(0)
        )
        return total, count(column).over(end_frame) - count(column).over(start_frame)

    def sparse_total(self, column: str, window_hours: int) -> Column:
        """Return the window sum of mostly zero doubles whose large values would make running totals lose precision."""
        end, start = self._running(window_hours, 0)
        value = nullifzero(column)
        offset = count(value).over(start).cast("int")
        in_window = F.slice(
            collect_list(value).over(end),
            offset + 1,
            count(value).over(end).cast("int") - offset,
        )
        return aggregate(in_window, lit(0.0), lambda acc, x: acc + x)

    def with_columns(self, facts: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add columns built from this instance's window expressions."""
        return (
            facts.withColumn("_micros", epoch_micros("observed_at"))
            .withColumn("_block", explode(sequence(self._own_block, self._last_block)))
            .withColumns(columns)
            .filter(col("_block") == self._own_block)
            .drop("_block", "_micros")
        )

    def _running(self, window_hours: int, ending_hours_ago: int) -> list[WindowSpec]:
        """Return two cumulative frames from the block start: up to the window end and up to the window start."""
        return [
            self._series.rangeBetween(
                Window.unboundedPreceding, -hours_ago * _MICROS_PER_HOUR
            )
            for hours_ago in (ending_hours_ago, ending_hours_ago + window_hours)
        ]


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lag_cols: Sequence[str] = (),
    block_hours: int | None = WEEK_HOURS,
) -> DataFrame:
    """Add row number, lag and lead columns per series. Keys and timestamps must be non-null and jointly unique.

    Adds the 1-based ``seq_no``; ``previous``, a struct of the previous row's timestamp and ``lag_cols``; and
    ``next_at``, the next row's timestamp. Each window partition holds one block of a series, or one summary row
    per block. Pass ``block_hours=None`` only for series that are known to be short.
    """
    lag_struct = struct(time_col, *lag_cols)
    if block_hours is None:
        series_window = Window.partitionBy(*keys).orderBy(time_col)
        return df.withColumns(
            {
                "seq_no": row_number().over(series_window).cast("long"),
                "previous": lag(lag_struct).over(series_window),
                "next_at": lead(time_col).over(series_window),
            }
        )

    block_key = [*keys, "_block"]
    # Both sides of the join below reuse this shuffle, provided that Spark adds no null filter to either.
    partitioned = df.withColumn(
        "_block", coalesce(slot_number(time_col, block_hours), lit(0))
    ).repartition(*block_key)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries = (
        partitioned.groupBy(*block_key)
        .agg(
            count("*").alias("_size"),
            F.min(time_col).alias("_first"),
            F.max(lag_struct).alias("_last"),
        )
        .select(
            *block_key,
            (F.sum("_size").over(cross_block_window) - col("_size")).alias("_offset"),
            lag("_last").over(cross_block_window).alias("_before"),
            lead("_first").over(cross_block_window).alias("_after"),
        )
    )
    block_window = Window.partitionBy(*block_key).orderBy(time_col)
    return partitioned.join(boundaries, block_key).select(
        *df.columns,
        (row_number().over(block_window) + col("_offset")).alias("seq_no"),
        coalesce(lag(lag_struct).over(block_window), "_before").alias("previous"),
        coalesce(lead(time_col).over(block_window), "_after").alias("next_at"),
    )


def find_hourly_runs(
    facts: DataFrame,
    state: Column,
    measure: str,
    min_hours: int,
    block_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Find each city's maximal runs of consecutive hours with the same non-null ``state`` (gaps and islands).

    Returns ``first_hour``, ``last_hour``, ``run_hours`` and the measure's ``total``, ``peak`` and earliest
    ``peak_at`` for runs of at least ``min_hours``. Runs are detected per block first; only those that are already
    long enough, or that touch a block boundary and may continue, enter the cross-block merge.
    """
    block_window = Window.partitionBy("city_id", "_block").orderBy("observed_at")
    prev_at = lag("observed_at").over(block_window)
    same_run = (col("observed_at") - prev_at == hours(1)) & col("_state").eqNullSafe(
        lag("_state").over(block_window)
    )
    partial_runs = (
        facts.select("city_id", "observed_at", measure, state.alias("_state"))
        .withColumn("_block", slot_number("observed_at", block_hours))
        .withColumns(
            {
                "_opens": prev_at.isNull(),
                "_closes": lead("observed_at").over(block_window).isNull(),
                "_goes_on": same_run,
            }
        )
        .withColumn("_run", expr("count_if(_goes_on IS NOT TRUE)").over(block_window))
        .groupBy("city_id", "_block", "_run")
        .agg(
            F.max("_state").alias("_state"),
            F.min("observed_at").alias("first_hour"),
            F.max("observed_at").alias("last_hour"),
            count("*").alias("run_hours"),
            F.sum(measure).alias("total"),
            expr(f"min(struct(-{measure} AS depth, observed_at)) AS _peak"),
            bool_or("_opens").alias("_opens"),
            bool_or("_closes").alias("_closes"),
        )
        .filter(f"_opens OR _closes OR run_hours >= {min_hours}")
    )

    cross_block_window = Window.partitionBy("city_id").orderBy("first_hour")
    continues_prev_run = (
        col("_opens")
        & (col("first_hour") - lag("last_hour").over(cross_block_window) == hours(1))
        & (col("_state") == lag("_state").over(cross_block_window))
    )
    return (
        partial_runs.withColumn("_goes_on", continues_prev_run)
        .withColumn(
            "_run", expr("count_if(_goes_on IS NOT TRUE)").over(cross_block_window)
        )
        .filter("_state IS NOT NULL")
        .groupBy("city_id", "_run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("run_hours").alias("run_hours"),
            F.sum("total").alias("total"),
            expr("-min(_peak).depth AS peak"),
            expr("min(_peak).observed_at AS peak_at"),
        )
        .filter(col("run_hours") >= min_hours)
        .drop("_run")
    )
