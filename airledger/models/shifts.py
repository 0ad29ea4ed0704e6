"""Dates on which a feed changed for good, as after a change to the upstream model.

A series is stored and shuffled as one row with the parallel arrays ``dates``, ``values`` and ``weights``, which the
calendar bounds. Its days become rows only inside the task that aggregates them.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from airledger.functions.geo import has_valid_coordinates
from airledger.models.anomalies import scaled_measure_sql
from airledger.operators.staging import get_measure_columns, nullify_out_of_range
from airledger.operators.star import join_city_dimension
from airledger.quality.feed_faults import MAD_SCALE
from airledger.scaling.ranking import first_row_per_key
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# Day-to-day noise is taken to be at least this, so that a perfectly steady series raises no alarm.
MIN_NOISE = 0.01

# A step must leave no more than this share of the squared error that a straight line leaves.
MAX_ERROR_AGAINST_TREND = 0.6

# An area's median stands for its weather on the days on which it has this many measurement cells.
MIN_AREA_CELLS = 5

# A step counts as undone if no more than this share of it is left after the next one.
MAX_SHARE_LEFT = 0.2

# Local weather can hold a city this far from its neighbours for weeks. For the measures that are not named, and for
# every spread, it is a factor of 1.6.
LOCAL_WEATHER = {"temperature_c": 4.0, "humidity_pct": 15.0}
LOCAL_WEATHER_LOG = math.log(1.6)

# In normal data, the 15th and 85th percentiles are this many standard deviations apart.
_MIDDLE_SIGMAS = 2.073

# Days take ten times the space as rows that they take in arrays, so tasks are sized by them and not by shuffled bytes.
DAYS_PER_TASK = 500_000

_KIND = ["measure_name", "aspect"]
_SERIES = ["city_id", *_KIND]
_ARRAYS = {"dates": "date_key", "values": "value", "weights": "weight"}
_FULL_DAY = 24**2


def detect_change_points(
    facts: DataFrame,
    cities: DataFrame,
    settings: Settings,
    min_days: int = 7,
    min_strength: float = 4.0,
) -> DataFrame:
    """The steps in each city's and the network's daily ``level`` and ``spread`` of each measure.

    A city is compared with the median of its neighbours, which removes the weather that they share. The network's
    median is itself a series, with a null ``city_id``, and shows changes that hit every city at once. Series are cut
    by binary segmentation into stretches of at least ``min_days``; short days count with less weight. There is a row
    for each cut, and the likeliest one is always made. Its ``strength`` is its size in units of noise. It is
    ``shifted`` if it is strong enough, fits clearly better than a straight line, which rules out the seasons, and is
    not undone within twice ``min_days``, which rules out storms. A city's step that is no larger than local weather
    needs twice the strength.
    """
    city_series = materialize(_city_series(facts, cities, settings))
    days = city_series.agg(F.sum(F.size("dates"))).first()[0] or 0
    tasks = max(
        math.ceil(days / DAYS_PER_TASK),
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    # This is the evidence that the weakest step that counts would give between the shortest stretches.
    stretches = _segment_series(
        _residual_series(city_series, cities, tasks),
        min_days,
        min_strength * math.sqrt(min_days / 2),
    )
    beside_cuts = _explode_series(stretches.repartition(tasks, *_SERIES)).selectExpr(
        "*", "stack(2, since, true, until, false) AS (shift_date, is_after)"
    )
    figures = (
        "count_if(NOT is_after) AS days_before",
        "count_if(is_after) AS days_after",
        "percentile(if(is_after, null, value), array(0.15, 0.5, 0.85), weight) AS before",
        "percentile(if(is_after, value, null), array(0.15, 0.5, 0.85), weight) AS after",
        "1 - regr_r2(value, int(is_after)) AS step_error",
        "1 - regr_r2(value, unix_date(date_key)) AS trend_error",
        "max(noise) AS noise",
    )
    scatter = f"greatest(noise, greatest(before[2] - before[0], after[2] - after[0]) / {_MIDDLE_SIGMAS}D)"
    steps = (
        beside_cuts.dropna(subset="shift_date")
        .groupBy(*_SERIES, "shift_date")
        .agg(*map(expr, figures))
        .withColumn("change", expr("after[1] - before[1]"))
        .withColumn("strength", expr(f"abs(change) / {scatter}"))
    )

    in_time = Window.partitionBy(*_SERIES).orderBy("shift_date")
    shifted = col("strength") >= when(
        _could_be_local_weather(), 2 * min_strength
    ).otherwise(min_strength)
    shifted &= col("step_error") <= MAX_ERROR_AGAINST_TREND * col("trend_error")
    for other, days_between in ((lead, "days_after"), (lag, "days_before")):
        left = F.abs(col("change") + other("change", 1, 0.0).over(in_time))
        shifted &= (col(days_between) >= 2 * min_days) | (
            left > MAX_SHARE_LEFT * F.abs("change")
        )
    verdict = coalesce(shifted, lit(False)).alias("shifted")
    return steps.select(
        *_SERIES,
        "shift_date",
        "days_before",
        "days_after",
        "change",
        "strength",
        verdict,
    )


def _could_be_local_weather() -> Column:
    level_of = when(col("aspect") == "level", col("measure_name"))
    named = (when(level_of == name, size) for name, size in LOCAL_WEATHER.items())
    reach = coalesce(*named, lit(LOCAL_WEATHER_LOG))
    return col("city_id").isNotNull() & (F.abs("change") <= reach)


def _segment_series(series: DataFrame, min_days: int, min_evidence: float) -> DataFrame:
    """The stretches beside the cuts, with their series' ``noise`` and the cuts ``since`` and ``until`` which they last.

    The noise comes from the median difference between successive days, which no number of steps can inflate.
    """
    moves = "transform(slice(values, 2, size(values)), (value, i) -> abs(value - values[i]))"
    noise = greatest(col("median") * MAD_SCALE / math.sqrt(2), lit(MIN_NOISE))
    no_cut = lit(None).cast("date")
    whole = _with_median(series, moves).withColumns(
        {"noise": noise, "since": no_cut, "until": no_cut}
    )
    remaining = _split_segments(_with_best_split(whole, min_days, 0))

    settled: list[DataFrame] = []
    while not (settled and remaining.isEmpty()):
        stretches = materialize(_with_best_split(remaining, min_days, min_evidence))
        settled.append(stretches.filter("cut IS NULL"))
        remaining = _split_segments(stretches)
    return reduce(DataFrame.union, settled)


def _with_best_split(
    stretches: DataFrame, min_days: int, min_evidence: float
) -> DataFrame:
    """Add after how many days a stretch's two weighted means differ most significantly, if they do so enough."""
    sums = _with_columns_evaluated_once(
        stretches,
        mass="aggregate(weights, 0L, (so_far, weight) -> so_far + weight)",
        total="aggregate(zip_with(weights, values, (w, v) -> w * v), 0D, (so_far, term) -> so_far + term)",
    )
    evidence = f"""if(least(before.days, size(dates) - before.days) >= {min_days},
        abs(try_divide(total - before.total, mass - before.mass) - try_divide(before.total, before.mass)) / noise
            * sqrt(before.mass / {_FULL_DAY} * (mass - before.mass) / mass), null)"""
    best = f"""aggregate(
        values,
        struct(0 AS days, 0L AS mass, 0D AS total, double('{min_evidence}') AS evidence, int(null) AS cut),
        (before, value) -> struct(
            before.days + 1 AS days,
            before.mass + weights[before.days] AS mass,
            before.total + weights[before.days] * value AS total,
            greatest({evidence}, before.evidence) AS evidence,
            if({evidence} >= before.evidence, before.days, before.cut) AS cut),
        whole -> whole.cut)"""
    return _with_columns_evaluated_once(sums, cut=best).drop("mass", "total")


def _split_segments(stretches: DataFrame) -> DataFrame:
    """The two parts of each stretch that has a ``cut``."""
    first, second = (
        ", ".join(f"slice({name}, {extent}) AS {name}" for name in _ARRAYS)
        for extent in ("1, cut", "cut + 1, size(dates) - cut")
    )
    halves = f"struct(since, dates[cut] AS until, {first}), struct(dates[cut] AS since, until, {second})"
    return stretches.filter("cut IS NOT NULL").selectExpr(
        *_SERIES, "noise", f"inline(array({halves}))"
    )


def _residual_series(
    city_series: DataFrame, cities: DataFrame, tasks: int
) -> DataFrame:
    """Each city's series as differences from the area that explains it best, and the series of the network."""
    network = materialize(
        _collect_series(
            _daily_medians(city_series.repartition(tasks, "aqi_grid")), *_KIND
        )
    )
    # Centring again keeps a city that covers only one side of a network-wide step from displacing its area's median.
    local = materialize(_centre_on_median(_subtract_baseline(city_series, network)))

    in_areas = join_city_dimension(local, _with_areas(cities), "area")
    area_days = _daily_medians(in_areas.repartition(3 * tasks, "area", *_KIND), "area")
    medians = materialize(
        _collect_series(area_days.filter(f"cells >= {MIN_AREA_CELLS}"), "area", *_KIND)
    )

    # A null area is the whole network, whose median is already taken off.
    options = _subtract_baseline(in_areas, medians, "area").unionByName(
        local, allowMissingColumns=True
    )
    variances = _with_columns_evaluated_once(
        options, mean="aggregate(values, 0D, (so_far, v) -> so_far + v) / size(values)"
    ).select(
        *_SERIES,
        "area",
        expr(
            "aggregate(values, 0D, (so_far, v) -> so_far + (v - mean) * (v - mean)) / size(values) AS unexplained"
        ),
    )
    best = first_row_per_key(variances, _SERIES, ["unexplained", "area"])
    own = _subtract_baseline(local.join(best, _SERIES), medians, "area").select(
        *_SERIES, *_ARRAYS
    )
    return own.unionByName(network, allowMissingColumns=True)


def _with_areas(cities: DataFrame) -> DataFrame:
    """A city's areas are its region and its one-degree squares on two staggered grids."""
    squares = (
        when(
            has_valid_coordinates(),
            expr(
                f"concat_ws(' ', {shift}, floor(latitude + {shift}), floor(longitude + {shift}))"
            ),
        )
        for shift in (0, 0.5)
    )
    areas = array(expr("'region ' || governorate"), *squares)
    return cities.withColumn("area", explode(array_distinct(areas))).dropna(
        subset="area"
    )


def _daily_medians(series: DataFrame, *within: str) -> DataFrame:
    """The usual ``value`` and ``weight`` of each day, counting each measurement cell once."""
    day = ["date_key", *within, *_KIND]
    cells = (
        _explode_series(series)
        .groupBy(*day, "aqi_grid")
        .agg(expr("avg(value) AS v"), expr("max(weight) AS w"))
    )
    figures = (
        "percentile_approx(v, 0.5) AS value",
        "ceil(avg(w)) AS weight",
        "count(*) AS cells",
    )
    return cells.groupBy(*day).agg(*map(expr, figures))


def _subtract_baseline(series: DataFrame, usual: DataFrame, *within: str) -> DataFrame:
    """Subtract the ``usual`` series of the same kind, on the days that it has. A series keeps its own days."""
    beside = usual.selectExpr(
        *within, *_KIND, "dates AS usual_dates", "values AS usual"
    )
    # Without a hole before it, a date's place follows from the first date and need not be searched.
    offset = "datediff(day, usual_dates[0])"
    place = f"if(get(usual_dates, {offset}) = day, {offset}, int(array_position(usual_dates, day)) - 1)"
    differences = (
        f"transform(dates, (day, i) -> values[i] - coalesce(get(usual, {place}), 0))"
    )
    return (
        series.join(beside, [*within, *_KIND], "left")
        .withColumn("values", expr(f"if(usual IS NULL, values, {differences})"))
        .drop("usual_dates", "usual")
    )


def _centre_on_median(series: DataFrame) -> DataFrame:
    values = expr("transform(values, value -> value - median)")
    return _with_median(series, "values").withColumn("values", values).drop("median")


def _with_median(series: DataFrame, numbers: str) -> DataFrame:
    """Add the ``median`` of an array; null if it is empty."""
    median = "0.5D * get(ranked, int((size(ranked) - 1) / 2)) + 0.5D * get(ranked, int(size(ranked) / 2))"
    return _with_columns_evaluated_once(
        _with_columns_evaluated_once(series, ranked=f"sort_array({numbers})"),
        median=median,
    ).drop("ranked")


def _with_columns_evaluated_once(rows: DataFrame, **figures: str) -> DataFrame:
    """Add columns that are computed once per row. A plain column could be inlined into a loop over the days."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in figures.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def _collect_series(days: DataFrame, *keys: str) -> DataFrame:
    in_time = days.groupBy(*keys).agg(
        sort_array(collect_list(struct(*_ARRAYS.values()))).alias("days")
    )
    return in_time.select(
        *keys, *(col("days")[field].alias(name) for name, field in _ARRAYS.items())
    )


def _explode_series(series: DataFrame) -> DataFrame:
    return series.select(
        "*", inline(arrays_zip(*_ARRAYS)).alias(*_ARRAYS.values())
    ).drop(*_ARRAYS)


def _city_series(facts: DataFrame, cities: DataFrame, settings: Settings) -> DataFrame:
    """Each city's daily levels and spreads, centred on their medians. A day weighs the square of its hours.

    One shuffle by city serves every step, and facts that are already partitioned by city need none.
    """
    measures = get_measure_columns(facts)
    per_measure = (
        f"""struct(least(count({name}) * count({name}), {_FULL_DAY}) AS weight,
                   avg({name}) AS level, ln(stddev_pop({name}) + {MIN_NOISE}D) AS spread) AS {name}"""
        for name in measures
    )
    measured_days = (
        f"""struct('{name}' AS measure_name,
                   filter(transform(days, day -> struct(day.date_key AS date_key, day.{name} AS figures)),
                          day -> day.figures.weight > 0) AS days)"""
        for name in measures
    )
    days = (
        nullify_out_of_range(facts.repartition("city_id"), settings)
        .selectExpr(
            "city_id",
            "date_key",
            *(f"{scaled_measure_sql(name)} AS {name}" for name in measures),
        )
        .groupBy("city_id", "date_key")
        .agg(*map(expr, per_measure))
    )
    return _centre_on_median(
        join_city_dimension(days, cities, "aqi_grid")
        .groupBy("city_id", "aqi_grid")
        .agg(sort_array(collect_list(struct("date_key", *measures))).alias("days"))
        .selectExpr("city_id", "aqi_grid", f"inline(array({', '.join(measured_days)}))")
        .filter("size(days) > 0")
        .selectExpr(
            "city_id",
            "aqi_grid",
            "measure_name",
            "days.date_key AS dates",
            "days.figures.weight AS weights",
            "stack(2, 'level', days.figures.level, 'spread', days.figures.spread) AS (aspect, values)",
        )
    )
