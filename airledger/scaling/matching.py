"""Find matching hourly series without an all-pairs comparison.

Two cities are compared only on their overlapping hours, so hashing whole series would miss most matches,
while a self-join on the hour is quadratic. Matching has three steps:

1. Deduplicate cities with identical histories into one *series*.
2. Split each series into four-hour *blocks*. Two series are a candidate pair if they match on all overlapping
   hours within some block, found by an equi-join on a hash of those hours. Approximate matching joins on
   triples of hours instead, and also on single hours for sparse series.
3. Compare candidate pairs over their full history.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    expr,
    hour,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from airledger.functions.temporal import hours, slot_number, slot_start
from airledger.scaling import skew
from airledger.scaling.components import with_connected_component
from airledger.scaling.families import find_families
from airledger.scaling.ranking import first_row_per_key
from airledger.sources.scratch import materialize

BLOCK_HOURS = 4

# Sample size for choosing the block that splits a skewed key. Any choice of block preserves all identical pairs.
PANEL_SIZE = 32

# A series is dense if at least DENSE_SHARE of its readings start a run of three consecutive hours, and stuck if
# at least STUCK_SHARE start a run of three equal values.
DENSE_SHARE = 0.75
STUCK_SHARE = 0.25

_YEAR_HOURS = 8760
_SLOTS = [f"value_{slot}" for slot in range(BLOCK_HOURS)]
_CONTENT = ", ".join(["mask", *_SLOTS])
_FULL_MASK = 2**BLOCK_HOURS - 1
_ENTRY_COLUMNS = ("series", "hours", "side", "hubs", "probing")


class SeriesIndex:
    """Index of the facts of registered cities, used to find matching series.

    ``members`` maps each city to its series. ``blocks`` has one row per series and block, with a ``mask`` of
    the hours present and a hash of each hour's measures. Series with the same ``side`` belong entirely to one
    declared grid cell and are never paired.
    """

    def __init__(
        self, facts: DataFrame, cities: DataFrame, measures: Sequence[str]
    ) -> None:
        city_blocks = materialize(_build_city_blocks(facts, measures))
        fingerprints = _compute_fingerprints(city_blocks)
        series_key = fingerprints.columns[1:]
        with_cells = materialize(
            fingerprints.join(cities.select("city_id", "aqi_grid"), "city_id")
        )
        self._series = materialize(
            with_cells.groupBy(series_key)
            .agg(
                expr("min(city_id) AS city_id"),
                expr(
                    "if(min(aqi_grid) = max(aqi_grid), min(aqi_grid), null) AS sole_cell"
                ),
            )
            .withColumn("series", monotonically_increasing_id())
            .withColumn(
                "side",
                expr(
                    "nvl2(sole_cell, xxhash64('cell', sole_cell), xxhash64('city', city_id))"
                ),
            )
        )
        self.members = with_cells.join(
            self._series.select(*series_key, "series"), series_key
        ).drop(*series_key)
        blocks = city_blocks.join(
            self._series.select("city_id", "series", "hours", "side"), "city_id"
        )
        self.blocks = materialize(blocks.drop("city_id").withColumn("opens", _opens()))

    def identical(self) -> DataFrame:
        """Return the series pairs that match on every overlapping hour."""
        return self._with_own_pairs(self._identical_among(self._opening_entries()))

    def identical_in_bulk(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return (group pairs, group members) tables that cover each city pair from ``identical`` exactly once.

        Family members with the same hub hours form one group, and groups are paired without comparing their series.
        A large set of duplicates therefore needs almost no comparisons, even if their coverage differs.
        """
        entries = self._opening_entries()
        if not skew.is_skewed(entries, ["key"]):
            return [
                (
                    self._with_own_pairs(
                        _filter_exact_matches(self._matches(entries, crowded=False))
                    ),
                    self.members,
                )
            ]

        families = find_families(entries, self._hourly())
        regrouped = (
            entries.drop("hubs").join(families, "series", "left").fillna({"hubs": 1})
        )
        regrouped = regrouped.withColumn("side", coalesce("family", "side")).select(
            entries.columns
        )
        self_pairs = self._own_pairs().join(
            families.selectExpr("series AS series_a"), "series_a", "left_anti"
        )
        verified_pairs = self._identical_among(materialize(regrouped)).union(self_pairs)

        grouped = families.withColumn("group", xxhash64("family", "hubs"))
        groups = materialize(grouped.drop("series").distinct())
        a, b = (
            groups.toDF("family", f"hubs_{suffix}", f"series_{suffix}")
            for suffix in "ab"
        )
        inferred_pairs = a.join(b, "family").filter(
            "series_a <= series_b AND (hubs_a & hubs_b) != 0"
        )
        group_members = self.members.join(grouped, "series").withColumn(
            "series", col("group")
        )
        return [(verified_pairs, self.members), (inferred_pairs, group_members)]

    def identical_links(self) -> DataFrame:
        """Return a subset of the ``identical`` pairs that yields the same connected components of grid cells.

        For skewed keys, each series is first compared with the key's longest series. Matches are merged into one
        ``side``, so a large set of duplicates costs a few comparisons per series instead of one per pair.
        """
        entries, results = self._opening_entries(), []
        if skew.is_skewed(entries, ["key"]):
            with_longest = skew.with_group_aggregates(
                entries, ["key"], expr("max(struct(hours, series, side)) AS hub")
            )
            candidates = with_longest.filter("side != hub.side").selectExpr(
                "series AS series_a",
                "hub.series AS series_b",
                "side AS side_a",
                "hub.side AS side_b",
            )
            matched = materialize(
                _filter_exact_matches(
                    self._compared(candidates.distinct(), crowded=True)
                )
            )
            merged = with_connected_component(
                entries, "side", matched.select("side_a", "side_b")
            )
            entries = materialize(
                merged.drop("side").withColumnRenamed("component", "side")
            )
            results.append(matched.drop("side_a", "side_b"))
        results.append(self._identical_among(entries))
        return self._with_own_pairs(reduce(DataFrame.union, results))

    def agreeing_somewhere(self, min_equal_hours: int) -> DataFrame:
        """Return the series pairs that match on a probe triple of either series. Skewed keys are not refined.

        Two sparse series may share no such triple, so they are also paired if at least ``min_equal_hours`` hours match.
        """
        hourly = self._hourly()
        probe_times = materialize(_select_probe_triples(hourly))
        time_cols = ["at", "second", "third"]
        triples = hourly.join(probe_times.select(time_cols).distinct(), "at")
        for time_col in time_cols[1:]:
            later_values = hourly.selectExpr(
                "series", f"at AS {time_col}", f"value AS {time_col}_value"
            )
            triples = triples.join(later_values, ["series", time_col])
        key = xxhash64(*time_cols, "value", "second_value", "third_value")
        targets = materialize(
            triples.select(key.alias("key"), "series", "hours", "side", *time_cols)
        )
        probes = targets.join(
            probe_times, ["series", *time_cols], "left_semi"
        ).withColumn("probing", lit(True))
        entries = _find_cross_side_keys(
            probes.unionByName(targets.withColumn("probing", lit(False)))
        )
        is_skewed = skew.is_skewed(entries, ["key"])
        sparse_pairs = materialize(
            _find_pairs_with_min_matches(_filter_sparse_series(hourly), min_equal_hours)
        )
        pairs = _find_candidate_pairs(entries, is_skewed).union(sparse_pairs).distinct()
        return self._with_own_pairs(
            self._compared(
                pairs, is_skewed or skew.is_skewed(sparse_pairs, ["series_a"])
            )
        )

    def city_pairs(self, series_pairs: DataFrame) -> DataFrame:
        """Expand series pairs into pairs of cities in different grid cells."""
        cities = self.members.select("series", "aqi_grid", "city_id")
        left = series_pairs.join(
            cities.toDF("series_a", "cell_a", "city_a"), "series_a"
        )
        right = cities.toDF("series_b", "cell_b", "city_b")
        pairs = skew.join_across_groups(
            left, right, "series_b", "cell_b", expr("cell_a != cell_b")
        )
        return pairs.filter("series_a != series_b OR city_a < city_b").selectExpr(
            "least(city_a, city_b) AS city_a",
            "greatest(city_a, city_b) AS city_b",
            "if(city_a < city_b, cell_a, cell_b) AS cell_a",
            "if(city_a < city_b, cell_b, cell_a) AS cell_b",
            "shared_hours",
            "equal_hours",
        )

    def _opening_entries(self) -> DataFrame:
        """Build join keys that cover every identical pair while using only a few blocks as probes.

        Two series share no hours before their first overlapping block, so one of them has at most half of the
        preceding block. For that series, the first overlapping block has ``opens`` set and is used as a probe.
        Each probe emits a key per subset of its hours, and each target block emits a key for its overlap with
        each probe mask.
        """
        probe_blocks = self.blocks.filter("opens")
        masks = materialize(
            probe_blocks.selectExpr("block", "mask AS probe_mask").distinct()
        )
        probes = probe_blocks.selectExpr(
            "*",
            "true AS probing",
            "mask AS probe_mask",
            f"explode(sequence(1, {_FULL_MASK})) AS shared",
        ).filter("(shared & mask) = shared")
        targets = (
            self.blocks.join(masks, "block")
            .withColumn("shared", expr("mask & probe_mask"))
            .withColumn("probing", lit(False))
        )
        values = ", ".join(
            f"if(getbit(shared, {slot}) = 1, {name}, null)"
            for slot, name in enumerate(_SLOTS)
        )
        key = expr(f"xxhash64(block, probe_mask, shared, {values})")
        return _find_cross_side_keys(
            probes.unionByName(targets).filter("shared != 0").withColumn("key", key)
        )

    def _hourly(self) -> DataFrame:
        slots = self.blocks.selectExpr(
            "*", f"posexplode(array({', '.join(_SLOTS)})) AS (slot, value)"
        )
        time_expr = "block + slot * INTERVAL 1 HOUR AS at"
        return slots.filter("value IS NOT NULL").selectExpr(
            "series", "hours", "side", time_expr, "value"
        )

    def _identical_among(self, entries: DataFrame) -> DataFrame:
        is_skewed = skew.is_skewed(entries, ["key"])
        return _filter_exact_matches(
            self._matches(self._thinned(entries) if is_skewed else entries, is_skewed)
        )

    def _matches(self, entries: DataFrame, crowded: bool) -> DataFrame:
        return self._compared(
            _find_candidate_pairs(entries, crowded).distinct(), crowded
        )

    def _thinned(self, entries: DataFrame) -> DataFrame:
        """Split skewed keys shared by unrelated series, such as the keys for a block during a feed outage.

        Each skewed key is refined using the block in which its series differ most. Two series that both have that
        block remain candidates only if they match on it; a series without it remains a candidate for all others.
        This preserves every identical pair and repeats until the candidate count stops falling significantly.
        """
        full_blocks = self.blocks.filter(f"mask = {_FULL_MASK}").selectExpr(
            "series", "block", f"xxhash64({_CONTENT}) AS print"
        )
        subkeys = """CASE WHEN block IS NULL THEN array('all')
                          WHEN probing THEN nvl2(print, array(string(print), 'lacking'), array('all'))
                          ELSE array(coalesce(string(print), 'lacking'), 'all') END"""
        pair_count = math.inf
        while True:
            skewed_keys = (
                entries.select("key", "probing", "side")
                .distinct()
                .groupBy("key")
                .agg(expr("double(count_if(probing)) * count_if(NOT probing) AS pairs"))
                .filter(col("pairs") > skew.ROWS_PER_SLICE**2)
            )
            prev_pair_count = pair_count
            pair_count = skewed_keys.agg(F.sum("pairs")).first()[0]
            if pair_count is None or pair_count > 0.8 * prev_pair_count:
                return entries

            rank = row_number().over(
                Window.partitionBy("key", "probing").orderBy(xxhash64("side", "hours"))
            )
            sample = (
                entries.join(skewed_keys, "key", "left_semi")
                .withColumn("seat", rank)
                .filter(f"seat <= {PANEL_SIZE}")
            )
            score_expr = "count(DISTINCT if(probing, print, null)) * count(DISTINCT if(probing, null, print)) AS variety"
            block_scores = (
                sample.join(full_blocks, "series")
                .groupBy("key", "block")
                .agg(expr(score_expr))
            )
            split_blocks = first_row_per_key(
                block_scores.filter("variety > 1"), ["key"], [desc("variety"), "block"]
            )
            entries = materialize(
                entries.join(split_blocks, "key", "left")
                .join(full_blocks, ["series", "block"], "left")
                .withColumn("subkey", explode(expr(subkeys)))
                .selectExpr("xxhash64(key, subkey) AS key", *_ENTRY_COLUMNS)
            )

    def _compared(self, pairs: DataFrame, crowded: bool) -> DataFrame:
        """Compute ``shared_hours`` and ``equal_hours`` for the given distinct series pairs.

        Each pair expands to one row per block of ``series_a``, so that should be the shorter series.
        """
        contents = self.blocks.selectExpr("series", "block", f"struct({_CONTENT})")
        a, b = (contents.toDF(f"series_{suffix}", "block", suffix) for suffix in "ab")
        expanded = (
            skew.salted_join(a, materialize(pairs), ["series_a"])
            if crowded
            else a.join(pairs, "series_a")
        )
        matches = " + ".join(f"if(a.{name} = b.{name}, 1, 0)" for name in _SLOTS)
        return (
            expanded.join(b, ["series_b", "block"])
            .groupBy(pairs.columns)
            .agg(
                expr("sum(bit_count(a.mask & b.mask)) AS shared_hours"),
                expr(f"sum({matches}) AS equal_hours"),
            )
        )

    def _with_own_pairs(self, pairs: DataFrame) -> DataFrame:
        return pairs.union(self._own_pairs())

    def _own_pairs(self) -> DataFrame:
        """Return a self-pair for each series whose cities span multiple grid cells."""
        pair_exprs = (
            "series AS series_a",
            "series AS series_b",
            "hours AS shared_hours",
            "hours AS equal_hours",
        )
        return self._series.filter("sole_cell IS NULL").selectExpr(*pair_exprs)


def _find_cross_side_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose key has both probes and targets and more than one ``side``.

    Nearly every key has a single side, so only narrow per-key aggregates are shuffled to find the rest.
    """
    entries = entries.withColumn("hubs", lit(1)).select("key", *_ENTRY_COLUMNS)
    cross_side_expr = (
        "min(probing) != max(probing) AND min(side) != max(side) AS contested"
    )
    keys = materialize(
        entries.groupBy("key").agg(expr(cross_side_expr)).filter("contested")
    )
    return materialize(entries.join(keys, "key", "left_semi"))


def _find_candidate_pairs(entries: DataFrame, crowded: bool) -> DataFrame:
    """Pair series on their join keys, shorter series first, excluding pairs that share both a side and a hub."""
    a, b = (
        entries.filter(role).selectExpr(
            "key",
            f"struct(hours, series) AS {alias}",
            f"struct(side, hubs) AS of_{alias}",
        )
        for alias, role in (("a", "probing"), ("b", "NOT probing"))
    )
    condition = expr("of_a.side != of_b.side OR (of_a.hubs & of_b.hubs) = 0")
    joined = (
        skew.join_across_groups(a, b, "key", "of_b", condition)
        if crowded
        else a.join(b, "key").filter(condition)
    )
    return joined.selectExpr(
        "least(a, b).series AS series_a", "greatest(a, b).series AS series_b"
    )


def _filter_sparse_series(hourly: DataFrame) -> DataFrame:
    """Keep all hourly rows of series that fall below ``DENSE_SHARE`` in at least one year."""
    by_year = hourly.select(
        "series", "at", slot_number("at", _YEAR_HOURS).alias("year")
    )
    is_dense = lead("at", 2).over(
        Window.partitionBy("series", "year").orderBy("at")
    ) == col("at") + hours(2)
    density = (
        by_year.withColumn("close", is_dense.cast("int"))
        .groupBy("series", "year")
        .agg(avg("close").alias("share"))
    )
    return hourly.join(
        materialize(density.filter(f"share < {DENSE_SHARE}")), "series", "left_semi"
    )


def _find_pairs_with_min_matches(hourly: DataFrame, min_equal_hours: int) -> DataFrame:
    """Return cross-side series pairs with at least ``min_equal_hours`` matching hours, shorter series first."""
    keyed = materialize(
        hourly.selectExpr(
            "xxhash64(at, value) AS key", "struct(hours, series) AS holder", "side"
        )
    )
    a, b = (keyed.toDF("key", suffix, f"side_{suffix}") for suffix in "ab")
    joined = skew.join_across_groups(
        a, b, "key", "side_b", expr("side_a != side_b")
    ).filter("a < b")
    match_counts = joined.groupBy(
        expr("a.series AS series_a"), expr("b.series AS series_b")
    ).count()
    return match_counts.filter(col("count") >= min_equal_hours).drop("count")


def _select_probe_triples(hourly: DataFrame) -> DataFrame:
    """Select the hour triples (``at``, ``second``, ``third``) that each series uses as probes.

    Fewer than three hours would match by chance. Dense series use non-overlapping triples of consecutive hours.
    Sparse series use every three successive readings, regardless of gaps, plus each hour combined with the same
    hour on the next two days. Constant-value runs are excluded unless the series is stuck, because a failing feed
    produces them for unrelated cities.
    """
    year_window = Window.partitionBy("series", slot_number("at", _YEAR_HOURS))
    second, third = (
        lead(struct("at", "value"), offset).over(year_window.orderBy("at"))
        for offset in (1, 2)
    )
    triples = hourly.withColumns({"second": second, "third": third}).dropna(
        subset="third"
    )
    flagged = triples.selectExpr(
        "*",
        "third.at = at + INTERVAL 2 HOURS AS close",
        "value = second.value AND value = third.value AS flat",
    )
    shares = {
        f"{name}_share": avg(col(name).cast("int")).over(year_window)
        for name in ("close", "flat")
    }
    stack_args = "false, second.at, third.at, true, at + INTERVAL 24 HOURS, at + INTERVAL 48 HOURS"
    return (
        flagged.withColumns(shares)
        .filter(f"NOT flat OR flat_share >= {STUCK_SHARE}")
        .selectExpr(
            "series",
            "at",
            "close",
            "close_share",
            f"stack(2, {stack_args}) AS (daily, second, third)",
        )
        .filter(
            f"close_share < {DENSE_SHARE} OR close AND NOT daily AND hour(at) % 3 = 0"
        )
        .select("series", "at", "second", "third")
    )


def _filter_exact_matches(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.filter("equal_hours = shared_hours")


def _opens() -> Column:
    """Flag a block as a probe unless the immediately preceding block is known to be more than half full."""
    subhour_offset = col("block") - slot_start("block", 1)
    year_window = Window.partitionBy(
        "series", slot_number("block", _YEAR_HOURS), subhour_offset
    ).orderBy("block")
    is_adjacent = lag("block").over(year_window) + hours(BLOCK_HOURS) == col("block")
    prev_over_half_full = bit_count(lag("mask").over(year_window)) > BLOCK_HOURS // 2
    return ~coalesce(is_adjacent & prev_over_half_full, lit(False))


def _build_city_blocks(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    # Facts never contain NaN, so it is a safe sentinel for null when hashing.
    measures_hash = xxhash64(
        *(expr(f"coalesce({name}, double('nan'))") for name in measures)
    )
    return (
        facts.select("city_id", "observed_at", measures_hash.alias("value"))
        .withColumn("slot", hour("observed_at") % BLOCK_HOURS)
        .groupBy("city_id", expr("observed_at - slot * INTERVAL 1 HOUR AS block"))
        .agg(
            expr("bit_or(shiftleft(1, slot)) AS mask"),
            *(
                expr(f"max(if(slot = {slot}, value, null)) AS {name}")
                for slot, name in enumerate(_SLOTS)
            ),
        )
    )


def _compute_fingerprints(city_blocks: DataFrame) -> DataFrame:
    """Compute each city's hour count and a 128-bit fingerprint of its full history."""
    return city_blocks.groupBy("city_id").agg(
        expr("sum(bit_count(mask)) AS hours"),
        *(
            expr(f"bit_xor(xxhash64({seed}, block, {_CONTENT})) AS print_{seed}")
            for seed in (0, 1)
        ),
    )
