"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filter: compute each shingle's document frequency over the whole corpus. A set of n shingles that needs an
   overlap of T shares one of its n - T + 1 rarest shingles (its prefix) with every match. Most sets have only unique
   shingles in their prefix and are pruned here.
2. Deduplicate identical sets, assign each remaining set to a size-bounded home shard alongside its likely matches,
   and search each shard with DivideSkip.
3. If a set still shares a prefix shingle with another component, probe that component's shard with it.

Searches skip sets that are already in the query's component, so a cluster of near-duplicates costs about one comparison
per member instead of one per pair, while every link that could change a component is still checked.
"""

from collections import Counter
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from airledger.llm import arrays
from airledger.llm.components import components
from airledger.llm.divide_skip import InvertedIndex
from airledger.llm.exchange import (
    RequestBatch,
    RequestCombiner,
    run_bucket_exchange,
    assign_buckets,
)
from airledger.llm.tasks import (
    Columns,
    select_id_and_text,
    run_materialized_steps,
    map_groups,
)
from airledger.llm.text import Tokens, block_slices
from airledger.scaling.skew import with_group_aggregates
from airledger.sources.scratch import materialize

SHINGLES_PER_SHARD = 500_000

# Small sets get a minimum weight, which also bounds the number of sets in a shard.
_WEIGHT = "greatest(size, 128)"
_FITS = "size <= most_reach AND least_size <= reach"
_TALLY = np.dtype([("key", "<u4"), ("count", "u1")])
_MERGED_TALLY = np.dtype([("key", "<u4"), ("count", "<u4")])
_PROFILE = (
    "doc_id long, n_shingles long, n_shared long, commonness double, digest binary, "
    "short_lists array<long>, shingles binary"
)


def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles of
    ``shingle_words`` words, compared by 64-bit hash; a shorter text is a single shingle. Two documents are linked when
    their intersection is at least ``percent`` of their union (the threshold is inclusive). ``count_links`` adds
    ``n_links``, the exact number of directly linked rows. This disables same-component skipping, so a cluster of
    near-duplicates takes quadratic time, though its pairs are still distributed across tasks and never materialized.

    Null or blank texts have no shingles and are never linked. Rows with a null ``doc_id`` are never linked either, and
    get a null component. Texts are never truncated. Duplicate rows count as ordinary copies; different texts with the
    same id each get a row, and their components may merge through that id. Empty input returns no rows. Other columns
    are ignored, regardless of name.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 100 percent"
        )
    return run_materialized_steps(
        documents.sparkSession,
        partial(
            _similarity_join,
            select_id_and_text(documents),
            shingle_words,
            percent,
            count_links,
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus rows with a null id. All columns are preserved."""
    duplicates = find_similar_documents(documents, shingle_words, percent).filter(
        "doc_id != component_id"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _similarity_join(
    documents: DataFrame, shingle_words: int, percent: int, counting: bool
) -> DataFrame:
    build_requests = partial(_build_count_requests, shingle_words)
    build_profiles = partial(_build_document_profiles, shingle_words, percent)
    combiner = RequestCombiner(
        _merge_count_requests,
        partial(_compute_frequency_classes, _MERGED_TALLY),
        _split_class_responses,
    )
    profiles = materialize(
        run_bucket_exchange(
            documents,
            build_requests,
            partial(_compute_frequency_classes, _TALLY),
            combiner,
            build_profiles,
            _PROFILE,
        )
    )
    candidates = profiles.filter("n_shared > 0 AND doc_id IS NOT NULL")
    agg_exprs = [
        f"first({name}) AS {name}"
        for name in ("n_shingles", "n_shared", "commonness", "short_lists")
    ]
    agg_exprs += ["min(doc_id) AS set_id", "count(*) AS copies"]
    sets = materialize(candidates.groupBy("digest").agg(*map(expr, agg_exprs)))

    entries = materialize(_filter_entries_by_size(sets, percent))
    home_shards = materialize(_assign_home_shards(entries))
    search = partial(_search_shards, candidates, sets if counting else None, percent)
    links = search(
        _replicate_anchors(
            home_shards.withColumn("anchor", col("set_id")) if counting else home_shards
        )
    )
    component_labels = components(links)
    home_shards = materialize(_with_component(home_shards, component_labels))
    probes = materialize(
        _all_pair_probes(entries, home_shards)
        if counting
        else _cross_component_probes(entries, home_shards)
    )
    if not probes.isEmpty():
        links = links.union(search(_build_search_assignments(home_shards, probes)))
        component_labels = components(links)

    labeled_sets = _with_component(sets, component_labels).select(
        "digest", "set_id", "copies", "component_id"
    )
    output_exprs = [
        "n_shingles",
        "nvl2(doc_id, coalesce(component_id, doc_id), NULL) AS component_id",
    ]
    if counting:
        link_counts = links.groupBy(col("a").alias("set_id")).agg(
            F.sum("reached").alias("reached")
        )
        labeled_sets = labeled_sets.join(link_counts, "set_id", "left")
        output_exprs.append(
            "nvl2(doc_id, coalesce(copies - 1, 0) + coalesce(reached, 0), 0) AS n_links"
        )
    return profiles.join(materialize(labeled_sets), "digest", "left").selectExpr(
        "doc_id", *output_exprs
    )


def _filter_entries_by_size(sets: DataFrame, percent: int) -> DataFrame:
    """Explode prefixes into posting list entries, dropping those with no size-compatible set on the same list.

    The overlap of two sets is at most the number of shingles either has from their rarest common shingle onward. This
    positional bound gives an entry's ``reach``: the size of the largest set it can still match.
    """
    entries = sets.selectExpr(
        "*", "posexplode(short_lists) AS (rank, shingle)"
    ).selectExpr(
        "shingle",
        "set_id",
        "commonness",
        "n_shingles AS size",
        f"(n_shared - rank) * {100 + percent} div {percent} - n_shingles AS reach",
    )
    agg_exprs = (
        "min(set_id) AS hub",
        "count(*) AS length",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
    )
    shingle_stats = materialize(
        entries.groupBy("shingle").agg(*map(expr, agg_exprs)).filter("length > 1")
    )
    compatible_entries = entries.join(shingle_stats, "shingle").filter(_FITS)
    return compatible_entries.select(*entries.columns, "hub")


def _assign_home_shards(entries: DataFrame) -> DataFrame:
    """Assign each set to a shard by its smallest ``hub``, salting large groups across several shards.

    A group's ``anchor`` is the set with the most frequent shingles, which is the most likely to match the rest.
    """
    agg_exprs = (
        "min(hub) AS hub",
        "max(size) AS size",
        "max(commonness) AS commonness",
    )
    sets = materialize(entries.groupBy("set_id").agg(*map(expr, agg_exprs)))
    total_weight = sets.selectExpr(f"coalesce(sum({_WEIGHT}), 0)").first()[0]
    num_shards = max(
        ceil(total_weight / SHINGLES_PER_SHARD),
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    # Limit each slice to half the average shard weight, so shards stay balanced when slices land in the same one.
    num_slices = expr(
        f"least(ceil(try_divide(2 * sum({_WEIGHT}), {total_weight / num_shards}D)), {num_shards}) AS slices"
    )
    grouped_sets = with_group_aggregates(
        sets,
        ["hub"],
        num_slices,
        expr("max(struct(commonness, set_id)).set_id AS anchor"),
    )
    shard_expr = f"pmod(pmod(xxhash64(hub), {num_shards}) + pmod(xxhash64(set_id), slices), {num_shards}) AS shard"
    return grouped_sets.selectExpr("set_id", "anchor", shard_expr)


def _replicate_anchors(home_shards: DataFrame) -> DataFrame:
    """Place each set in its home shard, and replicate each anchor to all of its group's shards to connect them."""
    assignments = home_shards.selectExpr(
        "shard", "explode(array(set_id, anchor)) AS set_id"
    ).distinct()
    return assignments.selectExpr(
        "*",
        "0L AS wave",
        "set_id AS component_id",
        "true AS is_host",
        "true AS is_query",
    )


def _cross_component_probes(entries: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Return the other shards in which each set may match a set from a different component.

    The largest component on each posting list sends no probes, since the other components probe it.
    """
    sharded_entries = _join_home_shards(entries, home_shards)
    component_counts = sharded_entries.groupBy("shingle", "component_id").count()
    agg_exprs = (
        "max(struct(`count`, component_id)).component_id AS largest",
        "count(*) AS components",
    )
    cross_component_shingles = materialize(
        component_counts.groupBy("shingle")
        .agg(*map(expr, agg_exprs))
        .filter("components > 1")
    )
    predicate = "component_id != largest AND host != shard AND (component_id != lowest OR component_id != highest)"
    return _select_probes(
        materialize(sharded_entries.join(cross_component_shingles, "shingle")),
        predicate,
    )


def _all_pair_probes(entries: DataFrame, home_shards: DataFrame) -> DataFrame:
    """Return the higher-numbered shards in which each set may have a match, so each pair is compared once."""
    return _select_probes(_join_home_shards(entries, home_shards), "host > shard")


def _join_home_shards(entries: DataFrame, home_shards: DataFrame) -> DataFrame:
    return materialize(
        entries.join(home_shards, "set_id").drop("commonness", "hub", "anchor")
    )


def _select_probes(sharded_entries: DataFrame, predicate: str) -> DataFrame:
    """Select probes by joining entries to posting list aggregates per ``host`` shard, avoiding a pairwise join."""
    agg_exprs = ("min(size) AS least_size", "max(reach) AS most_reach")
    agg_exprs += ("min(component_id) AS lowest", "max(component_id) AS highest")
    host_stats = materialize(
        sharded_entries.groupBy("shingle", col("shard").alias("host")).agg(
            *map(expr, agg_exprs)
        )
    )
    probes = sharded_entries.join(host_stats, "shingle").filter(
        f"{_FITS} AND {predicate}"
    )
    return probes.selectExpr(
        "host AS shard", "set_id", "component_id", "size"
    ).distinct()


def _build_search_assignments(home_shards: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign host sets and probes to tasks, splitting a heavily probed shard into waves of one task each."""
    wave_counts = materialize(
        probes.groupBy("shard").agg(
            expr(f"ceil(sum({_WEIGHT}) / {SHINGLES_PER_SHARD}) AS waves")
        )
    )
    common_cols = ("shard", "set_id", "component_id")
    hosts = home_shards.join(wave_counts, "shard").selectExpr(
        *common_cols, "explode(sequence(0L, waves - 1)) AS wave", "true AS is_host"
    )
    queries = probes.join(wave_counts, "shard").selectExpr(
        *common_cols, "pmod(hash(set_id), waves) AS wave", "false AS is_host"
    )
    return hosts.union(queries).withColumn("is_query", ~col("is_host"))


def _with_component(sets: DataFrame, component_labels: DataFrame) -> DataFrame:
    labeled_sets = sets.join(
        component_labels.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labeled_sets.withColumn("component_id", coalesce("component_id", "set_id"))


def _search_shards(
    profiles: DataFrame, counted_sets: DataFrame | None, percent: int, seats: DataFrame
) -> DataFrame:
    assigned_sets = seats.join(
        profiles.selectExpr("doc_id AS set_id", "n_shingles", "commonness", "shingles"),
        "set_id",
    )
    if counted_sets is not None:
        assigned_sets = assigned_sets.join(
            counted_sets.select("set_id", "copies"), "set_id"
        ).distinct()
    schema = "a long, b long, reached long"
    return materialize(
        map_groups(
            assigned_sets, ["shard", "wave"], partial(_search_shard, percent), schema
        )
    )


def _search_shard(percent: int, shard: pa.Table) -> Columns:
    """Return a spanning forest of the links between a shard's query sets and host sets.

    If the ``copies`` column is present, each matched set also gets a self-link carrying the number of rows it matched.
    """
    shard = shard.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    index = InvertedIndex(*arrays.from_binary(shard["shingles"], np.uint64))
    sizes, component_ids, is_host = (
        shard[name].to_numpy().copy()
        for name in ("n_shingles", "component_id", "is_host")
    )
    copies = shard["copies"].to_pylist() if "copies" in shard.column_names else None
    queries = np.flatnonzero(
        shard["is_query"].to_numpy() & (100 * index.shared >= percent * sizes)
    )
    links = Counter()

    def prune_candidates(hosts: np.ndarray) -> np.ndarray:
        return hosts if copies else hosts[component_ids[hosts] != component_ids[query]]

    def find_next_candidate(start: int) -> int:
        pos = candidates.searchsorted(start)
        return int(candidates[pos]) if pos < len(candidates) else len(sizes)

    for query in queries[
        np.argsort(-shard["commonness"].to_numpy()[queries], kind="stable")
    ].tolist():
        is_host[query] = False
        size = int(sizes[query])
        first, last = sizes.searchsorted(
            [-(-percent * size // 100), 100 * size // percent + 1]
        )
        min_overlap = -(-percent * (size + sizes[first:last]) // (100 + percent))
        is_candidate = is_host[first:last] & (
            np.minimum(index.shared[first:last], index.shared[query]) >= min_overlap
        )
        candidates = prune_candidates(first + np.flatnonzero(is_candidate))
        candidates = candidates[
            index.most_overlap(query, candidates) >= min_overlap[candidates - first]
        ]
        if not len(candidates):
            continue
        for host, overlap in index.search(
            query, int(min_overlap[candidates[0] - first]), find_next_candidate
        ):
            if overlap < min_overlap[host - first]:
                continue
            if copies:
                links.update(
                    {(query, query): copies[host], (host, host): copies[query]}
                )
            if component_ids[host] != component_ids[query]:
                links[query, host] = 0
                component_ids[component_ids == component_ids[host]] = component_ids[
                    query
                ]
                candidates = prune_candidates(candidates)
    return *shard["set_id"].to_numpy()[
        np.array(list(links), np.int64).reshape(-1, 2).T
    ], list(links.values())


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    parts = []
    for rows in block_slices(texts):
        words = Tokens.between_spaces(pc.ascii_lower(texts[rows]))
        parts.append(
            arrays.distinct_per_segment(
                *arrays.hash_windows(words.hashes(), words.bounds, shingle_words)[:2]
            )
        )
    shingles, offsets = zip(*parts)
    return np.concatenate(shingles), arrays.offsets_from_sizes(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _counting_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each shingle's bucket and low 32 bits into a key. Collisions only inflate counts, so no link is lost."""
    return assign_buckets(shingles, buckets).astype(np.uint64) << np.uint64(
        32
    ) | shingles.astype(np.uint32)


def _build_count_requests(
    shingle_words: int, block: pa.RecordBatch, buckets: int
) -> RequestBatch:
    keys = np.sort(
        _counting_keys(_shingle_sets(block["text"], shingle_words)[0], buckets)
    )
    run_offsets = arrays.run_offsets(keys)
    unique_keys = keys[run_offsets[:-1]]
    key_counts = np.rec.fromarrays(
        [unique_keys.astype(np.uint32), np.minimum(np.diff(run_offsets), 255)],
        dtype=_TALLY,
    )
    aside = {
        "doc_id": block["doc_id"],
        "text": block["text"],
        "buckets": np.array([buckets]),
    }
    return RequestBatch(
        unique_keys >> np.uint64(32), key_counts, np.arange(len(run_offsets)), aside
    )


def _merge_count_requests(questions: pa.Array, buckets: np.ndarray) -> RequestBatch:
    key_counts, _ = arrays.from_binary(questions, _TALLY)
    unique_keys, inverse_indices = np.unique_inverse(
        buckets.astype(np.uint64) << np.uint64(32) | key_counts["key"]
    )
    counts = np.bincount(inverse_indices, key_counts["count"])
    merged = np.rec.fromarrays(
        [unique_keys.astype(np.uint32), counts], dtype=_MERGED_TALLY
    )
    return RequestBatch(
        unique_keys >> np.uint64(32),
        merged,
        np.arange(len(merged) + 1),
        {"places": inverse_indices.astype(np.int32)},
    )


def _split_class_responses(answers: np.ndarray) -> pa.Array:
    return arrays.to_binary(answers, np.arange(len(answers) + 1))


def _compute_frequency_classes(tally: np.dtype, questions: pa.Array) -> pa.Array:
    """Return ceil(log2(document frequency)) for each shingle, which is 0 only if it occurs in a single document."""
    key_counts, offsets = arrays.from_binary(questions, tally)
    packed_keys = np.sort(
        key_counts["key"].astype(np.uint64) << np.uint64(32)
        | np.arange(len(key_counts), dtype=np.uint64)
    )
    order = packed_keys.astype(np.uint32)
    run_offsets = arrays.run_offsets(packed_keys >> np.uint64(32))
    doc_freqs = arrays.segment_sums(key_counts["count"][order], run_offsets)
    freq_classes = np.empty(len(key_counts), np.uint8)
    freq_classes[order] = np.repeat(
        np.ceil(np.log2(doc_freqs)).astype(np.uint8), np.diff(run_offsets)
    )
    return arrays.to_binary(freq_classes, offsets)


def _build_document_profiles(
    shingle_words: int, percent: int, aside: dict[str, pa.Array], answers: np.ndarray
) -> Columns:
    """Build each document's profile, storing its shared shingles and prefix only if it shares enough to match."""
    shingles, offsets = _shingle_sets(aside["text"], shingle_words)
    freq_classes = answers[
        np.unique_inverse(
            _counting_keys(shingles, aside["buckets"][0].as_py())
        ).inverse_indices
    ]
    sizes = np.diff(offsets)
    shared_counts = arrays.segment_sums(freq_classes > 0, offsets)
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    shared_counts[prefix_lengths == 0] = 0

    shared_indices = np.flatnonzero(
        (freq_classes > 0) & np.repeat(shared_counts > 0, sizes)
    )
    shared_offsets = arrays.offsets_from_sizes(shared_counts)
    rarest_first = shared_indices[
        np.argsort(
            arrays.segment_ids_from_offsets(shared_offsets) << 8
            | freq_classes[shared_indices],
            kind="stable",
        )
    ]
    prefix_shingles = shingles[
        rarest_first[arrays.concat_ranges(shared_offsets[:-1], prefix_lengths)]
    ]
    digests = np.stack(
        [
            arrays.segment_sums(shingles, offsets),
            arrays.segment_sums(arrays.mix64(shingles), offsets),
        ],
        axis=1,
    )
    return (
        aside["doc_id"],
        sizes,
        shared_counts,
        arrays.segment_sums(freq_classes, offsets) / np.maximum(sizes, 1),
        arrays.to_binary(digests.ravel(), 2 * np.arange(len(offsets))),
        arrays.to_lists(prefix_shingles, arrays.offsets_from_sizes(prefix_lengths)),
        arrays.to_binary(shingles[shared_indices], shared_offsets),
    )
