"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned into shards of
bounded size. Each shard is queried with its own vectors and those of earlier shards, so that each pair can be found
exactly once. Tasks count links and merge components locally, emitting a row per vector rather than a row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, size

from airledger.llm.arrays import to_contiguous, mix64
from airledger.llm.components import components, merge_components
from airledger.llm.hnsw import BATCH_SIZE, HnswGraph
from airledger.llm.tasks import Columns, run_materialized_steps, map_groups
from airledger.scaling.skew import with_group_aggregates
from airledger.sources.scratch import materialize

# The graph uses single precision, so its threshold is relaxed slightly to avoid losing links to rounding error.
_MARGIN = 0.005


@dataclass(frozen=True)
class SearchConfig:
    """Sharding and HNSW search settings.

    Each task holds a shard of about ``shard_rows`` vectors and queries from up to ``shards_per_task`` shards. The beam
    width starts at ``beam`` and doubles until recall against brute force reaches ``min_recall`` on two samples:
    ``audit_queries`` real queries, and as many synthetic probes just within the threshold of an indexed vector.
    """

    shard_rows: int = 8192
    shards_per_task: int = 4
    degree: int = 16
    beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.98


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors with the same label and length are linked if
    the search finds the pair and their double-precision cosine similarity is at least ``min_cosine`` (inclusive).
    ``n_links`` counts directly linked rows. ``component_id`` is the smallest id in the connected component, and the
    row with that id is ``kept``. ``audited_recall`` is the lowest recall measured in the vector's shard.

    A row has no links if its id, label or vector is null, or the vector is empty, zero, or contains a null or
    non-finite value. A row with a null id has no component and is kept. Repeated rows count as ordinary duplicates.
    Empty input returns no rows. Other columns are ignored, whatever their names.
    """
    return run_materialized_steps(
        embeddings.sparkSession, partial(_deduplicate, embeddings, min_cosine, search)
    )


def _deduplicate(
    embeddings: DataFrame, min_cosine: float, search: SearchConfig
) -> DataFrame:
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest_expr = (
        f"if({is_valid}, unhex(md5(to_json(struct(label, vector)))), NULL) AS digest"
    )
    hashed = materialize(typed.selectExpr("*", digest_expr))
    agg_exprs = (
        "min(vec_id) AS node",
        "count(*) AS copies",
        "first(label) AS label",
        "first(vector) AS vector",
    )
    distinct_vectors = materialize(
        hashed.filter("digest IS NOT NULL").groupBy("digest").agg(*map(expr, agg_exprs))
    )

    search_fn = partial(_search_shard, min_cosine, search)
    schema = "digest binary, node long, root long, links long, recall double"
    shard_results = materialize(
        map_groups(
            _assign_shards(distinct_vectors, search),
            ["label", "length", "shard", "wave"],
            search_fn,
            schema,
        )
    )
    component_ids = components(
        shard_results.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    totals = shard_results.groupBy("digest", "node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("recall")
    )
    return hashed.join(
        materialize(totals.join(component_ids, "node", "left")), "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component_id, node, vec_id) AS component_id",
        "coalesce(component_id, node, vec_id) <=> vec_id AS kept",
        "recall AS audited_recall",
    )


def _assign_shards(distinct_vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Assign each vector to its ``home`` shard and replicate it as a query to all later shards of its label."""
    num_shards = ceil(F.count("*") / search.shard_rows).alias("shards")
    sharded = with_group_aggregates(
        distinct_vectors.withColumn("length", size("vector")),
        ["label", "length"],
        num_shards,
    )
    sharded = sharded.withColumn("home", expr("pmod(xxhash64(digest), shards)"))
    query_exprs = (
        "explode(sequence(home, shards - 1)) AS shard",
        f"home div {search.shards_per_task} AS wave",
    )
    index_exprs = (
        "home AS shard",
        f"explode(sequence(0L, home div {search.shards_per_task})) AS wave",
    )
    index_rows = sharded.selectExpr("*", *index_exprs)
    return index_rows.union(
        sharded.selectExpr("*", *query_exprs).filter("shard != home")
    )


def _search_shard(min_cosine: float, search: SearchConfig, seats: pa.Table) -> Columns:
    """Count links and merge components for a shard and one wave of queries. The last wave includes the shard itself."""
    shard = seats["shard"][0].as_py()
    wave = seats["wave"][0].as_py()
    is_query_only = seats["home"].to_numpy() != shard
    seats = seats.take(np.lexsort([mix64(seats["node"].to_numpy()), is_query_only]))
    nodes = seats["node"].to_numpy()
    copies = seats["copies"].to_numpy()
    vectors = _rescale(
        to_contiguous(seats["vector"]).flatten().to_numpy().reshape(len(seats), -1)
    )
    num_indexed = len(seats) - np.count_nonzero(is_query_only)
    first_query = 0 if wave == shard // search.shards_per_task else num_indexed

    index = _RecallTunedIndex(
        vectors[:num_indexed], vectors[first_query:], min_cosine, search
    )
    link_counts = np.zeros(len(seats), np.int64)
    roots = np.arange(len(seats))
    link_counts[first_query:num_indexed] = copies[first_query:num_indexed] - 1
    for query_rows in _iter_batches(np.arange(first_query, len(seats))):
        query_idx, match_idx = np.nonzero(
            index.links(vectors[query_rows])
            & (query_rows[:, None] > np.arange(num_indexed))
        )
        np.add.at(link_counts, query_rows[query_idx], copies[match_idx])
        np.add.at(link_counts, match_idx, copies[query_rows[query_idx]])
        merge_components(roots, query_rows[query_idx], match_idx)

    output_rows = np.flatnonzero(
        (link_counts > 0) | (np.arange(len(seats)) < num_indexed)
    )
    recall = pa.array(
        np.full(len(output_rows), index.recall), mask=output_rows >= num_indexed
    )
    return (
        seats["digest"].take(output_rows),
        nodes[output_rows],
        nodes[roots[output_rows]],
        link_counts[output_rows],
        recall,
    )


class _RecallTunedIndex:
    """A shard's HNSW index with beam width tuned for recall. Uses brute force once the beam covers the shard."""

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        min_cosine: float,
        search: SearchConfig,
    ) -> None:
        self.vectors = vectors
        self.min_cosine = min_cosine
        self.beam = search.beam
        self.graph = HnswGraph(
            _l2_normalise(vectors), search.degree, build_beam=2 * search.degree
        )
        rng = np.random.default_rng(0)
        sample = queries[rng.permutation(len(queries))[: search.audit_queries]]
        audit_sets = (sample, self._probes(search.audit_queries, rng))
        while (
            recall := min(map(self._recall, audit_sets))
        ) < search.min_recall and self.beam < len(vectors):
            self.beam *= 2
        self.recall = recall

    def links(self, queries: np.ndarray) -> np.ndarray:
        if self.beam >= len(self.vectors):
            return self._verified(queries, self.vectors)
        matches = self.graph.within(
            _l2_normalise(queries), self.min_cosine - _MARGIN, self.beam
        )
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        matches[np.ix_(rows, columns)] &= self._verified(
            queries[rows], self.vectors[columns]
        )
        return matches

    def _verified(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        norms = np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
        )
        return queries @ vectors.T / norms >= self.min_cosine

    def _recall(self, queries: np.ndarray) -> float:
        """Return the lower of micro- and macro-averaged recall, so that a dense cluster cannot mask missed pairs."""
        expected = self._verified(queries, self.vectors).sum(axis=1)
        found = self.links(queries).sum(axis=1)
        return (
            min(
                found.sum() / expected.sum(),
                np.mean(found[expected > 0] / expected[expected > 0]),
            )
            if expected.any()
            else 1.0
        )

    def _probes(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Generate queries by rotating sampled shard vectors in random directions, almost to the cosine threshold."""
        base_vectors = _l2_normalise(
            self.vectors[rng.integers(len(self.vectors), size=count)]
        )
        if base_vectors.shape[1] == 1:
            return base_vectors
        noise = rng.normal(size=base_vectors.shape)
        orthogonal = _l2_normalise(
            noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(self.min_cosine)
        return np.cos(angle) * base_vectors + np.sin(angle) * orthogonal


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + BATCH_SIZE] for start in range(0, len(rows), BATCH_SIZE)
    )
