import numpy as np
import pytest

from airledger.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from airledger.llm.hnsw import HnswGraph
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.llm.corpora import find_connected_components, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Return unit vectors: a third in one dense cluster, a third in clusters near the threshold, the rest isolated."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 32))
    third = count // 3
    vectors[:third] = vectors[0] + 0.05 * rng.normal(size=(third, 32))
    centres = vectors[-rng.integers(1, third // 5, third)]
    vectors[third : 2 * third] = centres + 0.27 * rng.normal(size=(third, 32))
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def test_hnsw_range_search_has_high_recall_regardless_of_neighbour_count():
    vectors = make_clustered_vectors(1800, seed=0)
    indexed, queries = vectors[:1500], vectors[1500:]
    graph = HnswGraph(indexed, degree=16, build_beam=32)
    actual = graph.within(queries, 0.93, beam=32)
    cosines = queries @ indexed.T
    expected = cosines >= 0.93
    assert [len(layer) for layer in graph.layers] == [1, 6, 94, 1500] and cosines[
        actual
    ].min() > 0.93 - 1e-5
    assert actual.sum(axis=1).max() == expected.sum(axis=1).max() > 400
    assert (
        np.mean(
            (actual & expected).sum(axis=1)[expected.any(axis=1)]
            / expected.sum(axis=1)[expected.any(axis=1)]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(shard_rows=70, shards_per_task=2),
        SearchConfig(degree=3, beam=1, min_recall=0.99),
    ],
    ids=["many shards", "a beam that must widen"],
)
def test_links_and_components_against_brute_force(spark, search):
    vectors = make_clustered_vectors(600, seed=1)
    vectors = np.vstack([vectors, vectors[:40]])
    labels = np.arange(len(vectors)) % 2
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    embeddings_df = embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    ids, link_counts, component_ids, is_kept, recall = map(
        np.array,
        zip(
            *collect_sorted_rows(
                find_near_duplicate_vectors(embeddings_df, 0.93, search)
            )
        ),
    )
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.98 * adjacency.sum()
    assert all(
        expected_components[vec_id] == expected_components[component_id]
        for vec_id, component_id in zip(ids, component_ids)
    )
    assert (
        np.mean(component_ids == [expected_components[vec_id] for vec_id in ids]) > 0.98
    )
    assert (
        is_kept == (ids == component_ids)
    ).all() and recall.min() >= search.min_recall


def test_edge_case_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [4.0, 3.0], None), (31, [4.0, 3.0], None), (32, [4.0, 3.0], 2)]
    rows += [(33, [4.0, 3.0, 0.0], 1), (34, [2.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [4.0, 3.0], 1),
        (2, [2.0**1000, 0.0], 1),
        (2, [2.0**1000, 0.0], 1),
        (None, [4.0, 3.0], 1),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows), min_cosine=0.8).drop(
            "audited_recall"
        )
    )
    assert actual == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        *singletons,
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
