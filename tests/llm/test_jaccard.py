import random
import re
from collections import Counter
from itertools import chain, combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import components, jaccard, queries, queries_sql
from airledger.llm.arrays import offsets_from_sizes, mix64
from airledger.llm.divide_skip import InvertedIndex
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    find_connected_components,
)


def brute_force_components(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        return bool(overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        )

    shingle_sets = list(map(extract_shingles, texts))
    ids = range(len(shingle_sets))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = find_connected_components(ids, edges)
    degrees = Counter(chain(*edges))
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in ids
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build clusters with and without their source text, chains of small edits, a shared passage and exact copies."""
    rng, texts = random.Random(1), make_edge_case_texts()
    texts += [apply_random_edits(rng, texts[-1], 100), "A", "a B"]
    for include_source in (True, False):
        source = generate_text(rng, 120)
        texts += [source, source.upper()] * include_source
        texts += [apply_random_edits(rng, source, rng.randint(1, 3)) for _ in range(50)]
    for _ in range(3):
        texts.append(generate_text(rng, 70))
        texts += (apply_random_edits(rng, texts[-1], 1) for _ in range(15))
    passage = generate_text(rng, 60)
    texts += [
        f"{passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(30)
    ] + texts[20:30]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap(seed):
    rng = random.Random(seed)
    shingle_sets = [
        {int(60 * rng.random() ** 3) for _ in range(rng.randint(1, 60))}
        for _ in range(40)
    ]
    shingles = np.array(
        [shingle for shingle_set in shingle_sets for shingle in sorted(shingle_set)],
        np.uint64,
    )
    index = InvertedIndex(shingles, offsets_from_sizes(list(map(len, shingle_sets))))
    for query_id, query_set in enumerate(shingle_sets):
        min_overlap = rng.randint(1, len(query_set))
        actual = dict(
            index.search(
                query_id, min_overlap, lambda start: start + (start == query_id)
            )
        )
        overlaps = {
            set_id: len(query_set & shingle_set)
            for set_id, shingle_set in enumerate(shingle_sets)
            if set_id != query_id
        }
        assert actual == {
            set_id: overlap
            for set_id, overlap in overlaps.items()
            if overlap >= min_overlap
        }
        assert (
            index.most_overlap(query_id, np.array([*overlaps])) >= [*overlaps.values()]
        ).all()


@pytest.mark.parametrize(("width", "percent", "shard"), [(3, 90, 600), (5, 80, 3_000)])
def test_components_match_brute_force_across_shards_and_rounds(
    spark, small_blocks, monkeypatch, width, percent, shard
):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_SHARD", shard)
    texts = make_near_duplicate_corpus()
    result_df = jaccard.find_similar_documents(documents(spark, texts), width, percent)
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_components(texts, width, percent)
    ]


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_SHARD", 3_000)
    texts = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        jaccard.find_similar_documents(documents(spark, texts), count_links=True)
    ) == brute_force_components(texts, 5, 80)


@pytest.mark.parametrize(
    "keeps_origin",
    [True, False],
    ids=["linked through its origin", "just short of links"],
)
def test_dense_cluster_needs_few_probes_per_member(monkeypatch, keeps_origin):
    rng = np.random.default_rng(0)
    source_shingles = mix64(np.arange(500))
    count = 400
    shingle_sets = [source_shingles] * keeps_origin + [
        rng.permutation(source_shingles)[18:] for _ in range(count - keeps_origin)
    ]
    constant_columns = {
        "n_shingles": [500] * count,
        "is_host": [True] * count,
        "is_query": [True] * count,
    }
    shingle_columns = {
        "shingles": [np.sort(shingle_set).tobytes() for shingle_set in shingle_sets],
        "commonness": list(map(len, shingle_sets)),
    }
    shard = pa.table(
        {
            "set_id": range(count),
            "component_id": range(count),
            **constant_columns,
            **shingle_columns,
        }
    )

    merge_skip, probes = InvertedIndex._merge_skip, []
    monkeypatch.setattr(
        InvertedIndex,
        "_merge_skip",
        lambda *args: (probes.append(1) or x for x in merge_skip(*args)),
    )
    linked_ids, *_ = jaccard._search_shard(90, shard)
    assert len(linked_ids) == (count - 1) * keeps_origin and len(probes) <= 2 * count


def test_threshold_is_inclusive_and_rows_with_duplicate_or_null_ids_are_preserved(
    spark,
):
    ten_words = "a b c d e f g h i j"
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g j"
    docs_df = documents(
        spark,
        [ten_words, ten_words, nine_words, eight_words, ten_words, None, None],
        ids=[5, 5, 3, 1, None, 7, 8],
    )
    expected = [
        (None, 10, None),
        (1, 8, 1),
        (3, 9, 3),
        (5, 10, 3),
        (5, 10, 3),
        (7, 0, 7),
        (8, 0, 8),
    ]
    assert (
        collect_sorted_rows(jaccard.find_similar_documents(docs_df, 1, 90)) == expected
    )


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.JACCARD_COMPONENTS).to_arrow_table()
    assert_tables_equal(queries.jaccard_components(spark, data_dir), expected)


@pytest.mark.parametrize(
    "links_per_task", [components.LINKS_PER_TASK, 0], ids=["one task", "contracted"]
)
def test_component_id_is_smallest_node_id(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges = [(9, 4), (4, 7), (7, -2), (3, 8), (8, 3), (6, 6)]
    result_df = components.components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert dict(result_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
