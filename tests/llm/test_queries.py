import pytest

from airledger.llm import queries
from tests.llm.corpora import write_tables

# Expected output columns for queries whose operator tests do not cover empty tables.
EXPECTED_COLUMNS = {
    queries.jaccard_components: "doc_id n_shingles component_id",
    queries.benchmark_contamination: "doc_id contaminated n_items item_id coverage reparameterised",
    queries.piece_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.deduplicated_lines: "doc_id n_removed_lines text n_cut_words",
    queries.toxicity_scores: "doc_id held_out score predicted",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark,
        tmp_path_factory.mktemp("no-documents"),
        benchmark=[(1, "an item of just six words")],
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_documents_table_returns_no_rows(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert (
        result_df.columns == EXPECTED_COLUMNS[query].split()
        and result_df.collect() == []
    )
