"""Tests for every corpus query on empty tables, nulls, duplicates and conflicting column names."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_text
from tests.support import NAN, make_arrow_table, get_selected_params, run_concurrently
from tidemark.llm import queries

CONFLICTING_SCHEMA = (
    "size string, grade string, vector string, held_out string, host string, row string"
)
EDGE_CASE_TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [
            *[(1, random_text(80, 1), "en", "a", 1)] * 2,
            (None,),
            *enumerate(EDGE_CASE_TEXTS),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [
            (1, 1, 0),
            (1, 1, 0),
            (0, 0, None),
            (2, None, 1),
            (3, None, None),
            (None, 1, 1),
        ],
    ),
    "pages": (
        "page_id long, url string, html string",
        [*[(1, "http://casino.test/1", "")] * 3, (None,), (2, "x://a/" + "9" * 40)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [
            (-100, [3e38, 1], 0),
            *[(1, [-3e38], 0)] * 2,
            (20, [NAN], 1),
            (40, None),
            (None, [1], 1),
        ],
    ),
    "benchmark": (
        "item_id long, text string",
        [*[(1, "ONE")] * 2, (None, "a"), (2,), (3, "")],
    ),
}
EXPECTED_ROW_COUNTS = {
    queries.deduplicated_passages: 9,
    queries.packed_pieces: 9,
    queries.simhash_groups: 9,
    queries.url_verdicts: 5,
    queries.nearest_vectors: 2,
    queries.quality_grades: 9,
    queries.repetition_verdicts: 9,
    queries.predicted_languages: 9,
    queries.source_mix: 9,
    queries.ranked_documents: 3,
    queries.deduplicated_lines: 9,
    queries.hard_negatives: 0,
}


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        table = make_arrow_table(f"{schema}, {CONFLICTING_SCHEMA}", rows)
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")

    def count_rows(query):
        return [
            len(query(spark, str(folder)).collect())
            for folder in (edge_case_dir, empty_dir)
        ]

    return run_concurrently(count_rows, get_selected_params(request, "query"))


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_returns_expected_row_counts(row_counts, query):
    assert row_counts[query].result() == [EXPECTED_ROW_COUNTS[query], 0]
