"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import decontamination, plain_sql, queries
from quayside.llm.decontamination import WindowIndex, decontaminate, find_contamination
from quayside.llm.words import ALPHANUMERIC, split_words
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
    run_sql,
)
from tests.support import assert_same_table, collect_as_dicts, tuples

BENCHMARK_ITEMS = [
    (9, "Alpha beta gamma delta"),
    (10, "beta, gamma; delta"),
    (10, "beta gamma delta"),
    (11, "Über näme"),
    (12, "?!"),
    (13, None),
    (None, "orphan"),
]
DOCUMENT_ROWS = [
    (1, "😀 ALPHA-beta gamma\ndelta. Then alpha beta gamma"),
    (2, "alpha beta"),
    (3, "gamma über näme"),
    (4, "Über näme"),
    (5, "orphan"),
    (6, f"{LONG_TEXT} alpha beta gamma"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 30])
def test_finds_expected_matches_in_single_or_multiple_passes(spark, max_index_bytes):
    docs = create_corpus_df(
        spark, DOCUMENT_ROWS + EDGE_CASE_ROWS, partitions=1
    ).sortWithinPartitions("doc_id")
    results = collect_as_dicts(
        find_contamination(docs, benchmark(spark), 3, max_index_bytes)
    )
    hits = {}
    for row in results:
        if spans := [(span["start"], span["end"]) for span in row["spans"]]:
            hits[row["doc_id"]] = row["n_hit"], row["item_ids"], spans
    assert len(results) == len(DOCUMENT_ROWS + EDGE_CASE_ROWS)
    assert hits == {
        1: (7, ["10", "9"], [(2, 24), (31, 47)]),
        4: (2, ["11"], [(0, 9)]),
        5: (1, [], [(0, 6)]),
        6: (3, ["9"], [(len(LONG_TEXT) + 1, len(LONG_TEXT) + 17)]),
    }


def test_hash_collisions_are_not_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "MULTIPLIER", np.uint64(1))
    index = WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "b a c"]}), 3
    )
    is_hit, item_ids = index.search(
        split_words(pa.array(["c b a", "b a c"]), ALPHANUMERIC)
    )
    assert (is_hit.tolist(), item_ids) == ([False] * 3 + [True] * 3, [set(), {"2"}])


def test_removes_contaminated_documents_or_spans(spark):
    docs = create_corpus_df(spark, DOCUMENT_ROWS[:3] + EDGE_CASE_ROWS)
    clean_df = decontaminate(docs, benchmark(spark), window=3)
    assert tuples(clean_df, "doc_id", "text") == sort_rows(
        DOCUMENT_ROWS[1:3] + EDGE_CASE_ROWS
    )
    redacted_df = decontaminate(docs, benchmark(spark), "spans", window=3)
    assert tuples(redacted_df, "doc_id", "text") == sort_rows(
        [(1, "😀 . Then "), *DOCUMENT_ROWS[1:3], *EDGE_CASE_ROWS]
    )
    assert tuples(redacted_df.filter("doc_id = 1"), "n_chars") == [(9,)]
    assert_columns_preserved(redacted_df, docs)


def test_empty_input(spark):
    assert (
        find_contamination(create_corpus_df(spark, []), benchmark(spark)).collect()
        == []
    )
    assert decontaminate(
        create_corpus_df(spark, DOCUMENT_ROWS), benchmark(spark, [])
    ).count() == len(DOCUMENT_ROWS)
    assert (
        decontaminate(create_corpus_df(spark, [(1, None)]), benchmark(spark)).count()
        == 1
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, sample_dir).toArrow(), expected
    )
