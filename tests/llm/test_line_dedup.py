"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from quayside.llm.line_dedup import LineSimilarityConfig, dedup_lines
from quayside.session import session_options
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    brute_force_connected_components,
    create_corpus_df,
    make_near_duplicate,
    sort_rows,
    generate_text,
)
from tests.support import SIMULATED_CLUSTER_CONF, tuples


def brute_force_deduplicate_lines(rows):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    shingle_sets = [
        {line[n : n + 10] for n in range(max(len(line) - 9, 1))} for _, line in lines
    ]
    first_indices = {
        min(component)
        for component in brute_force_connected_components(shingle_sets, "0.8")
    }
    deduped_lines = [
        pair
        for i, pair in enumerate(lines)
        if i in first_indices or not pair[1].strip()
    ]
    return [
        (
            doc_id,
            "\n".join(
                line for line_doc_id, line in deduped_lines if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in sorted(rows)
    ]


def test_matches_brute_force_without_broadcast_joins(spark):
    lines = [
        make_near_duplicate(generate_text(n % 4, 50), n, n % 6) for n in range(160)
    ]
    lines += [generate_text(n, 8) for n in range(10, 40)] + [
        "",
        "ok",
        "OK",
        "cookie notice",
    ] * 10
    random.Random(0).shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        assert tuples(
            dedup_lines(create_corpus_df(spark, rows)), "doc_id", "text"
        ) == brute_force_deduplicate_lines(rows)


def test_edge_cases_and_character_similarity_at_threshold(spark):
    # Four of five character shingles are shared. Byte shingles would give a lower similarity.
    rows = [
        (1, "abcdefghijklm\n\nown"),
        (2, "abcdefghijklm😀\n\nsecond\nsecond"),
        (None, "own"),
    ]
    docs = create_corpus_df(
        spark, [*rows, *EDGE_CASE_ROWS, (950, make_near_duplicate(LONG_TEXT, 0, 9))]
    )
    deduped_df = dedup_lines(docs, keep_emptied=False)
    assert tuples(deduped_df, "doc_id", "text") == sort_rows(
        [rows[0], (2, "\nsecond"), *EDGE_CASE_ROWS]
    )
    assert tuples(deduped_df.filter("doc_id = 2"), "n_chars") == [(7,)]
    assert_columns_preserved(deduped_df, docs)


def test_finds_pairs_at_threshold_regardless_of_line_length(spark):
    rng = random.Random(0)
    shingle_counts = (5, 20, 50, 400)
    num_pairs = 500
    rows = []
    alphabet = [chr(0x4E00 + n) for n in range(2_000)]
    for num_shingles in shingle_counts:
        lines = [
            "".join(rng.choices(alphabet, k=num_shingles + 9)) for _ in range(num_pairs)
        ]
        shortened = [line[num_shingles // 5 :] for line in lines]
        rows.append((num_shingles, "\n".join(lines + shortened)))
    deduped_texts = dict(
        tuples(dedup_lines(create_corpus_df(spark, rows)), "doc_id", "text")
    )
    for num_shingles, text in rows:
        remaining_lines = deduped_texts[num_shingles].split("\n")
        assert remaining_lines[:num_pairs] == text.split("\n")[:num_pairs]
        assert len(remaining_lines) - num_pairs <= 0.02 * num_pairs


def test_empty_input(spark):
    assert dedup_lines(create_corpus_df(spark, [])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarityConfig(threshold=0)
