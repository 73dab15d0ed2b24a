"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from quayside.llm import plain_sql, queries
from quayside.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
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
    run_sql,
    similar,
)
from tests.support import SIMULATED_CLUSTER_CONF, assert_same_table, tuples


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def make_near_duplicate_clusters():
    """Build near-duplicates around the threshold, a transitive chain, and texts sharing a passage."""
    texts = [make_near_duplicate(generate_text(n % 3, 90), n, n % 5) for n in range(75)]
    texts.append(generate_text("chain", 90))
    for step in range(12):
        texts.append(make_near_duplicate(texts[-1], step, 1))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 12)}"
        for n in range(100, 124)
    ]
    return [
        (n * 37 % 211, text) for n, text in enumerate([*texts, "A b", "a\tB ", "a b c"])
    ]


@pytest.mark.parametrize(
    "size, threshold, options", [(4, "0.85", {}), (2, "0.9", SIMULATED_CLUSTER_CONF)]
)
def test_components_match_brute_force(spark, size, threshold, options):
    rows = [
        *make_near_duplicate_clusters(),
        *EDGE_CASE_ROWS,
        (None, generate_text("twice", 30)),
        (950, make_near_duplicate(LONG_TEXT, 0, 9)),
    ]
    shingle_sets = [shingles(text, size) for _, text in rows]
    expected = [
        (
            doc_id,
            len(doc_shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, _), doc_shingles, component in zip(
            rows,
            shingle_sets,
            brute_force_connected_components(shingle_sets, threshold),
        )
    ]
    with session_options(spark, options):
        components_df = similarity_components(
            create_corpus_df(spark, rows), size, float(threshold), 100_000
        )
    assert tuples(components_df) == sort_rows(expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_clusters()
    pairs_df, members_df = find_similar_pairs(create_corpus_df(spark, rows))
    set_id_by_doc = dict(tuples(members_df))
    sets = {set_id_by_doc[doc_id]: shingles(text, 5) for doc_id, text in rows}
    assert tuples(pairs_df, "other_set_id", "set_id", "similarity") == [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if similar(sets[left], sets[right], "0.8")
    ]


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    boundary_rows = [
        (3, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (1, "a b c d e f g"),
    ]
    docs = create_corpus_df(spark, boundary_rows + EDGE_CASE_ROWS + [(None, "ONE")])
    deduped_df = drop_near_duplicates(docs)
    assert tuples(deduped_df, "doc_id", "text") == sort_rows(
        {*boundary_rows[1:], *EDGE_CASE_ROWS}
    )
    assert_columns_preserved(deduped_df, docs)


def test_empty_input(spark):
    assert similarity_components(create_corpus_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir)
    assert_same_table(
        queries.near_duplicate_components(spark, sample_dir).toArrow(), expected
    )
