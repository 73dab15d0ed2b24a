"""Tests for the block-max index against brute force, and the classifier on held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.toxicity import KnnConfig, score_toxicity
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import collect_as_dicts

LABELS_SCHEMA = "doc_id long, label int"


def test_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (4000, 30)) * (rng.random((4000, 30)) < 0.05)
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0])
    scored_entries = []
    original_score = index._score
    num_matching_entries = 0
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_entries.extend(args[0]) or original_score(*args),
    )
    for query in vectors[::25]:
        cosines = (vectors @ query).round(12)
        nearest, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert nearest.tolist() == np.argsort(-cosines, kind="stable")[:7].tolist()
        assert scores == pytest.approx(cosines[nearest])
        num_matching_entries += np.isin(index.entry_terms, np.flatnonzero(query)).sum()
    assert len(scored_entries) < num_matching_entries / 2


def test_scores_and_evidence_with_edge_case_rows(spark):
    # Two made-up words serve as placeholders for toxic terms.
    toxic_terms = {n: ("zzyx", "qqwv", "zzyx qqwv")[n % 3] for n in range(0, 120, 4)}
    rows = [(n, f"{generate_text(n, 20)} {toxic_terms.get(n, '')}") for n in range(120)]
    labels = [(n, int(n in toxic_terms)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (901, 0),
    ]
    docs = create_corpus_df(
        spark, [*rows, (200, f"{LONG_TEXT} ZZYX!"), (201, "zzyx"), *EDGE_CASE_ROWS]
    )
    scored = collect_as_dicts(
        score_toxicity(
            docs, spark.createDataFrame(labels, LABELS_SCHEMA), KnnConfig(k=12)
        )
    )
    assert len(scored) == docs.count()
    assert {row["doc_id"] for row in scored if row["score"] >= 0.5} == {
        *toxic_terms,
        200,
        201,
    }

    long_doc, short_doc = (
        next(row for row in scored if row["doc_id"] == n) for n in (200, 201)
    )
    assert long_doc["score"] == short_doc["score"] and "zzyx" in long_doc["terms"]
    shared_idf, other_idf = (
        1 + math.log((1 + len(scored)) / (1 + doc_freq)) for doc_freq in (22, 20)
    )
    cosines = [neighbour["similarity"] for neighbour in long_doc["neighbours"]]
    assert cosines == pytest.approx(
        [1] * 10 + [shared_idf / math.hypot(shared_idf, other_idf)] * 2
    )
    assert all(
        "zzyx" in toxic_terms[neighbour["doc_id"]]
        for neighbour in long_doc["neighbours"]
    )


def test_empty_input(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    scored = collect_as_dicts(
        score_toxicity(create_corpus_df(spark, EDGE_CASE_ROWS), empty_labels_df)
    )
    assert {row["score"] for row in scored} == {0.5}
    assert score_toxicity(create_corpus_df(spark, []), empty_labels_df).collect() == []


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives, brier_score = (
        held_out_df.agg(
            F.sum(F.col("predicted") * F.col("toxic")),
            F.sum("predicted"),
            F.sum("toxic"),
            F.avg((F.col("score") - F.col("toxic")) ** 2),
        ).first()
    )
    assert (
        2 * true_positives / (predicted_positives + actual_positives) >= 0.75
        and brier_score < 0.06
    )
