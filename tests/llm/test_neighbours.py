"""Tests for forest-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.forest import HashPrefixForest
from quayside.llm.neighbours import ForestSearchConfig, nearest_neighbours
from tests.support import tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def recall(results, vectors, query_ids):
    """Return recall@5 after asserting that the scores and ranks are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        hits += sum(score >= np.sort(cosines)[-5] - 1e-12 for score in scores)
    return hits / (5 * len(query_ids))


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 32))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    config = ForestSearchConfig(shard_rows=2500, block_queries=50)
    results = tuples(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, config)
    )
    assert recall(results, vectors, [n for n in range(0, 6000, 50) if n % 3]) >= 0.9
    assert [row[2] for row in results if row[0] == 150] == [0, 3, 6, 9, 12]


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((500, 32)).repeat(10, 0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    forest = HashPrefixForest(vectors, trees=16, seed=0)
    for cluster, candidates in enumerate(forest.candidates(vectors[::10], per_tree=6)):
        assert (
            set(range(10 * cluster, 10 * cluster + 10)) <= set(candidates)
            and len(candidates) < 250
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (2, [3e300, 0.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [0.0, 1.0]),
    ]
    rows += [(3, [-1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None])]
    rows += [
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (None, [1.0, 0.0]),
        (10, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "clash") for row in rows], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert tuples(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []


def test_query_meets_recall_target(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = tuples(queries.embedding_neighbours(spark, sample_dir))
    assert recall(results, vectors, range(0, len(vectors), 50)) >= 0.9
