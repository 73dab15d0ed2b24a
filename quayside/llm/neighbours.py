"""Approximate nearest neighbour search by cosine similarity, with a hash-prefix forest per shard.

Each vector is indexed in one shard of bounded size, and queries are replicated to every shard in
blocks of bounded size. Candidates are scored exactly, and only each shard's top k are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.forest import HashPrefixForest
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.workers import arrow_schema, prepare_executors

MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSearchConfig:
    """Partitioning and recall settings for the search.

    Each shard measures recall against brute force on up to ``probes`` of its own vectors, and
    widens the search up the trees until that sample reaches the target ``recall``.
    """

    recall: float = 0.95
    trees: int = 256
    probes: int = 100
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the cosine similarity in double precision. Ties go to the
    lower id, and a query with fewer than ``k`` candidates returns all of them. A query never
    matches a vector with the same id or a different dimension.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. A duplicate id is listed once, with its best score. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_executors(vectors.sparkSession)
    valid_vectors_df = checkpoint_to_storage(_filter_valid_vectors(vectors))
    valid_queries_df = checkpoint_to_storage(_filter_valid_vectors(queries))
    num_shards = max(1, math.ceil(valid_vectors_df.count() / config.shard_rows))
    num_blocks = max(1, math.ceil(valid_queries_df.count() / config.block_queries))
    output_schema = arrow_schema(MATCHES_SCHEMA)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return output_schema.empty_table()
        matches = _search(_VectorBatch.of(shard), _VectorBatch.of(block), k, config)
        return pa.Table.from_pydict(matches, output_schema)

    cogrouped = _replicate_across_grid(
        valid_vectors_df, "shard", num_shards, "block", num_blocks
    ).cogroup(
        _replicate_across_grid(
            valid_queries_df, "block", num_blocks, "shard", num_shards
        )
    )
    matches_df = cogrouped.applyInArrow(search_shard, MATCHES_SCHEMA).repartition(
        "query_id"
    )
    best_scores_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = best_scores_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _replicate_across_grid(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition rows on one axis of the shard/block grid and replicate them on the other."""
    return df.select(
        "*",
        F.size("embedding").alias("length"),
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    ).groupBy("length", "shard", "block")


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _VectorBatch:
        table = table.sort_by("vec_id")
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            table["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def take(self, indices: np.ndarray) -> _VectorBatch:
        return _VectorBatch(
            self.ids[indices], self.values[indices], self.norms[indices]
        )


def _search(
    shard: _VectorBatch, queries: _VectorBatch, k: int, config: ForestSearchConfig
) -> dict:
    forest = HashPrefixForest(shard.values, config.trees, config.seed)
    candidates_per_tree = _calibrate_candidate_count(shard, forest, k, config)
    results = _select_top_k(
        shard, queries, forest.candidates(queries.values, candidates_per_tree), k
    )
    return {
        "query_id": np.repeat(queries.ids, [len(top_k) for top_k in results]),
        "vec_id": [vec_id for top_k in results for vec_id in top_k],
        "score": [score for top_k in results for score in top_k.values()],
    }


def _calibrate_candidate_count(
    shard: _VectorBatch, forest: HashPrefixForest, k: int, config: ForestSearchConfig
) -> int:
    """Return the number of candidates per tree needed for the probes to reach the target recall."""
    probe_indices = np.random.default_rng(config.seed).permutation(forest.size)[
        : config.probes
    ]
    probes = shard.take(probe_indices)
    ground_truth = _select_top_k(shard, probes, repeat(np.arange(forest.size)), k)
    required_hits = config.recall * sum(map(len, ground_truth))
    # Start with enough rows to cover k distinct ids besides the query's, even with duplicate ids.
    candidates_per_tree = (
        int(np.sort(np.unique(shard.ids, return_counts=True)[1])[-k:].sum()) + 1
    )
    while candidates_per_tree < forest.size:
        results = _select_top_k(
            shard, probes, forest.candidates(probes.values, candidates_per_tree), k
        )
        if (
            sum(
                len(exact.keys() & approx.keys())
                for exact, approx in zip(ground_truth, results)
            )
            >= required_hits
        ):
            break
        candidates_per_tree += math.ceil(candidates_per_tree / 2)
    return candidates_per_tree


def _select_top_k(
    shard: _VectorBatch, queries: _VectorBatch, candidates: Iterable[np.ndarray], k: int
) -> list[dict[int, float]]:
    """Return the ids and cosine similarities of each query's ``k`` nearest candidates."""
    results = []
    for query_id, query, norm, indices in zip(
        queries.ids, queries.values, queries.norms, candidates
    ):
        indices = indices[shard.ids[indices] != query_id]
        scores = np.einsum("ij,j->i", shard.values[indices], query) / (
            shard.norms[indices] * norm
        )
        ids, top_k = shard.ids[indices], {}
        # Rows are sorted by id, so argmax breaks ties in favour of the lowest id.
        while len(top_k) < k and scores.max(initial=-np.inf) > -np.inf:
            best_index = scores.argmax()
            top_k[int(ids[best_index])] = float(scores[best_index])
            scores[ids == ids[best_index]] = -np.inf
        results.append(top_k)
    return results
