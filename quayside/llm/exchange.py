"""A scatter-gather join of document n-grams with a sharded table, shuffling arrays instead of rows.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times the
size of the text. Instead, each block of documents sends one packed request to every shard it needs,
and the responses are regrouped by block. The texts themselves are never shuffled.

A block is one Arrow batch. For jobs with very many shards, increase the batch size or the shard
size as far as memory allows, so that requests do not shrink to a few n-grams.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.workers import map_groups, map_partitions

ROW_BITS = 16
BLOCK_ROWS = 1 << ROW_BITS
REQUEST, NOTES, STORED = range(3)


def scatter_gather(
    df: DataFrame,
    build_requests: Callable[[pa.RecordBatch], tuple[Mapping[int, bytes], Any]],
    handle_requests: Callable[[int, list[bytes], list[bytes]], list[bytes]],
    merge_responses: Callable[[Any, list[bytes]], dict],
    schema: str,
    lane_counts: np.ndarray,
    shard_data: DataFrame | None = None,
) -> DataFrame:
    """Run one request/response round and return the output of ``merge_responses``.

    ``build_requests(block)`` returns one request per required shard, plus the block's context.
    ``handle_requests(shard, stored payloads, requests)`` returns one response per request.
    ``merge_responses(context, responses)`` returns the block's result, matching ``schema``.
    The last two receive their payloads as zero-copy memoryviews.

    ``shard_data`` has the columns ``shard`` and ``payload``. ``lane_counts`` is the number of tasks
    (lanes) each shard's requests are salted across; the shard's data is replicated to every lane.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        for block_idx, block in enumerate(_iter_blocks(batches)):
            requests, context = build_requests(block)
            salt = hash((partition_id, block_idx)) % 2**31
            shards = np.array([salt % len(lane_counts), *requests])
            yield {
                "shard": shards,
                "lane": salt % lane_counts[shards],
                "block": np.full(len(shards), partition_id << 32 | block_idx),
                "kind": [NOTES] + [REQUEST] * len(requests),
                "payload": [pickle.dumps(context), *requests.values()],
            }

    def serve(messages: pa.Table) -> dict:
        request_blocks, requests = _filter_messages_by_kind(messages, REQUEST)
        context_blocks, contexts = _filter_messages_by_kind(messages, NOTES)
        shard = messages["shard"][0].as_py()
        responses = (
            handle_requests(
                shard, _filter_messages_by_kind(messages, STORED)[1], requests
            )
            if requests
            else []
        )
        kinds = [REQUEST] * len(responses) + [NOTES] * len(contexts)
        return {
            "block": request_blocks + context_blocks,
            "kind": kinds,
            "payload": responses + contexts,
        }

    def gather(messages: pa.Table) -> dict:
        (context,) = _filter_messages_by_kind(messages, NOTES)[1]
        return merge_responses(
            pickle.loads(context), _filter_messages_by_kind(messages, REQUEST)[1]
        )

    # Sort within partitions so that a retried task produces identical blocks.
    sorted_df = df.sortWithinPartitions(*df.columns)
    message_schema = "block long, kind int, payload binary"
    requests_df = map_partitions(
        sorted_df, scatter, f"shard int, lane int, {message_schema}"
    )
    if shard_data is not None:
        requests_df = requests_df.unionByName(
            _replicate_per_lane(shard_data, lane_counts), allowMissingColumns=True
        )
    responses_df = map_groups(requests_df, ["shard", "lane"], serve, message_schema)
    return map_groups(responses_df, ["block"], gather, schema)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _filter_messages_by_kind(
    messages: pa.Table, kind: int
) -> tuple[list[int], list[memoryview]]:
    """Return the block ids and zero-copy payload views for messages of the given kind."""
    row_indices = np.flatnonzero(messages["kind"].to_numpy() == kind).tolist()
    blocks = messages["block"]
    payloads = messages["payload"]
    views = [memoryview(payloads[row].as_buffer()).cast("B") for row in row_indices]
    return [blocks[row].as_py() for row in row_indices], views


def _replicate_per_lane(df: DataFrame, lane_counts: np.ndarray) -> DataFrame:
    counts = pa.table(
        {"shard": np.arange(len(lane_counts)), "lanes": lane_counts.astype(np.int32)}
    )
    lane = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    joined = df.join(F.broadcast(df.sparkSession.createDataFrame(counts)), "shard")
    return joined.select("shard", lane, F.lit(STORED).alias("kind"), "payload")
