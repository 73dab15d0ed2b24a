"""Tests for shard balance, contiguous slots, disjoint ranges and independence from partitioning."""

import random
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
)
from tests.support import collect_as_dicts, tuples


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_balances_skewed_input_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(n % 3 and n, 9), "en", str(n % 3 and n % 7))
        for n in range(3000)
    ]
    total_bytes = sum(len(row[1].encode()) + 16 for row in rows)
    size_options = {"target_bytes": total_bytes // 5 + 1, "part_bytes": 9000}
    results = [
        shard_documents(create_corpus_df(spark, rows, partitions), **size_options)
        for partitions in (1, 4)
    ]
    shards = group_by_shard(collect_as_dicts(results[0]))
    assert sorted(shards) == list(range(5))
    for shard_rows in shards.values():
        assert (
            abs(
                sum(len(row["text"].encode()) + 16 for row in shard_rows)
                - total_bytes / 5
            )
            < 200
        )
    assert tuples(results[0]) == tuples(results[1])


def test_splits_widest_dimension_into_disjoint_bounding_boxes(spark):
    rng = random.Random(0)
    points = [(n, str(n), rng.random(), rng.random() * 1e9) for n in range(1000, 2000)]
    docs = spark.createDataFrame(points, "doc_id long, text string, x double, y double")
    boxes = [
        {
            dim: (
                min(row[dim] for row in shard_rows),
                max(row[dim] for row in shard_rows),
            )
            for dim in "xy"
        }
        for shard_rows in group_by_shard(
            collect_as_dicts(shard_documents(docs, ["x", "y"], shards=4))
        ).values()
    ]
    assert all(
        b["x"][1] - b["x"][0] < 0.6 and b["y"][1] - b["y"][0] < 0.6e9 for b in boxes
    )
    for left, right in combinations(boxes, 2):
        assert any(
            left[dim][1] < right[dim][0] or right[dim][1] < left[dim][0] for dim in "xy"
        )


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    sharded_df = write_shards(
        docs.withColumn("slot", F.lit("old")), str(tmp_path / "out"), shards=3
    )
    assert set(group_by_shard(collect_as_dicts(sharded_df))) <= {0, 1, 2}
    assert tuples(sharded_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_columns_preserved(sharded_df.drop("shard", "slot"), docs)


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            create_corpus_df(spark, []), str(tmp_path / "out"), shards=4
        ).collect()
        == []
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    text_by_id = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    rows = collect_as_dicts(queries.document_shards(spark, sample_dir))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in text_by_id.items()
    )
    sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(sizes) == 40
    assert max(sizes) - min(sizes) <= max(row["size"] for row in rows)
    text_shard_pairs = {(text_by_id[row["doc_id"]], row["shard"]) for row in rows}
    assert len(text_shard_pairs) == len(set(text_by_id.values()))
