"""Tests for array packing, tokenisation, union-find and candidate pair generation in buckets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm.arrays import pack, unpack
from quayside.llm.buckets import (
    generate_cross_component_pairs,
    generate_hub_pairs,
    find_unresolved_members,
)
from quayside.llm.union_find import find_roots
from quayside.llm.words import WORDS_AND_PUNCTUATION, split_words
from tests.support import tuples


@pytest.mark.parametrize(
    "columns", [[[], []], [[0, 0], [0, 0]], [[0, 5, 5, 2**63 - 1], [256, 0, 2**40, 1]]]
)
def test_pack_unpack_round_trip(columns):
    assert unpack(pack(*np.array(columns, np.int64))).tolist() == columns


def test_split_words_respects_document_boundaries():
    texts = ["skipped", "Ab,c", "dÉ!! ", None, "", "e"]
    words = split_words(pa.array(texts)[1:], WORDS_AND_PUNCTUATION)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    for text, start, end in zip(texts[1:], words.offsets, words.offsets[1:]):
        content = (text or "").encode().lower()
        assert tokens[start:end] == re.findall(rb"[a-z\x80-\xff]+|[,!]+", content)


def test_union_find_resolves_long_shuffled_chain(spark):
    chain = random.Random(1).sample(range(10, 130), 120)
    edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    roots = find_roots(spark.createDataFrame(edges, "one long, other long"))
    assert tuples(roots) == [(2, 1), *((node, 10) for node in range(11, 130))]


def test_bucket_generates_hub_pairs_then_only_cross_component_pairs(spark):
    members = spark.range(30).select(
        F.lit(0).alias("bucket"),
        F.col("id").alias("node"),
        F.abs(F.col("id") - 7).alias("rank"),
    )
    pairs, remaining_members = generate_hub_pairs(members)
    assert tuples(pairs) == [(node, 7) for node in range(30) if node != 7]
    assert tuples(remaining_members, "node") == tuples(pairs, "node")

    root_by_node = {node: 0 for node in range(20)} | {
        node: 20 for node in range(20, 25)
    }
    roots = spark.createDataFrame(list(root_by_node.items()), "node long, root long")
    unresolved = find_unresolved_members(members, roots).withColumn(
        "facts", F.struct(F.lit(1))
    )
    pairs = generate_cross_component_pairs(
        unresolved, lambda left, right: left == right, tile_members=4
    )
    assert tuples(pairs, "other", "node") == [
        (low, high)
        for low, high in combinations(range(30), 2)
        if root_by_node.get(low, low) != root_by_node.get(high, high)
    ]
