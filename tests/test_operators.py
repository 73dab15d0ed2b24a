"""Test DataFrame operators against brute-force results and check how they handle key skew."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quayside.operators.batches import split_into_ranges
from quayside.operators.components import find_connected_components
from quayside.operators.joins import lookup_join
from quayside.operators.running import (
    BLOCK_COLUMN,
    exact_medians,
    in_blocks,
    with_row_numbers,
    with_running_sums,
    with_ranks,
)
from quayside.operators.sizes import fits_broadcast
from quayside.operators.top_rows import top_n_per_key
from quayside.session import session_options
from tests.support import SIMULATED_CLUSTER_CONF, tuples


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        yield


@pytest.fixture
def prices():
    rng = random.Random(3)
    amounts = [Decimal(rng.randint(-3_000, 9_000)).scaleb(-2) for _ in range(40)]
    return [
        (row_id, rng.choice("aaab"), rng.choice([*amounts, None]))
        for row_id in range(301)
    ]


def create_price_df(spark, prices):
    return spark.createDataFrame(prices, "id long, product string, price decimal(12,2)")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_fits_broadcast_respects_threshold(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_for_any_skew_hint(spark, prices, how):
    facts_df = create_price_df(
        spark, [*prices, *[(row_id, None, None) for row_id in range(900, 999)]]
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("c", 2), (None, 3)], "product string, found int"
    )
    expected = tuples(facts_df.join(lookup_df, "product", how))
    for skew_hint in (None, facts_df, lookup_df, facts_df.limit(0)):
        assert (
            tuples(lookup_join(facts_df, lookup_df, ["product"], "id", how, skew_hint))
            == expected
        )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 20,000 rows, nearly all with key 7."""
    return spark.range(20_000).withColumn(
        "key", F.greatest(F.lit(7), F.col("id") - 19_990)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(50).select(
        F.col("id").cast("int").alias("key"), F.hash("id").alias("found")
    )
    for skew_hint in (None, lopsided):
        joined_df = lookup_join(lopsided, lookup_df, ["key"], "id", "inner", skew_hint)
        assert (
            joined_df.count() == 20_000 and get_max_partition_size(joined_df) < 10_000
        )


def test_hot_key_is_split_across_blocks(lopsided):
    block_sizes_df = in_blocks(lopsided, ["key", "id"]).groupBy(BLOCK_COLUMN).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_top_n_per_key_deduplicates_before_shuffle(spark, prices, capsys):
    deduplicated_df = top_n_per_key(create_price_df(spark, prices), ["product"], ["id"])
    deduplicated_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert tuples(deduplicated_df) == sorted(
        next(row for row in prices if row[1] == key) for key in "ab"
    )


def test_running_sums_span_blocks_and_preserve_null_groups(spark, prices):
    rows = [
        (row_id, None if key == "b" else key, price or Decimal(0))
        for row_id, key, price in prices
    ]
    actual_df = with_running_sums(
        create_price_df(spark, rows),
        ["product"],
        [F.desc("id")],
        {"sum": F.col("price")},
    )
    expected = []
    for key in ("a", None):
        ids, _, amounts = zip(*[row for row in reversed(rows) if row[1] == key])
        expected += [
            (row_id, running_sum, sum(amounts))
            for row_id, running_sum in zip(ids, accumulate(amounts))
        ]
    assert tuples(actual_df, "id", "sum", "sum_total") == sorted(expected)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = with_row_numbers(spark.range(1_000), [F.desc("id")], "place")
    assert tuples(numbered_df) == [(row_id, 1_000 - row_id) for row_id in range(1_000)]


def test_ties_share_rank_and_nulls_are_unranked(spark, prices):
    def compute_rank(key, price):
        lower = [
            row
            for row in prices
            if row[1] == key and row[2] is not None and row[2] < price
        ]
        return len(lower) + 1

    ranked_df = with_ranks(
        create_price_df(spark, prices), ["product"], {"rank": "price"}, "id"
    )
    expected = [
        (row_id, None if price is None else compute_rank(key, price))
        for row_id, key, price in prices
    ]
    assert tuples(ranked_df, "id", "rank") == expected


def test_medians_are_exact(spark, prices):
    rows = [
        *prices,
        (400, "even", Decimal("0.01")),
        (401, "even", Decimal(90)),
        (402, "one", Decimal(5)),
    ]
    expected = [
        (
            key,
            statistics.median(
                row[2] for row in rows if row[1] == key and row[2] is not None
            ),
        )
        for key in ("a", "b", "even", "one")
    ]
    medians_df = exact_medians(
        create_price_df(spark, rows), ["product"], "price", "median"
    )
    assert tuples(medians_df) == expected


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample(range(100, 220), 120)
    star = [(50, leaf) for leaf in range(40, 50)]
    cycle = [(1, 2), (2, 3), (3, 1)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (9, 9)]
    expected = [(2, 1), (3, 1)] + [(node, 40) for node in range(41, 51)]
    expected += [(node, 100) for node in range(101, 220)]
    assert (
        tuples(find_connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize("size", [0, 2, 10])
def test_range_batches_contain_each_row_once_in_order(spark, size):
    batches = split_into_ranges(spark.range(-1, size - 1), "id", 3)
    assert len(batches) == 3
    assert [row_id for batch in batches for (row_id,) in tuples(batch)] == list(
        range(-1, size - 1)
    )
