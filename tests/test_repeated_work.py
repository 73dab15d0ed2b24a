"""Test that a refresh avoids redundant work. Any unusual strings are synthetic test data."""

import gzip

import pytest

from quayside.operators.joins import lookup_join_wide
from quayside.session import session_options
from quayside.sources.schemas import SCENARIOS
from quayside.sources.scratch import stage
from tests.support import SIMULATED_LARGE_INPUT_CONF, tuples


def plan(df):
    return df._jdf.queryExecution().optimizedPlan()


def test_wide_lookup_scans_facts_once_when_all_keys_are_hot(spark):
    facts_df = stage(spark.range(9).selectExpr("id", "nullif(id % 4, 0) AS key"))
    lookup_df = stage(
        spark.range(3).selectExpr("nullif(id, 0) AS key", "10 * id AS value")
    )
    with session_options(spark, SIMULATED_LARGE_INPUT_CONF):
        joined_df = lookup_join_wide(facts_df, lookup_df, ["key"], "id", facts_df)
    assert plan(joined_df).collectLeaves().size() == 2
    assert tuples(joined_df) == tuples(facts_df.join(lookup_df, "key", "left"))
