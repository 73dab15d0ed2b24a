"""Test that results stay correct when tasks fail midway and retry, as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside.operators.running import with_row_numbers
from quayside.orders.cleaning import clean_orders
from quayside.orders.pricing import price_orders
from quayside.scoring.scorecard import score_suppliers, build_scorecard
from quayside.session import session_options
from quayside.sources.tables import Tables
from tests.support import SIMULATED_CLUSTER_CONF, tuples


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        yield


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_scorecard_with_salted_joins_is_unchanged_by_retries(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    orders_df = fail_first_task_attempt(clean_orders(tables.submissions))
    priced_df = price_orders(
        orders_df, tables.suppliers, tables.tariffs, like=tables.submissions
    )
    scorecard_df = score_suppliers(fail_first_task_attempt(priced_df), tables.suppliers)
    assert tuples(scorecard_df) == tuples(build_scorecard(tables))


def test_row_numbers_have_no_gaps_or_duplicates_after_retries(spark):
    numbered_df = with_row_numbers(
        fail_first_task_attempt(spark.range(500)), [F.desc("id")], "place"
    )
    assert tuples(fail_first_task_attempt(numbered_df)) == [
        (row_id, 500 - row_id) for row_id in range(500)
    ]
