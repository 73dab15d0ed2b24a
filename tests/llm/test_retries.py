"""Tests that results are unchanged when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside.llm.jaccard_join import similarity_components
from quayside.llm.quality import score_quality
from quayside.session import session_options
from tests.llm.corpora import create_corpus_df, make_near_duplicate, generate_text
from tests.support import tuples


def rate_trusting_all(docs):
    return score_quality(docs, docs.select("doc_id"))


@pytest.mark.parametrize("operator", [similarity_components, rate_trusting_all])
def test_task_retry_produces_same_result(spark, operator):
    @F.udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id % 20 == 19 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")
        return text

    docs = create_corpus_df(
        spark,
        [
            (n, make_near_duplicate(generate_text(n % 9, 80), n, n % 2))
            for n in range(60)
        ],
    )
    flaky_df = docs.withColumn("text", fail_on_first_attempt("doc_id", "text"))
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = tuples(operator(flaky_df))
    assert actual == tuples(operator(docs))
