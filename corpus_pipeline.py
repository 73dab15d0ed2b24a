"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of column names. Texts may be of any length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import decontaminate
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.quality import filter_by_perplexity
from quayside.llm.queries import read_table, read_trusted_ids, with_token_digests
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.tokens import round_trip
from quayside.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that exceed their language's perplexity cutoff or have no tokens.

    A null language is treated as a separate group. Documents exactly at the cutoff are kept, and
    duplicate rows are kept or dropped together.
    """
    return filter_by_perplexity(docs, read_trusted_ids(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents with no remaining lines.

    The first occurrence is kept, ordered by ascending id with nulls last. Null and empty texts
    pass through, and rows with the same id and text receive the same edits.
    """
    return dedup_lines(docs, keep_emptied=False)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    The lowest id is kept, with nulls last. Duplicate rows are kept once, and texts without words
    pass through.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is evaluated on its text alone. Null and empty texts pass through.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and checksums of the ids and the decoded text.

    Null or empty text yields no tokens. Null and duplicate document ids are preserved; other input
    columns are dropped.
    """
    return with_token_digests(round_trip(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor only
    requires recomputing its tasks for the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_scope():
            docs = checkpoint_to_storage(stage_fn(spark, docs, sf_dir), checkpoint_dir)
    return docs
