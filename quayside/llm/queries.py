"""Queries that run each corpus operator on a folder of Parquet tables with standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.credentials import DETECTORS, find_credentials
from quayside.llm.decontamination import find_contamination
from quayside.llm.jaccard_join import similarity_components
from quayside.llm.line_dedup import compute_line_edits
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.packing import write_packed
from quayside.llm.quality import score_quality
from quayside.llm.sharding import estimated_row_bytes, write_shards
from quayside.llm.tokens import round_trip
from quayside.llm.toxicity import score_toxicity
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, name))


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.85 on 4-word shingles."""
    return similarity_components(
        read_table(spark, folder, "documents"), words=4, threshold=0.85
    )


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strong finding counts by kind, all spans and its credential count."""
    findings = F.col("findings")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter(findings, lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings_col: Column) -> Column:
        spans = F.transform(
            findings_col,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    credentials = F.array_distinct(F.array_compact(findings["credential"]))
    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            count_findings(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if detector.strong
        ],
        F.sha2(
            format_spans(F.filter(findings, lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        F.size(credentials).cast("long").alias("n_credentials"),
    )


def document_shards(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write 40 shards of roughly equal byte size and return a manifest of their contents.

    Documents are partitioned by language and length. Duplicates share both, so they stay together.
    """
    docs_df = read_table(spark, folder, "documents")
    path = output_path or f"{create_scratch_folder(spark)}/shards"
    return write_shards(
        docs_df, path, dimensions=("lang", "n_chars"), shards=40
    ).select(
        "doc_id",
        estimated_row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication, with the removed line numbers."""
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    return compute_line_edits(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        F.coalesce("new_text", "row.text").alias("text"),
        F.size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return with_token_digests(round_trip(read_table(spark, folder, "documents"))).drop(
        "token_ids"
    )


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add a token count to ``round_trip`` output and replace the decoded text with its checksum."""
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, with a keep flag."""
    return score_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a fifth of the labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out)
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(read_table(spark, folder, "documents"), labels_df).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def packed_sequences(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as training sequences of 2,048 token ids and return the stored rows."""
    docs_df = read_table(spark, folder, "documents")
    return write_packed(
        docs_df, output_path or f"{create_scratch_folder(spark)}/sequences"
    )
