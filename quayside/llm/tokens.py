"""Encode documents to token ids and decode them, within each partition and without a shuffle.

``tokenizer_path`` points to a byte-level BPE ``tokenizer.json`` on the machine that submits the
job. Its vocabulary is broadcast, and its size does not depend on the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, documents
from quayside.llm.arrays import lengths_to_offsets, find_run_offsets
from quayside.llm.workers import apply_arrow_udf, map_partitions

# Encoding and decoding need about 20x the text size in memory, on top of the tokenizer's tables.
SLICE_BYTES = 256 << 10


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Broadcast the tokenizer to all executors. Workers reuse it and its cache across tasks."""
    return spark.sparkContext.broadcast(
        bpe.Tokenizer(tokenizer_path or bpe.default_tokenizer_path())
    )


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into a ``token_ids`` column, replacing any existing column of that name.

    Null and empty texts produce no tokens. No extra tokens are added and texts are never
    truncated. All rows are preserved, including duplicates. Empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> dict:
        return {"ids": tokenizer.value.encode(texts)}

    encoded = apply_arrow_udf(
        docs.sparkSession, encode, "ids array<int>", documents.sanitized_text()
    )
    return docs.withColumn("token_ids", encoded["ids"])


def decode_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> dict:
        return {"text": tokenizer.value.decode(ids)}

    decoded = apply_arrow_udf(
        df.sparkSession, decode, "text string", F.col("token_ids")
    )
    return df.withColumn("text", decoded["text"])


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode each row in one pass, as ``encode_documents`` and ``decode_documents`` do.

    Returns ``doc_id``, ``token_ids``, the ``decoded`` text and ``ids_sha256``, a checksum of the
    ids as little-endian 32-bit integers. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def process_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.value.encode(batch["text"])
        ids_per_doc = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        return {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "decoded": tokenizer.value.decode(ids),
            "ids_sha256": [
                hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc
            ],
        }

    schema = "doc_id long, token_ids array<int>, decoded string, ids_sha256 string"
    texts_df = docs.select(documents.doc_id(), documents.sanitized_text())
    return map_partitions(
        texts_df, lambda batches: map(process_batch, _slice_batches(batches)), schema
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with under ``SLICE_BYTES`` of text each, not counting their last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        slice_offsets = find_run_offsets(byte_offsets // SLICE_BYTES).tolist()
        for start, end in zip(slice_offsets, slice_offsets[1:]):
            yield batch.slice(start, end - start)
