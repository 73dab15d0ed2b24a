"""Shared input and output conventions for operators on document DataFrames.

Both ``doc_id`` and ``text`` may be null or duplicated. Operators that return documents pack each
input row into a struct, so input column names cannot collide with their internal columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_SCHEMA = "doc struct<no_id: boolean, doc_id: long, content: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column cast to string."""
    return F.col("text").cast("string").alias("text")


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text()).alias("text")


def document_key(*extra_cols: Column) -> Column:
    """Build the composite key ``doc`` from the id and a hash of the text and any ``extra_cols``.

    The key sorts by id with nulls last, and joins on it are null-safe.
    """
    content_hash = F.xxhash64(text(), text().isNull(), *extra_cols).alias("content")
    return F.struct(doc_id().isNull().alias("no_id"), doc_id(), content_hash).alias(
        "doc"
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``."""
    return F.struct("*").alias("row")


def with_new_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack ``row``, updating ``text`` and any ``n_chars`` where ``new_text`` is not null."""
    row_schema = df.schema["row"].dataType
    updated_row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(length, "row.n_chars")
        )
    projected = df.select("row", new_text.alias("new_text"))
    return projected.select(updated_row.alias("row")).select("row.*")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, which operators use to partition their work."""
    return docs.agg(F.sum(F.octet_length(text()))).first()[0] or 0
