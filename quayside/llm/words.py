"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import binary_array, flatten_bytes


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# Byte class tables for tokenization. All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xff]")
NON_WHITESPACE = byte_classes(rb"[^\x20\x09-\x0d]")
WORDS_AND_PUNCTUATION = byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"[^\x20\x09-\x0d]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as ``ids`` into a ``vocabulary`` of UTF-8 byte strings.

    The words of text i are ``ids[offsets[i]:offsets[i + 1]]``. ``starts`` and ``ends`` are each
    word's byte offsets in the concatenated texts. Vocabulary entries are distinct.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, class_table: bytes, lower: bool = True) -> Words:
    """Split texts into maximal runs of bytes in the same non-zero class. Nulls produce no words.

    ``lower`` lowercases ASCII letters only.
    """
    data, offsets = flatten_bytes(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    class_ids = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.empty(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
    words = (
        binary_array(np.frombuffer(content, np.uint8), boundaries)
        .take(word_indices)
        .dictionary_encode()
    )
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    ids = words.indices.to_numpy()
    return Words(words.dictionary, ids, np.searchsorted(starts, offsets), starts, ends)
