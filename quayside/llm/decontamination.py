"""Detection and removal of benchmark contamination in a corpus by word n-gram overlap.

Texts are tokenized into words: runs of digits, case-insensitive ASCII letters and non-ASCII
characters. A window is an n-gram of ``window`` consecutive words from a benchmark item, or the
whole item if it is shorter. Window hashes are broadcast, each document is scanned for them, and
hash matches are verified word by word. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import documents
from quayside.llm.arrays import (
    binary_array,
    flatten_bytes,
    groups,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.words import ALPHANUMERIC, Words, split_words
from quayside.llm.workers import apply_arrow_udf
from quayside.operators.running import with_running_sums

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 8 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long, first_word: long, words: long>>, remainder binary"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the overlap with ``benchmark`` (item_id, text) for each row of ``docs``.

    ``n_hit`` of a document's ``n_words`` fall inside a matching window. ``spans`` holds the runs of
    those words as end-exclusive code point offsets, and ``item_ids`` lists the matching items,
    sorted as strings.

    Null or empty texts have no words, and an empty benchmark matches nothing. Null and duplicate
    document ids are passed through. Item ids are deduplicated, and an item with a null id still
    matches but is not listed. Other columns are ignored, and there is no limit on text length.

    Each broadcast covers at most ``max_index_bytes`` of benchmark text plus one item. A larger
    benchmark takes multiple passes over the corpus, with the same result.
    """
    scanned = _scan(
        docs.select(documents.doc_id(), "text"), benchmark, window, max_index_bytes
    )
    return scanned.select("row.doc_id", "found.*").drop("remainder")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove contaminated ``"documents"``, or only the contaminated ``"spans"``, from ``docs``.

    All columns are preserved, regardless of name. Rows in which ``find_contamination`` finds no
    match, including those with null or empty text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned = _scan(docs, benchmark, window, max_index_bytes)
    if remove == "documents":
        return scanned.filter(F.col("found.n_hit") == 0).select("row.*")
    return documents.with_new_text(scanned, F.col("found.remainder").cast("string"))


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, max_index_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    df = docs.select(documents.row_struct())
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, max_index_bytes)
    ):
        index = spark.sparkContext.broadcast(WindowIndex(items, window))

        def search(texts, previous=None, index=index):
            return _compute_findings(texts, index.value, previous)

        input_cols = [F.col("row.text").cast("string")] + ["found"] * (chunk_idx > 0)
        findings = apply_arrow_udf(spark, search, FINDINGS_SCHEMA, *input_cols)
        df = (checkpoint_to_storage(df) if chunk_idx else df).select(
            "row", findings.alias("found")
        )
    return df


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in chunks small enough to collect to the driver and broadcast."""
    items = benchmark.select(F.col("item_id").cast("string"), documents.text())
    items = items.filter(F.col("text") != "")
    if documents.count_text_bytes(items) <= max_bytes:
        yield items.toArrow()
        return
    chunked = with_running_sums(
        items.distinct(), [], items.columns, {"end": F.octet_length("text")}
    )
    chunked = checkpoint_to_storage(
        chunked.withColumn("portion", F.ceil(F.col("end") / max_bytes))
    )
    for (chunk_id,) in chunked.select("portion").distinct().collect():
        yield chunked.filter(F.col("portion") == chunk_id).select(
            *items.columns
        ).toArrow()


@dataclass(frozen=True)
class _WindowTable:
    """An inverted index from distinct windows of one length, sorted by hash, to their items."""

    words: np.ndarray
    hashes: np.ndarray
    occupied: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, items: np.ndarray) -> _WindowTable:
        hashes = np.zeros(len(words), np.uint64)
        for column in words.T:
            hashes = (hashes + column.astype(np.uint64)) * MULTIPLIER
        order = np.lexsort([*words.T, hashes])
        words, hashes = words[order], hashes[order]
        starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
        occupied = np.zeros(1 << max(18, (8 * len(starts)).bit_length()), bool)
        occupied[_hash_to_slots(hashes, occupied)] = True
        return cls(
            words[starts],
            hashes[starts],
            occupied,
            items[order],
            np.r_[starts, len(words)],
        )

    def find(
        self, ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``ids`` and the window index of each match."""
        candidates = np.flatnonzero(
            self.occupied[_hash_to_slots(hashes, self.occupied)]
        )
        lo, hi = (
            self.hashes.searchsorted(hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = np.repeat(candidates, hi - lo)
        windows = concat_ranges(lo, hi - lo)
        is_match = np.ones(len(starts), bool)
        for offset, column in enumerate(self.words.T):
            is_match &= ids[starts + offset] == column[windows]
        return starts[is_match], windows[is_match]

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.item_offsets[windows]
        return np.unique(
            self.items[concat_ranges(starts, self.item_offsets[windows + 1] - starts)]
        )


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


class WindowIndex:
    """A hash index of the windows in a chunk of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].to_pylist()
        self.by_length: dict[int, _WindowTable] = {}
        item_lengths = np.diff(words.offsets)
        for length, item_indices in groups(np.minimum(item_lengths, window)):
            if length:
                counts = item_lengths[item_indices] - length + 1
                all_windows = np.lib.stride_tricks.sliding_window_view(
                    words.ids, length
                )
                windows = all_windows[
                    concat_ranges(words.offsets[item_indices], counts)
                ]
                self.by_length[length] = _WindowTable.of(
                    windows, np.repeat(item_indices, counts)
                )

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the words inside matching windows, and the matched item ids per text."""
        vocab_ids = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        ids = vocab_ids.to_numpy().astype(np.int64)[words.ids]
        is_hit = np.zeros(len(ids), bool)
        matches = [set() for _ in words.offsets[1:]]
        hashes = np.zeros(len(ids) + 1, np.uint64)
        for length in range(1, max(self.by_length, default=0) + 1):
            hashes = hashes[:-1]
            hashes += ids[length - 1 :].view(np.uint64)
            hashes *= MULTIPLIER
            if table := self.by_length.get(length):
                starts, windows = table.find(ids, hashes)
                rows = words.offsets.searchsorted(starts, "right") - 1
                in_bounds = starts + length <= words.offsets[rows + 1]
                starts, windows = starts[in_bounds], windows[in_bounds]
                for offset in range(length):
                    is_hit[starts + offset] = True
                for row, indices in groups(rows[in_bounds]):
                    matches[row].update(
                        self.item_ids[i] for i in table.items_of(windows[indices])
                    )
        return is_hit, [item_ids - {None} for item_ids in matches]


def _compute_findings(
    texts: pa.Array, index: WindowIndex, previous: pa.StructArray | None
) -> dict:
    words = split_words(texts, ALPHANUMERIC)
    is_hit, matches = index.search(words)
    if previous is not None:
        for row in np.flatnonzero(previous.field("n_hit").to_numpy()):
            matches[row].update(previous.field("item_ids")[row].as_py())
            for span in previous.field("spans")[row].as_py():
                first_word = words.offsets[row] + span["first_word"]
                is_hit[first_word : first_word + span["words"]] = True
    n_hit = row_sums(is_hit, words.offsets)
    spans, remainders = _remove_hit_spans(texts, words, np.flatnonzero(is_hit), n_hit)
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": n_hit,
        "item_ids": [sorted(item_ids) for item_ids in matches],
        "spans": spans,
        "remainder": pc.if_else(n_hit > 0, remainders, None),
    }


def _remove_hit_spans(
    texts: pa.Array, words: Words, hits: np.ndarray, n_hit: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's spans of consecutive matched words, and the text with them removed."""
    rows = offsets_to_row_indices(lengths_to_offsets(n_hit))
    # Adding the row index leaves a gap between adjacent texts, so a run never spans two of them.
    run_offsets = np.flatnonzero(np.diff(hits + rows, prepend=-2, append=-2) != 1)
    first = hits[run_offsets[:-1]]
    last = hits[run_offsets[1:] - 1]
    rows = rows[run_offsets[:-1]]
    starts = words.starts[first]
    ends = words.ends[last]
    span_offsets = rows.searchsorted(np.arange(len(texts) + 1))

    data, offsets = flatten_bytes(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuations.searchsorted(byte_offsets)

    text_starts = to_code_point_offsets(offsets[rows])
    spans = pa.RecordBatch.from_pydict(
        {
            "start": to_code_point_offsets(starts) - text_starts,
            "end": to_code_point_offsets(ends) - text_starts,
            "first_word": first - words.offsets[rows],
            "words": last - first + 1,
        }
    )
    clean_data = np.delete(data, concat_ranges(starts, ends - starts))
    remainders = binary_array(
        clean_data, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return list_array(spans.to_struct_array(), span_offsets), remainders
