"""Select discriminative terms from labelled texts and count them in a corpus.

A few abusive words among hundreds barely affect cosine similarity over the full vocabulary, so
vectors use only the terms correlated with the label. Terms are lowercased words plus their
prefixes, which serve as language-independent stems.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import list_array, offsets_to_row_indices, count_by_key
from quayside.llm.staging import checkpoint_to_storage
from quayside.llm.words import ALPHANUMERIC, Words, split_words
from quayside.llm.workers import map_batches

STEM_LENGTHS = (4, 5)
MAX_TERM_BYTES = 100
TERM_BITS = 32
TERM_MASK = (1 << TERM_BITS) - 1


@dataclass(frozen=True)
class TermSelectionConfig:
    """Thresholds for term selection.

    A term qualifies if it is at least ``min_lift`` times as common in positive texts as in negative
    ones and its G-test statistic is at least ``min_evidence`` (15 is a p-value of about 0.0001).
    The ``max_terms`` qualifying terms with the highest statistic are selected.
    """

    max_terms: int = 20_000
    min_lift: float = 10.0
    min_evidence: float = 15.0


def select_terms(examples_df: DataFrame, config: TermSelectionConfig) -> pa.Table:
    """Select terms from examples with ``text``, ``label`` and ``in_trial``, one row per text.

    Selection runs twice. ``final`` flags the terms selected from all rows, and ``trial`` flags
    those selected without the holdout rows used to evaluate the classifier.
    """
    cell = (2 * F.col("in_trial").cast("int") + F.col("label")).alias("cell")
    cell_sizes = dict(examples_df.groupBy(cell).count().collect())
    cell_cols = [f"cell_{i}" for i in range(4)]

    def count_doc_freqs(batch: pa.RecordBatch) -> dict:
        tokens, vocabulary, word_to_terms = _extract_terms(batch["text"])
        pairs, _ = count_by_key(
            offsets_to_row_indices(tokens.offsets) << TERM_BITS | tokens.ids
        )
        rows = pairs >> TERM_BITS
        word_ids = pairs & TERM_MASK
        pairs, _ = count_by_key(
            (rows << TERM_BITS | word_to_terms[:, word_ids]).ravel()
        )
        bins = 4 * (pairs & TERM_MASK) + batch["cell"].to_numpy()[pairs >> TERM_BITS]
        counts = np.bincount(bins, minlength=4 * len(vocabulary)).reshape(-1, 4)
        return {"term": vocabulary} | dict(zip(cell_cols, counts.T))

    schema = ", ".join(["term string", *(f"{name} long" for name in cell_cols)])
    counts_df = map_batches(examples_df.select("text", cell), count_doc_freqs, schema)
    counts_df = counts_df.filter(F.octet_length("term") <= MAX_TERM_BYTES)
    totals_df = counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in cell_cols]
    )

    def score_terms(negative_cells: list[int], positive_cells: list[int]) -> Column:
        doc_freqs = [
            sum(F.col(cell_cols[i]) for i in cells)
            for cells in (negative_cells, positive_cells)
        ]
        class_sizes = [
            sum(cell_sizes.get(i, 0) for i in cells)
            for cells in (negative_cells, positive_cells)
        ]
        return _g_statistic(doc_freqs, class_sizes, config)

    score_cols = {"trial": score_terms([0], [1]), "final": score_terms([0, 2], [1, 3])}
    scored_df = totals_df.withColumns(score_cols).dropna(
        how="all", subset=list(score_cols)
    )
    top_terms_df = scored_df.orderBy(F.greatest(*score_cols).desc(), "term").limit(
        config.max_terms
    )
    flag_cols = [F.col(name).isNotNull().alias(name) for name in score_cols]
    return (
        checkpoint_to_storage(top_terms_df.select("term", *flag_cols))
        .toArrow()
        .sort_by("term")
        .combine_chunks()
    )


def _g_statistic(
    doc_freqs: list[Column], class_sizes: list[int], config: TermSelectionConfig
) -> Column:
    """Compute a term's G statistic from its negative and positive document frequencies.

    Returns null for terms that do not meet the thresholds in ``config``.
    """
    if not all(class_sizes):
        return F.lit(None).cast("double")
    pooled_rate = (doc_freqs[0] + doc_freqs[1]) / sum(class_sizes)
    cells = [
        (observed, size * pooled_rate) for observed, size in zip(doc_freqs, class_sizes)
    ]
    cells += [
        (size - observed, size * (1 - pooled_rate))
        for observed, size in zip(doc_freqs, class_sizes)
    ]
    statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    meets_min_lift = (
        doc_freqs[1] / class_sizes[1] >= config.min_lift * doc_freqs[0] / class_sizes[0]
    )
    return F.when(meets_min_lift & (F.abs(statistic) >= config.min_evidence), statistic)


def count_terms(texts: pa.Array, selected_terms: pa.Array) -> dict:
    """Return each text's ``terms`` (sorted indices into ``selected_terms``) and ``counts``."""
    tokens, vocabulary, word_to_terms = _extract_terms(texts)
    word_to_selected = (
        pc.index_in(vocabulary, selected_terms).fill_null(-1).to_numpy()[word_to_terms]
    )
    match_positions = np.flatnonzero((word_to_selected >= 0).any(axis=0)[tokens.ids])
    term_ids = word_to_selected[:, tokens.ids[match_positions]]
    rows = tokens.offsets.searchsorted(match_positions, "right") - 1
    pairs, counts = count_by_key((rows << TERM_BITS | term_ids)[term_ids >= 0])
    offsets = (pairs >> TERM_BITS).searchsorted(np.arange(len(texts) + 1))
    return {
        "terms": list_array(pairs & TERM_MASK, offsets),
        "counts": list_array(counts, offsets),
    }


def _extract_terms(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the tokenized texts, the term vocabulary and a matrix mapping word ids to term ids.

    The matrix has one row for full words and one for each stem length.
    """
    tokens = split_words(texts, ALPHANUMERIC)
    words = pc.utf8_lower(tokens.vocabulary.cast(pa.string()))
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        for stem_length in STEM_LENGTHS
    ]
    terms = pa.concat_arrays([words, *stems]).dictionary_encode()
    return (
        tokens,
        terms.dictionary,
        terms.indices.to_numpy().reshape(1 + len(stems), -1),
    )
