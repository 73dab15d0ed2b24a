"""Score document toxicity with a k-nearest-neighbours classifier over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors over the terms correlated with
the label, using document frequencies from the whole corpus. They cast a similarity-weighted vote,
and Platt scaling fitted on a holdout set converts the vote to a probability. Each score is
returned with the neighbours and terms that explain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import documents
from quayside.llm.arrays import list_array, lengths_to_offsets, offsets_to_row_indices
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.staging import join_narrow_lookup, checkpoint_to_storage, settled
from quayside.llm.terms import TermSelectionConfig, select_terms, count_terms
from quayside.llm.workers import map_batches

CALIBRATION_MODULUS = 5
# The toxic base rate acts as a prior, weighted like a neighbour with cosine similarity 0.5.
PRIOR_WEIGHT = 0.25
CALIBRATION_STEPS = 200
VECTOR_SCHEMA = "terms array<int>, counts array<int>"
VOTES_SCHEMA = (
    "vote double, terms array<string>, "
    "neighbours array<struct<doc_id: long, label: int, similarity: double>>"
)


@dataclass(frozen=True)
class KnnConfig:
    """Number of neighbours, and size limits for the broadcast sample of examples.

    Terms are selected from all labelled documents. Those containing a selected term are sampled
    by hash and indexed, up to ``max_examples`` documents and ``max_postings`` postings in total.
    """

    k: int = 15
    max_examples: int = 100_000
    max_postings: int = 2_000_000
    terms: TermSelectionConfig = TermSelectionConfig()


@settled
def score_toxicity(
    docs: DataFrame, labels: DataFrame, options: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``terms`` and ``neighbours`` for each row.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic). Other label values and
    null ids are ignored. Examples are deduplicated by text, and are toxic if any label is 1.

    A score depends only on the text, which may be of any length. A text that is null, empty or
    has no selected term has no neighbours and is scored from the base rate, which is 0.5 when
    there are no labels. Ties between examples are broken by their texts. Null and duplicate ids
    are passed through and other columns are ignored. Empty input produces empty output.
    """
    texts_df = docs.select(documents.doc_id(), documents.sanitized_text())
    labelled_df = checkpoint_to_storage(_labelled_texts(texts_df, labels))
    selected_terms = select_terms(labelled_df, options.terms)
    vocabulary = selected_terms["term"].combine_chunks()
    vectors_df, examples_df = (
        checkpoint_to_storage(_vectorize(df, vocabulary))
        for df in (texts_df, labelled_df)
    )
    idf = _compute_idf(vectors_df, len(vocabulary))
    num_toxic, num_examples = examples_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (num_toxic + 1) / (num_examples + 2)
    sample = _sample_examples(examples_df, options)

    def build_classifier(examples: pa.Table, flag_col: str) -> _KnnClassifier:
        return _KnnClassifier(
            examples,
            vocabulary,
            idf * np.asarray(selected_terms[flag_col]),
            base_rate,
            options.k,
        )

    calibration_classifier = build_classifier(
        sample.filter(pc.invert(sample["in_trial"])), "trial"
    )
    holdout_votes_df = calibration_classifier.vote_on(
        examples_df.filter("in_trial"), "label"
    )
    slope, intercept = _fit_calibration(holdout_votes_df)
    votes_df = build_classifier(sample, "final").vote_on(vectors_df, "doc_id")
    score = 1 / (1 + F.exp(-(slope * F.col("vote") + intercept)))
    return votes_df.select("doc_id", score.alias("score"), "terms", "neighbours")


def _labelled_texts(texts_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct labelled text, with its minimum id and its ``fingerprint``."""
    valid_df = labels.select(documents.doc_id(), F.col("label").cast("int")).dropna()
    valid_df = valid_df.filter(F.col("label").isin(0, 1))
    max_label = F.max("label").alias("label")
    doc_labels_df = checkpoint_to_storage(valid_df.groupBy("doc_id").agg(max_label))
    matched_df = join_narrow_lookup(
        texts_df, doc_labels_df, ["doc_id"], "text", "inner"
    )
    deduplicated_df = matched_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), max_label
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0
    return deduplicated_df.withColumns(
        {"fingerprint": F.xxhash64("text"), "in_trial": is_holdout}
    )


def _vectorize(df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace the ``text`` column with a sparse vector of term counts over ``vocabulary``."""
    passthrough_cols = df.drop("text").dtypes

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name, _ in passthrough_cols} | count_terms(
            batch["text"], vocabulary
        )

    return map_batches(
        df,
        vectorize_batch,
        ", ".join([*map(" ".join, passthrough_cols), VECTOR_SCHEMA]),
    )


def _compute_idf(vectors_df: DataFrame, num_terms: int) -> np.ndarray:
    counts = (
        vectors_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), num_terms
    )
    return 1 + np.log((1 + vectors_df.count()) / (1 + doc_freqs))


def _sample_examples(examples_df: DataFrame, options: KnnConfig) -> pa.Table:
    """Sample the examples to index, skipping those with no terms as they can never match."""
    sample_df = (
        examples_df.filter(F.size("terms") > 0)
        .orderBy("fingerprint")
        .limit(options.max_examples)
    )
    cumulative_postings = F.sum(F.size("terms")).over(Window.orderBy("fingerprint"))
    cumulative_df = sample_df.withColumn("postings", cumulative_postings)
    return cumulative_df.filter(F.col("postings") <= options.max_postings).toArrow()


def _compute_tfidf_postings(
    terms: pa.Array, counts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalized TF-IDF postings as (rows, terms, weights), dropping zero-IDF terms."""
    rows = offsets_to_row_indices(lengths_to_offsets(terms.value_lengths().to_numpy()))
    terms = terms.flatten().to_numpy()
    weights = (1 + np.log(counts.flatten().to_numpy())) * idf[terms]
    rows, terms, weights = (column[weights > 0] for column in (rows, terms, weights))
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


class _KnnClassifier:
    """Similarity-weighted k-NN classifier backed by a block-max index of labelled examples."""

    def __init__(
        self,
        examples: pa.Table,
        vocabulary: pa.Array,
        idf: np.ndarray,
        base_rate: float,
        k: int,
    ) -> None:
        self.spellings = vocabulary
        self.idf = idf
        self.base_rate = base_rate
        self.k = k
        vectors = (examples[name].combine_chunks() for name in ("terms", "counts"))
        rows, terms, weights = _compute_tfidf_postings(*vectors, idf)
        # Cluster examples by their highest-weighted term to keep the per-block bounds tight.
        top_terms = np.zeros(len(examples), np.int64)
        weight_order = np.lexsort([terms, weights])
        top_terms[rows[weight_order]] = terms[weight_order]
        order = np.lexsort([examples["fingerprint"].to_numpy(), top_terms])
        self.doc_ids, self.labels = (
            examples[name].to_numpy()[order] for name in ("doc_id", "label")
        )
        self.index = BlockMaxIndex(np.argsort(order)[rows], terms, weights)

    def vote_on(self, vectors_df: DataFrame, key_col: str) -> DataFrame:
        """Return ``key_col``, ``vote`` (log-odds), ``terms`` and ``neighbours`` for each vector."""
        broadcast_model = vectors_df.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {key_col: batch[key_col]} | broadcast_model.value.vote(
                batch["terms"], batch["counts"]
            )

        return map_batches(
            vectors_df.select(key_col, "terms", "counts"),
            score_batch,
            f"{key_col} long, {VOTES_SCHEMA}",
        )

    def vote(self, terms: pa.Array, counts: pa.Array) -> dict:
        """Compute the ``VOTES_SCHEMA`` columns for a batch of vectors."""
        num_rows = len(terms)
        rows, terms, weights = _compute_tfidf_postings(terms, counts, self.idf)
        term_offsets = rows.searchsorted(np.arange(num_rows + 1))
        results = list(self._search(terms, weights, term_offsets))
        offsets = lengths_to_offsets([len(indices) for indices, _ in results])
        neighbour_indices, similarities = map(np.concatenate, zip(*results))

        vote_weights = similarities**2
        labels = self.labels[neighbour_indices]
        toxic_votes, non_toxic_votes = (
            np.bincount(
                offsets_to_row_indices(offsets),
                vote_weights * (labels == label),
                num_rows,
            )
            + PRIOR_WEIGHT * prior
            for label, prior in ((1, self.base_rate), (0, 1 - self.base_rate))
        )
        neighbours = pa.StructArray.from_arrays(
            [self.doc_ids[neighbour_indices], labels, similarities],
            ["doc_id", "label", "similarity"],
        )
        return {
            "vote": np.log(toxic_votes / non_toxic_votes),
            "terms": list_array(self.spellings.take(terms), term_offsets),
            "neighbours": list_array(neighbours, offsets),
        }

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator:
        cache = {}
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            vector = terms[start:end], weights[start:end]
            key = vector[0].tobytes() + vector[1].tobytes()
            if key not in cache:
                cache[key] = self.index.nearest(*vector, self.k)
            yield cache[key]


def _fit_calibration(holdout_votes_df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of ``label`` on ``vote`` and return its slope and intercept.

    Votes are binned to 0.01 log-odds, which gives at most a few thousand bins. The fit is
    regularized towards the identity (slope 1, intercept 0) to avoid overfitting a small holdout.
    """
    bins = (
        holdout_votes_df.groupBy(F.round("vote", 2))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    votes, toxic_counts, total_counts = np.array(sorted(bins), float).reshape(-1, 3).T
    design_matrix = np.stack([votes, np.ones(len(votes))], axis=1)
    coefs = prior_coefs = np.array([1.0, 0.0])
    for _ in range(CALIBRATION_STEPS):
        # Use the Jaakkola-Jordan quadratic bound, so updates cannot overshoot.
        abs_logits = np.maximum(np.abs(design_matrix @ coefs), 1e-6)
        hessian = design_matrix.T * (
            total_counts * np.tanh(abs_logits / 2) / (2 * abs_logits)
        ) @ design_matrix + np.eye(2)
        coefs = np.linalg.solve(
            hessian, design_matrix.T @ (toxic_counts - total_counts / 2) + prior_coefs
        )
    return max(float(coefs[0]), 0.0), float(coefs[1])
