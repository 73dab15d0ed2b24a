"""Document quality filtering by perplexity under a language model trained on trusted text.

Perplexity varies by language, so each language has its own cutoff. A document is rejected if it
scores clearly worse than nearly all held-out trusted documents in its language. Untrusted
documents do not affect the cutoff, so a clean corpus loses very little and low-quality text is
removed no matter how much of it there is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import documents, kneser_ney
from quayside.llm.staging import join_narrow_lookup, checkpoint_to_storage, settled
from quayside.operators.joins import lookup_join

# Quantiles come from a histogram of all documents, with each bin spanning 1% of perplexity.
BINS_PER_NAT = 100
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class CutoffConfig:
    """Settings for the per-language perplexity cutoff.

    The cutoff is ``margin`` times the ``trusted_quantile`` of the language's held-out perplexities.
    With fewer than ``min_held_out`` held-out documents, the quantile across all languages is used
    if it is higher.
    """

    trusted_quantile: float = 0.95
    margin: float = 2.0
    min_held_out: int = 20


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, cutoffs: CutoffConfig = CutoffConfig()
) -> DataFrame:
    """Return doc_id, lang, n_tokens, perplexity, percentile, cutoff and a ``keep`` flag per row.

    The model is trained on the distinct texts of documents whose ``doc_id`` is in ``trusted_ids``,
    with a fifth of those texts held out to calibrate the cutoffs. ``percentile`` is the fraction
    of documents in the same language with equal or lower perplexity.

    A text that is null or has no tokens has null perplexity and is rejected. There is no limit on
    text length. A null language is treated as its own language. The cutoff is inclusive; without
    any held-out trusted text there is no cutoff and every document with tokens is kept. Duplicate
    rows are each returned and counted, null ids are never trusted, and other columns are ignored.
    Empty input produces empty output.
    """
    scores_df = _score_documents(docs, trusted_ids, cutoffs)
    return scores_df.select("doc.doc_id", *scores_df.drop("doc").columns)


def filter_by_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, cutoffs: CutoffConfig = CutoffConfig()
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, preserving all columns regardless of name."""
    rejected_df = (
        _score_documents(docs, trusted_ids, cutoffs)
        .filter(~F.col("keep"))
        .select("doc")
    )
    keyed_df = docs.select(documents.document_key(_language()), documents.row_struct())
    accepted_df = join_narrow_lookup(
        keyed_df,
        rejected_df.distinct(),
        ["doc"],
        "doc",
        "left_anti",
        entries=rejected_df,
    )
    return accepted_df.select("row.*")


def _language() -> Column:
    return F.col("lang").cast("string").alias("lang")


def _is_held_out() -> Column:
    return F.pmod(F.xxhash64(documents.text()), F.lit(HOLDOUT_MODULUS)) == 0


@settled
def _score_documents(
    docs: DataFrame, trusted_ids: DataFrame, cutoffs: CutoffConfig
) -> DataFrame:
    trusted_lookup_df = trusted_ids.select(documents.doc_id()).dropna().distinct()
    trusted_lookup_df = checkpoint_to_storage(
        trusted_lookup_df.withColumn("trusted", F.lit(True))
    )
    train_candidates_df = docs.filter(~_is_held_out()).select(
        documents.doc_id(), documents.text()
    )
    train_df = join_narrow_lookup(
        train_candidates_df, trusted_lookup_df, ["doc_id"], "text", "left_semi"
    )
    model = kneser_ney.train(train_df)

    # Wrap the language in a struct to make it a null-safe join key.
    language_key = F.struct(_language()).alias("language")
    metadata = F.struct(
        documents.document_key(_language()),
        language_key,
        _is_held_out().alias("held_out"),
    )
    scores_df = model.perplexities(docs.select(metadata.alias("tag"), "text"))
    perplexity_bin = F.ceil(F.log("perplexity") * BINS_PER_NAT).alias("step")
    scores_df = checkpoint_to_storage(
        scores_df.select(
            "tag.*", "tag.doc.doc_id", "n_tokens", "perplexity", perplexity_bin
        )
    )

    flagged_df = join_narrow_lookup(
        scores_df.dropna(subset="step"), trusted_lookup_df, ["doc_id"], "doc"
    )
    held_out_count = F.count_if(F.col("held_out") & F.col("trusted")).alias("held_out")
    histogram_df = checkpoint_to_storage(
        flagged_df.groupBy("language", "step").agg(
            F.count("*").alias("all"), held_out_count
        )
    )
    bin_stats_df = checkpoint_to_storage(
        _compute_percentiles_and_cutoffs(histogram_df, cutoffs)
    )
    return lookup_join(
        scores_df, bin_stats_df, ["language", "step"], "doc", like=scores_df
    ).select(
        "doc",
        "language.lang",
        "n_tokens",
        "perplexity",
        "percentile",
        F.exp(F.col("last_kept") / BINS_PER_NAT).alias("cutoff"),
        F.coalesce(
            F.col("step") <= F.col("last_kept"), F.col("step").isNotNull()
        ).alias("keep"),
    )


def _compute_percentiles_and_cutoffs(
    histogram_df: DataFrame, cutoffs: CutoffConfig
) -> DataFrame:
    """Return each bin's percentile and its language's cutoff. No language has over 10,000 bins."""
    global_quantile_df = histogram_df.filter(F.col("held_out") > 0).agg(
        F.ceil(F.percentile("step", cutoffs.trusted_quantile, F.col("held_out")))
    )
    language_window = Window.partitionBy("language")

    def cumulative_fraction(count_col: str) -> Column:
        running_total = F.sum(count_col).over(language_window.orderBy("step"))
        return F.try_divide(running_total, F.sum(count_col).over(language_window))

    def quantile(cdf_col: str, probability: float) -> Column:
        return F.min(F.when(F.col(cdf_col) >= probability, F.col("step"))).over(
            language_window
        )

    has_too_few_samples = F.sum("held_out").over(language_window) < cutoffs.min_held_out
    baseline_bin = F.greatest(
        quantile("held_out_share", cutoffs.trusted_quantile),
        F.when(has_too_few_samples, F.lit(global_quantile_df.first()[0]).cast("long")),
    )
    cutoff_bin = baseline_bin + round(math.log(cutoffs.margin) * BINS_PER_NAT)
    cdf_cols = {
        "percentile": cumulative_fraction("all"),
        "held_out_share": cumulative_fraction("held_out"),
    }
    return histogram_df.withColumns(cdf_cols).select(
        "language", "step", "percentile", cutoff_bin.alias("last_kept")
    )
