"""Tests for the sharded language model against a reference, and the filter on held-out labels."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import kneser_ney, queries
from quayside.llm.quality import filter_by_perplexity, score_quality
from quayside.session import session_options
from tests.llm.corpora import (
    LEXICON,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
)
from tests.support import SIMULATED_CLUSTER_CONF, collect_as_dicts, tuples

START = "<start>"
END = "<end>"
STUTTER = "<stutter>"
UNSEEN = "<unseen>"


class ReferenceKneserNey:
    """Unvectorised reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(
            g for text in set(texts) for g in self.grams(text) if g[2] != STUTTER
        )
        self.vocabulary = {ngram[2] for ngram in counts} | {STUTTER, UNSEEN}
        self.following = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = re.findall(r"\w+|[^\w\s]+", text)
        masked_words = [
            STUTTER if words[:n][-2:] == [w, w] else w for n, w in enumerate(words)
        ]
        tokens = [START, START, *masked_words, END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        next_counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def skewed_prose(seed):
    weights = [1 / rank**1.3 for rank in range(1, len(LEXICON) + 1)]
    return " ".join(random.Random(seed).choices(LEXICON, weights, k=40)) + "."


def generate_gibberish(seed, words=40):
    # Synthetic low-quality text with the same casing and word lengths as ordinary text.
    rng = random.Random(seed)
    lengths = rng.choices(range(5, 10), k=words)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


@pytest.mark.parametrize(
    "short_ids, shard_bytes, lane_bytes",
    [(120, 10**6, 10**6), (120, 1_000, 150), (0, 1_000, 150)],
)
def test_perplexities_match_reference_regardless_of_sharding(
    spark, short_ids, shard_bytes, lane_bytes
):
    train_texts = [
        *(skewed_prose(n) for n in (0, 0, *range(90))),
        "bara ho ho ho ho ban",
    ]
    eval_texts = [
        *map(skewed_prose, range(80, 110)),
        "WOW!! 12 ?",
        "ban ban ban ban bara",
        "ban",
    ]
    model = kneser_ney.train(
        create_corpus_df(spark, list(enumerate(train_texts))), short_ids, shard_bytes
    )
    reference = ReferenceKneserNey(train_texts)
    context = reference.grams(train_texts[0])[5][:2]
    next_token_probs = (
        reference.probability((*context, token)) for token in reference.vocabulary
    )
    assert sum(next_token_probs) == pytest.approx(1)

    docs = create_corpus_df(spark, list(enumerate(eval_texts))).withColumn(
        "tag", F.col("doc_id")
    )
    actual = [
        row[1]
        for row in tuples(model.perplexities(docs, lane_bytes), "tag", "perplexity")
    ]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in eval_texts], rel=1e-5
    )


def test_rejects_gibberish(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    gibberish_df = create_corpus_df(
        spark, [(-n, generate_gibberish(n), "en") for n in range(1, 21)]
    )
    docs = docs.union(gibberish_df.select(*docs.columns))
    scored_df = score_quality(docs, queries.read_trusted_ids(spark, sample_dir))
    assert tuples(scored_df.filter("doc_id < 0"), "keep") == [(False,)] * 20


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, queries.read_trusted_ids(spark, sample_dir).filter("doc_id % 3 > 0")
    )
    held_out_df = scored_df.join(labels_df, "doc_id").filter(
        "quality = 0 OR doc_id % 3 = 0"
    )
    keep_rates = dict(
        tuples(held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))))
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_applies_per_language_cutoff_and_handles_edge_case_rows(spark):
    rows = [(n, skewed_prose(n), "plain") for n in range(150)]
    rows += [(n, generate_text(n, 40), None) for n in range(150, 300)]
    rows += [
        (300, generate_text("varied", 40), "plain"),
        (301, generate_text("varied", 40), None),
    ]
    docs = create_corpus_df(spark, rows + EDGE_CASE_ROWS[:9])
    trusted_df = spark.createDataFrame(
        [(n,) for n in (None, 0, *range(300))], "doc_id long"
    )
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        filtered_df = filter_by_perplexity(docs, trusted_df)
    expected = [
        row[:2] for row in rows + EDGE_CASE_ROWS[3:9] if row[0] != 300 and row[1]
    ]
    assert tuples(filtered_df, "doc_id", "text") == sort_rows(expected)
    assert_columns_preserved(filtered_df, docs)


@pytest.mark.parametrize("different_texts", [1, 160])
def test_rejects_low_quality_text_when_it_dominates_a_language(spark, different_texts):
    clean_rows = [(n, skewed_prose(n), "en" if n < 200 else "de") for n in range(300)]
    # Synthetic all-caps text makes up a third of all rows.
    low_quality_rows = [
        (300 + n, generate_text(n % different_texts, 40).upper(), "de")
        for n in range(160)
    ]
    low_quality_rows += [
        (500 + n, f"{generate_gibberish(n)} {skewed_prose(n)}", "de") for n in range(20)
    ]
    trusted_df = spark.range(len(clean_rows)).toDF("doc_id")
    scored_df = score_quality(
        create_corpus_df(spark, clean_rows + low_quality_rows), trusted_df
    )
    assert tuples(scored_df.filter("keep"), "doc_id") == [row[:1] for row in clean_rows]


def test_empty_trusted_set_rejects_only_documents_without_tokens(spark):
    empty_trusted_df = spark.createDataFrame([], "doc_id long")
    scored = collect_as_dicts(
        score_quality(create_corpus_df(spark, EDGE_CASE_ROWS), empty_trusted_df)
    )
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        row["keep"] == (row["n_tokens"] > 0) and row["cutoff"] is None for row in scored
    )
    assert score_quality(create_corpus_df(spark, []), empty_trusted_df).collect() == []
