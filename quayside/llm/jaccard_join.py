"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its
set of distinct shingles of ``words`` words, or by its whole text if that is shorter.

The join uses prefix filtering: under any global shingle ordering, the prefixes of two similar sets
must overlap. Candidate pairs are generated from the rarest-first prefixes, and must pass the prefix
filter under two more orderings before their full sets are intersected. None of the filters produces
false negatives. Documents with identical sets are deduplicated into a single node.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import documents
from quayside.llm.buckets import (
    generate_cross_component_pairs,
    generate_hub_pairs,
    find_unresolved_members,
    join_node_attributes,
)
from quayside.llm.shingles import SHARD_TEXT_BYTES, rank_shingles
from quayside.llm.staging import checkpoint_to_storage, settled
from quayside.llm.union_find import find_roots, merge_components, with_roots
from quayside.operators.joins import lookup_join
from quayside.operators.top_rows import top_n_per_key

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Additional global orderings, as sort keys on shared shingle ids: most frequent first, and random.
# Shingles that are unique to one set sort first under every ordering.
EXTRA_SHINGLE_ORDERINGS: tuple[Callable[[Column], Column], ...] = (
    lambda shingle: -shingle,
    lambda shingle: F.xxhash64(shingle),
)


def similarity_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two documents match if their similarity is at least ``threshold``, and ``component_id`` is the
    lowest id in the connected component. Null texts and texts without words never match. Duplicate
    rows each produce an output row, and rows that share only an id are separate documents. Rows
    with null ids match normally, but their id is not used to label the component. Other columns
    are ignored, texts may be of any length, and empty input produces empty output.
    """
    components = _assign_components(docs, words, threshold, shard_text_bytes)
    return components.select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each component from ``similarity_components``.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    are deduplicated. Documents without words are kept, as are all columns regardless of name.
    """
    components = _assign_components(docs, words, threshold, SHARD_TEXT_BYTES)
    canonical_docs = (
        components.filter(F.col("doc") == F.col("first")).select("doc").distinct()
    )
    rows = docs.select(documents.document_key(), documents.row_struct())
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = top_n_per_key(rows, ["doc"], [tiebreaker])
    return deduplicated.join(canonical_docs, "doc", "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Each pair appears once, as ``set_id``, ``other_set_id`` and ``similarity``. The mapping has
    ``doc_id`` and ``set_id``, which is null for a text without words. A cluster of n near
    duplicates can produce n * (n - 1) / 2 pairs; ``similarity_components`` avoids enumerating them.
    """
    join = _SimilarityJoin(docs, words, threshold, SHARD_TEXT_BYTES)
    empty_roots = join.sets.select("node", F.col("node").alias("root")).limit(0)
    pairs = join.verify(
        generate_cross_component_pairs(
            find_unresolved_members(join.postings, empty_roots), join.may_match
        )
    )
    set_id = F.when(F.col("size") > 0, F.hex("node")).alias("set_id")
    return (
        pairs.select(F.hex("node"), F.hex("other"), "similarity").toDF(
            "set_id", "other_set_id", "similarity"
        ),
        join.members.select("doc.doc_id", set_id),
    )


@settled
def _assign_components(
    docs: DataFrame, words: int, threshold: float, shard_text_bytes: int
) -> DataFrame:
    """Return each row's ``doc``, ``size`` and ``first`` (the lowest ``doc`` in its component)."""
    join = _SimilarityJoin(docs, words, threshold, shard_text_bytes)
    hub_pairs, remaining = generate_hub_pairs(join.postings, join.may_match)
    roots = find_roots(join.verify(hub_pairs).drop("similarity"))
    cross_pairs = generate_cross_component_pairs(
        find_unresolved_members(remaining, roots), join.may_match
    )
    roots = merge_components(roots, join.verify(cross_pairs).drop("similarity"))

    has_words = F.col("size") > 0
    members = checkpoint_to_storage(
        with_roots(join.members.filter(has_words), roots, "doc").drop("node")
    )
    canonical_docs = members.groupBy("root").agg(F.min("doc").alias("first"))
    components = lookup_join(
        members, canonical_docs, ["root"], "doc", like=members
    ).select("doc", "size", "first")
    return components.union(
        join.members.filter(~has_words).select("doc", "size", "doc")
    )


class _SimilarityJoin:
    """Intermediate DataFrames and filters for a Jaccard self-join.

    ``members`` maps each row to its shingle set, ``sets`` holds the sets that could match another,
    and ``postings`` is an inverted index on the shared shingles in their rarest-first prefixes.
    """

    def __init__(
        self, docs: DataFrame, words: int, threshold: float, shard_bytes: int
    ) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        self.part = exact_threshold.numerator
        self.whole = exact_threshold.denominator
        ranked = checkpoint_to_storage(
            rank_shingles(docs, words, exact_threshold, shard_bytes)
        )
        self.members = ranked.drop("shared")
        candidate_sets = ranked.filter(F.size("shared") > 0).drop("doc")
        self.sets = checkpoint_to_storage(
            top_n_per_key(candidate_sets, ["node"], ["size"])
        )

        prefix = F.slice(
            "shared", 1, self._prefix_length(F.col("size"), F.col("shared"))
        )
        postings = self.sets.select(
            "node", "size", F.size("shared").alias("count"), prefix.alias("prefix")
        ).select(
            "node", "size", "count", F.posexplode("prefix").alias("place", "bucket")
        )
        suffix_length = F.col("count") - F.col("place")
        # The set with the fewest rarer shingles is the most representative, so it is the best hub.
        rank = (F.col("size") - suffix_length).alias("rank")
        set_stats = F.struct("size", suffix_length.cast("long").alias("rest")).alias(
            "facts"
        )
        self.postings = postings.select("bucket", "node", rank, set_stats)

    def may_match(self, left: Column, right: Column) -> Column:
        """Check whether enough shingles remain to match, if this is the first common shingle."""
        return self._suffices(
            F.least(left["rest"], right["rest"]), left["size"] + right["size"]
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass all extra prefix filters and meet the Jaccard threshold."""
        left, right = F.col("one"), F.col("two")
        prefixes_overlap = F.lit(True)
        for sort_key in EXTRA_SHINGLE_ORDERINGS:
            prefixes = (
                self._prefix(shingle_set, sort_key) for shingle_set in (left, right)
            )
            prefixes_overlap &= F.size(F.array_intersect(*prefixes)) > 0
        overlap = F.when(
            prefixes_overlap, F.size(F.array_intersect(left["shared"], right["shared"]))
        )
        size_sum = (left["size"] + right["size"]).alias("sizes")
        joined = join_node_attributes(pairs, self.sets)
        scored = checkpoint_to_storage(
            joined.select(
                "node", "other", size_sum, overlap.cast("long").alias("common")
            )
        )
        overlap = F.col("common")
        size_sum = F.col("sizes")
        similarity = (overlap / (size_sum - overlap)).alias("similarity")
        return scored.filter(self._suffices(overlap, size_sum)).select(
            "node", "other", similarity
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * self.whole >= (size_sum - overlap) * self.part

    def _prefix_length(self, size: Column, shared: Column) -> Column:
        """Return the prefix length, excluding the leading shingles that are unique to this set."""
        min_overlap = F.call_function(
            "div", size * self.part + self.whole - 1, F.lit(self.whole)
        )
        return (F.size(shared) - min_overlap + 1).cast("int")

    def _prefix(
        self, shingle_set: Column, sort_key: Callable[[Column], Column]
    ) -> Column:
        length = self._prefix_length(shingle_set["size"], shingle_set["shared"])
        return F.slice(
            F.sort_array(F.transform(shingle_set["shared"], sort_key)), 1, length
        )
