"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

Two lines match if the Jaccard similarity of their character shingles meets a threshold. MinHash
LSH generates candidate pairs, which are verified by comparing their shingle sets exactly.
Union-find groups the matches into connected components, and the first line of each is kept.

Lines and shingles are identified by 64-bit hashes. With a trillion distinct lines, about one in
twenty million would collide with another.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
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
from quayside.llm.staging import join_narrow_lookup, checkpoint_to_storage, settled
from quayside.llm.union_find import find_roots, merge_components, with_roots
from quayside.operators.joins import lookup_join

# Lines are shingled as UTF-32, whose fixed width gives constant-time access to any character.
BYTES_PER_CHARACTER = 4
# A power of two, so a shingle's offset can be ORed into its row's start with no overflow check.
# Larger values give the generated methods so many arguments that they run slower.
SHINGLES_PER_ROW = 8
# Donor bins tried for an empty bin in generated code, before a slower lambda ranks all the rest.
INITIAL_DONOR_BINS = 8
PARITY_COLUMNS = [f"parity_{i}" for i in range(16)]


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** rows) ** bands. The
    defaults give 99.7% at the threshold and 99.997% at 0.9. Increase both ``rows`` and ``bands``
    if unrelated lines in the corpus collide too often.
    """

    threshold: float = 0.8
    characters: int = 10
    bands: int = 8
    rows: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.characters, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "counts must be positive, and the threshold must be in (0, 1]"
            )

    @property
    def _exact(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached_by(self, intersection_size: Column, union_size: Column) -> Column:
        """Return whether two sets meet the threshold, given their intersection and union sizes."""
        numerator, denominator = self._exact.as_integer_ratio()
        return (
            intersection_size.cast("long") * denominator
            >= union_size.cast("long") * numerator
        )

    def tolerates(self, diff_size: Column, total_size: Column) -> Column:
        """Check the threshold using two sets' symmetric difference size and summed sizes."""
        max_ratio = (1 - self._exact) / (1 + self._exact)
        return (
            diff_size.cast("long") * max_ratio.denominator
            <= total_size.cast("long") * max_ratio.numerator
        )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarityConfig = LineSimilarityConfig(),
    keep_emptied: bool = True,
) -> DataFrame:
    """Deduplicate lines in ``docs``, keeping the first of each component, and update ``n_chars``.

    Text is split on line feeds. Lines are ordered by ``doc_id`` and then line number; null ids
    sort last, and a hash of the text breaks ties between equal ids. The similarity threshold is
    inclusive. A line shorter than a shingle matches only its exact duplicates.

    Blank lines, null texts and empty texts are unchanged, and there is no limit on line length.
    Rows with the same id and text are treated as one document and get the same result. A document
    that loses all its non-blank lines is dropped unless ``keep_emptied`` is set. All columns are
    preserved regardless of name. Empty input produces empty output.
    """
    edits_df = compute_line_edits(docs, similarity)
    if not keep_emptied:
        # Compute the text in a generator so the filter does not evaluate it a second time.
        edits_df = edits_df.select(
            "row", F.explode(F.array("new_text")).alias("new_text")
        )
        edits_df = edits_df.filter(
            F.col("new_text").isNull() | _has_content(F.col("new_text"))
        )
    return documents.with_new_text(edits_df, F.col("new_text"))


def compute_line_edits(
    docs: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each ``row`` with its 0-based ``removed`` lines and ``new_text`` for ``dedup_lines``.

    Both ``removed`` and ``new_text`` are null for a document that keeps all its lines.
    """
    duplicates_df = _find_duplicate_lines(docs, similarity)
    removed_indices = F.sort_array(F.collect_set("number")).alias("removed")
    keyed_df = docs.select(documents.document_key(), documents.row_struct())
    joined_df = join_narrow_lookup(
        keyed_df,
        duplicates_df.groupBy("doc").agg(removed_indices),
        ["doc"],
        "doc",
        entries=duplicates_df,
    )
    lines = F.when(F.col("removed").isNotNull(), F.split("row.text", "\n")).alias(
        "lines"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    new_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return joined_df.select("row", "removed", lines).select(
        "row", "removed", new_text.alias("new_text")
    )


@settled
def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``doc`` and ``number`` for every line that is not the first in its component."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines_df = (
        docs.select(documents.document_key(), documents.text())
        .select("doc", numbered_lines)
        .filter(_has_content(F.col("line")))
        .withColumn("node", F.xxhash64("line"))
    )
    signatures_df = checkpoint_to_storage(
        _compute_minhash_signatures(lines_df, similarity)
    )
    members_df = checkpoint_to_storage(_find_bucket_collisions(signatures_df))

    # Only lines with exact duplicates or a bucket collision need further processing.
    exact_duplicates_df = signatures_df.filter(F.col("copies") > 1).select(
        "node", F.lit(False).alias("fuzzy")
    )
    candidates_df = exact_duplicates_df.union(members_df.select("node", F.lit(True)))
    candidates_df = checkpoint_to_storage(
        candidates_df.groupBy("node").agg(F.max("fuzzy").alias("fuzzy"))
    )
    occurrences_df = join_narrow_lookup(
        lines_df, candidates_df, ["node"], "doc", "inner"
    )
    occurrences_df = checkpoint_to_storage(
        occurrences_df.withColumn("line", F.when(F.col("fuzzy"), F.col("line")))
    )
    texts_df = checkpoint_to_storage(
        occurrences_df.filter("fuzzy").select("node", "line").dropDuplicates(["node"])
    )

    roots_df = _find_connected_components(members_df, texts_df, similarity)
    positions_df = occurrences_df.select(
        "node", F.struct("doc", "number").alias("place")
    )
    components_df = checkpoint_to_storage(
        with_roots(positions_df, roots_df, "place").drop("node")
    )
    first_positions_df = components_df.groupBy("root").agg(
        F.min("place").alias("first")
    )
    joined_df = lookup_join(
        components_df,
        first_positions_df,
        ["root"],
        "place",
        "inner",
        like=components_df,
    )
    return joined_df.filter(F.col("place") != F.col("first")).select("place.*")


def _has_content(line: Column) -> Column:
    """Return whether a line is non-blank, usually short-circuiting on its first character."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _last_shingle_start(encoded: Column, similarity: LineSimilarityConfig) -> Column:
    """Return the 1-based byte position of the last shingle in an encoded line."""
    return F.greatest(
        F.length(encoded) - BYTES_PER_CHARACTER * similarity.characters + 1, F.lit(1)
    )


def _hash_shingle(
    encoded: Column, start: Column, similarity: LineSimilarityConfig
) -> Column:
    return F.xxhash64(
        F.substring(encoded, start, BYTES_PER_CHARACTER * similarity.characters)
    )


def _shingle_hashes(line: Column, similarity: LineSimilarityConfig) -> Column:
    """Return the hashes of all shingles in a line, including duplicates."""

    def hash_encoded_shingles(encoded: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            _last_shingle_start(encoded, similarity),
            F.lit(BYTES_PER_CHARACTER),
        )
        return F.transform(
            starts, lambda start: _hash_shingle(encoded, start, similarity)
        )

    # Bind the encoded line to a lambda argument; as a column it would be copied for every shingle.
    return F.transform(F.array(F.encode(line, "UTF-32")), hash_encoded_shingles)[0]


def _compute_minhash_signatures(
    lines_df: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return each distinct line's occurrence count (``copies``) and LSH band ``buckets``.

    Uses one-permutation MinHash: each shingle hash maps to one bin of the signature, and each bin
    keeps its minimum. Shingles are generated and aggregated in a single codegen loop, several per
    row, so each task shuffles only one row per distinct line. A row updates only the bins that
    its shingles map to.
    """
    num_bins = similarity.bands * similarity.rows
    rank_bits = 31 - num_bins.bit_length()
    bin_width = 1 << rank_bits

    def binned_hash(offset: int) -> Column:
        start = F.least(F.col("start").bitwiseOR(BYTES_PER_CHARACTER * offset), "last")
        shingle_hash = _hash_shingle(F.col("encoded"), start, similarity)
        return F.shiftrightunsigned(shingle_hash, 64 - rank_bits).cast("int") * num_bins

    hash_cols = {
        f"hash_{offset}": binned_hash(offset) for offset in range(SHINGLES_PER_ROW)
    }
    # Shifts wrap around, so with more than 64 bins several share a bit.
    bin_mask = F.expr(
        " | ".join(f"(1L << ({name} >> {rank_bits}))" for name in hash_cols)
    )

    def bin_minimum(bin_index: int) -> Column:
        # After XORing out the bin index, only this bin's hashes are below ``bin_width``, which
        # also serves as the sentinel for an empty bin.
        ranks_sql = ", ".join(f"{name} ^ {bin_index * bin_width}" for name in hash_cols)
        min_rank_sql = f"min(least({bin_width}, {ranks_sql})) FILTER (WHERE touched & (1L << {bin_index}) != 0)"
        return F.expr(f"nullif({min_rank_sql}, {bin_width}) + {bin_index * bin_width}")

    def densify_bin(bin_index: int) -> Column:
        # Fill an empty bin from the first non-empty donor, in a random order specific to this bin.
        donor_bins = random.Random(bin_index).sample(
            range(num_bins), min(INITIAL_DONOR_BINS, num_bins)
        )
        initial_bins_sql = ", ".join(
            f"minima[{donor}]" for donor in (bin_index, *donor_bins)
        )
        sort_key_sql = f"bigint(hash(found >> {rank_bits}, {bin_index})) << 31 | found"
        fallback_sql = (
            f"int(array_min(transform(minima, found -> {sort_key_sql})) & {2**31 - 1})"
        )
        return F.expr(f"coalesce({initial_bins_sql}, {fallback_sql})")

    encoded_df = lines_df.select("node", F.encode("line", "UTF-32").alias("encoded"))
    starts = F.sequence(F.lit(1), "last", F.lit(BYTES_PER_CHARACTER * SHINGLES_PER_ROW))
    occurrence_count = F.count_if(F.col("start") == 1).alias("copies")
    band_hashes = [
        F.xxhash64(
            F.lit(band), *map(densify_bin, range(band, num_bins, similarity.bands))
        )
        for band in range(similarity.bands)
    ]
    return (
        encoded_df.withColumn("last", _last_shingle_start(F.col("encoded"), similarity))
        .withColumn("start", F.explode(starts))
        .withColumns(hash_cols)
        .withColumn("touched", bin_mask)
        .groupBy("node")
        .agg(
            occurrence_count,
            F.array(*map(bin_minimum, range(num_bins))).alias("minima"),
        )
        .select("node", "copies", F.array(*band_hashes).alias("buckets"))
    )


def _find_bucket_collisions(signatures_df: DataFrame) -> DataFrame:
    """Return members of buckets with several lines, ranking the most frequent as the best hub."""
    rank = (-F.col("copies")).alias("rank")
    members_df = signatures_df.select(
        "node", rank, F.explode("buckets").alias("bucket")
    )
    shared_buckets_df = checkpoint_to_storage(
        members_df.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    return join_narrow_lookup(
        members_df, shared_buckets_df, ["bucket"], "node", "left_semi"
    )


def _find_connected_components(
    members_df: DataFrame, texts_df: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the lines' component roots, equivalent to comparing all pairs within each bucket."""
    hub_pairs_df, pending_df = generate_hub_pairs(members_df)
    roots_df = find_roots(_verify_pairs(hub_pairs_df, texts_df, similarity))
    unresolved_df = find_unresolved_members(pending_df, roots_df)
    bitmaps_df = _compute_parity_bitmaps(
        texts_df.join(unresolved_df, "node", "left_semi"), similarity
    )
    member_bitmaps_df = checkpoint_to_storage(unresolved_df.join(bitmaps_df, "node"))

    def may_match(left: Column, right: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(left[name].bitwiseXOR(right[name])) for name in PARITY_COLUMNS
        )
        return similarity.tolerates(hamming_distance, left["size"] + right["size"])

    return merge_components(
        roots_df,
        _verify_pairs(
            generate_cross_component_pairs(member_bitmaps_df, may_match),
            texts_df,
            similarity,
        ),
    )


def _compute_parity_bitmaps(
    texts_df: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return each line's shingle set size and parity bitmap as a ``facts`` struct.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """
    # Use a separate column for the set, because a generator containing a lambda skips codegen.
    shingles_df = texts_df.withColumn(
        "set", F.array_distinct(_shingle_hashes(F.col("line"), similarity))
    )
    bit_masks_df = shingles_df.select(
        "node", F.explode_outer("set").alias("shingle")
    ).selectExpr(
        "node",
        f"pmod(shingle >> 6, {len(PARITY_COLUMNS)}) AS word",
        "1L << int(shingle & 63) AS flip",
    )
    parity_words = [
        F.expr(f"bit_xor(if(word = {i}, flip, 0)) AS {name}")
        for i, name in enumerate(PARITY_COLUMNS)
    ]
    bitmaps_df = bit_masks_df.groupBy("node").agg(
        F.count("*").alias("size"), *parity_words
    )
    return bitmaps_df.select("node", F.struct("size", *PARITY_COLUMNS).alias("facts"))


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    sides = ("one", "two")
    shingle_cols = {
        side: _shingle_hashes(F.col(side)["line"], similarity) for side in sides
    }
    shingles_df = join_node_attributes(pairs_df, texts_df).withColumns(shingle_cols)
    shingles_df = shingles_df.withColumn("common", F.size(F.array_intersect(*sides)))
    intersection_size = F.col("common")
    # Counting duplicate shingles can only lower the similarity, so most matches skip the exact union.
    is_similar = similarity.reached_by(
        intersection_size, sum(map(F.size, sides)) - intersection_size
    )
    is_similar |= similarity.reached_by(
        intersection_size, F.size(F.array_union(*sides))
    )
    compared_df = checkpoint_to_storage(
        shingles_df.select("node", "other", is_similar.alias("similar"))
    )
    return compared_df.filter("similar").drop("similar")
