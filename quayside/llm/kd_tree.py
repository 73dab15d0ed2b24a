"""A k-d tree that partitions distributed, weighted points into leaves of roughly equal weight.

The tree is built one level at a time. Each node is split along its widest dimension at the weighted
median, or at the proportional quantile if it has an odd number of leaves. All splits in a level are
found together by iterative histogram refinement, so the points are only scanned, never sorted or
shuffled, and the driver holds only the tree and a bounded histogram.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import groups
from quayside.llm.workers import map_batches

# Bit layout of a point's split key: its coordinate, then its group and row as tie-breakers.
COORDINATE_BITS, GROUP_BITS, ROW_BITS = 19, 27, 16
TIE_BITS = GROUP_BITS + ROW_BITS
HISTOGRAM_BINS = 1 << 15
MIN_BINS_PER_NODE = 8
# Fractions of a leaf's weight: the allowed split error, and the limit for keeping a group intact.
CUT_TOLERANCE = 0.001
WHOLE_GROUP_SHARE = 0.05


@dataclass(frozen=True)
class TreeLevel:
    """The splits at one depth. Arrays are indexed by node id, which is the node's first leaf."""

    dimension: np.ndarray
    cut: np.ndarray
    left_leaves: np.ndarray


@dataclass(frozen=True)
class KdTree:
    """Assigns points to leaves by their ``coordinates`` and the ``tie`` tie-breaker."""

    levels: list[TreeLevel] = field(default_factory=list)

    def route(self, coordinates: pa.Array, tie: pa.Array) -> np.ndarray:
        """Return the id (first leaf index) of the deepest node containing each point."""
        nodes = np.zeros(len(tie), np.int64)
        for level in self.levels:
            goes_right = (
                _build_split_keys(coordinates, tie, level.dimension[nodes])
                >= level.cut[nodes]
            )
            nodes += goes_right * level.left_leaves[nodes]
        return nodes


def _build_split_keys(
    coordinates: pa.Array, tie: pa.Array, dimensions: np.ndarray
) -> np.ndarray:
    axis_values = coordinates.values.to_numpy()[
        coordinates.offsets.to_numpy()[:-1] + dimensions
    ]
    return axis_values.astype(np.int64) << TIE_BITS | tie.to_numpy()


def build_tree(points: DataFrame, n_dimensions: int, n_leaves: int) -> KdTree:
    """Build a tree with ``n_leaves`` leaves from rows of ``coordinates``, ``tie`` and ``weight``.

    A group is split only if its weight exceeds both the maximum point weight and
    ``WHOLE_GROUP_SHARE`` of a leaf's weight.
    """
    total_weight, max_weight = (
        n or 0 for n in points.agg(F.sum("weight"), F.max("weight")).first()
    )
    tolerance = CUT_TOLERANCE * total_weight / n_leaves
    max_group_weight = max(max_weight, WHOLE_GROUP_SHARE * total_weight / n_leaves)
    tree = KdTree()
    leaf_counts = np.zeros(n_leaves, np.int64)
    leaf_counts[0] = n_leaves
    while total_weight and leaf_counts.max() > 1:
        level = TreeLevel(
            np.zeros(n_leaves, np.int64), np.zeros(n_leaves, np.int64), leaf_counts // 2
        )
        searches = {}
        for node, weight, lows, highs in _compute_bounding_boxes(
            points, tree, n_dimensions
        ):
            if leaf_counts[node] > 1:
                level.dimension[node] = split_dim = np.argmax(np.subtract(highs, lows))
                target_weight = (
                    weight * int(level.left_leaves[node]) / leaf_counts[node]
                )
                low = lows[split_dim] << TIE_BITS
                high = (highs[split_dim] + 1 << TIE_BITS) - 1
                searches[node] = _SplitSearch(low, high, target_weight)
        while searches:
            histogram = _compute_histogram(points, tree, level.dimension, searches)
            for node, indices in groups(histogram[0]):
                split_key = searches[node].narrow(
                    *histogram[1:, indices], tolerance, max_group_weight
                )
                if split_key is not None:
                    level.cut[node] = split_key
                    del searches[node]
        tree = KdTree([*tree.levels, level])
        parents = np.flatnonzero(level.left_leaves)
        leaf_counts[parents + level.left_leaves[parents]] = (
            leaf_counts - level.left_leaves
        )[parents]
        leaf_counts[parents] = level.left_leaves[parents]
    return tree


def _compute_bounding_boxes(points: DataFrame, tree: KdTree, n_dimensions: int) -> list:
    """Return the total weight and the minimum and maximum coordinates of each non-empty node."""

    def assign_nodes(batch: pa.RecordBatch) -> dict:
        nodes = tree.route(batch["coordinates"], batch["tie"])
        return {
            "node": nodes,
            "weight": batch["weight"],
            "coordinates": batch["coordinates"],
        }

    assigned = map_batches(
        points, assign_nodes, "node long, weight long, coordinates array<int>"
    )
    coordinate_cols = [
        F.col("coordinates")[dimension] for dimension in range(n_dimensions)
    ]
    bounds = F.array(*map(F.min, coordinate_cols)), F.array(
        *map(F.max, coordinate_cols)
    )
    return assigned.groupBy("node").agg(F.sum("weight"), *bounds).collect()


@dataclass
class _SplitSearch:
    """The key range containing a node's split, and how much of its weight belongs on the left."""

    low: int
    high: int
    goal: float

    @property
    def in_one_group(self) -> bool:
        return self.low >> ROW_BITS == self.high >> ROW_BITS

    def shift(self, n_bins: int) -> int:
        """Return the right shift that maps keys to roughly ``n_bins`` bins.

        Bins never split a group unless the range is already within a single group.
        """
        shift_bits = ((self.high - self.low) // n_bins).bit_length()
        return shift_bits if self.in_one_group else max(shift_bits, ROW_BITS)

    def narrow(
        self,
        lows: np.ndarray,
        highs: np.ndarray,
        weights: np.ndarray,
        tolerance,
        max_group_weight,
    ) -> int | None:
        """Narrow the range to the target bin; return a bin edge if it is an acceptable split."""
        cumulative_weights = np.cumsum(weights)
        target_bin = min(cumulative_weights.searchsorted(self.goal), len(weights) - 1)
        weight = weights[target_bin]
        self.low, self.high = int(lows[target_bin]), int(highs[target_bin])
        self.goal -= cumulative_weights[target_bin] - weight
        indivisible = self.low == self.high or (
            self.in_one_group and weight <= max_group_weight
        )
        if indivisible or min(self.goal, weight - self.goal) <= tolerance:
            return self.low if self.goal < weight / 2 else self.high + 1
        return None


def _compute_histogram(
    points: DataFrame,
    tree: KdTree,
    split_dims: np.ndarray,
    searches: dict[int, _SplitSearch],
) -> np.ndarray:
    """Return an array with one (node, min key, max key, weight) column per bin, sorted by key."""
    n_bins = max(MIN_BINS_PER_NODE, HISTOGRAM_BINS // len(searches))
    low, high, shift = np.full((3, len(split_dims)), -1)
    for node, search in searches.items():
        low[node], high[node], shift[node] = (
            search.low,
            search.high,
            search.shift(n_bins),
        )

    def assign_bins(batch: pa.RecordBatch) -> dict:
        nodes = tree.route(batch["coordinates"], batch["tie"])
        keys = _build_split_keys(batch["coordinates"], batch["tie"], split_dims[nodes])
        in_range = (low[nodes] <= keys) & (keys <= high[nodes])
        nodes = nodes[in_range]
        keys = keys[in_range]
        weights = batch["weight"].filter(in_range)
        return {
            "node": nodes,
            "bin": keys >> shift[nodes],
            "key": keys,
            "weight": weights,
        }

    binned = map_batches(
        points, assign_bins, "node long, bin long, key long, weight long"
    )
    bin_stats = binned.groupBy("node", "bin").agg(
        F.min("key"), F.max("key"), F.sum("weight")
    )
    histogram = np.array(
        [column.to_numpy() for column in bin_stats.drop("bin").toArrow().columns]
    )
    return histogram[:, np.argsort(histogram[1])]
