"""Supplier clustering by risk profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, decimal_literal
from quayside.operators.joins import lookup_join
from quayside.settings import RiskModel
from quayside.sources.scratch import stage

FEATURES = (
    "on_time_rate",
    "capped_stdev_days",
    "tariff_exposure_pct",
    "defect_rate_pct",
)
MIN_DELIVERIES = 5
SEED = 20_260_630


def segment_suppliers(
    scorecard: DataFrame, num_segments: int = 5, model: RiskModel = RiskModel()
) -> DataFrame:
    """Segment suppliers with enough deliveries using k-means on their four risk metrics.

    Features are standardised first, and ``distance`` is the distance to the segment centroid in
    standardised units. Fewer segments are returned only if there are too few distinct points.
    """
    capped = F.least("lead_time_stdev_days", decimal_literal(model.volatility_cap_days))
    eligible = scorecard.filter(F.col("delivered_pos") >= MIN_DELIVERIES)
    features = eligible.withColumn("capped_stdev_days", capped).select(
        "supplier_id", *FEATURES
    )
    points = _standardise_features(stage(as_doubles(features)))
    if points.isEmpty():
        clustered = _with_centroid_distances(points.withColumn("segment", F.lit(1)))
    else:
        clustered = _fill_empty_segments(
            _fit_k_means(points, num_segments), num_segments
        )
    return clustered.select("supplier_id", *FEATURES, "segment", "distance")


def _standardise_features(df: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features' z-scores; constant features map to 0."""
    moments = df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stdev if stdev else F.lit(0.0)
        for name, (mean, stdev) in zip(FEATURES, moments)
    ]
    return df.withColumn("point", F.array(*z_scores))


def _fit_k_means(points: DataFrame, k: int) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    clustered = (
        KMeans(k=k, seed=SEED, maxIter=100, tol=1e-3).fit(vectors).transform(vectors)
    )
    return stage(
        clustered.select(*points.columns, (F.col("prediction") + 1).alias("segment"))
    )


def _with_centroid_distances(points: DataFrame) -> DataFrame:
    dimensions = range(len(FEATURES))
    point, centroid = F.col("point"), F.col("centre")
    mean_point = F.array(*[F.avg(point[i]) for i in dimensions])
    centroids = points.groupBy("segment").agg(mean_point.alias("centre"))
    distance = F.sqrt(sum(F.pow(point[i] - centroid[i], 2) for i in dimensions))
    return lookup_join(points, centroids, ["segment"], "supplier_id").withColumn(
        "distance", distance
    )


def _fill_empty_segments(points: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the point farthest from its own centroid.

    If there are too few distinct points, the non-empty segments are renumbered from 1.
    """
    (used_ids,) = points.agg(F.collect_set("segment")).first()
    for segment in sorted(set(range(1, num_segments + 1)) - set(used_ids)):
        farthest = (
            _with_centroid_distances(points)
            .agg(F.max(F.struct("distance", "point")))
            .first()[0]
        )
        if farthest.distance < 1e-9:
            break
        reassigned = F.when(F.col("point") == F.lit(farthest.point), segment).otherwise(
            F.col("segment")
        )
        points = points.withColumn("segment", reassigned)
        used_ids = [*used_ids, segment]
    renumbered = F.array_position(F.lit(sorted(used_ids)), F.col("segment")).cast("int")
    return _with_centroid_distances(points.withColumn("segment", renumbered))
