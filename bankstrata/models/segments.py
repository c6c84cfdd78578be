"""Customer segmentation by k-means on recency, frequency, spend and utilisation."""

import sys
from collections.abc import Sequence
from math import log1p
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.scales import clamp
from bankstrata.session import small_frame
from bankstrata.sources.store import Table

SEGMENT_FEATURES = ("recency", "frequency", "monetary", "utilisation")

_MAX_FEATURE_VALUE = log1p(sys.float_info.max)


class Segmentation(NamedTuple):
    """A fitted model: per-feature scale factors and the centroids in the scaled space."""

    scales: list[float]
    centres: list[list[float]]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the `segment_id` of the nearest centroid."""
        return features.withColumn(
            "segment_id", _nearest_centroid(self.scales, self.centres)["segment"]
        )

    def save(self, table: Table) -> None:
        schema = "scales array<double>, centres array<array<double>>"
        table.replace(small_frame(table.spark, [self], schema))

    @classmethod
    def load(cls, table: Table) -> "Segmentation":
        return cls(*table.read().first())


def build_behaviour_features(features: DataFrame) -> DataFrame:
    """Build the four features per customer. Log transforms keep outliers from dominating."""
    return features.select(
        "customer_id",
        F.log1p(clamp("days_since_last_transaction", 0, 365)).alias("recency"),
        F.log1p("transaction_count_90d").alias("frequency"),
        F.log1p("total_spend_90d").alias("monetary"),
        clamp("credit_utilisation_ratio", 0.0, 1.0).alias("utilisation"),
    )


def fit(features: DataFrame, num_segments: int = 5, seed: int = 0) -> Segmentation:
    """Fit k-means on materialised `build_behaviour_features` output, scaled to unit variance."""
    stddevs = features.agg(
        *(_feature_stddev(name) for name in SEGMENT_FEATURES)
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    if not any(scales):
        return Segmentation(scales, [[0.0] * len(SEGMENT_FEATURES)])
    vectors = features.select(
        array_to_vector(F.array(*_scale_features(scales))).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return _reseed_empty_clusters(
        features, Segmentation(scales, centroids), num_segments
    )


def _reseed_empty_clusters(
    features: DataFrame, model: Segmentation, num_segments: int
) -> Segmentation:
    """Reseed each cluster that k-means left empty at the point farthest from its nearest centroid."""
    scales, centroids = model
    while True:
        nearest = _nearest_centroid(scales, centroids)
        farthest_point = F.max(
            F.struct(nearest["distance"], F.array(*_scale_features(scales)))
        )
        farthest_by_segment = dict(
            features.groupBy(nearest["segment"]).agg(farthest_point).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, point = max(farthest_by_segment.values())
        if len(centroids) == num_segments or distance == 0:
            return Segmentation(scales, centroids)
        centroids.append(point)


def _feature_stddev(name: str) -> Column:
    value = _clip_to_finite(name)
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value))


def _clip_to_finite(name: str) -> Column:
    """Cap a feature so that distances treat an overflowed spend as the largest finite value."""
    return F.least(F.col(name), F.lit(_MAX_FEATURE_VALUE))


def _scale_features(scales: Sequence[float]) -> list[Column]:
    return [
        _clip_to_finite(name) * scale for name, scale in zip(SEGMENT_FEATURES, scales)
    ]


def _nearest_centroid(
    scales: Sequence[float], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the squared `distance` to the nearest centroid, and its index as `segment`."""
    point = F.array(*_scale_features(scales))

    def build_candidate(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: F.pow(a - b, 2))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    return F.array_min(
        F.transform(F.lit([list(centroid) for centroid in centroids]), build_candidate)
    )
