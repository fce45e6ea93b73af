"""K-means segmentation and PCA of standardised user vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kindred.functions.vectors import (
    constant_vector,
    dot,
    euclidean_distance,
    mean_vector,
)
from kindred.kernels.arrays import lists_to_matrix
from kindred.operators.features import ScalingStats
from kindred.sources.tables import small_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize

N_SEGMENTS = 12
N_COMPONENTS = 5


@dataclass(frozen=True)
class ProfileModel:
    """Scaling statistics and a table with one row per segment or component, in the scaled space."""

    scaling: ScalingStats
    table: DataFrame

    def save(self, folder: str) -> None:
        """Publish the scaling statistics and the model table as one version."""
        spark = self.table.sparkSession
        Output(spark, folder).publish_tables(
            {"scaling": self.scaling.to_table(spark), "table": self.table}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ProfileModel:
        """Load the latest saved model from ``folder``."""
        scaling, table = Output(spark, folder).read_tables("scaling", "table")
        return cls(ScalingStats.from_table(scaling), table)


def fit_segments(
    vectors: DataFrame, k: int = N_SEGMENTS
) -> tuple[ProfileModel, DataFrame]:
    """Cluster users with k-means into k non-empty segments, or one per distinct vector if fewer.

    Returns the model, whose table is ``segment_id, centre``, and ``user_id, segment_id, distance``.
    A segment's id is its lowest user id, and its centroid is the mean of its users' vectors.
    """
    vectors = materialize(vectors)
    scaling = ScalingStats.fit(vectors)
    scaled = materialize(scaling.apply(vectors))
    centroids = np.zeros((1, max(len(scaling.means), 1)))
    if any(scaling.deviations):
        # The default solver fails when there are fewer than k distinct vectors.
        model = KMeans(k=k, seed=1, maxIter=25, tol=0.01, solver="row").fit(
            _to_ml_vectors(scaled)
        )
        centroids = np.array(model.clusterCenters())
    while True:
        assignments = _assign_nearest_centroid(scaled, centroids)
        segments = _summarize_segments(assignments, centroids.shape[1])
        outlier = max((segment.farthest for segment in segments), default=None)
        if len(segments) == k or outlier is None or outlier.distance == 0:
            break
        # k-means can leave a cluster empty; reseed it with the user farthest from any centroid.
        centroids = np.vstack(
            [centroids[[segment.place for segment in segments]], outlier.features]
        )
    rows = [(segment.place, segment.segment_id, segment.centre) for segment in segments]
    schema = "place bigint, segment_id bigint, centre array<double>"
    table = small_table(vectors.sparkSession, rows, schema)
    distance = euclidean_distance("features", "centre", centroids.shape[1]).alias(
        "distance"
    )
    members = assignments.join(F.broadcast(table), "place", "left")
    members = members.select("user_id", "segment_id", distance)
    return ProfileModel(scaling, table.drop("place")), members


def assign_segments(vectors: DataFrame, model: ProfileModel) -> DataFrame:
    """Return ``user_id, segment_id, distance`` for the segment nearest to each unscaled vector."""
    ids, centroids = zip(
        *sorted(model.table.select("segment_id", "centre").collect()), strict=True
    )
    assignments = _assign_nearest_centroid(
        model.scaling.apply(vectors), np.array(centroids)
    )
    segment_id = F.get(F.lit(list(ids)), F.col("place").cast("int")).cast("long")
    return assignments.select("user_id", segment_id.alias("segment_id"), "distance")


def fit_components(vectors: DataFrame, k: int = N_COMPONENTS) -> ProfileModel:
    """Fit a PCA model whose table is ``component, direction, explained_share``.

    The table is empty if all features are constant. Each direction's sign is chosen so that its
    largest-magnitude loading (the first, if tied) is positive.
    """
    vectors = materialize(vectors)
    scaling, rows = ScalingStats.fit(vectors), []
    if any(scaling.deviations):
        model = PCA(k=k, inputCol="features").fit(
            _to_ml_vectors(scaling.apply(vectors))
        )
        for index, direction in enumerate(model.pc.toArray().T):
            sign = np.sign(direction[np.argmax(np.abs(direction).round(9))])
            rows.append(
                (
                    index + 1,
                    list(sign * direction),
                    float(model.explainedVariance[index]),
                )
            )
    schema = "component int, direction array<double>, explained_share double"
    return ProfileModel(scaling, small_table(vectors.sparkSession, rows, schema))


def project(vectors: DataFrame, model: ProfileModel) -> DataFrame:
    """Scale raw vectors and project them onto the principal components.

    Returns ``user_id, component, coordinate, explained_share``.
    """
    components = [
        F.struct(F.lit(component_id), constant_vector(direction), F.lit(variance_ratio))
        for component_id, direction, variance_ratio in model.table.collect()
    ]
    components = F.array(*components).cast(ArrayType(model.table.schema))
    coordinate = dot("features", "direction", len(model.scaling.means))
    return (
        model.scaling.apply(vectors)
        .select("user_id", "features", F.inline(components))
        .select(
            "user_id", "component", coordinate.alias("coordinate"), "explained_share"
        )
    )


def _to_ml_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(array_to_vector("features").alias("features"))


def _assign_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of the nearest centroid as ``place``, and the ``distance`` to it."""

    @F.arrow_udf("place bigint, distance double")
    def find_nearest(features: pa.Array) -> pa.Array:
        points = lists_to_matrix(features)
        distances = np.array(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
        )
        arrays = [distances.argmin(axis=0), distances.min(axis=0)]
        return pa.StructArray.from_arrays(arrays, ["place", "distance"])

    return vectors.withColumn("nearest", find_nearest("features")).select(
        *vectors.columns, "nearest.*"
    )


def _summarize_segments(assignments: DataFrame, width: int) -> list[Row]:
    return (
        assignments.groupBy("place")
        .agg(
            F.min("user_id").alias("segment_id"),
            mean_vector("features", width).alias("centre"),
            F.max(F.struct("distance", "features")).alias("farthest"),
        )
        .collect()
    )
