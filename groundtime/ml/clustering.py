"""Cluster rows by their features using MLlib's k-means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from groundtime.ml import FEATURES_COL
from groundtime.operators.shuffling import DEFAULT_SEED

DEFAULT_CLUSTERS = 7


class ClusteringResult(NamedTuple):
    """The input rows with their assigned ``cluster``, and one ``cluster, n_rows, centre`` row per cluster."""

    rows: DataFrame
    centres: DataFrame

    def with_distance(self) -> DataFrame:
        """Add ``sq_distance``, each row's squared Euclidean distance from its cluster centre."""
        squared_diffs = f"zip_with({FEATURES_COL}, centre, (x, c) -> (x - c) * (x - c))"
        # Safe to broadcast: there is only one row per cluster.
        joined_df = self.rows.join(broadcast(self.centres), "cluster")
        return joined_df.select(
            *self.rows.columns,
            expr(f"aggregate({squared_diffs}, 0D, (a, b) -> a + b) AS sq_distance"),
        )


def cluster_rows(
    df: DataFrame, n_clusters: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED
) -> ClusteringResult:
    """Cluster rows by their ``features``. Each centre is the exact mean of its cluster's rows."""
    points_df = df.withColumn("_point", array_to_vector(col(FEATURES_COL)))
    # MLlib's k-means fails unless it can initialise at least two centres.
    if (
        n_clusters == 1
        or not df.agg(F.min(FEATURES_COL) != F.max(FEATURES_COL)).first()[0]
    ):
        assigned_df = points_df.withColumn("cluster", lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, seed=seed, featuresCol="_point", predictionCol="cluster"
        )
        assigned_df = k_means.fit(points_df).transform(points_df)
    centre = vector_to_array(Summarizer.mean(col("_point")))
    centres_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("n_rows"), centre.alias("centre")
    )
    return ClusteringResult(assigned_df.drop("_point"), centres_df)
