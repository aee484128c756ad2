"""Flower-sample jobs: k-NN labelling and k-means clustering of ``flower_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import vectors as V
from tidepool.plans._common import table

DIMS = 4


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.valid_vectors(table(spark, base_dir, "flower_samples"), "features", DIMS)


def _lowest_ids(samples: DataFrame, k: int) -> list[list[float]]:
    return [list(r["features"]) for r in samples.orderBy("sample_id").limit(k).select("features").collect()]


def knn_classify(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Label each unlabeled sample by majority vote of its ``k`` nearest labeled samples."""
    s = _samples(spark, base_dir)
    train = s.where(F.col("species").isNotNull())
    test = s.where(F.col("species").isNull())
    return V.knn_classify(train, test, k, "sample_id", "species", "features", grid_dims=DIMS)


def kmeans(spark: SparkSession, base_dir: str, k: int = 3, max_iter: int = 30, tol: float = 0.1) -> DataFrame:
    """Lloyd's k-means from the ``k`` lowest-id samples; centroids and sizes per cluster."""
    s = _samples(spark, base_dir)
    cents, _ = V.kmeans(s, _lowest_ids(s, k), max_iter, tol)
    return V.cluster_sizes(s, cents)


def kmeans_assign(spark: SparkSession, base_dir: str, centroids: list[list[float]] | None = None) -> DataFrame:
    """Nearest of the given centroids (default: the three lowest-id samples) for each sample."""
    s = _samples(spark, base_dir)
    cents = centroids or _lowest_ids(s, 3)
    return V.kmeans_assign(s.select("sample_id", "features"), cents).select("sample_id", "cluster_id", "distance")


def knn_accuracy(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Share of held-out labeled samples whose nearest neighbours vote for their own species.

    A sample is held out when the MD5 digest of ``seed:sample_id`` starts with 0, 1 or 2.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("sample_id").cast("string")).cast("binary"))
    s = _samples(spark, base_dir).where(F.col("species").isNotNull()) \
                                 .withColumn("held_out", F.substring(digest, 1, 1).isin("0", "1", "2"))
    found = V.knn_classify(s.where(~F.col("held_out")).drop("held_out"), s.where("held_out").drop("held_out"), k,
                           "sample_id", "species", "features", grid_dims=DIMS)
    voted = s.where("held_out").join(found.select("sample_id", F.col("species").alias("voted")).hint("merge"), "sample_id", "left")
    voted = voted.unionByName(s.where(~F.col("held_out")), allowMissingColumns=True)
    counts = voted.agg(F.count_if(~F.col("held_out")).alias("training_rows"), F.count_if("held_out").alias("test_rows"),
                       F.count_if(F.col("held_out") & (F.col("voted") == F.col("species"))).alias("correct"))
    return counts.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), "test_rows"))
