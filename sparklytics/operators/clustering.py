"""k-means and Gaussian mixtures on array-of-double points.

Fitting uses ``pyspark.ml.clustering`` (k-means|| seeding then Lloyd steps,
and EM for mixtures). Assignment to a small set of given centres is a plain
column expression: the k centres are literals, each row computes its k
squared distances, and the first minimum wins, so ties go to the lower index.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.arrays import squared_distance

CENTRE_SCHEMA = "cluster INT, centre ARRAY<DOUBLE>"


def _vectors(points: DataFrame, col: str) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col(col)))


def fit_kmeans_centres(points: DataFrame, k: int, iterations: int, seed: int,
                       col: str = "point") -> list[list[float]]:
    """Centres fitted by ``pyspark.ml`` k-means (k-means|| start, Lloyd steps)."""
    model = KMeans(k=k, maxIter=iterations, seed=seed, featuresCol="features",
                   initMode="k-means||", tol=1e-6).fit(_vectors(points.select(col), col))
    return [list(map(float, c)) for c in model.clusterCenters()]


def centre_table(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                 CENTRE_SCHEMA)


def nearest(point: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre; ties to the lower index."""
    dists = F.array(*[squared_distance(point, F.array(*[F.lit(float(x)) for x in c]))
                      for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def collect_centres(centres: DataFrame) -> list[list[float]]:
    """A centre table is k rows; bring it to the Spark driver in cluster order."""
    return [list(r["centre"]) for r in centres.orderBy("cluster").collect()]


def assign(points: DataFrame, centres: Sequence[Sequence[float]], col: str = "point") -> DataFrame:
    cluster, dist = nearest(F.col(col), centres)
    return points.withColumn("cluster", cluster).withColumn("distance", dist)


def cost(points: DataFrame, centres: Sequence[Sequence[float]], col: str = "point") -> DataFrame:
    """Number of points and the sum of squared distances to their nearest centre."""
    _, dist = nearest(F.col(col), centres)
    return points.agg(F.count(F.lit(1)).alias("n_points"), F.sum(dist).alias("cost"))


def kmeans_with_sizes(points: DataFrame, k: int, iterations: int, seed: int,
                      col: str = "point") -> DataFrame:
    """Fitted centres with the number of points nearest to each."""
    spark = points.sparkSession
    centres = fit_kmeans_centres(points, k, iterations, seed, col)
    cluster, _ = nearest(F.col(col), centres)
    sizes = points.groupBy(cluster.alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return (centre_table(spark, centres).join(sizes, "cluster", "left")
            .select("cluster", "centre", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def cost_sweep(points: DataFrame, ks: Sequence[int], iterations: int, seed: int,
               col: str = "point", parallelism: int = 4) -> DataFrame:
    """Cost for each k over one persisted input (the elbow table).

    Each k is an independent fit; up to ``parallelism`` fits run at once from
    driver threads, as Spark ML's tuning estimators do.
    """
    spark = points.sparkSession
    cached = points.select(col).persist()

    def one(k: int) -> tuple[int, float]:
        centres = fit_kmeans_centres(cached, k, iterations, seed, col)
        return k, float(cost(cached, centres, col).first()["cost"] or 0.0)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, list(ks)))
    finally:
        cached.unpersist()
    return spark.createDataFrame(rows, "k INT, cost DOUBLE")


def gaussian_mixture(points: DataFrame, k: int = 2, seed: int = 42, tol: float = 0.01,
                     iterations: int = 100, col: str = "point") -> DataFrame:
    """EM fit of k full-covariance Gaussians: weight, mean and row-major covariance."""
    spark = points.sparkSession
    model = GaussianMixture(k=k, seed=seed, tol=tol, maxIter=iterations,
                            featuresCol="features").fit(_vectors(points.select(col), col))
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        cov = g.cov.toArray()
        rows.append((i, float(w), [float(x) for x in g.mean.toArray()],
                     [float(x) for x in cov.reshape(-1)]))
    return spark.createDataFrame(
        rows, "component INT, weight DOUBLE, mean ARRAY<DOUBLE>, cov ARRAY<DOUBLE>")
