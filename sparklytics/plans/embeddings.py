"""Multinomial logistic regression over 64-dimensional embeddings with ten labels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.operators import supervised
from sparklytics.session import reliable_checkpoint, work_path
from sparklytics.sources.tables import read_table

DIMENSIONS = 64


def labelled_vectors(embeddings: DataFrame, dims: int = DIMENSIONS) -> DataFrame:
    """Rows with a label and exactly ``dims`` non-null values, widened to double."""
    ok = (F.col("label").isNotNull() & (F.size("embedding") == dims)
          & F.forall("embedding", lambda x: x.isNotNull()))
    return embeddings.where(ok).select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def logistic_regression(spark: SparkSession, data_dir: str, seed: int = 11,
                        report_path: str | None = None) -> DataFrame:
    """Fit without intercept on a seeded 0.6 share; accuracy per split."""
    rows = labelled_vectors(read_table(spark, data_dir, "embeddings", ["embedding", "label"]))
    train, test = supervised.seeded_split(rows, 0.6, seed)
    train = reliable_checkpoint(train)
    model = LogisticRegression(family="multinomial", fitIntercept=False, maxIter=100,
                               regParam=0.0).fit(train)
    scores = supervised.scores_by_split(model, {"train": train, "test": test}).select(
        "split", "n_rows", F.col("metric").alias("accuracy"))
    scores.where("split = 'test'").select("n_rows", (1 - F.col("accuracy")).alias("test_error")) \
        .write.mode("overwrite").json(report_path or work_path(spark, "logistic-report"))
    return scores
