"""Regression experiments: assemble numeric columns, fit on a seeded share, score both sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.operators import supervised
from sparklytics.session import reliable_checkpoint


def regression_experiment(rows: DataFrame, features: Sequence[str], estimator,
                          train_share: float = 0.7, seed: int = 42,
                          label: str = "label") -> DataFrame:
    """(split, n_rows, rmse) for 'train' and 'test' after fitting ``estimator`` on train."""
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    train, test = supervised.seeded_split(data, train_share, seed)
    train = reliable_checkpoint(train)
    model = estimator.fit(train)
    scores = supervised.scores_by_split(model, {"train": train, "test": test}, label,
                                        task="regression")
    return scores.select("split", "n_rows", F.col("metric").alias("rmse"))
