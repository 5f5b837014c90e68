"""Supervised learning on vector features with ``pyspark.ml``.

Trees, forests, boosted trees, logistic regression, naive Bayes and isotonic
regression are Spark's own distributed learners; this module adds the
surrounding job logic: option checks, label indexing, seeded splits,
per-split scores, model persistence and a tabular description of fitted trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, RandomForestRegressor,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklytics.session import reliable_checkpoint


def nominal_metadata(num_features: int, categorical: dict[int, int],
                     names: list[str] | None = None) -> dict:
    """ML attribute metadata declaring ``categorical`` {index: arity}; the rest numeric."""
    names = names or [f"f{i}" for i in range(num_features)]
    nominal = [{"idx": i, "name": names[i], "num_vals": k} for i, k in sorted(categorical.items())]
    numeric = [{"idx": i, "name": names[i]} for i in range(num_features) if i not in categorical]
    return {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric},
                        "num_attrs": num_features}}


def seeded_split(df: DataFrame, train_weight: float, seed: int) -> tuple[DataFrame, DataFrame]:
    train, test = df.randomSplit([train_weight, 1.0 - train_weight], seed)
    return train, test


def scores_by_split(model, parts: dict[str, DataFrame], label: str = "label",
                    task: str = "classification") -> DataFrame:
    """One row per named part: n_rows and accuracy (classification) or rmse (regression)."""
    frames = []
    for name, part in parts.items():
        pred = model.transform(part)
        if task == "classification":
            m = F.avg((F.col("prediction") == F.col(label)).cast("double"))
        else:
            m = F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))
        frames.append(pred.agg(F.lit(name).alias("split"), F.count(F.lit(1)).alias("n_rows"),
                               m.alias("metric")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def index_labels(train: DataFrame, others: list[DataFrame], label: str = "label"
                 ) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Map labels in numeric order to 0..k-1; the same map is applied to the other sets.

    A class that ``train`` lacks becomes -1, which no model predicts.

    The label table has one row per class, so it is broadcast.
    """
    classes = train.select(label).distinct().orderBy(label)
    mapping = classes.select(label, (F.row_number().over(Window.orderBy(label)) - 1)
                             .cast("double").alias("__idx"))
    mapping = reliable_checkpoint(mapping)

    def apply(df: DataFrame) -> DataFrame:
        return (df.join(F.broadcast(mapping), label, "left")
                .withColumn(label, F.coalesce("__idx", F.lit(-1.0))).drop("__idx"))
    return apply(train), [apply(o) for o in others], mapping


@dataclass
class TreeOptions:
    """Options of a tree or forest experiment (classification or regression)."""
    algo: str = "Classification"
    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    num_trees: int = 1
    feature_subset: str = "auto"
    frac_test: float = 0.2
    seed: int = 42
    cache_node_ids: bool = False
    checkpoint_interval: int = 10

    def validate(self) -> None:
        algo = self.algo.lower()
        if algo not in ("classification", "regression"):
            raise ValueError(f"unknown algo {self.algo!r}")
        allowed = ("gini", "entropy") if algo == "classification" else ("variance",)
        if self.impurity.lower() not in allowed:
            raise ValueError(f"impurity {self.impurity!r} does not fit {self.algo}")
        if not 0.0 <= self.frac_test <= 1.0:
            raise ValueError(f"frac_test {self.frac_test} is outside [0, 1]")
        if self.max_depth < 0 or self.max_bins < 2 or self.num_trees < 1:
            raise ValueError("max_depth >= 0, max_bins >= 2 and num_trees >= 1 are required")

    def estimator(self, features: str = "features", label: str = "label"):
        common = dict(featuresCol=features, labelCol=label, maxDepth=self.max_depth,
                      maxBins=self.max_bins, minInstancesPerNode=self.min_instances_per_node,
                      minInfoGain=self.min_info_gain, impurity=self.impurity.lower(),
                      cacheNodeIds=self.cache_node_ids,
                      checkpointInterval=self.checkpoint_interval, seed=self.seed)
        classification = self.algo.lower() == "classification"
        if self.num_trees == 1:
            cls = DecisionTreeClassifier if classification else DecisionTreeRegressor
            return cls(**common)
        cls = RandomForestClassifier if classification else RandomForestRegressor
        return cls(numTrees=self.num_trees, featureSubsetStrategy=self.feature_subset, **common)


def gbt(task: str, rounds: int = 3, depth: int = 5, bins: int = 32, seed: int = 42,
        features: str = "features", label: str = "label"):
    cls = GBTClassifier if task == "classification" else GBTRegressor
    loss = "logistic" if task == "classification" else "squared"
    return cls(featuresCol=features, labelCol=label, maxIter=rounds, maxDepth=depth,
               maxBins=bins, lossType=loss, seed=seed)


def save_and_reload(stages: list, train: DataFrame, path: str) -> tuple[PipelineModel, PipelineModel]:
    """Fit a pipeline (feature preparation + model), save it, load it back."""
    fitted = Pipeline(stages=stages).fit(train)
    fitted.write().overwrite().save(path)
    return fitted, PipelineModel.load(path)


def describe_tree_nodes(model_path: str, spark) -> DataFrame:
    """One row per node of a saved tree or forest, read from the model's own node data."""
    data = spark.read.parquet(f"{model_path}/data")
    if "treeID" in data.columns:
        nodes = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("tree_id"), "*")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        "tree_id", F.col("id").alias("node_id"), is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("split.featureIndex")).alias("feature"),
        F.when(~is_leaf & (F.col("split.numCategories") < 0),
               F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~is_leaf & (F.col("split.numCategories") >= 0),
               F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        "prediction", "impurity", F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.col("rawCount").alias("count"))
