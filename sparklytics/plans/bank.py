"""Jobs over LIBSVM lines of a marketing campaign (label 1 = subscribed).

Features (1-based in the text, 0-based here): 0 housing and 1 loan are 0/1
categories, 2 age, 3 balance, 4 call duration, 5 contacts, 6 days since last
contact, 7 earlier contacts, 8..15 a one-hot job.
"""

from __future__ import annotations

import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.functions.distributions import chi2_upper_tail
from sparklytics.operators import isotonic, metrics, sampling, stats, supervised
from sparklytics.session import reliable_checkpoint, work_path
from sparklytics.sources.libsvm import parse_libsvm, to_sparse_vectors
from sparklytics.sources.tables import read_table

CATEGORICAL = {0: 2, 1: 2}
CATEGORICAL_FOR_TESTS = [0, 1] + list(range(8, 16))
DURATION_INDEX = 4


def bank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_points", ["line"])


def bank_points(spark: SparkSession, data_dir: str, num_features: int | None = None) -> DataFrame:
    """Parsed points, keeping the raw line."""
    return parse_libsvm(bank_lines(spark, data_dir), num_features, keep=("line",))


def bank_points_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_points(spark, data_dir).drop("line")


BANK_POINTS_SCAN_SQL = r"""
WITH l AS (SELECT REGEXP_SPLIT_TO_ARRAY(TRIM(line, ' ' || chr(9) || chr(10) || chr(13)), '\s+')
                  AS t FROM bank_points
           WHERE TRIM(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''
             AND NOT STARTS_WITH(TRIM(line, ' ' || chr(9) || chr(10) || chr(13)), '#')),
p AS (SELECT CAST(t[1] AS DOUBLE) AS label,
             LIST_TRANSFORM(t[2:], lambda x: CAST(SPLIT_PART(x, ':', 1) AS INTEGER) - 1) AS indices,
             LIST_TRANSFORM(t[2:], lambda x: CAST(SPLIT_PART(x, ':', 2) AS DOUBLE)) AS "values"
      FROM l)
SELECT label, CAST((SELECT MAX(LIST_MAX(indices)) FROM p) + 1 AS INTEGER) AS size,
       indices, "values" FROM p
"""


def split_points(points: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Each kept line goes to 'train' or 'test' by a seeded, partition-independent draw."""
    return sampling.weighted_split(points.select("line"), list(weights), ["train", "test"],
                                   seed, ["line"])


def bank_points_split(spark: SparkSession, data_dir: str, seed: int = 42,
                      report_path: str | None = None) -> DataFrame:
    parts = reliable_checkpoint(split_points(bank_points(spark, data_dir), seed=seed))
    sampling.part_sizes(parts).write.mode("overwrite").json(
        report_path or work_path(spark, "bank-split-sizes"))
    return parts


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_distribution(bank_points(spark, data_dir), "label")


CLASS_DISTRIBUTION_SQL = r"""
WITH l AS (SELECT CAST(REGEXP_SPLIT_TO_ARRAY(TRIM(line, ' ' || chr(9)), '\s+')[1] AS DOUBLE) AS label
           FROM bank_points
           WHERE TRIM(line, ' ' || chr(9)) <> '' AND NOT STARTS_WITH(TRIM(line, ' ' || chr(9)), '#'))
SELECT label, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM l GROUP BY label
"""


def feature_value(index: int) -> Column:
    """A point's value at a 0-based index, 0 where it is absent."""
    place = F.array_position("indices", index).cast("int")
    return F.when(place > 0, F.get("values", place - 1)).otherwise(F.lit(0.0))


def chisq_per_feature(points: DataFrame, features: list[int]) -> DataFrame:
    """Chi-square independence of each listed feature (absent = 0) against the label.

    All features are tested in one pass: points are unpivoted to
    (feature, value, label), contingency cells are counted once, and each
    feature's statistic is n * sum o^2 / (r c) - n over its observed cells.
    """
    spark = points.sparkSession
    long = points.select("label", F.inline(F.array(*[
        F.struct(F.lit(i).alias("feature"), feature_value(i).alias("value")) for i in features])))
    cells = long.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("feature", "label").agg(F.sum("o").alias("c"))
    per = (cells.join(rows, ["feature", "value"]).join(cols, ["feature", "label"])
           .groupBy("feature").agg(
               F.sum(F.col("o").cast("double") * F.col("o") / F.col("r") / F.col("c")).alias("q"),
               F.sum("o").alias("n"), F.count_distinct("value").alias("kv"),
               F.count_distinct("label").alias("kl")))
    out = []
    for r in per.collect():
        n = float(r["n"])
        stat = max(n * float(r["q"]) - n, 0.0)
        dof = (int(r["kv"]) - 1) * (int(r["kl"]) - 1)
        out.append((int(r["feature"]), stat, dof, chi2_upper_tail(stat, dof)))
    return spark.createDataFrame(out, "feature INT, statistic DOUBLE, df INT, p_value DOUBLE")


def chisq_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return chisq_per_feature(bank_points(spark, data_dir), CATEGORICAL_FOR_TESTS)


def isotonic_fit(points: DataFrame, index: int = DURATION_INDEX) -> DataFrame:
    """Non-decreasing least-squares fit of label on one feature (absent = 0)."""
    return isotonic.isotonic_fit(points.select(feature_value(index).alias("x"), "label"), "x", "label")


def isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return isotonic_fit(bank_points(spark, data_dir))


def vectors(points: DataFrame, categorical: bool = True) -> DataFrame:
    size = points.select("size").first()["size"] if categorical else None
    meta = supervised.nominal_metadata(size, CATEGORICAL) if categorical and size else None
    return to_sparse_vectors(points, "features", meta)


def _per_split(model, train: DataFrame, test: DataFrame) -> DataFrame:
    return supervised.scores_by_split(model, {"train": train, "test": test}) \
        .select("split", "n_rows", F.col("metric").alias("accuracy"))


def bank_marketing_tree(spark: SparkSession, data_dir: str, seed: int = 42,
                        report_path: str | None = None) -> DataFrame:
    """Depth-5 Gini tree with declared binary categories; one row per test point."""
    pts = vectors(bank_points(spark, data_dir))
    train, test = supervised.seeded_split(pts, 0.7, seed)
    model = supervised.TreeOptions(max_depth=5, max_bins=32, seed=seed).estimator().fit(train)
    scored = reliable_checkpoint(model.transform(test).select("line", "label", "prediction"))
    metrics.accuracy(scored).write.mode("overwrite").json(
        report_path or work_path(spark, "bank-tree-report"))
    return scored


def forest_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    pts = vectors(bank_points(spark, data_dir), categorical=False)
    train, test = supervised.seeded_split(pts, 0.7, seed)
    opts = supervised.TreeOptions(num_trees=3, max_depth=4, max_bins=32, seed=seed)
    return _per_split(opts.estimator().fit(train), train, test)


def gbt_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    pts = vectors(bank_points(spark, data_dir), categorical=False)
    train, test = supervised.seeded_split(pts, 0.7, seed)
    return _per_split(supervised.gbt("classification", 3, 5, 32, seed).fit(train), train, test)


def tree_experiment_run(points: DataFrame, opts: supervised.TreeOptions,
                        test_points: DataFrame | None = None,
                        report_path: str | None = None) -> DataFrame:
    """Validated options, label indexing, split or given test set, fit, per-split scores."""
    opts.validate()
    classification = opts.algo.lower() == "classification"
    if test_points is None:
        train, test = supervised.seeded_split(points, 1.0 - opts.frac_test, opts.seed)
    else:
        train, test = points, test_points
    report = {}
    if classification:
        dist = stats.class_distribution(train, "label").collect()
        report["class_distribution"] = [r.asDict() for r in dist]
        train, (test,), _ = supervised.index_labels(train, [test])
    train = reliable_checkpoint(vectors(train, categorical=False))
    test = vectors(test, categorical=False)
    model = opts.estimator().fit(train)
    inner = getattr(model, "trees", [model])
    report["num_nodes"] = sum(t.numNodes for t in inner)
    report["depth"] = max(t.depth for t in inner)
    scores = supervised.scores_by_split(model, {"train": train, "test": test},
                                        task="classification" if classification else "regression")
    if report_path is not None:
        train.sparkSession.createDataFrame([(json.dumps(report, default=str),)], "value STRING") \
            .write.mode("overwrite").text(report_path)
    metric = F.col("metric")
    return scores.select("split", "n_rows",
                         (metric if classification else F.lit(None).cast("double")).alias("accuracy"),
                         (F.lit(None).cast("double") if classification else metric).alias("rmse"))


def tree_experiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    opts = supervised.TreeOptions(seed=seed)
    opts.validate()
    return tree_experiment_run(bank_points(spark, data_dir), opts,
                               report_path=work_path(spark, "tree-experiment"))


def binary_classifier_report(spark: SparkSession, data_dir: str, seed: int = 42,
                             report_path: str | None = None) -> DataFrame:
    """Boosted trees on a 0.6 share; precision, recall and F by threshold on the rest."""
    pts = vectors(bank_points(spark, data_dir), categorical=False)
    train, test = supervised.seeded_split(pts, 0.6, seed)
    model = supervised.gbt("classification", 3, 5, 32, seed).fit(train)
    scored = model.transform(test).select(
        "label", "prediction",
        F.get(vector_to_array(F.col("probability")), 1).alias("score"))
    scored = reliable_checkpoint(scored)
    base = report_path or work_path(spark, "binary-classifier-report")
    metrics.accuracy(scored).write.mode("overwrite").json(f"{base}/test_error")
    metrics.confusion_matrix(scored).write.mode("overwrite").json(f"{base}/confusion")
    areas = [(metrics.area_under(metrics.pr_curve(scored)),
              metrics.area_under(metrics.roc_curve(scored)))]
    spark.createDataFrame(areas, "area_pr DOUBLE, area_roc DOUBLE").write.mode("overwrite") \
        .json(f"{base}/areas")
    pr = metrics.threshold_metrics(scored)
    return pr.select("threshold", "precision", "recall",
                     metrics.f_score(F.col("precision"), F.col("recall"), 1.0).alias("f1"),
                     metrics.f_score(F.col("precision"), F.col("recall"), 0.5).alias("f05"))


def score_saved_model(spark: SparkSession, data_dir: str, seed: int = 42,
                      model_path: str | None = None) -> DataFrame:
    """Fit a 30-tree forest, save it, load it again and compare.

    Both models score the same rows in one pass, so the comparison needs no join.
    """
    pts = vectors(bank_points(spark, data_dir), categorical=False)
    train, _ = supervised.seeded_split(pts, 0.6, seed)
    forest = supervised.TreeOptions(num_trees=30, max_depth=8, max_bins=2, seed=seed).estimator()
    path = model_path or work_path(spark, "forest-model")
    fitted, loaded = supervised.save_and_reload([forest], train, path)
    first = fitted.transform(pts).select("line", "label", "features", F.col("prediction").alias("__p0"))
    again = loaded.transform(first)
    return again.select("line", "label", "prediction",
                        (F.col("prediction") == F.col("__p0")).alias("same"))


def describe_trees(spark: SparkSession, data_dir: str, seed: int = 42,
                   model_path: str | None = None) -> DataFrame:
    """Node table of a depth-5 tree fitted on all marketing points."""
    pts = vectors(bank_points(spark, data_dir))
    model = supervised.TreeOptions(max_depth=5, seed=seed).estimator().fit(pts)
    path = model_path or work_path(spark, "tree-model")
    model.write().overwrite().save(path)
    return supervised.describe_tree_nodes(path, spark)
