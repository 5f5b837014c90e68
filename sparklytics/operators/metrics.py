"""Evaluation of scored tables: accuracy, squared error, confusion matrix and
threshold curves (precision/recall, F-measure, PR and ROC with areas).

A scored table has a label column, a score column and, for hard decisions, a
prediction column. Curves are computed from one row per distinct score with
cumulative counts in descending score order (range-partitioned running sums),
so no step holds the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.operators.ordering import running_totals
from sparklytics.session import reliable_checkpoint


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")) \
        .withColumn("error_rate", 1.0 - F.col("accuracy"))


def squared_error(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    err = F.col(score).cast("double") - F.col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse")) \
        .withColumn("rmse", F.sqrt("mse"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts for every (label, prediction) pair of occurring classes, zeros included.

    The class list is the set of distinct labels and predictions, a handful of
    values, so the full grid is built from it on the Spark driver.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))
    classes = sorted({r[0] for r in counts.select("label").union(counts.select("prediction"))
                      .distinct().collect()}, key=lambda v: (v is None, v))
    dtype = dict(counts.dtypes)["label"]
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                 f"label {dtype}, prediction {dtype}")
    return grid.join(counts, ["label", "prediction"], "left") \
        .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def threshold_table(scored: DataFrame, label: str = "label", score: str = "score",
                    positive: float = 1.0) -> tuple[DataFrame, int, int]:
    """(per-threshold cumulative tp/fp in descending order with ``idx``, positives, negatives)."""
    is_pos = (F.col(label) == F.lit(positive)).cast("bigint")
    per = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(is_pos).alias("tp_at"), F.sum(1 - is_pos).alias("fp_at"))
    totals = per.agg(F.sum("tp_at").alias("p"), F.sum("fp_at").alias("q")).first()
    p, q = int(totals["p"] or 0), int(totals["q"] or 0)
    cum = running_totals(per, [F.col("threshold").desc()], ["tp_at", "fp_at"],
                         position_col="idx")
    return (cum.select("threshold", "idx", F.col("tp_at_cum").alias("tp"),
                       F.col("fp_at_cum").alias("fp")), p, q)


def _precision_recall(scored: DataFrame, label: str, score: str) -> DataFrame:
    table, p, _ = threshold_table(scored, label, score)
    recall = F.col("tp") / F.lit(p) if p else F.lit(None).cast("double")
    return table.select("threshold", "idx", "tp", "fp",
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        recall.alias("recall"))


def threshold_metrics(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return _precision_recall(scored, label, score).drop("idx")


def f_score(precision, recall, beta: float):
    b2 = beta * beta
    return (F.when(recall.isNull(), F.lit(None).cast("double"))
            .when((precision == 0) & (recall == 0), F.lit(0.0))
            .otherwise((1 + b2) * precision * recall / (b2 * precision + recall)))


def f_measure(scored: DataFrame, betas: Sequence[float] = (1.0, 0.5), label: str = "label",
              score: str = "score") -> DataFrame:
    pr = threshold_metrics(scored, label, score)
    rows = F.explode(F.array(*[F.struct(F.lit(float(b)).alias("beta"),
                                        f_score(F.col("precision"), F.col("recall"), b).alias("f"))
                               for b in betas]))
    return pr.select("threshold", rows.alias("x")).select("threshold", "x.beta", "x.f")


def _trapezoid_area(points: DataFrame, x: str, y: str) -> float:
    prev = points.select((F.col("position") + 1).alias("position"),
                         F.col(x).alias("__px"), F.col(y).alias("__py"))
    pair = points.join(prev, "position")
    area = pair.agg(F.sum((F.col(x) - F.col("__px")) * (F.col(y) + F.col("__py")) / 2.0)
                    .alias("a")).first()["a"]
    return float(area or 0.0)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(position, recall, precision, area): (0, first precision), then one point per threshold."""
    spark = scored.sparkSession
    pr = reliable_checkpoint(_precision_recall(scored, label, score))
    schema = "position INT, recall DOUBLE, precision DOUBLE, area DOUBLE"
    first = pr.where((F.col("idx") == 1) & F.col("recall").isNotNull()).select(
        "precision").collect()
    if not first:
        return spark.createDataFrame([], schema)
    points = (pr.select(F.col("idx").cast("int").alias("position"), "recall", "precision")
              .unionByName(spark.createDataFrame([(0, 0.0, float(first[0]["precision"]))],
                                                 "position INT, recall DOUBLE, precision DOUBLE")))
    area = _trapezoid_area(points, "recall", "precision")
    return points.withColumn("area", F.lit(area))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(position, fpr, tpr, area): (0, 0), one point per threshold, then (1, 1)."""
    spark = scored.sparkSession
    table, p, q = threshold_table(scored, label, score)
    schema = "position INT, fpr DOUBLE, tpr DOUBLE, area DOUBLE"
    if p == 0 or q == 0:
        return spark.createDataFrame([], schema)
    table = reliable_checkpoint(table)
    last = table.agg(F.max("idx").alias("m")).first()["m"]
    ends = spark.createDataFrame([(0, 0.0, 0.0), (int(last) + 1, 1.0, 1.0)],
                                 "position INT, fpr DOUBLE, tpr DOUBLE")
    points = table.select(F.col("idx").cast("int").alias("position"),
                          (F.col("fp") / F.lit(float(q))).alias("fpr"),
                          (F.col("tp") / F.lit(float(p))).alias("tpr")).unionByName(ends)
    area = _trapezoid_area(points, "fpr", "tpr")
    return points.withColumn("area", F.lit(area))


def area_under(curve: DataFrame) -> float | None:
    row = curve.select("area").limit(1).collect()
    return None if not row else row[0]["area"]
