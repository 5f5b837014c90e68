"""Distributed statistics: summaries, correlations, chi-square and KS tests, kernel density.

The data work (counting, ranking, summing) runs in Spark; only one-row results
reach the Spark driver, where a closed-form tail probability may be attached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklytics.functions.distributions import chi2_upper_tail
from sparklytics.operators.ordering import running_totals

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
# Sample values that meet all points of a density at once.
VALUES_AT_ONCE = 4096


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column (dim 0..): mean, sample variance and number of non-zero values.

    One pass over the table; the result has one row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.var_samp(x).alias(f"v{i}"),
                 F.count_if(x != 0).alias(f"z{i}")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("dim"), F.col(f"m{i}").alias("mean"),
                 F.col(f"v{i}").alias("variance"), F.col(f"z{i}").alias("num_nonzeros"))
        for i in range(len(columns))]))
    return wide.select(stacked.alias("s")).select("s.*")


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of two columns over rows where both are present; null when undefined."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"))


def average_ranks(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Attach the average rank (1-based, ties share the mean of their ranks).

    Values are first reduced to distinct values with counts, so a value that
    repeats in many rows costs one row in the ranking step.
    """
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = running_totals(distinct, [F.col(value)], ["__cnt"])
    ranks = ranked.select(
        value, ((F.col("__cnt_cum") - F.col("__cnt") + 1 + F.col("__cnt_cum")) / 2.0)
        .alias(rank_col))
    return df.join(ranks, value)


def correlation(df: DataFrame, x: str, y: str, method: str = "pearson") -> DataFrame:
    """Pearson, or Spearman as Pearson of average ranks. Columns: method, n, r."""
    if method not in ("pearson", "spearman"):
        raise ValueError(f"unknown correlation method {method!r}")
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    if method == "spearman":
        pairs = average_ranks(pairs, "__x", "__rx")
        pairs = average_ranks(pairs, "__y", "__ry").select(
            F.col("__rx").alias("__x"), F.col("__ry").alias("__y"))
    out = pearson(pairs, "__x", "__y")
    return out.select(F.lit(method).alias("method"), "n", "r")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (i, j); the diagonal is 1 unless constant."""
    cols = [F.col(c).cast("double") for c in columns]
    aggs = []
    k = len(columns)
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.try_divide(F.covar_samp(cols[i], cols[j]),
                                     F.stddev_samp(cols[i]) * F.stddev_samp(cols[j]))
                        .alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i in range(k):
        for j in range(k):
            a, b = min(i, j), max(i, j)
            r = F.col(f"r_{a}_{b}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            cells.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), r.alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _chi2_row(spark, statistic: float | None, df_: int) -> DataFrame:
    p = None if statistic is None else chi2_upper_tail(statistic, df_)
    schema = T.StructType([T.StructField("statistic", T.DoubleType()),
                           T.StructField("df", T.IntegerType()),
                           T.StructField("p_value", T.DoubleType())])
    return spark.createDataFrame([(statistic, df_, p)], schema)


def chisq_goodness(df: DataFrame, category: str) -> DataFrame:
    """Goodness of fit of category counts against equal expected counts.

    With c categories, total t and e = t / c, the statistic
    sum (o - e)^2 / e equals c * sum(o^2) / t - t, so one aggregate over the
    per-category counts suffices.
    """
    counts = df.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("o"))
    row = counts.agg(F.count(F.lit(1)).alias("c"), F.sum("o").alias("t"),
                     F.sum(F.col("o").cast("double") * F.col("o")).alias("s2")).first()
    c = int(row["c"] or 0)
    if c == 0:
        return _chi2_row(df.sparkSession, None, 0)
    t = float(row["t"])
    statistic = max(c * float(row["s2"]) / t - t, 0.0) if c > 1 else 0.0
    return _chi2_row(df.sparkSession, statistic, c - 1)


def contingency_statistic(df: DataFrame, a: str, b: str) -> tuple[float | None, int]:
    """Pearson chi-square statistic and degrees of freedom of an a-by-b table.

    Every pair of occurring values is a cell, empty cells included. Since the
    expected counts sum to n, sum (o - e)^2 / e = n * sum o^2 / (r_a c_b) - n
    over the observed cells only, so no grid of all pairs is materialised:
    observed cells are joined to their two marginals (one row per distinct
    value each).
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("ra"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("cb"))
    joined = cells.join(rows, a).join(cols, b)
    res = joined.agg(
        F.sum(F.col("o").cast("double") * F.col("o") / F.col("ra") / F.col("cb")).alias("q"),
        F.sum("o").alias("n"), F.count_distinct(a).alias("ka"),
        F.count_distinct(b).alias("kb")).first()
    if not res["n"]:
        return None, 0
    n = float(res["n"])
    statistic = max(n * float(res["q"]) - n, 0.0)
    return statistic, (int(res["ka"]) - 1) * (int(res["kb"]) - 1)


def chisq_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    statistic, dof = contingency_statistic(df, a, b)
    return _chi2_row(df.sparkSession, statistic, dof)


def ks_statistic(df: DataFrame, value: str,
                 cdf: Callable[[Column], Column]) -> DataFrame:
    """One-sample Kolmogorov-Smirnov D against ``cdf`` (a Column -> Column function).

    Values are reduced to distinct values with counts; for a tied block the
    largest gaps sit at its first and last rank, so
    D = max over values of max(F(v) - below/n, through/n - F(v)).
    """
    spark = df.sparkSession
    sample = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("__v"))
    distinct = sample.groupBy("__v").agg(F.count(F.lit(1)).alias("__cnt"))
    n = sample.count()
    schema = "n BIGINT, statistic DOUBLE"
    if n == 0:
        return spark.createDataFrame([(0, None)], schema)
    cum = running_totals(distinct, [F.col("__v")], ["__cnt"])
    fv = cdf(F.col("__v"))
    nn = F.lit(float(n))
    gap = F.greatest(fv - (F.col("__cnt_cum") - F.col("__cnt")) / nn, F.col("__cnt_cum") / nn - fv)
    return cum.agg(F.lit(n).cast("bigint").alias("n"), F.max(gap).alias("statistic"))


def kernel_density(df: DataFrame, value: str, points: Sequence[float],
                   bandwidth: float) -> DataFrame:
    """Gaussian kernel density at each distinct point, divided by the sample size.

    Each task adds up the kernels of all points over its Arrow batches, so that only its
    sums are shuffled. Equal values of a batch are evaluated once.
    """
    pts = np.array(sorted(set(float(p) for p in points)))
    sample = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double"))
    schema = pa.schema([("n", pa.int64()), ("point", pa.float64()), ("kernels", pa.float64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(len(pts))
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            n += int(counts.sum())
            for i in range(0, len(values), VALUES_AT_ONCE):
                z = (pts[:, None] - values[i:i + VALUES_AT_ONCE]) / bandwidth
                sums += np.exp(-0.5 * z * z) @ counts[i:i + VALUES_AT_ONCE]
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n] * len(pts), pa.int64()), pa.array(pts), pa.array(sums)], schema=schema)

    return (sample.mapInArrow(add_up, "n long, point double, kernels double")
            .groupBy("point").agg((F.sum("kernels") * F.lit(_INV_SQRT_2PI / bandwidth)
                                   / F.sum("n")).alias("density")))


def exponential_cdf(scale: float) -> Callable[[Column], Column]:
    """F(x) = 1 - exp(-x / scale) for x >= 0, else 0."""
    def cdf(x: Column) -> Column:
        return F.when(x >= 0, 1.0 - F.exp(-x / F.lit(scale))).otherwise(F.lit(0.0))
    return cdf


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value (one row per distinct label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()  # over the per-label counts only
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(everything)).alias("share"))


def ks_normal(df: DataFrame, value: str, mean: float = 0.0, sd: float = 1.0) -> DataFrame:
    """Two-sided one-sample KS test against N(mean, sd) with Spark's own test.

    The statistic and p-value come from ``pyspark.ml.stat.KolmogorovSmirnovTest``
    (a distributed sort of the sample); n is counted alongside.
    """
    from pyspark.ml.stat import KolmogorovSmirnovTest

    sample = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    n = sample.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None)], "n BIGINT, statistic DOUBLE, p_value DOUBLE")
    res = KolmogorovSmirnovTest.test(sample, "x", "norm", float(mean), float(sd)).first()
    return spark.createDataFrame([(n, float(res["statistic"]), float(res["pValue"]))],
                                 "n BIGINT, statistic DOUBLE, p_value DOUBLE")
