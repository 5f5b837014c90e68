"""Quality filter learned as a decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds, grown by the
condition with the largest information gain on two thirds of the labelled
documents, then cut back to the part that does best on the rest. Accepted
rules take their documents out, and the next rule learns from what is left.
Spark counts the labelled documents under every threshold; only those counts
reach the driver. The list becomes one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklytics.llm.text_statistics import with_text_statistics
from sparklytics.session import reliable_checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LABELLED = 20_000
THRESHOLDS = 24
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
MIN_COVERED = 5

# Statistics that rules may use, in SQL over the counts of a text.
STATISTICS = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Reject where all conditions hold; the counts are those of the held-back third."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def column(self) -> Column:
        return _all(self.conditions)

    def __str__(self) -> str:
        return " and ".join(f"{c.statistic} {'>' if c.above else '<='} {c.threshold:.6g}"
                            for c in self.conditions)


def _statistics() -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in STATISTICS.items()}


def _all(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, as one ordered conditional; null if none does."""
    out = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        out = out.when(rule.column(), number)
    return out


def fit_rules(labelled: DataFrame, statistics: list[str], bad_col: str,
              split_col: str, min_precision: float = MIN_PRECISION,
              min_covered: int = MIN_COVERED) -> list[Rule]:
    """Learn rules that find rows where the boolean ``bad_col`` is true.

    ``split_col`` is a stable integer that deals rows to growing (two of
    three) and pruning. Returns no rules when there is nothing to learn from.
    """
    rows = reliable_checkpoint(labelled.select(
        *statistics, F.col(bad_col).alias("__bad"),
        (F.pmod(F.col(split_col), F.lit(3)) > 0).alias("__grow")))
    quantiles = rows.approxQuantile(statistics, [i / THRESHOLDS for i in range(THRESHOLDS + 1)],
                                    0.002)
    # Halfway between neighbouring values, so that a rule keeps a margin.
    thresholds = {s: [(a + b) / 2 for a, b in pairwise(sorted(set(q)))]
                  for s, q in zip(statistics, quantiles)}
    if not any(thresholds.values()):
        return []
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.where(decision(rules).isNull())
        conditions = _grow(left.where("__grow"), thresholds)
        rule = _prune(left.where("not __grow"), conditions)
        if rule is None or rule.bad < min_covered or (
                rule.bad < min_precision * (rule.bad + rule.good)):
            break
        rules.append(rule)
    return rules


def _counts_by_threshold(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict:
    """For each statistic, bad and good rows between neighbouring thresholds."""
    def thresholds_below(statistic: str, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(statistic)))

    places = F.array(*[F.struct(F.lit(s).alias("statistic"),
                                thresholds_below(s, cuts).alias("place"))
                       for s, cuts in thresholds.items() if cuts])
    counted = (rows.select("__bad", F.explode(places).alias("at"))
               .groupBy("at.statistic", "at.place")
               .agg(F.count_if("__bad").alias("bad"), F.count_if(~F.col("__bad")).alias("good")))
    found = {s: [[0, 0] for _ in range(len(cuts) + 1)] for s, cuts in thresholds.items()}
    for row in counted.collect():  # at most statistics x (thresholds + 1) rows
        found[row["statistic"]][row["place"]] = [row["bad"], row["good"]]
    return found


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS:
        counts = _counts_by_threshold(rows.where(_all(conditions)), thresholds)
        some = next(s for s, cuts in thresholds.items() if cuts)
        bad, good = (sum(c[i] for c in counts[some]) for i in (0, 1))
        if not bad or not good:
            break
        best_gain, best = 0.0, None
        for statistic, cuts in thresholds.items():
            below_bad = below_good = 0
            for place, cut in enumerate(cuts):
                below_bad += counts[statistic][place][0]
                below_good += counts[statistic][place][1]
                for above, p, n in ((False, below_bad, below_good),
                                    (True, bad - below_bad, good - below_good)):
                    gain = p and p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                    if gain > best_gain:
                        best_gain, best = gain, Condition(statistic, above, cut)
        if best is None:
            break
        conditions.append(best)
    return conditions


def _prune(rows: DataFrame, conditions: list[Condition]) -> Rule | None:
    if not conditions:
        return None
    starts = [tuple(conditions[:k]) for k in range(1, len(conditions) + 1)]
    counts = rows.agg(*[F.count_if(_all(s) & (F.col("__bad") == wanted)).alias(f"{k}_{wanted}")
                        for k, s in enumerate(starts) for wanted in (True, False)]).first()
    rules = [Rule(s, counts[f"{k}_True"], counts[f"{k}_False"]) for k, s in enumerate(starts)]
    return max(rules, key=lambda r: (r.bad - r.good) / max(1, r.bad + r.good))


def learn_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", quality_col: str = "quality",
                        max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for documents of quality 0, from at most ``max_labelled`` labels.

    The labels with the smallest hashed ids are taken, so the choice does not
    depend on how tables are stored. Labels without a quality are left out; an
    id that is labelled twice counts as bad if one label says so.
    """
    order = F.xxhash64(id_col)
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(quality_col).isNotNull())
              .groupBy(id_col).agg((F.min(quality_col) == 0).alias("__bad"))
              .orderBy(order, id_col).limit(max_labelled))
    # Bounded by max_labelled rows of two columns.
    known = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    counted = (with_text_statistics(known, text_col).withColumns(_statistics())
               .where(~base_failed()).withColumn("__split", F.xxhash64(F.col(id_col), F.lit("split"))))
    return fit_rules(counted, list(STATISTICS), "__bad", "__split")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judge_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rule`` and ``kept`` to every row.

    ``rule`` is the number of the learned rule that rejects the document, else
    null. Null and empty texts have no words, so they fail.
    """
    return (with_text_statistics(docs, text_col).withColumns(_statistics())
            .withColumns({"base_failed": base_failed(), "rule": decision(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
            .drop(*STATISTICS))


def keep_good_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only."""
    columns = [F.col(f"__doc.{c}").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*docs.columns).alias("__doc"), F.col(text_col).alias("__text"))
    return judge_documents(packed, rules, "__text").where("kept").select(*columns)
