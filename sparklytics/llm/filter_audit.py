"""What each filter of a corpus removes, for every order in which the filters can run.

Filters overlap: a document that two of them reject counts for the one that runs
first. The audit looks at each document once, notes the set of filters that
it fails, and derives the figures of all orders from the counts of these sets.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklytics.session import work_path

BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text is too short, repetitive, loud, or holds symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows (``id``, ``text``, ``hash``) for which a row with a smaller id has the same text.

    Each repeated text is reduced to its smallest id before the join, so that
    adaptive execution can split a text that very many rows share.
    """
    target = work_path(rows.sparkSession, "repeated-texts")
    (rows.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("id").alias("last"))
     .where("first < last").select("hash", "text", "first").write.parquet(target))
    first, row = rows.sparkSession.read.parquet(target).alias("first"), rows.alias("row")
    return row.join(first, (F.col("row.hash") == F.col("first.hash"))
                    & (F.col("row.text") == F.col("first.text"))
                    & (F.col("first.first") < F.col("row.id")), "left_semi")


def failed_sets(docs: DataFrame, labels: DataFrame, failures: dict[str, Column],
                id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Counts of documents by ``part`` and by the set of filters they fail (bits of ``failed``)."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    bits = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values()))
    own = rows.select("id", "part", "hash", bits.alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(rows).select(
        "id", "part", "hash", F.lit(1 << len(failures)).alias("failed"), F.lit(0).alias("n"))
    # Repeated rows are one group here and still count as often as they occur.
    failed = own.union(copies).groupBy("id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return failed.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("toxic")), F.lit(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None,
                  copies: str = "E", id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row for each part of the corpus, order of the filters, and step in that order.

    ``failures`` names the filters by one letter each and gives the condition, on
    a column ``text``, under which a document fails; ``copies`` names one more that
    removes every document whose whole text also belongs to a smaller id,
    removed or not. At each step: documents ``kept`` after it and ``removed`` by it,
    those failing its filter that were gone already (``redundant``) or fail no
    other (``unique_fails``), removed ones labelled good and toxic, and
    ``shapley``: what its filter removes, summed over all orders.

    Null texts and parts count as empty. Rows with a null id are counted, but are
    never copies and have no labels; repeated rows count as often as they occur.
    Other columns are ignored. An empty table gives no rows.
    """
    failures = text_failures(F.col("text")) if failures is None else failures
    names = [*failures, copies]
    bit = {name: 1 << i for i, name in enumerate(names)}
    # What a step does depends on its filter and on which filters ran, not on their order.
    steps = [(bit[name], sum(bit[b] for b in before))
             for name in names for size in range(len(names))
             for before in combinations([b for b in names if b != name], size)]
    orders = [("".join(order), i + 1, bit[name], sum(bit[b] for b in order[:i]))
              for order in permutations(names) for i, name in enumerate(order)]

    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def count(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    by_step = (
        failed_sets(docs, labels, failures, id_col, text_col, part_col)
        .select("*", F.inline(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before"))
                                        for f, b in steps])))
        .groupBy("part", "filter", "before")
        .agg(count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"),
             count(fails & gone).alias("redundant"),
             count(F.col("failed") == F.col("filter")).alias("unique_fails"),
             count(fails & ~gone, "good").alias("good_lost"),
             count(fails & ~gone, "toxic").alias("toxic_lost")))
    order_steps = docs.sparkSession.createDataFrame(
        orders, "filter_order string, step int, filter int, before int")
    # A fixed table: a few hundred rows for the orders of five filters.
    return (by_step.join(F.broadcast(order_steps), ["filter", "before"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant",
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))
