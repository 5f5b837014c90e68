"""Benchmark items inside documents, by MinHash over windows of matching size.

An item is short and a document may be long, so their whole shingle sets
hardly resemble each other. Items are therefore partitioned by size. If a
document has the wanted share of an item's shingles, the two have a run of
shingles in common whose least length depends on the item's size only. The
MinHash values (smallest hashes) of all windows of that length, taken from
both, then meet in at least one value. What meets is verified by counting the
item's shingles in the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklytics.llm.text_statistics import computed_once, shingle_hashes, words_of
from sparklytics.session import reliable_checkpoint

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Smallest numbers of shingles of the partitions.
PARTITIONS = (1, 2, 4, 8, 40)
MAX_BROADCAST_ROWS = 500_000


def common_run(smallest: int, largest: int, containment: float, shingle_words: int) -> int:
    """The least length of the longest common run of shingles for items of these sizes.

    A change inside an item costs ``shingle_words - 1`` shingles or more, so
    the shingles that may be missing bound the number of runs.
    """
    def run(size: int) -> int:
        missing = int(size * (1 - containment) + 1e-9)
        return -(-(size - missing) // (missing // (shingle_words - 1) + 1))
    return max(1, min(run(size) for size in range(smallest, largest)))


def _with_shingles(rows: DataFrame, text_col: str, length: int) -> DataFrame:
    split = computed_once(rows, {"__words": words_of(F.coalesce(F.col(text_col), F.lit("")))})
    return computed_once(split, {"__hashes": shingle_hashes(F.col("__words"), length)}
                         ).drop("__words")


def _window_minima(hashes: Column, window: int) -> Column:
    """The smallest hash of every window, without repeats."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
    minima = F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, F.lit(window))))
    return F.when(F.size(hashes) >= window, F.array_distinct(minima))


def _if_small(rows: DataFrame) -> DataFrame:
    """Mark a table for broadcasting if its counted rows are few; else joins shuffle."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _short_items(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Texts in which all words of an item of exactly ``length`` words stand in a row."""
    wanted = (_with_shingles(items, "text", length).where(F.size("__hashes") == 1)
              .select("item_id", F.col("__hashes")[0].alias("key")))
    return (_with_shingles(texts, "text", length)
            .select("id", F.explode(F.array_distinct("__hashes")).alias("key"))
            .join(_if_small(reliable_checkpoint(wanted)), "key")
            .select("id", "item_id", F.lit(1.0).alias("containment")))


def _contained_items(texts: DataFrame, named: DataFrame, words: int, min_containment: float
                     ) -> DataFrame | None:
    """Texts with the wanted share of an item's shingles; None if no item has any."""
    items = reliable_checkpoint(
        _with_shingles(named, "text", words)
        .select("item_id", F.col("__hashes").alias("run"),
                F.array_distinct("__hashes").alias("item_shingles"))
        .where(F.size("run") > 0))
    largest = items.agg(F.max(F.size("run"))).first()[0] or 0
    bounds = [*PARTITIONS, max(largest, PARTITIONS[-1]) + 1]
    in_partition = [F.size("run").between(a, b - 1) for a, b in zip(bounds, bounds[1:])]
    used = items.agg(*[F.count_if(p).alias(str(i)) for i, p in enumerate(in_partition)]).first()
    windows = {i: common_run(a, b, min_containment, words)
               for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if used[str(i)]}
    if not windows:
        return None

    def signatures(shingles: str, present: list) -> Column:
        """One entry for each partition: its number and the minima of its windows."""
        return F.array(*[F.struct(F.lit(i).alias("part"),
                                  F.when(p, _window_minima(F.col(shingles), windows[i])).alias("keys"))
                         for i, p in present])

    def keys_of(rows: DataFrame, id_name: str, signature: Column) -> DataFrame:
        return (rows.select(id_name, F.inline(signature))
                .select(id_name, "part", F.explode("keys").alias("key")))

    item_keys = _if_small(reliable_checkpoint(
        keys_of(items, "item_id", signatures("run", [(i, in_partition[i]) for i in windows]))))
    hashed = _with_shingles(texts, "text", words).select("id", "__hashes")
    found = (keys_of(hashed, "id", signatures("__hashes", [(i, F.lit(True)) for i in windows]))
             .join(item_keys, ["part", "key"]).select("id", "item_id").distinct())
    candidates = reliable_checkpoint(found)
    share = (F.size(F.array_intersect("item_shingles", "__hashes")) / F.size("item_shingles"))
    suspects = texts.join(_if_small(candidates), "id")
    return (_with_shingles(suspects, "text", words)
            .join(_if_small(items.select("item_id", "item_shingles")), "item_id")
            .select("id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= min_containment))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id",
                           item_text_col: str = "text", words: int = SHINGLE_WORDS,
                           min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item it contains, with the share of the item's shingles.

    An item of fewer than ``words`` words is one shingle, which must occur as it is; items
    without words are not searched. Null texts count as empty. Rows without an id are left
    out on both sides. Rows that share an id are searched one by one, and the largest share
    counts.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_words = F.size(words_of(F.coalesce("text", F.lit(""))))
    short = items.select(n_words.alias("n")).where(F.col("n").between(1, words - 1)).distinct()
    found = [_short_items(texts, items, row["n"]) for row in short.collect()]
    longer = _contained_items(texts, items, words, min_containment)
    found += [longer] if longer is not None else []
    if not found:
        return _pairs_schema(docs, benchmark, id_col, item_col)
    return (reduce(DataFrame.union, found)
            .groupBy(F.col("id").alias(id_col), F.col("item_id").alias(item_col))
            .agg(F.max("containment").alias("containment")))


def _pairs_schema(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str) -> DataFrame:
    """An empty result."""
    kinds = {id_col: docs.schema[id_col].dataType, item_col: benchmark.schema[item_col].dataType}
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in kinds.items())
    return docs.sparkSession.createDataFrame([], f"{schema}, containment double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      **options) -> DataFrame:
    """The documents that contain no item, with all columns. Rows with a null id stay."""
    found = contaminated_documents(docs, benchmark, id_col, **options).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
