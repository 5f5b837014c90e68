"""Near duplicates by SimHash fingerprints, compared through distances to pivots.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a
text's shingles. The distance of every fingerprint to a few fixed pivots is
computed once. By the triangle inequality two fingerprints differ in at least
as many bits as their distances to any pivot differ, so most pairs are
discarded by comparing these tables, and only survivors are compared themselves.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.llm.graph_classes import components
from sparklytics.llm.text_map import map_texts
from sparklytics.session import reliable_checkpoint

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERENCE = 2
BLOCKS = 4
CROWDED = 1000
HASHES_AT_ONCE = 1 << 16
PIVOTS = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(12)]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of all shingles, as a signed integer.

    A-Z count as a-z. A text with fewer words is one shingle; without words it gives 0.
    """
    found = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(min(words, len(found)))))
    total = len(found) - min(words, len(found)) + 1
    ones = np.zeros(64, "i8")
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED)
                              for run in islice(runs, size)), ">u8", size)
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def close_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints with at most two differing bits.

    ``prints`` has one row for each ``fingerprint``. Two changed bits leave two of
    four blocks equal, so each pair meets in a bucket of two equal blocks. There the
    distances to the pivots are compared first. Fingerprints in buckets of more
    than ``crowded`` are linked through the 65 fingerprints within one bit of them
    instead: two are at most two bits apart exactly if they share one of these, and
    no more than 65 can. So no bucket costs more than its size times a constant.
    """
    width = 64 // BLOCKS
    block = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    masks = [sum(chosen) for chosen in combinations(block, BLOCKS - MAX_DIFFERENCE)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    own = F.col("fingerprint")
    placed = reliable_checkpoint(prints.select(
        own, *[F.bit_count(own.bitwiseXOR(F.lit(p))).cast("byte").alias(f"to_{i}")
               for i, p in enumerate(PIVOTS)],
        F.posexplode(F.array(*[own.bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits")))
    sizes = placed.groupBy("mask", "bits").count().where("count > 1")
    sizes = reliable_checkpoint(sizes)
    placed = placed.join(sizes, ["mask", "bits"])

    sparse = placed.where(F.col("count") <= crowded).drop("count")
    other = sparse.select("mask", "bits", F.col("fingerprint").alias("other"),
                          *[F.col(f"to_{i}").alias(f"other_{i}") for i in range(len(PIVOTS))])
    apart = F.greatest(*[F.abs(F.col(f"to_{i}") - F.col(f"other_{i}"))
                         for i in range(len(PIVOTS))])
    met = (sparse.join(other, ["mask", "bits"])
           .where((own < F.col("other")) & (apart <= MAX_DIFFERENCE))
           .where(F.bit_count(own.bitwiseXOR(F.col("other"))) <= MAX_DIFFERENCE)
           .select(own.alias("a"), F.col("other").alias("b")))

    flips = [0, *[1 << i for i in range(63)], -(1 << 63)]
    shared = (placed.where(F.col("count") > crowded).select("fingerprint").distinct()
              .select(own, F.explode(F.transform(F.array(*map(F.lit, flips)),
                                                 lambda flip: own.bitwiseXOR(flip))).alias("near"))
              .groupBy("near").agg(F.collect_list("fingerprint").alias("all"))
              .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b"))
    return met.union(shared).distinct()


def fingerprint_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words: int = SHINGLE_WORDS, crowded: int = CROWDED) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches; fingerprints
    link if at most two bits differ. Rows with equal fingerprints count as one in
    the search. A null text is empty; texts without words have fingerprint 0, which
    links like any other. A row with a null id gets the component of the rows it
    links to, null if none of them has an id. Other columns are ignored.
    """
    marked = reliable_checkpoint(
        map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                  ["id"], lambda: lambda text: (fingerprint(text, words),), "fingerprint long"))
    prints = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    classes = components(reliable_checkpoint(close_pairs(prints.select("fingerprint"), crowded)))
    linked = reliable_checkpoint(
        prints.join(classes, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("class_id", "fingerprint").alias("class")))
    smallest = linked.groupBy("class").agg(F.min("first").alias("component_id"))
    named = reliable_checkpoint(linked.join(smallest, "class").select("fingerprint", "component_id"))
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
