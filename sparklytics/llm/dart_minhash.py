"""Near duplicates through DartMinHash signatures.

Every element of a weighted set owns a region whose width is its weight.
Hashed darts hit the region at random times, each aimed at one coordinate of
the signature; a coordinate keeps its earliest dart. Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity. Only
about ``k log k`` darts are looked at for a set, however many elements it has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklytics.llm.graph_classes import components
from sparklytics.llm.shingles import SHINGLE_WORDS, mix, shingles, similarity
from sparklytics.llm.text_map import map_text_lists, map_texts
from sparklytics.session import reliable_checkpoint

BANDS = 32
ROWS_PER_BAND = 6
MIN_SIMILARITY = 0.8
ELEMENTS_AT_ONCE = 50_000
PARITY_BITS = 512
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_DART = np.uint64(0xFFFFFFFFFFFFFFFF)


def _throw(seeds: np.ndarray, until: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Darts that hit unit cells, each before the cell's ``until``.

    Yields cell numbers, times, and a random 64-bit integer for each dart. The
    waits between the darts of a cell are exponential, so they form a Poisson
    process that does not depend on how long it is followed.
    """
    cells, clock, thrown = np.arange(len(seeds)), np.zeros(len(seeds)), np.zeros(len(seeds), "i8")
    while len(cells):
        ahead = until[cells] - clock
        counts = ahead.astype("i8") + 1
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(cells)), counts)
        number = np.arange(ends[-1]) - np.repeat(ends - counts - thrown, counts)
        darts = mix(seeds[cells][owner] + number.astype("u8") * _STEP)
        total = np.cumsum(-np.log(((darts >> np.uint64(11)) + 0.5) * 2.0 ** -53))
        before = np.concatenate([[0.0], total[ends[:-1] - 1]]) - clock
        times = total - before[owner]
        hit = times <= until[cells][owner]
        yield cells[owner[hit]], times[hit], mix(darts[hit])
        on = times[ends - 1] <= until[cells]
        cells, clock, thrown = cells[on], times[ends - 1][on], (thrown + counts)[on]


def signatures(sets: list[tuple[np.ndarray, np.ndarray | None]], k: int = BANDS * ROWS_PER_BAND,
               reach: float = 1.0) -> np.ndarray:
    """One row of ``k`` dart names for each weighted set: the earliest dart per coordinate.

    A set is an array of different 64-bit hashes, at least one, and their
    positive weights (None: all 1). An element's region consists of unit cells,
    of which the last may be cut; darts above the cut miss. The few sets that
    leave a coordinate without a dart are thrown at for longer (``reach``).
    """
    elements = np.concatenate([x for x, _ in sets])
    weights = np.concatenate([np.ones(len(x)) if w is None else np.asarray(w, float)
                              for x, w in sets])
    first = np.cumsum([0] + [len(x) for x, _ in sets[:-1]])
    until = reach * k * (math.log(k) + 3) / np.add.reduceat(weights, first)
    in_set = np.repeat(np.arange(len(sets)), [len(x) for x, _ in sets])
    widths = np.ceil(weights).astype("i8")
    owner = np.repeat(np.arange(len(elements)), widths)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(widths) - widths, widths)
    seeds = mix(elements[owner] + level.astype("u8") * np.uint64(0xD1B54A32D192ED03))
    room, in_set = weights[owner] - level, in_set[owner]
    earliest = np.full((len(sets), k), _NO_DART)
    for cell, time, dart in _throw(seeds, until[in_set]):
        inside = (mix(dart + _STEP) >> np.uint64(11)) * 2.0 ** -53 < room[cell]
        cell, dart = cell[inside], dart[inside]
        # Times as the bits of a float, which sort like the float, before the dart's name.
        named = time[inside].astype("f4").view("u4").astype("u8") << np.uint64(32)
        np.minimum.at(earliest.reshape(-1), in_set[cell] * k + (dart % np.uint64(k)).astype("i8"),
                      named | dart >> np.uint64(32))
    names = earliest & np.uint64(0xFFFFFFFF)
    short = np.flatnonzero((earliest == _NO_DART).any(axis=1))
    if len(short):
        names[short] = signatures([sets[i] for i in short], k, 2 * reach)
    return names


def band_keys(names: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; the band's number is part of it."""
    rows = names.reshape(len(names), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype="u8"), (len(names), 1))
    for i in range(rows.shape[2]):
        keys = mix(keys * _STEP + rows[:, :, i])
    return keys.view("i8")


def weighted_shingles(text: str, words: int, count_repeats: bool
                      ) -> tuple[np.ndarray, np.ndarray | None]:
    found = shingles(text, words)
    if count_repeats:
        return np.unique(found, return_counts=True)
    return np.unique(found), None


def _digest(elements: np.ndarray, weights: np.ndarray | None) -> bytes:
    digest = hashlib.blake2b(elements.tobytes(), digest_size=16)
    digest.update(b"" if weights is None else weights.tobytes())
    return digest.digest()


def parities(elements: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls into each of ``PARITY_BITS`` regions, as long integers.

    Two sets differ in at least as many elements as their parities differ in bits.
    """
    counts = np.bincount((elements % np.uint64(PARITY_BITS)).astype("i8"), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype("u1")).view("i8")


def sign_documents(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS,
                   bands: int = BANDS, rows: int = ROWS_PER_BAND,
                   count_repeats: bool = False) -> DataFrame:
    """For each text a digest of its weighted shingles (``content``), how many different
    shingles it has (``size``), their ``parity``, and its band keys.

    Digest and keys are null for a text without words.
    """
    def sign(texts: list[str]) -> list[tuple]:
        out, waiting, held = [], [], 0
        for text in [*texts, None]:
            if text is None or held > ELEMENTS_AT_ONCE:
                sets = [x for x in waiting if len(x[0])]
                keys = iter(band_keys(signatures(sets, bands * rows), bands) if sets else ())
                out += [(_digest(*x), len(x[0]), parities(x[0]), next(keys)) if len(x[0])
                        else (None, 0, None, None) for x in waiting]
                waiting, held = [], 0
            if text is not None:
                waiting.append(weighted_shingles(text, words, count_repeats))
                held += len(waiting[-1][0])
        return out

    return map_text_lists(docs, text_col, [id_col], lambda: sign,
                          "content binary, size int, parity array<long>, bands array<long>")


def own_shingles(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """How many shingles of each text no other row of ``docs`` has: ``content_key``, ``own``.

    Texts without such shingles are left out. Shingles are told apart by 32 bits,
    so now and then one counts as shared that is not; the reverse does not happen.
    """
    def mark(text: str) -> tuple:
        found = np.unique(shingles(text, words))
        return _digest(found, None), np.unique(found.astype("u4")).view("i4")

    marks = map_texts(docs, text_col, [], lambda: mark, "content binary, marks array<int>")
    return (marks.select(F.xxhash64("content").alias("content_key"),
                         F.explode("marks").alias("mark"))
            .groupBy("mark").agg(F.count(F.lit(1)).alias("texts"),
                                 F.min("content_key").alias("content_key"))
            .where("texts = 1").groupBy("content_key").agg(F.count(F.lit(1)).alias("own")))


def similar_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str,
                  words: int, min_similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts share enough shingles, counted exactly."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
              .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, theirs = None, None
        for batch in batches:
            same = []
            for b, text_a, text_b in zip(*(batch.column(i) for i in (1, 2, 3))):
                if b != last:
                    last, theirs = b, np.unique(shingles(text_b.as_py() or "", words))
                ours = np.unique(shingles(text_a.as_py() or "", words))
                same.append(similarity(ours, theirs) >= min_similarity)
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return joined.mapInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY,
                           bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per input row: its id and ``class_id``, the smallest id of its class.

    Documents are in one class if a chain of pairs links them, each sharing at
    least ``min_similarity`` of their word shingles. Copies with equal shingles
    count as one document in the search. Documents that share a band key are
    candidates. Shingles that only one candidate has limit how similar it can be
    to any other, and so do the parities of their shingles; together they rule out
    most pairs in a large group of loose copies.
    Each document is first compared with the most typical one of the bucket they
    share most often; then all pairs still possible between different classes are
    compared, so a large group of copies costs about a comparison a document and
    no link is left out.

    A text without words is a class of its own. A row with a null id has a null
    class. Rows that share an id are compared by their own texts. Ids are returned as
    64-bit integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
    signed = reliable_checkpoint(
        sign_documents(docs.where(F.col(id_col).isNotNull()), id_col, text_col, words, bands, rows)
        .withColumnRenamed(id_col, "id"))
    kept = reliable_checkpoint(
        signed.where("content is not null").groupBy("content")
        .agg(F.min(F.struct("id", "size", "parity", "bands")).alias("first"))
        .select("content", "first.*"))
    members = reliable_checkpoint(_candidates(kept, docs, id_col, text_col, words, min_similarity))
    leaders = members.groupBy("band").agg(
        F.max(F.struct(F.col("shared") / F.col("size"), -F.col("id"), "id", "size", "shared"))
        .alias("leader"))
    likeliest = (members.join(leaders, "band").where("id != leader.id")
                 .where(_may_be_similar("", "leader.", min_similarity))
                 .groupBy("id", "leader.id").count().toDF("a", "b", "count")
                 .groupBy("a").agg(F.max(F.struct("count", "b")).alias("best"))
                 .select("a", F.col("best.b").alias("b")))
    linked = reliable_checkpoint(similar_pairs(
        reliable_checkpoint(likeliest), docs, id_col, text_col, words, min_similarity))
    classes = reliable_checkpoint(components(linked))

    apart = reliable_checkpoint(
        _pairs_between_classes(members, classes, kept.select("id", "parity"), min_similarity))
    more = reliable_checkpoint(
        similar_pairs(apart, docs, id_col, text_col, words, min_similarity))
    classes = reliable_checkpoint(components(linked.union(more)))

    named = reliable_checkpoint(
        kept.select("content", "id").join(classes, F.col("id") == F.col("node"), "left")
        .select("content", F.coalesce("class_id", "id").alias("class_id")))
    found = (signed.select("id", "content").join(named, "content", "left")
             .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))
    unnamed = docs.where(F.col(id_col).isNull()).select(
        F.col(id_col), F.lit(None).cast("long").alias("class_id"))
    return found.unionByName(unnamed)


def _may_be_similar(one: str, other: str, min_similarity: float,
                    differ: Column | int = 0) -> Column:
    """Whether two documents can be similar, given how many shingles each shares with any.

    They have at most the smaller of these numbers in common, and less if at least
    ``differ`` shingles are in only one of them.
    """
    sizes = F.col(f"{one}size") + F.col(f"{other}size")
    common = F.least(F.col(f"{one}shared"), F.col(f"{other}shared"), (sizes - differ) / 2)
    return common / (sizes - common) >= min_similarity


def _candidates(kept: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int,
                min_similarity: float) -> DataFrame:
    """The documents of each bucket that can be similar to another one.

    Columns: ``band``, ``id``, ``size`` (shingles) and ``shared`` (those that other
    candidates have too).
    """
    keys = kept.select(F.xxhash64("content").alias("content_key"), "id", "size",
                       F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").count().where("count > 1").select("band")
    found = reliable_checkpoint(keys.join(crowded, "band"))
    texts = docs.join(found.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
    own = own_shingles(texts, text_col, words)
    return (found.join(own, "content_key", "left")
            .select("band", "id", "size",
                    (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
            .where(F.col("shared") / F.col("size") >= min_similarity))


def _pairs_between_classes(members: DataFrame, classes: DataFrame, parity: DataFrame,
                           min_similarity: float) -> DataFrame:
    """All pairs that share a bucket but no class and can be similar.

    In each bucket only documents outside its largest class are paired with the others.
    """
    placed = reliable_checkpoint(
        members.join(classes, F.col("id") == F.col("node"), "left")
        .select("band", "id", "size", "shared", F.coalesce("class_id", "id").alias("class_id")))
    mixed = reliable_checkpoint(
        placed.groupBy("band", "class_id").count().groupBy("band")
        .agg(F.max(F.struct("count", "class_id")).alias("largest"),
             F.count(F.lit(1)).alias("classes"))
        .where("classes > 1").select("band", F.col("largest.class_id").alias("main")))
    within = reliable_checkpoint(placed.join(mixed, "band").join(parity, "id"))
    outside = within.where("class_id != main").select(
        "band", *[F.col(c).alias(f"other_{c}")
                  for c in ("id", "size", "shared", "parity", "class_id")])
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
                 for i in range(PARITY_BITS // 64))
    return (outside.join(within, "band").where("class_id != other_class_id")
            .where(_may_be_similar("", "other_", min_similarity, differ))
            .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b"))
            .distinct())


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """Keep exactly one row of each class, that with the smallest id, with all columns.

    Rows that share an id are told apart by their texts; of repeated rows one stays.
    Rows with a null id stay.
    """
    row = "__row"
    keyed = docs.withColumn(row, F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col)))
    known = keyed.where(F.col(row).isNotNull())
    ids = known.groupBy(row).agg(F.min(id_col).alias("__id"), F.count(F.lit(1)).alias("copies"))
    placed = reliable_checkpoint(
        near_duplicate_classes(known, row, text_col, **options).distinct().join(ids, row))
    first = placed.groupBy("class_id").agg(F.min(F.struct("__id", row))[row].alias(row))
    dropped = placed.join(first, row, "left_anti").select(row)
    kept = keyed.join(dropped, row, "left_anti")
    repeated = reliable_checkpoint(placed.join(first, row, "left_semi").where("copies > 1").select(row))
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(
            kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.select(docs.columns)
