"""Counts over whole texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD_LETTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"


def computed_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later steps read as values.

    The optimizer copies the expressions of ``withColumns`` into filters and
    lambda functions above them, which would split a text again for each of
    its words. It does not do so through a generator.
    """
    made = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return rows.select("*", made)


def words_of(text: Column) -> Column:
    """The words of a text, separated by ASCII white space."""
    return F.array_remove(F.split(text, BLANK + "+"), "")


def shingle_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k)
                                                        for k in range(length)]))
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def runs_by_hash(hashes: Column) -> Column:
    """The hashes with their places (``h``, ``i``), sorted, so that equal runs are neighbours."""
    return F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def places_of_repeats(runs: Column) -> Column:
    """The sorted places of all runs that occur twice or more; ``runs`` as sorted by hash."""
    def repeats(run: Column, k: Column) -> Column:
        return F.coalesce((k > 0) & (F.get(runs, k - 1)["h"] == run["h"]), F.lit(False)) \
            | F.coalesce(F.get(runs, k + 1)["h"] == run["h"], F.lit(False))
    return F.array_sort(F.transform(F.filter(runs, repeats), lambda r: r["i"]))


def words_covered(places: Column, length: int) -> Column:
    """How many words the runs of ``length`` words at these places cover together."""
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")),
                       lambda acc, i: F.struct(
                           (acc["n"] + F.least(i - acc["last"], F.lit(length))).alias("n"),
                           i.alias("last")),
                       lambda acc: acc["n"])


def with_text_statistics(docs: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """Add counts of words, symbols and repetitions; a null text counts as empty.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_lines`` (with a word) and ``n_dup_lines`` (equal to an earlier one);
    ``n_repeat_words`` (in runs of ``window`` words found twice or more);
    ``n_distinct_words`` and ``n_capitals``. Columns of those names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_distinct_words", "n_capitals")
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = computed_once(docs.drop(*names), {
        "__words": words_of(text),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_LETTER))})
    hashed = computed_once(split, {"__hashes": shingle_hashes(F.col("__words"), window)})
    some = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    sorted_runs = computed_once(hashed, {"__runs": F.when(some, runs_by_hash(F.col("__hashes")))})
    covered = words_covered(places_of_repeats(F.col("__runs")), window)
    return computed_once(sorted_runs, {
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANK + "+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("__words")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
    }).drop("__words", "__lines", "__hashes", "__runs")
