"""URL filter: explicit rules first, then a weighted vocabulary.

Strict terms reject a URL at once; soft terms only when several different ones
occur. One Aho-Corasick automaton finds all terms and their inflected forms in a
single pass, and a form counts only where no letter or digit touches it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# (verdict, host, start of the path)
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
STRICT_TERMS = ("casino", "escort", "gambling", "hentai", "malware", "phishing", "porn",
                "spam", "viagra", "warez", "xxx")
SOFT_TERMS = ("ads", "adult", "bet", "bonus", "cheap", "crack", "dating", "farm", "free",
              "hot", "keygen", "loan", "lottery", "nude", "pharmacy", "pills", "poker", "prize",
              "sex", "torrent", "track", "win")
SOFT_HITS = 2


ADJECTIVES = ("cheap", "free", "hot")
PLURALS = ("ads", "pills")


def inflected(term: str) -> set[str]:
    """The term with its regular plural, verb forms and, for adjectives, comparisons."""
    stem = term
    if re.fullmatch(r"[^aeiou]*[aeiou][^aeiouwxy]", term):
        stem = term + term[-1]
    elif term.endswith("e"):
        stem = term[:-1]
    if re.search(r"[^aeiou]y$", term):
        forms = {term[:-1] + "ies", term[:-1] + "ied"}
    else:
        forms = {term + ("es" if re.search(r"([sxz]|[cs]h)$", term) else "s"), stem + "ed"}
    forms |= {term, (term if term.endswith("ee") else stem) + "ing"}
    if term in PLURALS:
        forms = {term, term[:-1]}
    if term in ADJECTIVES:
        forms |= {stem + "er", stem + "est"}
    return forms


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    # Later words replace equal ones: a listed term counts as itself, and strict terms win.
    for terms, is_strict in ((soft, False), (strict, True)):
        terms = [term.lower() for term in terms]
        for form, term in [(f, t) for t in terms for f in inflected(t)] + [(t, t) for t in terms]:
            automaton.add_word(form, (len(form), term, is_strict))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def vocabulary_hits(url: str, strict: tuple[str, ...] = STRICT_TERMS,
                    soft: tuple[str, ...] = SOFT_TERMS) -> tuple[set[str], set[str]]:
    """The different strict and soft terms of which a form stands alone in ``url``."""
    automaton, found = _automaton(strict, soft), (set(), set())
    url = url.lower()
    for end, (length, term, is_strict) in automaton.iter(url) if len(automaton) else ():
        start = end + 1 - length
        if not (url[start - 1:start].isalnum() or url[end + 1:end + 2].isalnum()):
            found[0 if is_strict else 1].add(term)
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path; empty if there is none."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]
                 ) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict.

    A rule fits its host and every subdomain, where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((host == name) | F.endswith(host, F.lit("." + name)))
                & F.startswith(path, F.lit(start)))
        rule = F.when(fits, F.lit(name + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_hits: int = SOFT_HITS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The verdict is that of the longest rule that fits; without one, a URL is
    blocked for one strict term or ``soft_hits`` different soft terms. A null
    URL has no terms, so it is allowed. Columns of those names are replaced.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("string")
    def by_vocabulary(urls: pd.Series) -> pd.Series:
        hits = [vocabulary_hits(u, strict, soft) for u in urls.fillna("")]
        return pd.Series([BLOCK if a or len(b) >= soft_hits else ALLOW for a, b in hits],
                         dtype="object")

    host, path = host_and_path(F.col(url_col))
    rule, verdict = longest_rule(F.col("__host"), F.col("__path"), rules)
    added = ("host", "path", "rule", "verdict")
    judged = (pages.withColumns({"__host": host, "__path": path})
              .withColumns({"__rule": rule, "__by_rule": verdict,
                            "__by_terms": by_vocabulary(F.col(url_col))}))
    return judged.select(*[c for c in pages.columns if c not in added],
                         F.col("__host").alias("host"), F.col("__path").alias("path"),
                         F.col("__rule").alias("rule"),
                         F.coalesce("__by_rule", "__by_terms").alias("verdict"))
