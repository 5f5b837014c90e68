"""Secrets in text: known forms, and random strings by their token efficiency.

A BPE vocabulary has long tokens for what people write and short ones for
random strings. Runs of letters and digits with few characters per token are
therefore keys or passwords, unless they have the form of a digest or an
identifier. Readable words around a key, as in a path, do not hide it: the
segments between separators are judged as well as the whole run.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklytics.llm.text_map import map_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
# Runs with a digit. In ordinary text, shorter ones are mostly identifiers with as few
# characters per token as random strings have.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
# Without digits only long runs differ from words. Names joined from words have long tokens.
LETTERS = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{20,}(?![A-Za-z0-9])")
SHORTEST_SEGMENT = 12
SHORTEST_JOINED = 16
SEGMENT = re.compile(r"[A-Za-z0-9]+=*")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
HEX = re.compile(r"[0-9a-fA-F]+")
UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                  r"(?![A-Za-z0-9])")
# Abbreviated digests, hardware addresses and numbers of up to 64 bits.
SHORT_HEX = re.compile(r"[0-9a-fA-F]{1,15}|0[xX][0-9a-fA-F]{1,16}")
NAMES_WITH_NUMBERS = re.compile(r"(?:[A-Za-z]+|\d+)(?:[/_-]+(?:[A-Za-z]+|\d+))+[/_-]*")
MAX_CHARS_PER_TOKEN = 2.0
MASK = "[SECRET]"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_ranks() -> str:
    """The rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_known_form(run: str) -> bool:
    """Digests, UUIDs, short hex numbers and names joined from words and numbers are no secrets."""
    return bool(HEX.fullmatch(run) and len(run) in DIGEST_LENGTHS or SHORT_HEX.fullmatch(run)
                or UUID.fullmatch(run) or NAMES_WITH_NUMBERS.fullmatch(run))


def random_parts(run: str, tokenizer, max_ratio: float) -> Iterator[tuple[int, int]]:
    """The whole run if it is random, otherwise the random stretches of its segments."""
    def is_dense(part: str) -> bool:
        return (not is_known_form(part)
                and len(part) < max_ratio * len(tokenizer.encode_ordinary(part)))

    def is_random(start: int, end: int, shortest: int) -> bool:
        part = run[start:end]
        return (end - start >= shortest and any(c.isdigit() for c in part)
                and any(c.isalpha() for c in part) and is_dense(part))

    if is_random(0, len(run), SHORTEST_JOINED):
        yield 0, len(run)
        return
    at = 0
    for stop, after in [*(m.span() for m in UUID.finditer(run)), (len(run), len(run))]:
        segments = [m.span() for m in SEGMENT.finditer(run, at, stop)]
        at = after
        for dense, group in groupby(segments, lambda s: is_dense(run[slice(*s)])):
            stretch = list(group)
            if dense and is_random(stretch[0][0], stretch[-1][1], SHORTEST_JOINED):
                yield stretch[0][0], stretch[-1][1]
            elif dense:
                yield from (s for s in stretch if is_random(*s, SHORTEST_SEGMENT))


def random_runs(text: str, tokenizer, max_ratio: float) -> Iterator[tuple[int, int]]:
    found = [(match.start() + start, match.start() + end) for match in RUN.finditer(text)
             for start, end in random_parts(match[0], tokenizer, max_ratio)]
    yield from found
    for match in LETTERS.finditer(text):
        start, end = match.span()
        if (end - start < max_ratio * len(tokenizer.encode_ordinary(match[0]))
                and not any(a < end and start < b for a, b in found)):
            yield start, end


def find_secrets(text: str, tokenizer, max_ratio: float = MAX_CHARS_PER_TOKEN
                 ) -> list[tuple[str, int, int]]:
    """Spans as (kind, start, end) in characters, by start and then by kind.

    Random strings are what the spans of known forms leave of a run.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    rest, at = [], 0
    for start, _, end in sorted(spans):
        rest += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest = "".join([*rest, text[at:]])
    spans += [(start, 3, end) for start, end in random_runs(rest, tokenizer, max_ratio)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """Replace the spans; those that overlap become one mask."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per input row with the secrets in its text.

    ``n_assign``, ``n_access`` and ``n_hex`` count spans of the known forms;
    ``base_sha256`` is the digest of those as comma-joined ``kind:start:end``;
    ``spans`` joins all spans. Null texts count as empty.
    """
    def make():
        tokenizer = _tokenizer(ranks)

        def describe(text: str) -> tuple:
            spans = find_secrets(text, tokenizer, max_ratio)
            known = [s for s in spans if s[0] != KINDS[3]]
            written = ",".join(f"{k}:{s}:{e}" for k, s, e in known)
            return (*(sum(s[0] == k for s in known) for k in KINDS[:3]),
                    hashlib.sha256(written.encode()).hexdigest(),
                    ",".join(f"{k}:{s}:{e}" for k, s, e in spans))
        return describe

    return map_texts(docs, text_col, [id_col], make, "n_assign long, n_access long, "
                     "n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, ranks: str, text_col: str = "text",
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """All rows and columns, with every secret in the text replaced by a mask.

    A null text stays null.
    """
    def make():
        tokenizer = _tokenizer(ranks)
        return lambda text: (mask_spans(text, find_secrets(text, tokenizer, max_ratio)),)

    was_null = "__was_null"
    marked = docs.withColumn(was_null, F.col(text_col).isNull())
    others = [c for c in marked.columns if c != text_col]
    masked = map_texts(marked, text_col, others, make, "__masked string")
    return masked.select(*[F.when(~F.col(was_null), F.col("__masked")).alias(c)
                           if c == text_col else F.col(c) for c in docs.columns])
