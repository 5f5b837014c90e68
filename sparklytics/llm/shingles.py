"""Hashed word shingles of a text, computed on arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 16  # its arrays stay in a processor's cache
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANKS = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.full((2, size + 1), [[_BASE], [_INVERSE]], "u8")
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1, dtype="u8"))


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word."""
    codes = np.frombuffer(data, "u1")
    blank = np.ones(len(codes) + 2, bool)
    np.equal(codes, 32, out=blank[1:-1])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(codes) + 1, "u8")
    np.cumsum((codes + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), codes[starts]


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte of each word.

    Works in blocks that end between words, so memory follows the longest word
    or a fixed block, not the text.
    """
    found, at = [(np.zeros(0, "u8"), np.zeros(0, "u1"))], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            end = data.rfind(b" ", at, end) + 1 or data.find(b" ", end) + 1 or len(data)
        found.append(_hash_block(data[at:end]))
        at = end
    if len(found) == 2:
        return found[1]
    hashes, first = zip(*found)
    return np.concatenate(hashes), np.concatenate(first)


def _plain(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(_BLANKS)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are separated by ASCII white space."""
    return _hash_words(_plain(text))[0]


def folded_word_hashes(texts: list[str], end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, A-Z as a-z and ``end`` after each text.

    Also returns how many hashes each text has, its end included. Short texts
    are hashed together, which is faster than one by one.
    """
    # No text holds a tab any more, so a tab can stand for the end of a text.
    data = b"".join(part for text in texts for part in (_plain(text), b" \t "))
    hashes, first = _hash_words(data.lower())
    ends = np.flatnonzero(first == 9)
    hashes[ends] = end
    return hashes, np.diff(ends, prepend=-1)


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    words = min(words, len(hashes))
    if not words:
        return hashes
    count = len(hashes) - words + 1
    total = np.zeros(count, "u8")
    for i in range(words):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mix(total)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets, given as sorted arrays without repeats."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if common else 0.0
