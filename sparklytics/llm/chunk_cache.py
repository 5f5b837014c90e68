"""Reuse of encoded words in byte-level BPE.

The split pattern of byte-level BPE always starts a new piece at a space that
a visible character follows, so a text can be cut there and each part encoded
once. Natural text repeats most of its words; their ids come from a dictionary
of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice


def _blank_start(part: str) -> bool:
    return not part or part[0].isspace()


def joined_parts(parts: list[str]) -> list[str]:
    """Put the spaces of ``text.split(" ")`` back, keeping runs of white space whole."""
    groups = [[parts[0]]]
    blank_end = not parts[0] or parts[0][-1].isspace()
    for part in parts[1:]:
        if blank_end and _blank_start(part):
            groups[-1].append(part)
        else:
            groups.append(["", part])
        blank_end = not part or part[-1].isspace()
    return [" ".join(group) for group in groups]


class ChunkCache:
    """Encodes texts through ``encode``, which turns a list of strings into packed ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode_strings = encode
        self.limit = limit
        self.after_space: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The packed ids of one text that holds no special token."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed ids of texts without special tokens; all their new words take one call."""
        cut = [text.split(" ") for text in texts]
        starts = self.encode_strings([parts[0] for parts in cut])
        for parts in cut:
            del parts[0]
        known = self.after_space
        new = set(chain.from_iterable(cut)).difference(known)
        blank = set(filter(_blank_start, new))
        new = list(new - blank)
        if new:
            known.update(zip(new, self.encode_strings([" " + p for p in new])))
        out = []
        for text, start, parts in zip(texts, starts, cut):
            if blank and not blank.isdisjoint(parts):
                out.append(b"".join(self.encode_strings(joined_parts(text.split(" ")))))
            else:
                out.append(start + b"".join(map(known.__getitem__, parts)))
        if len(known) > self.limit:
            # Frequent words come early, so the older half stays.
            self.after_space = dict(islice(known.items(), self.limit // 2))
        return out
