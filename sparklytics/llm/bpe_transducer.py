"""Byte-level BPE as a streaming transducer with bounded lookahead.

Whether two neighbouring tokens stay apart depends only on a bounded number of
bytes to the right. That bound follows from the merge list
(``sufficient_lookahead``). The encoder therefore reads a piece in blocks,
emits every token that ends at least that far before the end of what it has
read, and keeps only the rest. Decoding feeds token bytes to an incremental
UTF-8 state machine, so a character split over tokens appears once its last
byte has come.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from sparklytics.llm.chunk_cache import ChunkCache
from sparklytics.llm.text_map import map_texts

# The split pattern of this family of vocabularies: contractions, letters,
# digits, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK = 512
DECODE_BLOCK = 8192
NO_MERGE = 1 << 29
KNOWN_PIECES = 300_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes, the rank of each pair of ids that merges, and the merged ids."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]],
                 special: dict[str, int]):
        self.special = special
        self.merged = [tokens[a + b] for a, b in merges]
        self.ranks = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [tokens.get(bytes([b])) for b in range(256)]
        self.bytes_of = {i: t for t, i in tokens.items()}
        self.bytes_of |= {i: t.encode() for t, i in special.items()}
        self.lookahead = sufficient_lookahead(self)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        as_bytes = {t: bytes(symbols[c] for c in t)
                    for t in content["model"]["vocab"] if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        return cls({as_bytes[t]: i for t, i in content["model"]["vocab"].items()
                    if t not in special},
                   [(as_bytes[a], as_bytes[b]) for a, b in pairs], special)


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after a token that settle whether it stays as it is.

    A token can only be broken up by a merge of lower rank that takes a part
    from its right edge and joins it to what follows. That needs the merge's
    right side, which in turn must not be broken up by a merge of still lower
    rank. Going through the merges by rank, the longest such chain is known
    from the chains before it.
    """
    last_part: dict[int, int] = {}
    reach: dict[int, int] = {}
    longest = 0
    for (left, right), rank in vocabulary.ranks.items():
        last_part.setdefault(vocabulary.merged[rank], right)
        edge, further = right, 0
        while edge is not None:
            further = max(further, reach.get(edge, 0))
            edge = last_part.get(edge)
        needed = len(vocabulary.bytes_of[right]) + further
        reach[left] = max(reach.get(left, 0), needed)
        longest = max(longest, needed)
    return longest


def merge_all(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply the merges to ``ids``, in place: lowest rank first, leftmost first."""
    rank_of, merged = vocabulary.ranks.get, vocabulary.merged
    ranks = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
    while ranks and (best := min(ranks)) != NO_MERGE:
        i = ranks.index(best)
        ids[i] = merged[best]
        del ids[i + 1], ranks[i]
        if i:
            ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NO_MERGE)
        if i < len(ranks):
            ranks[i] = rank_of((ids[i], ids[i + 1]), NO_MERGE)
    return ids


def encode_stream(blocks: Iterable[bytes], vocabulary: Vocabulary) -> Iterator[int]:
    """Token ids of one piece that arrives in blocks of bytes.

    Holds one block and the lookahead, whatever the length of the piece.
    """
    held = b""
    for block in blocks:
        held += block
        if len(held) <= 2 * vocabulary.lookahead:
            continue
        settled, end = len(held) - vocabulary.lookahead, 0
        for token in merge_all([vocabulary.byte_ids[b] for b in held], vocabulary):
            size = len(vocabulary.bytes_of[token])
            if end + size > settled:
                break
            end += size
            yield token
        held = held[end:]
    yield from merge_all([vocabulary.byte_ids[b] for b in held], vocabulary)


def decode_stream(ids: Iterable[int], vocabulary: Vocabulary) -> Iterator[str]:
    """Text in parts, never cut inside a character; bytes that are no UTF-8 give U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while block := b"".join([vocabulary.bytes_of[i] for _, i in zip(range(DECODE_BLOCK), ids)]):
        yield machine.decode(block)
    yield machine.decode(b"", final=True)


class Encoder:
    """Encodes whole texts, special tokens included, to packed 32-bit ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces: dict[str, bytes] = {}
        self.words = ChunkCache(self._encode_strings)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) <= BLOCK:
            ids = merge_all([self.vocabulary.byte_ids[b] for b in data], self.vocabulary)
            packed = array("I", ids).tobytes()
            if len(self.pieces) >= KNOWN_PIECES:
                self.pieces.clear()
            self.pieces[piece] = packed
            return packed
        blocks = (data[i:i + BLOCK] for i in range(0, len(data), BLOCK))
        return array("I", encode_stream(blocks, self.vocabulary)).tobytes()

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        known, encode = self.pieces.get, self._encode_piece
        return [b"".join([known(piece) or encode(piece) for piece in SPLIT.findall(string)])
                for string in strings]

    def encode(self, text: str) -> bytes:
        if not any(name in text for name in self.vocabulary.special):
            return self.words.encode(text)
        return b"".join(array("I", [self.vocabulary.special[s]]).tobytes() if i % 2
                        else self.words.encode(s) for i, s in enumerate(self.special.split(text)))


@lru_cache(maxsize=2)
def encoder_for(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(Vocabulary.from_file(path))


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row: ``n_tokens``, ``ids_sha256`` (of the ids as 32-bit
    little-endian integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8). Null texts count as empty (no tokens); ids may be null or repeat.
    """
    def make():
        encoder = encoder_for(vocabulary)

        def digests(text: str) -> tuple:
            packed = encoder.encode(text)
            decoded = hashlib.sha256()
            for part in decode_stream(memoryview(packed).cast("I"), encoder.vocabulary):
                decoded.update(part.encode())
            return len(packed) // 4, hashlib.sha256(packed).hexdigest(), decoded.hexdigest()
        return digests

    return map_texts(docs, text_col, [id_col], make,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_token_ids(docs: DataFrame, vocabulary: str, text_col: str = "text",
                   ids_col: str = "token_ids") -> DataFrame:
    """All columns but the text, and the text's token ids as an array of integers.

    A column of the input named ``ids_col`` gives way to the new one.
    """
    def make():
        encoder = encoder_for(vocabulary)
        return lambda text: (memoryview(encoder.encode(text)).cast("i").tolist(),)

    keep = [c for c in docs.columns if c not in (text_col, ids_col)]
    return map_texts(docs, text_col, keep, make, f"`{ids_col}` array<int>")
