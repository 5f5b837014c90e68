"""Token ids of whole Arrow columns of text by a byte-level BPE file of the tokenizers library.

The split pattern of byte-level BPE starts a new piece at a space that a visible
character follows, and after letters that a mark follows. Texts are cut there. Every
different chunk is encoded once, and a table holds its ids. Natural text repeats most of
its words, so nearly all work is done on Arrow columns and not on single words.
"""

from __future__ import annotations

import os
from array import array
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparklytics.llm.bpe_transducer import byte_symbols

CUT = "\0"
BLANK = r"\s\v\x1c-\x1f\x{85}\p{Z}"
# Latin letters only: these are letters in every version of Unicode.
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
MARK = r"[!-/:-@\[-`{-~\n]"


def cut_texts(texts: pa.StringArray) -> pa.ListArray:
    """The chunks of each text; joined, they are the text. No text may hold ``CUT``."""
    cut = pc.replace_substring(texts, " ", f"{CUT} ")
    # A run of white space is cut only before its last space, if a visible character follows.
    runs = pc.match_substring_regex(texts, f" ([{BLANK}]|$)")
    if runs.true_count:
        cut = pc.replace_with_mask(cut, runs, pc.replace_substring_regex(
            texts.filter(runs), f" [^{BLANK}]", f"{CUT}\\0"))
    return pc.split_pattern(
        pc.replace_substring_regex(cut, f"({LETTER})({MARK})", f"\\1{CUT}\\2"), CUT)


class ChunkTable:
    """Encodes columns of text; ``limit`` bounds the number of chunks kept."""

    def __init__(self, path: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.limit = limit
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _add(self, chunks: np.ndarray) -> None:
        # Letters alone are a single piece, which the model can take without splitting it first.
        single = pc.match_substring_regex(pa.array(chunks, pa.string()), f"^ ?{LETTER}+$") \
            .to_numpy(zero_copy_only=False)
        others = iter(self._encode_strings(chunks[~single].tolist()))
        written = CUT.join(chunks[single]).encode().decode("latin-1").translate(self.symbols)
        pieces = iter(written.split(self.symbols[0]))
        merge = self.tokenizer.model.tokenize
        for chunk, whole in zip(chunks.tolist(), single.tolist()):
            self.known[chunk] = len(self.known)
            self.ids.extend([t.id for t in merge(next(pieces))] if whole else next(others))
            self.ends.append(len(self.ids))

    def _forget(self) -> None:
        """Frequent chunks come early, so the older half stays."""
        kept = self.limit // 2
        self.known = dict(islice(self.known.items(), kept))
        del self.ends[kept + 1:]
        del self.ids[self.ends[kept]:]

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        whole = pc.match_substring(texts, CUT)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        chunks = cut_texts(pc.if_else(whole, "", texts))
        coded = chunks.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        new = places < 0
        places[new] = len(self.known) + np.arange(new.sum())
        if new.any():
            self._add(different[new])
        table = pa.LargeListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))
        found = table.take(pa.array(places[coded.indices.to_numpy()]))
        ids, edges = found.values.to_numpy(), found.offsets.to_numpy()[chunks.offsets.to_numpy()]
        if len(self.known) > self.limit:
            self._forget()
        out = [ids[a:b] for a, b in zip(edges, edges[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            out[i] = np.array(self._encode_strings([texts[i].as_py()])[0], np.uint32)
        return out
