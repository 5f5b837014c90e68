"""Licence notices in text, found through a generalised suffix automaton.

The automaton holds every run of words of every template. Streaming a text
through it gives, at each word, the longest run ending there that some template
contains (matching statistics). Long runs that follow each other in the text
and in a template are chained, and the share of the template that a chain
covers is its score. Short runs count only where they continue a chain. Names of
licences are too short for that and count where they stand as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sparklytics.llm.text_map import map_texts

# Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Short names of licences, each enough for its label.
NAMES = {
    "apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0",
                   "Apache 2.0 License", "Apache Software License 2.0"),
    "mit": ("MIT License", "MIT Licence", "MIT licensed", "License: MIT", "Identifier: MIT"),
    "bsd": ("BSD License", "BSD Licence", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause",
            "2-Clause BSD", "3-Clause BSD"),
    "gpl": ("GNU GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GPL License"),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0",
                "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"),
    "isc": ("ISC License", "ISC Licence", "License: ISC", "Identifier: ISC"),
    "cc0": ("CC0", "CC0-1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
}
# Notices by which files commonly state their licence, and the main parts of licences.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a "
        "copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
        "ANY KIND, either express or implied",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without "
        "restriction",
        "The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation",
        "Everyone is permitted to copy and distribute verbatim copies of this license document, "
        "but changing it is not allowed",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
    ),
}
SHORTEST_RUN = 3
LARGEST_GAP = 10
SMALLEST_SHARE = 0.8

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128
                 else 32 for c in range(256))


def license_words(text: str) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


class SuffixAutomaton:
    """All runs of words of several templates, with the places where each ends."""

    def __init__(self, templates: Sequence[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(templates):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((number, position + 1))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the run of ``state`` and ``word``, cut off from longer runs."""
        target, length = self.next[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        short = self._add(length, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def longest_runs(self, words: Sequence[bytes]):
        """Each run that no longer run extends: its end in ``words``, length and state."""
        edges, links, lengths, known = self.next, self.link, self.length, self.next[0]
        state = length = 0
        after = -1
        for i, word in enumerate(words):
            if word not in known:
                continue
            if i != after:
                if length:
                    yield after, length, state
                state = length = 0
            elif word not in edges[state]:
                yield after, length, state
                while word not in edges[state]:
                    state = links[state]
                length = lengths[state]
            state, length, after = edges[state][word], length + 1, i + 1
        if length:
            yield after, length, state


class LicenseScanner:
    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]],
                 names: Mapping[str, Sequence[str]], shortest_run: int, largest_gap: int):
        self.names = [(label, b" " + b" ".join(license_words(name)) + b" ")
                      for label, listed in names.items() for name in listed]
        self.phrases = [(license_words(p), label) for p, label in phrases.items()]
        listed = [(label, license_words(t)) for label, texts in templates.items() for t in texts]
        self.labels, self.sizes = [x[0] for x in listed], [len(x[1]) for x in listed]
        self.automaton = SuffixAutomaton([x[1] for x in listed])
        self.shortest_run, self.largest_gap = shortest_run, largest_gap

    def phrase_places(self, words: list[bytes]) -> list[tuple[int, str]]:
        joined, places = b" " + b" ".join(words) + b" ", []
        for phrase, label in self.phrases:
            wanted, at = b" " + b" ".join(phrase) + b" ", -1
            counted = position = 0
            while (at := joined.find(wanted, at + 1)) >= 0:
                position += joined.count(b" ", counted, at)
                counted = at
                places.append((position, label))
        return places

    def shares(self, words: list[bytes]) -> dict[str, float]:
        """For each label, the largest share of one of its templates that a chain covers."""
        joined = b" " + b" ".join(words) + b" "
        best = {label: 1.0 for label, name in self.names if name in joined}
        # Chains of long runs, and chains that short runs continue as well.
        long: dict[int, tuple[int, int, int]] = {}
        mixed: dict[int, tuple[int, int, int]] = {}
        latest = -self.largest_gap - 1
        for end, length, state in self.automaton.longest_runs(words):
            is_long = length >= self.shortest_run
            if not is_long and end - length - latest > self.largest_gap:
                continue
            for template, stop in self.automaton.ends[state]:
                for chains in (long, mixed) if is_long else (mixed,):
                    at, to, covered = chains.get(template, (0, 0, 0))
                    gap, begin = end - length - at, stop - length
                    if covered and 0 <= gap <= self.largest_gap and begin >= to:
                        covered += length
                    elif is_long:
                        covered = length
                    else:
                        continue
                    chains[template] = end, stop, covered
                    latest = end
                    label = self.labels[template]
                    best[label] = max(best.get(label, 0.0), covered / self.sizes[template])
        return best


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  names: Mapping[str, Sequence[str]] = NAMES,
                  shortest_run: int = SHORTEST_RUN, largest_gap: int = LARGEST_GAP,
                  smallest_share: float = SMALLEST_SHARE) -> DataFrame:
    """One row per input row with the licences that its text names.

    ``n_words``; ``n_base`` (places of the phrases) with ``first_word`` and
    ``last_word`` (smallest and largest start, null without one);
    ``base_labels`` of the phrases; ``labels``, which adds those of names and of
    templates covered to at least ``smallest_share``; ``score``, the largest share. Null
    texts count as empty.
    """
    def make():
        scanner = LicenseScanner(phrases, templates, names, shortest_run, largest_gap)

        def describe(text: str) -> tuple:
            words = license_words(text)
            places = scanner.phrase_places(words)
            shares = scanner.shares(words)
            base = {label for _, label in places}
            starts = [start for start, _ in places]
            found = base | {label for label, share in shares.items() if share >= smallest_share}
            return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(found)),
                    min(1.0, max(shares.values(), default=0.0)))
        return describe

    return map_texts(docs, text_col, [id_col], make, "n_words long, n_base long, "
                     "first_word long, last_word long, base_labels string, labels string, "
                     "score double")
