"""Finding licence phrases and licence notices in documents.

All phrases and notices go into one generalised suffix automaton over words.
A document is streamed through it once: after each word the automaton holds
the longest run of words ending there that occurs in any template. Phrases
are read off that run; long runs that cannot grow are chained, in template
order, into spans that cover a notice even where words were changed.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.texts import id_and_bytes, slices

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
#: Usual wordings of licence notices.
NOTICES = {
    "agpl-3.0": "licensed under the gnu affero general public license version 3",
    "apache-2.0": "licensed under the apache license version 2.0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-4.0": "licensed under cc by 4.0",
    "cc-by-nc-4.0": "licensed under cc by nc 4.0",
    "cc-by-sa-4.0": "licensed under cc by sa 4.0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "lgpl": "licensed under the gnu lesser general public license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license version 2.0",
    "proprietary": "all rights reserved no part of this publication may be reproduced",
}
#: A run of this many words is long enough to count towards a notice.
LONG_MATCH = 3
#: Words of a document that may lie between two matches of one span.
LARGEST_GAP = 8
#: Share of a notice's words that a span must cover.
COVERED = 0.8
#: Letters a-z (upper case folded), digits and non-ASCII bytes make words; all else parts them.
WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256))
RESULT = (
    "doc_id long, n_words long, phrases array<struct<label: string, first_word: long>>, "
    "notices array<struct<label: string, first_word: long, end_word: long, covered: double>>"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TemplateAutomaton:
    """Suffix automaton of several word sequences; state 0 is the empty run."""

    def __init__(self, templates: list[list[bytes]]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(templates):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].append((number, end))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]].extend(self.ends[state])

    def _add(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s run and ``word`` that holds no longer run."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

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


class LicenceScanner:
    """Streams word lists through the automaton of all phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        self.labels = [*phrases, *notices]
        self.templates = [words_of(text.encode()) for text in [*phrases.values(), *notices.values()]]
        self.automaton = TemplateAutomaton(self.templates)
        self.n_phrases = len(phrases)
        # A phrase ends at a state if it is a suffix of the state's run: all of them lie on the way to the root.
        self.phrases_at: list[list[tuple[int, int]]] = []
        for state in range(len(self.automaton.next)):
            found, at = set(), state
            while at > 0:
                found |= {x for x in self.automaton.ends[at] if x[0] < self.n_phrases and x[1] == len(self.templates[x[0]]) == self.automaton.length[at]}
                at = self.automaton.link[at]
            self.phrases_at.append(sorted(found))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Places of phrases, and the best span of each notice that is covered."""
        moves, link, lengths, phrases_at = self.automaton.next, self.automaton.link, self.automaton.length, self.phrases_at
        places, matches, state, run = [], [], 0, 0
        for end, word in enumerate(words):
            following = moves[state].get(word)
            if following is None:
                if run >= LONG_MATCH:
                    matches.append((end - run, run, state))
                while following is None and state:
                    state = link[state]
                    run = lengths[state]
                    following = moves[state].get(word)
                if following is None:
                    continue
            state, run = following, run + 1
            for phrase, size in phrases_at[state]:
                if run >= size:
                    places.append((self.labels[phrase], end + 1 - size))
        if run >= LONG_MATCH:
            matches.append((len(words) - run, run, state))
        return places, self._chain(matches)

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        open_spans: dict[int, tuple[int, int, int, int]] = {}
        best: dict[int, tuple[float, int, int]] = defaultdict(lambda: (0.0, 0, 0))
        for first, run, state in matches:
            for notice, end in self.automaton.ends[state]:
                if notice < self.n_phrases or end < run:
                    continue
                start, last, reached, covered = open_spans.get(notice, (first, first, 0, 0))
                if first - last > LARGEST_GAP or end <= reached:
                    start, reached, covered = first, 0, 0
                covered += end - max(reached, end - run)
                open_spans[notice] = start, first + run, end, covered
                best[notice] = max(best[notice], (covered / len(self.templates[notice]), -start, first + run))
        return [(self.labels[n], -start, end, share) for n, (share, start, end) in sorted(best.items()) if share >= COVERED]


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document its word count, every place of a phrase and the covered notices.

    Words count from 0 and ``end_word`` lies behind a span. Null and empty
    texts have no words and no finds. Every input row gives one row.
    """

    def scan(batches):
        scanner = LicenceScanner(phrases, notices)
        for ids, texts in slices(batches):
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                words = words_of(text)
                places, spans = scanner.scan(words)
                rows.append((doc_id, len(words), places, spans))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)], names)

    names = ["doc_id", "n_words", "phrases", "notices"]
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
    span = pa.struct([*place, ("end_word", pa.int64()), ("covered", pa.float64())])
    types = [pa.int64(), pa.int64(), pa.list_(place), pa.list_(span)]
    return id_and_bytes(docs).mapInArrow(scan, RESULT)
