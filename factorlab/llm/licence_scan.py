"""Find licence phrases and notices in texts with one suffix automaton over all templates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorlab.llm.batches import slices, utf8, words_of

#: Phrases whose every place is reported.
PHRASES = (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license"))

#: Notices that may be quoted in part or with changes.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License."""),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer."""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
)

#: A match counts towards a notice from so many words on (or its whole length); matches of one notice may stand so
#: many words apart; and they must cover this share of the notice.
LEAST_WORDS, MOST_GAP, LEAST_COVER = 4, 12, 0.8

@dataclass
class Match:
    """Words ``start`` to ``end`` (exclusive) of a text, equal to the words of a template that end at ``at``."""

    start: int
    end: int
    at: int


class Automaton:
    """A generalised suffix automaton: its paths from the root are all runs of words of all templates."""

    def __init__(self, templates: list[list[bytes]]):
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, where its words end in each template that holds them (the first such place).
        self.ends: list[dict[int, int]] = [{}]
        for t, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, self.word_ids.setdefault(word, len(self.word_ids)))
                self.ends[last].setdefault(t, at)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up = self.ends[self.link[state]]
            for t, at in self.ends[state].items():
                up[t] = min(at, up.get(t, at))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the words of ``state`` and ``word``; parts it from longer ones if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[bytes]):
        """Stream a text: for each word that ends a match, its number, the longest match's length and state."""
        get = self.word_ids.get
        ids = np.fromiter((get(w, -1) for w in words), "i4", len(words))
        known = np.flatnonzero(ids >= 0)
        state = length = 0
        before = -2
        following, link, lengths = self.next, self.link, self.length
        for at, word in zip(known.tolist(), ids[known].tolist()):
            if at != before + 1:
                state = length = 0
            before = at
            while word not in following[state]:
                state = link[state]
                length = lengths[state]
            state = following[state][word]
            length += 1
            yield at, length, state


class Scanner:
    """Phrases and notices in texts, from one pass through the automaton."""

    def __init__(self, phrases=PHRASES, notices=NOTICES):
        self.phrases = [(label, words_of(text.encode())) for label, text in phrases]
        self.notices = [(label, words_of(text.encode())) for label, text in notices]
        self.automaton = Automaton([w for _, w in self.phrases + self.notices])
        # The phrases that end where a state's words end: those on its way to the root.
        self.ending: list[list[tuple[str, int]]] = [[] for _ in self.automaton.next]
        for label, words in self.phrases:
            state = 0
            for w in words:
                state = self.automaton.next[state][self.automaton.word_ids[w]]
            self.ending[state].append((label, len(words)))
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = self.ending[state] + self.ending[self.automaton.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Places (label, start, end) of phrases and covered spans (label, start, end, share) of notices."""
        places, matches, open_, before = [], {}, {}, -2
        for at, length, state in self.automaton.statistics(words):
            places += [(label, at + 1 - n, at + 1) for label, n in self.ending[state] if n <= length]
            if open_ or length >= LEAST_WORDS:
                now = self._longest(length, state)
                self._keep(matches, before, open_, now if at == before + 1 else {})
                open_ = now
            before = at
        self._keep(matches, before, open_, {})
        spans = [span for t, found in matches.items() for span in self._chains(t, found)]
        return places, sorted(spans, key=lambda s: (s[1], s[2], s[0]))

    def _longest(self, length: int, state: int) -> dict[int, tuple[int, int]]:
        """For each notice, its longest match that ends here, and where that ends in the notice."""
        found: dict[int, tuple[int, int]] = {}
        while length >= LEAST_WORDS:
            for t, end in self.automaton.ends[state].items():
                if t >= len(self.phrases):
                    found.setdefault(t, (length, end))
            state = self.automaton.link[state]
            length = self.automaton.length[state]
        return found

    @staticmethod
    def _keep(matches: dict[int, list[Match]], at: int, ended: dict, now: dict) -> None:
        """File the matches up to word ``at`` that the next word does not continue."""
        for t, (length, end) in ended.items():
            if now.get(t, (0,))[0] != length + 1:
                matches.setdefault(t, []).append(Match(at + 1 - length, at + 1, end))

    def _chains(self, template: int, found: list[Match]):
        """Join matches that follow one another in the text and in the notice; yield those that cover enough.

        Each match extends the earlier chain with which it covers most of the notice, or starts anew if it covers as
        much alone.  A chain that covers enough is only extended by the very next match, so that copies stay apart.
        """
        label, words = self.notices[template - len(self.phrases)]
        least = LEAST_COVER * len(words)
        covers, before = [], []
        for j, m in enumerate(found):
            covered, last = m.end - m.start, None
            for i in range(j - 1, -1, -1):
                if m.start - found[i].end > MOST_GAP:
                    break
                if m.at > found[i].at and (i == j - 1 or covers[i] < least):
                    joined = covers[i] + min(m.end - m.start, m.at - found[i].at)
                    if joined > covered:
                        covered, last = joined, i
            covers.append(covered)
            before.append(last)
        used = set()
        for j in sorted((j for j, c in enumerate(covers) if c >= least), key=lambda j: -covers[j]):
            chain, at = [], j
            while at is not None and at not in used:
                chain.append(at)
                at = before[at]
            if not chain:
                continue
            # Without the matches that a better chain took, the first one left counts in full.
            first = found[chain[-1]]
            covered = covers[j] - covers[chain[-1]] + first.end - first.start
            if covered >= least:
                used.update(chain)
                yield label, first.start, found[j].end, covered / len(words)


def find_licences(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Licence phrases and notices in the whole texts of ``docs`` (doc_id, text).

    Returns, one row per input row, doc_id, n_words, ``places`` (label, start, end) of every phrase,
    ``notices`` (label, start, end, cover) of notices of which at least 80 % stands there, and ``score``, the
    largest share of a phrase or notice found; starts and ends count words from 0, ends exclusive.  Null
    and empty texts have no words and score 0; other columns are not read.
    """
    place = [("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(pa.struct(place))),
                        ("notices", pa.list_(pa.struct([*place, ("cover", pa.float64())]))), ("score", pa.float64())])

    def run(batches):
        scanner = Scanner(phrases, notices)
        for batch in slices(batches):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch)):
                words = words_of(text)
                places, spans = scanner.scan(words)
                out.append({"doc_id": doc_id, "n_words": len(words),
                            "places": [dict(zip(("label", "start", "end"), p)) for p in places],
                            "notices": [dict(zip(("label", "start", "end", "cover"), s)) for s in spans],
                            "score": 1.0 if places else max((s[3] for s in spans), default=0.0)})
            yield pa.RecordBatch.from_pylist(out, schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<label: string, start: int, end: int>>, "
             "notices array<struct<label: string, start: int, end: int, cover: double>>, score double")
