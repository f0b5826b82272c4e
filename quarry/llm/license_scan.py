"""Licence texts and notices inside documents, found with a suffix automaton.

All templates go into one generalised suffix automaton over words. A document streams
through it once; at every word the automaton knows the longest template passage that ends
there. Long passages of one template that follow each other are chained into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from quarry.llm.tables import map_rows

#: Words of a text once A-Z are in lower case: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases that name a licence outright.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices and opening clauses of common licences.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer"""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class SuffixAutomaton:
    """Every passage of the added word sequences, one state for passages that end alike."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.where: list[tuple[int, int] | None] = [None]  # a sequence and the position of the last word
        self.whole: dict[int, list[tuple[int, int]]] = {}  # sequences that end here whole, with their length
        self.sequences = 0

    def _state(self, length: int, where: tuple[int, int] | None) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        self.where.append(where)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state reached from ``p`` by ``word``, cut so that its longest passage extends p's."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.where[q])
        self.next[copy], self.link[copy] = dict(self.next[q]), self.link[q]
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list[bytes]) -> int:
        last = 0
        for i, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, p = self._state(self.length[last] + 1, (self.sequences, i)), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            self.link[new] = self._split(p, word) if p >= 0 else 0
            last = new
        self.whole.setdefault(last, []).append((self.sequences, len(words)))
        self.sequences += 1
        return self.sequences - 1

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(position, state, length)`` of the longest passage ending at each word that has one."""
        state, length = 0, 0
        steps, root = self.next, self.next[0]
        for i, word in enumerate(words):
            if word in steps[state]:
                length += 1
            elif word in root:
                while word not in steps[state]:
                    state = self.link[state]
                length = self.length[state] + 1
            else:
                state = length = 0
                continue
            state = steps[state][word]
            yield i, state, length

    def finish(self) -> dict[int, list[tuple[int, int]]]:
        """For each state, the whole sequences that can end where its passages end."""
        ends: dict[int, list[tuple[int, int]]] = {}
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if own := self.whole.get(s, []) + ends.get(self.link[s], []):
                ends[s] = own
        return ends


def build_automaton(phrases: dict[str, str], templates: list[tuple[str, str]]) -> tuple[SuffixAutomaton, list[tuple[str, int]]]:
    """The automaton, and label and number of words of each sequence; phrases come first."""
    automaton, sizes = SuffixAutomaton(), []
    for label, text in [*phrases.items(), *templates]:
        words = words_of(text)
        automaton.add(words)
        sizes.append((label, len(words)))
    return automaton, sizes


SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
score double, spans array<struct<label: string, start: long, end: long, covered: long>>"""


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    least: int = 4,
    gap: int = 6,
    enough: int = 8,
) -> DataFrame:
    """Licence phrases and template spans of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    ``phrases``. A span chains passages of at least ``least`` words of one template, at
    most ``gap`` words apart and in the template's order; a template counts as found when a
    span covers ``enough`` of its words, or all of a shorter one. ``score`` is the largest
    share of that, 1 where a phrase stands. ``spans`` lists found spans by word position,
    end excluded. Null and empty texts have no words and score 0.
    """

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        automaton, sizes = build_automaton(phrases, templates)
        ends, named = automaton.finish(), len(phrases)
        for doc_id, text in rows:
            words = words_of(text)
            starts: list[int] = []
            base: set[str] = set()
            chains: dict[int, list[list[int]]] = {}  # by template: start, end, covered, template position
            for i, state, length in automaton.matches(words):
                for k, size in ends.get(state, ()):
                    if k < named and size <= length:
                        starts.append(i - size + 1)
                        base.add(sizes[k][0])
                if length < least:
                    continue
                k, position = automaton.where[state]
                own = chains.setdefault(k, [])
                begin = i - length + 1
                if own and begin <= own[-1][1] + gap and position > own[-1][3]:
                    last = own[-1]
                    last[2] += i + 1 - max(begin, last[1])
                    last[1], last[3] = i + 1, position
                else:
                    own.append([begin, i + 1, length, position])
            score, spans = float(bool(starts)), []
            for k, own in chains.items():
                label, size = sizes[k]
                for begin, end, covered, _ in own if k >= named else ():
                    share = min(1.0, covered / min(enough, size))
                    score = max(score, share)
                    if share == 1.0:
                        spans.append({"label": label, "start": begin, "end": end, "covered": covered})
            labels = base | {s["label"] for s in spans}
            first, last = (min(starts), max(starts)) if starts else (None, None)
            yield doc_id, len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans

    return map_rows(docs.select("doc_id", "text"), scan, SCHEMA)
