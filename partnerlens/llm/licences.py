"""Licence notices in texts, by a passage classifier that a template comparison confirms.

A logistic regression over hashed word n-grams judges every passage around a
word of licence vocabulary, at several lengths, and each short line that
holds one. It learns each licence family from notices in varied wording and
surroundings, and the class "unknown" from ordinary sentences about licences
and permissions, from notices without their naming words and from passages of
the corpus that resemble no notice. A predicted family counts if the passage
also holds most word pairs of one of its notices, or if a short line is
little more than the licence's title. Passages run over the line breaks of a
paragraph, so hard-wrapped notices are found like those on one line. SPDX
tags name their licences and need no classifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.rows import map_rows

#: Titles of licences, by family.
TITLES = {
    "apache": ["Apache License"],
    "mit": ["MIT License"],
    "bsd": ["BSD License", "BSD-style License"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL License"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL License"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL License"],
    "mpl": ["Mozilla Public License", "MPL License"],
    "creative-commons": ["Creative Commons Attribution License", "Creative Commons License", "CC BY", "CC BY-SA", "CC BY-NC"],
    "cc0": ["CC0 Universal"],
    "epl": ["Eclipse Public License", "EPL License"],
    "isc": ["ISC License"],
    "unlicense": ["Unlicense"],
}
#: How texts say that a licence applies to them.
PHRASES = ["Licensed under the {}", "Licensed under {}", "Released under the {}", "Licensed under the terms of the {}"]
#: Sentences of standard notices, by family.
SENTENCES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "creative-commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}
#: Notices that may stand anywhere in a text.
NOTICES = {family: [phrase.format(title) for title in titles for phrase in PHRASES] + SENTENCES[family]
           for family, titles in TITLES.items()}
#: Ordinary sentences with licence vocabulary; a naming word takes the place in brackets.
ORDINARY = [
    "The {} group lost its fishing license after the storm.",
    "A driving licence was released to the {} driver under the new rules.",
    "She renewed her licence at the {} office on Monday.",
    "The council licensed the bar under the {} bridge for one more year.",
    "He asked {} for permission to leave early.",
    "Under the {} roof nobody needs a license to sing.",
    "The minister released the {} report and waived the licence fee.",
    "Students of {} were granted permission to use the hall.",
    "Our lawyers compared the {} license with three others.",
    "The {} pilots keep their licence in the cockpit.",
    "A television licence costs more than the {} ticket.",
    "The doctor was licensed under the old {} law.",
    "They redistribute food to {} families every week.",
    "The shop is licensed to sell wine, says {}.",
    "The hall was licensed under the {} management for weddings.",
    "Cafes licensed under the {} tower close at ten.",
    "Dogs released under the {} fence need no permission.",
    "A nurse licensed under {} rules may work there.",
    "Without a {} licence the truck may not enter the city.",
    "The film was released under the {} label and its makers hold a licence to shoot.",
]
FAMILIES = (*NOTICES, "unknown")
#: Words that name a family; a notice without them is unknown.
NAMES = {"apache", "mit", "bsd", "gnu", "lesser", "mozilla", "cc", "creative", "commons", "by", "nc", "sa",
         "affero", "cc0", "eclipse", "isc", "unlicense", "unencumbered", "gpl", "lgpl", "agpl", "mpl", "epl"}
#: Every notice has one of these, so other passages need no classifier.
VOCABULARY = re.compile(r"licen[cs]e|redistribut|permission|unencumbered|waived|cc0|\b(?:[al]?gpl|[em]pl|cc)\b", re.IGNORECASE)
SPDX = re.compile(
    r"(?i:SPDX-License-Identifier:)[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)")
#: Licence names in an SPDX expression; exceptions after WITH are none.
SPDX_NAME = re.compile(r"(?<![\w.+:-])(?!(?:AND|OR|WITH)\b)(?<!WITH )[A-Za-z][A-Za-z0-9.+-]*")
HASHED = 1 << 12
#: Most passages of the corpus that a fit gathers as unknown.
FIT_ROWS = 2000
#: Least chance that a passage is a notice at all, and that it is one of a family; passages that name two licences share it.
CHANCE, SHARED = 0.6, 0.05
#: Share of a notice's word pairs that a passage must hold, and of a title's and a short line's words that both have.
MATCH = 0.6
#: Words on each side of a licence word that make up its passages, longest first.
REACHES = (28, 10, 4)
#: Most words of a line that may be a title.
TITLE_WORDS = 10
#: Most words on each side of a match that its notice takes from the same lines.
AROUND = 8
_WORD = re.compile(r"[^\W_]+")
_BLANK = re.compile(r"\n[^\S\n]*(?=\n)")


def words_of(text: str) -> list[str]:
    """Words of a paragraph in lower case, numbers left out and "licence" spelt "license"."""
    return [word.replace("licence", "license") for word in _WORD.findall(text.lower()) if not word.isdigit()]


def n_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, and hashed pairs of neighbouring words, in order."""
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    one, two = (np.array([xxhash.xxh32_intdigest(run) % HASHED for run in runs], np.int64) for runs in (words, pairs))
    return one, two


def distinct_grams(words: list[str]) -> np.ndarray:
    """Hashed words and word pairs, each once."""
    return np.unique(np.concatenate(n_grams(words)))


class Classifier(NamedTuple):
    """Weights by n-gram and family, biases, and the temperature that calibrates chances."""

    weights: np.ndarray
    biases: np.ndarray
    temperature: float

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Chance of each of ``FAMILIES`` for a paragraph."""
        logits = (self.weights[grams].sum(axis=0) / np.sqrt(max(1, len(grams))) + self.biases) / self.temperature
        powers = np.exp(logits - logits.max())
        return powers / powers.sum()


def examples(passages: list[np.ndarray], seed: int = 5) -> list[tuple[np.ndarray, int]]:
    """N-grams and class of notices in varied wording and surroundings and, as unknown, of ordinary sentences and ``passages``."""
    random = np.random.default_rng(seed)
    unknown = len(NOTICES)
    ordinary = [words_of(text.format(name)) for text in ORDINARY for name in ["", *sorted(NAMES)]]
    found = [(grams, unknown) for grams in passages] + [(distinct_grams(words), unknown) for words in ordinary]
    around = [distinct_grams([word for word in words_of(text.format("")) if not VOCABULARY.search(word)]) for text in ORDINARY]
    around += passages
    for family, (name, notices) in enumerate(NOTICES.items()):
        given = [words_of(notice) for notice in [*TITLES[name], *(f"License: {title}" for title in TITLES[name]), *notices]]
        for words in given:
            if NAMES & set(words):
                found += [(distinct_grams([w for w in words if w not in NAMES]), unknown)] * 2
            for k in range(max(12, 240 // len(given))):
                kept = [word for word in words if word in NAMES or random.random() > 0.1 * (k % 3)]
                grams = distinct_grams(kept)
                for _ in range(k % 4):
                    grams = np.union1d(grams, around[random.integers(len(around))])
                found.append((grams, family))
    return [(grams, family) for grams, family in found if len(grams)]


def fit(passages: list[np.ndarray], steps: int = 200) -> Classifier:
    """A classifier with the n-grams of ``passages`` as further unknown examples; every fifth example calibrates it."""
    given = examples(passages)
    rows = np.zeros((len(given), HASHED), np.float32)
    for row, (grams, _) in zip(rows, given):
        row[grams] = 1 / np.sqrt(len(grams))
    wanted = np.eye(len(FAMILIES), dtype=np.float32)[[family for _, family in given]]
    share = 1 / np.maximum(1, wanted.sum(axis=0))
    share[-1] *= 3
    kept = np.arange(len(given)) % 5 == 0
    held, truth, balance = rows[kept], wanted[kept], (wanted @ share)[~kept, None]
    rows, wanted = rows[~kept], wanted[~kept]
    weights, biases = np.zeros((HASHED, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)

    def chances(logits: np.ndarray) -> np.ndarray:
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    for _ in range(steps):
        slope = (chances(rows @ weights + biases) - wanted) * balance
        weights -= 2 * (rows.T @ slope + 1e-4 * weights)
        biases -= 0.2 * slope.sum(axis=0)
    logits = held @ weights + biases
    losses = {t: -np.log(np.maximum((chances(logits / t) * truth).sum(axis=1), 1e-9)).mean()
              for t in (0.1, 0.2, 0.3, 0.5, 0.7, 1, 1.5, 2, 3)}
    return Classifier(weights, biases, min(losses, key=losses.get))


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


#: Distinct word pairs, naming words and longest stretch, in words, of each family's notices.
TEMPLATES = {family: [(frozenset(_pairs(words)), NAMES & set(words), len(words) + len(words) // 4 + 5)
                      for words in map(words_of, notices)] for family, notices in NOTICES.items()}


def match(words: list[str], pairs: frozenset[tuple[str, str]], names: set[str], length: int) -> tuple[int, int] | None:
    """First and last word of the stretch with most of a notice's word pairs, if it has enough of them and all naming words."""
    places = [(k, pair) for k, pair in enumerate(_pairs(words)) if pair in pairs]
    best = None
    for at, (first, _) in enumerate(places):
        inside = [(k, pair) for k, pair in places[at:at + length] if k - first < length]
        held, last = len({pair for _, pair in inside}), inside[-1][0] + 1
        if held >= MATCH * len(pairs) and names <= set(words[first:last + 1]) and (not best or held > best[0]):
            best = held, first, last
    return best and best[1:]


def is_title(line: list[str], family: str) -> bool:
    """Whether a line says little more than the title of one of a family's licences."""
    said = set(line) | {"license"}
    for title in TITLES[family]:
        wanted = set(words_of(title)) | {"license"}
        if NAMES & wanted <= said and len(said & wanted) >= MATCH * len(said | wanted):
            return True
    return False


def spdx_family(name: str) -> str:
    """Family of an SPDX licence name; the name itself in lower case if it belongs to none of ``NOTICES``."""
    name = name.lower().rstrip("+.")
    if name.startswith("cc-"):
        return "creative-commons"
    stem = name.split("-")[0]
    return stem if stem in NOTICES else name


def _confirmed(words: list[re.Match], lines: list[int], classifier: Classifier) -> Iterator[tuple[int, int, str]]:
    """First word, last word and family of each notice in a paragraph's ``words``, which stand in ``lines``."""
    said = [word[0].lower().replace("licence", "license") for word in words]
    one, two = n_grams(said)
    told: dict[str, range] = {}

    def families(first: int, end: int) -> list[str]:
        *chances, unknown = classifier.chances(np.unique(np.concatenate([one[first:end], two[first:end - 1]])))
        return [family for family, chance in zip(NOTICES, chances) if chance >= SHARED] if unknown <= 1 - CHANCE else []

    for place, word in enumerate(said):
        if not VOCABULARY.search(word):
            continue
        first, end = bisect_left(lines, lines[place]), bisect_right(lines, lines[place])
        for family in families(first, end) if end - first <= TITLE_WORDS else ():
            if is_title(said[first:end], family):
                yield first, end - 1, family
        for reach in REACHES:
            first, end = max(0, place - reach), min(len(said), place + reach + 1)
            for family in families(first, end):
                # A passage inside the last notice of its family tells nothing new.
                if place in told.get(family, ()):
                    continue
                found = [span for template in TEMPLATES[family] if (span := match(said[first:end], *template))]
                for low, high in found:
                    yield first + low, first + high, family
                if found:
                    told[family] = range(first + min(found)[0], first + max(high for _, high in found) + 1)


def notices_in(text: str, classifier: Classifier) -> list[tuple[int, int, str]]:
    """``(start, end, family)`` of each licence notice in a text, sorted; those of one family do not overlap."""
    found = []
    for tag in SPDX.finditer(text):
        found += [(tag.start(), tag.end(), spdx_family(name)) for name in SPDX_NAME.findall(tag[1])]
    at = 0
    for end in [*(m.start() for m in _BLANK.finditer(text)), len(text)]:
        paragraph, begin = text[at:end], at
        at = end
        if not VOCABULARY.search(paragraph):
            continue
        words = [m for m in _WORD.finditer(paragraph) if not m[0].isdigit()]
        breaks = [m.start() for m in re.finditer("\n", paragraph)]
        lines = [bisect_left(breaks, word.start()) for word in words]
        for first, last, family in _confirmed(words, lines, classifier):
            low, high = bisect_left(lines, lines[first]), bisect_right(lines, lines[last]) - 1
            start = words[first - AROUND].start() if first - low > AROUND else ([-1] + breaks)[lines[first]] + 1
            stop = words[last + AROUND].end() if high - last > AROUND else (breaks + [len(paragraph)])[lines[last]]
            found.append((begin + start, begin + stop, family))
    kept: dict[str, list[tuple[int, int, str]]] = {}
    for start, end, family in sorted(found):
        own = kept.setdefault(family, [])
        if own and start < own[-1][1]:
            start, end = own[-1][0], max(end, own.pop()[1])
        own.append((start, end, family))
    return sorted(span for own in kept.values() for span in own)


def _resembles_notice(words: list[str]) -> bool:
    return any(match(words, *template) for templates in TEMPLATES.values() for template in templates) or any(
        is_title(words, family) for family in TITLES)


def unknown_passages(text: str, place: int) -> Iterator[np.ndarray]:
    """N-grams of two passages of a text that resemble no notice: one near word ``place``, one around a licence word."""
    words, reach = words_of(text), REACHES[1]
    if not words:
        return
    licensed = [k for k, word in enumerate(words) if VOCABULARY.search(word)]
    for at in [place % len(words), *(licensed[place % len(licensed):][:1] if licensed else ())]:
        passage = words[max(0, at - reach):at + reach + 1]
        if not _resembles_notice(passage):
            yield distinct_grams(passage)


def find_licences(docs: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """``doc_id, families, notices`` for every row of ``docs`` (``doc_id``, ``text``).

    ``notices`` lists ``family:start:end`` of each licence notice, in code
    points, end exclusive, and ``families`` the distinct families in order of
    name; both are comma-joined and empty without a notice or for a NULL text.
    A notice takes whole lines, but of long lines only the words around it.
    The classifier is fitted on the driver with the n-grams of at most
    ``most`` short passages of the corpus as further unknown examples. They
    come from documents of low hash of the id, about four for each one
    wanted, so that all tasks together send little to the driver.
    """
    share = 4 * (most + 100) / max(1, docs.count())
    low = F.xxhash64("doc_id") < int(2 ** 64 * share) - 2 ** 63 if share < 1 else F.lit(True)

    def passages(rows: Iterator[tuple]) -> Iterable[tuple]:
        for order, text in rows:
            for grams in unknown_passages(text, order % (1 << 31)):
                yield order, grams.astype("<i8").tobytes()

    sample = map_rows(docs.where(low & F.col("text").isNotNull()).select(F.xxhash64("doc_id"), "text"), passages,
                      {"order": "long", "grams": "binary"}).orderBy("order", "grams").limit(most)
    classifier = fit([np.frombuffer(row.grams, "<i8") for row in sample.select("grams").collect()])

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            found = notices_in(text, classifier) if VOCABULARY.search(text or "") else []
            yield (doc_id, ",".join(sorted({family for _, _, family in found})),
                   ",".join(f"{family}:{start}:{end}" for start, end, family in found))

    return map_rows(docs.select("doc_id", "text"), scan, {"doc_id": "long", "families": "string", "notices": "string"})
