"""Find license notices by patience alignment with templates.

Words that occur once in both the text and the template are anchors. The
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way. The share of template words aligned is the coverage, so
edited and cut notices are found too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import add_column, read_table, whole_texts
from bandwatch.llm.words import PUNCTUATION, split_words

#: Public license notices, by SPDX name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
    "GPL": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
}
COVERAGE = 0.8

NOTICES = "array<struct<license: string, coverage: double, start: int, end: int>>"


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of (text, template) pairs that rises in both places."""
    tops, tails, back = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        back[pair] = tails[pile - 1] if pile else None
        tops[pile : pile + 1], tails[pile : pile + 1] = [pair[1]], [pair]
    out, at = [], tails[-1] if tails else None
    while at is not None:
        out.append(at)
        at = back[at]
    return out[::-1]


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Pairs of equal words in both sequences, rising in both."""
    out, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = _longest_increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        out += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        if anchors:
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


class _Scanner:
    """Templates as word hashes, tried where a text has enough of their words."""

    def __init__(self, templates: Mapping[str, str], coverage: float):
        self.coverage, self.names = coverage, list(templates)
        words = split_words(whole_texts(pa.array(list(templates.values()), pa.string())), PUNCTUATION, fold=True)
        self.templates = [words.hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        self.vocabulary = np.unique(words.hashes)
        self.member = np.array([np.isin(self.vocabulary, np.array(t, np.uint64)) for t in self.templates])

    def notices(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words = split_words(texts, PUNCTUATION, fold=True)
        if not len(words.hashes) or not len(self.vocabulary):
            return out
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        for name, template, member in zip(self.names, self.templates, self.member):
            if not template:
                continue
            sums = np.concatenate([[0], np.cumsum(known & member[at])])
            reach, need = len(template) + len(template) // 2, int(np.ceil(self.coverage * len(template)))
            far = np.minimum(np.arange(len(at)) + reach, np.repeat(words.first[1:], words.counts))
            likely = np.flatnonzero((sums[far] - sums[:-1] >= need) & known & member[at])
            owner, free = np.searchsorted(words.first, likely, "right") - 1, 0
            for low, doc in zip(likely.tolist(), owner.tolist()):
                if low < free:
                    continue
                pairs = align(words.hashes[low : far[low]].tolist(), template)
                # a notice that begins later is found from its own first word
                if len(pairs) >= need and pairs[0][0] == 0:
                    free = low + pairs[-1][0] + 1
                    body = texts[doc].as_py().encode()
                    start, end = int(words.start[low] - words.offsets[doc]), int(words.end[free - 1] - words.offsets[doc])
                    begin = len(body[:start].decode())
                    out[doc].append({"license": name, "coverage": len(pairs) / len(template), "start": begin, "end": begin + len(body[start:end].decode())})
        return [sorted(found, key=lambda n: (n["start"], n["license"])) for found in out]


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE, text: str = "text", into: str = "notices") -> DataFrame:
    """``docs`` with an array column ``into`` of the license notices in each
    text: name, coverage of the template and span (code points, end exclusive).

    A notice counts from ``coverage`` of its template's words, A-Z read as a-z.
    Every repetition is listed. Null and wordless texts have none. Templates
    are a short list from the caller and go to every task.
    """

    def start():
        scanner = _Scanner(templates, coverage)
        return lambda batch: scanner.notices(whole_texts(batch.column(text)))

    return add_column(docs, into, NOTICES, start, text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The best covered license notice of every document, and all notices."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    best = F.when(F.size("notices") > 0, F.try_element_at(F.array_sort(F.transform("notices", lambda n: F.struct((-n.coverage).alias("rank"), n.license.alias("license")))), F.lit(1)))
    return found.select("doc_id", best.license.alias("license"), (-best["rank"]).alias("coverage"), F.size("notices").cast("long").alias("n_notices"), "notices")
