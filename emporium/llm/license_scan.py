"""Finding licence notices and texts by patience alignment.

Words that occur once in both a passage and a template are anchors.  The
longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way.  The share of the template's words that are
matched is its coverage.  What tells a licence from others, its name and version,
must be matched in one piece.  Only passages in which enough of a template's words
stand close together are aligned; fewer could not reach the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.words import bound_batches, words

#: Notices and texts to look for, by licence; what stands in brackets must be there without a gap.
TEMPLATES = {
    "MIT": [
        "Released under the [MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0].",
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the [GNU General Public License, version 2].",
        "This program is free software; you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published "
        "by the Free Software Foundation; either [version 2] of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the [GNU General Public License, version 3].",
        "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published "
        "by the Free Software Foundation, either [version 3] of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": ["This library is licensed under the [GNU Lesser General Public License, version 2.1]."],
    "LGPL-3.0": ["This library is licensed under the [GNU Lesser General Public License, version 3]."],
    "AGPL-3.0": ["This work is licensed under the [GNU Affero General Public License, version 3]."],
    "MPL-2.0": [
        "Licensed under the [Mozilla Public License, Version 2.0].",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ],
    "EPL-2.0": ["Licensed under the [Eclipse Public License 2.0]."],
    "CC-BY-4.0": ["Licensed under [CC BY 4.0].", "This work is licensed under a [Creative Commons Attribution 4.0] International License."],
    "CC-BY-SA-4.0": ["Licensed under [CC BY-SA 4.0].", "This work is licensed under a [Creative Commons Attribution-ShareAlike 4.0] International License."],
    "CC-BY-NC-4.0": ["Licensed under [CC BY-NC 4.0].", "This work is licensed under a [Creative Commons Attribution-NonCommercial 4.0] International License."],
    "CC-BY-ND-4.0": ["Licensed under [CC BY-ND 4.0].", "This work is licensed under a [Creative Commons Attribution-NoDerivatives 4.0] International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under [CC BY-NC-SA 4.0].", "This work is licensed under a [Creative Commons Attribution-NonCommercial-ShareAlike 4.0] International License."],
    "CC0-1.0": ["Released under [CC0 1.0]."],
    "BSD": [
        "Released under the [BSD License].",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Released under the [ISC License].",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
COVERAGE = 0.8


def plain_words(column: pa.Array) -> Iterator:
    """Words in lower case, parted by white space and ASCII punctuation."""
    return words(column, fold_case=True, punctuation=True)


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching positions of two lists of words, in order."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        anchors = increasing([(k, place[w]) for k, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in place])
        if anchors:
            out += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(out)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by first value, whose second values rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, value) in enumerate(pairs):
        at = bisect_left(tops, value)
        tops[at : at + 1] = [value]
        before.append(ends[at - 1] if at else -1)
        ends[at : at + 1] = [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _templates() -> list[tuple[str, list[int], list[range]]]:
    """For each text its licence, words and the runs of words that tell it apart."""
    out = []
    for name, texts in TEMPLATES.items():
        for text in texts:
            parts = re.split(r"[][]", text)
            (found,) = plain_words(pa.array(parts))
            runs = [range(int(a), int(b)) for a, b in zip(found.first[1:-1:2], found.first[2::2])]
            out.append((name, found.hashes.tolist(), runs))
    return out


def in_one_piece(match: list[tuple[int, int]], runs: list[range]) -> bool:
    """Whether ``match`` has all words of each run, one after another."""
    place = {b: a for a, b in match}
    return all(place.get(run[0], -1) >= 0 and [place.get(k) for k in run] == list(range(place[run[0]], place[run[0]] + len(run))) for run in runs)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates = _templates()
    vocabulary = np.sort(np.array(list({w for _, template, _ in templates for w in template}), np.uint64))
    member = np.array([np.isin(vocabulary, np.array(template, np.uint64)) for _, template, _ in templates])
    for batch in batches:
        ids, rows = batch.column("doc_id").to_pylist(), []
        for some in plain_words(batch.column("text")):
            code = np.minimum(np.searchsorted(vocabulary, some.hashes), len(vocabulary) - 1)
            places = np.flatnonzero(vocabulary[code] == some.hashes)  # words of any template
            text = np.searchsorted(some.first, places, "right") - 1
            best: dict[tuple[int, str], tuple] = {}
            for (name, template, runs), has in zip(templates, member):
                at, owner = places[has[code[places]]], text[has[code[places]]]
                needed, width = -(-len(template) * 4 // 5), len(template) * 3 // 2
                # where so many of its words lie within one and a half times its length
                last = np.arange(len(at)) + needed - 1
                close = np.flatnonzero(last < len(at))
                close = close[(at[last[close]] - at[close] < width) & (owner[last[close]] == owner[close])]
                done = -1
                for k in close.tolist():
                    if at[k] <= done:
                        continue
                    doc = int(owner[k])
                    start, end = int(at[k]), int(min(at[k] + 2 * width, some.first[doc + 1]))
                    match = aligned(some.hashes[start:end].tolist(), template)
                    coverage = len(match) / len(template)
                    if coverage >= COVERAGE and in_one_piece(match, runs):
                        done = start + match[-1][0]
                        row = (coverage, -(start + match[0][0] - int(some.first[doc])), match[-1][0] - match[0][0] + 1)
                        best[doc, name] = max(best.get((doc, name), row), row)
            rows += [(ids[some.row + doc], name, coverage, -first, length) for (doc, name), (coverage, first, length) in sorted(best.items())]
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "first_word", "n_words"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each row's text names or contains.

    Columns: ``doc_id``, ``license``, ``coverage`` (share of the template's
    words, 0.8 at least), ``first_word`` and ``n_words`` (the matched passage,
    in words of letters, digits and non-ASCII characters).  Each licence is
    given once a row, by its best passage.  Texts that are null or hold none
    give no row.  Rows that repeat an id are scanned on their own.
    """
    bound_batches(docs.sparkSession)
    plain = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return plain.mapInArrow(_scanned, "doc_id long, license string, coverage double, first_word long, n_words long")
