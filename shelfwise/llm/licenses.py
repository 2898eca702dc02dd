"""Find license texts in documents by patience alignment.

Words that occur once in a passage and once in a license template anchor the two to each
other.  The longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way.  The share of the template's words that end up aligned is its
coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.tables import load

#: Coverage from which a template counts as found.
LEAST_COVERAGE = 0.8

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published"
        " by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this"
        " list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above"
        " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
        " materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
              " promote products derived from this software without specific prior written permission.")

#: The notices by which works are commonly put under a license, and the terms of short licenses.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "GPL-3.0 notice": _GNU.format("program", "General Public License", "3"),
    "GPL-2.0 notice": _GNU.format("program", "General Public License", "2"),
    "AGPL-3.0 notice": _GNU.format("program", "Affero General Public License", "3"),
    "LGPL-3.0 notice": _GNU.format("library", "Lesser General Public License", "3"),
    "LGPL-2.1 notice": _GNU.format("library", "Lesser General Public License", "2.1"),
    "BSD-2-Clause text": _BSD,
    "BSD-3-Clause text": _BSD + _BSD_NAMES,
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
                " is hereby granted, provided that the above copyright notice and this permission notice appear in"
                " all copies.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
                " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
                " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
                " furnished to do so, subject to the following conditions: The above copyright notice and this"
                " permission notice shall be included in all copies or substantial portions of the Software.",
}
#: What tells a short notice apart, at its end: name and version, which allow no other word between them.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "GPL-2.0": "GNU General Public License, version 2",
    "MIT": "MIT License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "BSD-2-Clause": "BSD 2-Clause License",
}
#: Other ways to write the notices: what leads to a name, and the names.
_OTHER_FORMS = {
    "Subject to the terms of the": {"MPL-2.0": "Mozilla Public License, v. 2.0"},
    "Released under the": {"BSD-2-Clause": "2-Clause BSD License", "BSD-3-Clause": "3-Clause BSD License"},
    "Licensed under the": {
        "GPL-2.0": "GNU General Public License v2.0",
        "GPL-3.0": "GNU General Public License v3.0",
        "AGPL-3.0": "GNU Affero General Public License v3.0",
        "LGPL-2.1": "GNU Lesser General Public License v2.1",
        "LGPL-3.0": "GNU Lesser General Public License v3.0",
    },
    "Licensed under a": {
        "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
        "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    },
}
#: SPDX identifiers; those of the GNU licenses also say whether later versions are allowed.
_IDENTIFIERS = [*NAMES, "ISC", *(f"{name}-{later}" for name in NAMES if "GPL" in name for later in ("only", "or-later"))]
for _lead, _names in _OTHER_FORMS.items():
    TEMPLATES |= {f"{license} other form": f"{_lead} {name}" for license, name in _names.items()}
    NAMES |= {f"{license} other form": name for license, name in _names.items()}
_TAGS = {f"{license} identifier": f"SPDX-License-Identifier: {license}" for license in _IDENTIFIERS}
TEMPLATES |= _TAGS
NAMES |= _TAGS
_WORD = re.compile(r"\w+(?:[.\-]\w+)*")
FOUND = "doc_id long, license string, coverage double, start_char long, end_char long"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before[i] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [value], [i]
    chain, at = [], last[-1] if last else -1
    while at >= 0:
        chain.append(at)
        at = before[at]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of aligned words, in order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place]
        kept = [anchors[i] for i in rising([j for _, j in anchors])]
        pairs += kept
        for (i, j), (k, m) in zip([(a - 1, c - 1), *kept], [*kept, (b, d)] if kept else []):
            gaps.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def passages(text: list[str], template: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of a text, at most three templates long, that hold enough of the template's words.

    They overlap by two templates, so a copy of the template lies whole in one of them.
    """
    known, size = set(template), len(template)
    at = [i for i, w in enumerate(text) if w in known]
    done = -1
    for i in at:
        if i <= done:
            continue
        end = i + 3 * size
        held = at[bisect_left(at, i):bisect_left(at, end)]
        if len({text[k] for k in held}) >= LEAST_COVERAGE * len(known) * 0.9:
            yield i, min(end, len(text))
            done = i + size


def notices(text: list[str], template: list[str], name: list[str]) -> Iterator[tuple[int, int, int]]:
    """Aligned words, first and last place of every short notice, which ends in ``name``; "version" may be missing."""
    lead = template[:len(template) - len(name)]
    forms = [name, [w for w in name if w != "version"]]
    done = 0
    for i in (i for i, w in enumerate(text) if w == name[0]):
        form = next((f for f in forms if text[i:i + len(f)] == f), None)
        if form:
            low = max(done, i - 2 * len(lead))
            pairs = align(text[low:i], lead)
            done = i + len(form)
            yield len(pairs) + len(form), low + pairs[0][0] if pairs else i, done - 1


def copies(text: list[str], template: list[str]) -> Iterator[tuple[int, int, int]]:
    """Aligned words, first and last place of every copy of a template."""
    # A stretch can hold several copies, so what lies before and after a copy is searched as well.
    rest = list(passages(text, template))
    while rest:
        low, high = rest.pop()
        pairs = align(text[low:high], template)
        if len(pairs) >= LEAST_COVERAGE * len(template):
            first, last = low + pairs[0][0], low + pairs[-1][0]
            yield len(pairs), first, last
            rest += [(low, first), (last + 1, high)]


def find_licenses(text: str | None, templates: dict[str, list[str]]) -> dict[str, tuple[float, int, int]]:
    """Templates found in a text, with their coverage and the characters where the best copy lies."""
    lower = (text or "").lower()
    spans = None
    found: list[tuple[str, int, float, int, int]] = []
    present = set(_WORD.findall(lower))
    for name, template in templates.items():
        wanted = set(template)
        if not wanted or len(wanted & present) < LEAST_COVERAGE * len(wanted) * 0.9:
            continue
        if spans is None:
            spans = [m.span() for m in _WORD.finditer(lower)]
            words = [lower[a:b] for a, b in spans]
        short = words_of(NAMES.get(name, ""))
        own = short and template[-len(short):] == short
        for aligned, first, last in notices(words, template, short) if own else copies(words, template):
            if aligned >= LEAST_COVERAGE * len(template):
                found.append((name, aligned, aligned / len(template), spans[first][0], spans[last][1]))
    # Notices differ in a word or two, so each stretch of text goes to the template that fits it best.
    best: dict[str, tuple[float, int, int]] = {}
    starts, ends = [], []  # of the stretches given away, which don't overlap, in order
    for name, _, coverage, a, b in sorted(set(found), key=lambda x: (-x[2], -x[1], x[4] - x[3], x[0], x[3])):
        at = bisect_left(ends, a + 1)
        if at == len(starts) or b <= starts[at]:
            starts.insert(at, a)
            ends.insert(at, b)
            best.setdefault(name, (coverage, a, b))
    return best


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License templates found in ``docs`` (doc_id, text).

    Returns one row per document row and template: doc_id, license, coverage (share of the
    template's words aligned), and the characters where the best copy begins and ends.
    Words are compared in lower case without punctuation.  Whole texts are searched.  A null
    or empty text has no license, rows that repeat an id are each searched, and other columns
    are ignored.  No rows give no rows.
    """
    known = {name: words_of(text) for name, text in (templates or TEMPLATES).items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, name, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for name, found in find_licenses(text.as_py(), known).items()]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                      names=["doc_id", "license", "coverage", "start_char", "end_char"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices and texts in all documents."""
    return scan_licenses(load(spark, tables, "documents"))
