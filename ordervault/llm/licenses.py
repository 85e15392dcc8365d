"""License texts in documents: winnowed fingerprints, then banded alignment.

Each template's word 3-grams are winnowed, and the fingerprints form an
inverted index from hash to template and place. A document's words are looked
up in it; hits of one template on nearby diagonals propose a region, and a
banded alignment of template and region in words reports how much of the
template is there and where. The templates are a fixed, small table, so every
task holds the index, and documents are scanned in place without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents
from ordervault.llm.words import Words, gram_hashes, hash_spans, split_words, text_slices, whole_grams

#: What the short licenses consist of, and the standard notices that apply the long ones. Words between asterisks must
#: be there one after another, as they tell licenses apart that share the rest.
_GPL_NOTICE = ("is free software: you can redistribute it and/or modify it under the terms of the *GNU {0}General Public License* as "
               "published by the Free Software Foundation, either *version {1}* of the License, or (at your option) any later version")
_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
              "conditions are met")
_BSD_CONDITIONS = (_BSD_GRANT + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_TEXTS = {
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   'Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in compliance with the License.'),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons *Attribution 4.0* International License.",),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons *Attribution-ShareAlike 4.0* International License.",),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons *Attribution-NonCommercial 4.0* International License.",),
    "GPL-2.0": (_GPL_NOTICE.format("", 2), "This work is licensed under the *GNU General Public License, version 2*.", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (_GPL_NOTICE.format("", 3), "This work is licensed under the *GNU General Public License, version 3*.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "LGPL-2.1": (_GPL_NOTICE.format("Lesser ", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": (_GPL_NOTICE.format("Lesser ", 3), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "AGPL-3.0": (_GPL_NOTICE.format("Affero ", 3), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
            "so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-2-Clause": (_BSD_CONDITIONS,),
    "BSD-3-Clause": (_BSD_GRANT, _BSD_CONDITIONS + " 3. *Neither the name of* the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
}
#: What licenses are called in short notices such as "Released under the MIT License.", with or without a version.
_NAMES = {
    "Apache": ("Apache License",), "BSD": ("BSD License", "BSD"), "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"), "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "MPL": ("Mozilla Public License", "MPL"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
} | {
    f"{short}-{version}": tuple(name.format(v) for v in {version, version.removesuffix(".0")} for name in (
        f"GNU {kind}General Public License, version {{}}", f"GNU {kind}General Public License v{{}}", f"GNU {kind}General Public License {{}}",
        f"GNU {short} v{{}}", f"GNU {short}v{{}}", f"{short}v{{}}", f"{short} v{{}}", f"{short} {{}}", f"{short} version {{}}"))
    for short, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
}


def _short_forms(license: str) -> tuple[str, ...]:
    """Notices that name a license; other words may stand before a name that ends in "License", but not before an abbreviation."""
    verbs = ("released", "licensed", "distributed", "available", "published", "provided", "modify it")
    forms = [form.format(verb, name) for name in _NAMES[license] for verb in verbs for form in (
        ("{} under the *{}*",) if "License" in name else ("*{} under {}*", "*{} under the {}*", "*{} under the terms of the {}*"))]
    return (*forms, f"*SPDX-License-Identifier: {license}*", f"SPDX-License-Identifier: *OR {license}*", f"SPDX-License-Identifier: *AND {license}*")


#: The forms in which each license appears.
TEMPLATES = {license: _TEXTS.get(license, ()) + _short_forms(license) for license in _NAMES}
#: Words in a fingerprint, and fingerprints of which the smallest is kept.
GRAM, WINNOW = 3, 2
#: Templates with no more fingerprints than this keep all of them.
SHORT = 12
#: Part of a template's words that must be there, and how far an alignment may stray from its diagonal.
COVERAGE, BAND = 0.8, 8

#: Bytes of letters and digits, those of other scripts included, in lower case.
_PLAIN = np.array([b >= 128 or chr(b) in "abcdefghijklmnopqrstuvwxyz0123456789" for b in range(256)])
_LICENCE, _LICENSE = split_words(pa.array(["licence license"], pa.large_string())).hash

_SCHEMA = "doc_id long, license string, start long, end long, matched long, coverage double"


def plain_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Runs of letters and digits, so that punctuation and comment signs don't matter.

    With them come the number of the word, as divided by white space, that each
    lies in, and every text's first such word.
    """
    words = split_words(texts, lower=True)
    inside = np.zeros(len(words.data) + 2, bool)
    inside[1:-1] = _PLAIN[words.data]
    fresh = np.zeros(len(words.data) + 1, bool)
    fresh[words.start] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    lies_in = np.searchsorted(words.start, start, side="right") - 1
    hashes = hash_spans(words.data, start, end)
    hashes[hashes == _LICENCE] = _LICENSE
    return Words(words.data, start, end, np.searchsorted(lies_in, words.first), hashes), lies_in, words.first


def _hashes(text: str) -> np.ndarray:
    return plain_words(pa.array([text], pa.large_string()))[0].hash


class Template(NamedTuple):
    license: str
    words: np.ndarray
    names: list[np.ndarray]  #: runs of words that must be there as they are


def read_templates(templates: dict[str, tuple[str, ...]]) -> list[Template]:
    """Every form of every license, one after another."""
    return [Template(license, _hashes(text), [_hashes(name) for name in text.split("*")[1::2]]) for license, texts in templates.items() for text in texts]


def inverted_index(templates: list[Template]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted fingerprint hashes with the template's number and the place of each; short templates keep all."""
    rows = []
    for number, template in enumerate(templates):
        grams = gram_hashes(template.words, GRAM)
        view = sliding_window_view(grams, WINNOW if len(grams) > SHORT else 1)
        rows += [(int(grams[i]), number, int(i)) for i in np.unique(view.argmin(axis=1) + np.arange(len(view)))]
    rows.sort()
    return np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


def _place(name: np.ndarray, words: np.ndarray) -> int:
    """Where a run of words begins in others, or -1."""
    at = np.flatnonzero(words[: max(0, len(words) - len(name) + 1)] == name[0])
    return next((int(i) for i in at if np.array_equal(words[i : i + len(name)], name)), -1)


def align(template: np.ndarray, words: np.ndarray, band: int = BAND) -> list[int]:
    """Places in ``words`` that match the template in order, by the longest common subsequence in a band."""
    n, m = len(template), len(words)
    best = np.zeros((n + 1, m + 1), np.int32)
    for i in range(1, n + 1):
        for j in range(max(1, i - band), min(m, i + 2 * band) + 1):
            best[i, j] = best[i - 1, j - 1] + 1 if template[i - 1] == words[j - 1] else max(best[i - 1, j], best[i, j - 1])
    i, j = divmod(int(best.argmax()), m + 1)
    places = []
    while i and j and best[i, j]:
        if template[i - 1] == words[j - 1]:
            places.append(j - 1)
            i, j = i - 1, j - 1
        elif best[i - 1, j] >= best[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return places[::-1]


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Find license templates in documents.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored,
    and A-Z count as a-z. Returns a row per occurrence: ``doc_id, license``,
    ``start`` and ``end`` of the matched words (end exclusive), the number of
    template words ``matched`` and their share, ``coverage``. Each license has
    several templates; words between asterisks must be there as they are. A name
    or text that several templates match is given to the one with most words.
    Template words are runs of letters and digits. Null and empty texts hold
    none; rows without an id are scanned too. An empty table gives an empty
    result. Templates have at least GRAM words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = read_templates(templates)
        hashes, owner, place = inverted_index(forms)
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                words, lies_in, first = plain_words(texts)
                grams = gram_hashes(words.hash, GRAM)
                low = np.searchsorted(hashes, grams, "left")
                count = np.where(whole_grams(words, GRAM), np.searchsorted(hashes, grams, "right") - low, 0)
                at = np.repeat(np.flatnonzero(count), count[count > 0])
                entry = np.repeat(low[count > 0], count[count > 0]) + np.arange(len(at)) - np.repeat(np.cumsum(count[count > 0]) - count[count > 0], count[count > 0])
                text = np.searchsorted(words.first, at, side="right") - 1
                begin = np.maximum(at - place[entry], words.first[text])  # where the template would begin
                found, last = [], {}
                for t, number, start in sorted(set(zip(text.tolist(), owner[entry].tolist(), begin.tolist(), strict=True))):
                    if start - last.get((t, number), -BAND) <= BAND // 2:
                        continue  # the band of the last alignment reaches this far
                    last[t, number] = start
                    form, left = forms[number], max(int(words.first[t]), start - BAND // 2)
                    region = words.hash[left : min(int(words.first[t + 1]), start + len(form.words) + BAND)]
                    names = [_place(name, region) for name in form.names]
                    if -1 in names:
                        continue
                    places = align(form.words, region)
                    if len(places) >= coverage * len(form.words) and all(n in places for n in names):
                        name_start, name_end = (left + names[0], left + names[-1] + len(form.names[-1])) if names else (left + places[0], left + places[-1] + 1)
                        found.append((len(places), len(places) / len(form.words), t, int(lies_in[left + places[0]] - first[t]),
                                      int(lies_in[left + places[-1]] + 1 - first[t]), form.license, name_start, name_end))
                kept: dict[int, list[tuple]] = {}
                for hit in sorted(found, key=lambda h: (-h[0], -h[1], h[2:])):
                    if all(hit[7] <= other[6] or hit[6] >= other[7] for other in kept.get(hit[2], [])):
                        kept.setdefault(hit[2], []).append(hit)
                hits = sorted((h for some in kept.values() for h in some), key=lambda h: h[2:5])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)).take(pa.array([h[2] for h in hits], pa.int64())), pa.array([h[5] for h in hits], pa.string()),
                     *(pa.array([h[i] for h in hits], pa.int64()) for i in (3, 4, 0)), pa.array([h[1] for h in hits], pa.float64())],
                    [c.split()[0] for c in _SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _SCHEMA)


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in the whole document table."""
    return scan_licenses(documents(spark, sf_dir))
