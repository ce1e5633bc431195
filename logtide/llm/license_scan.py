"""Licence notices in texts by Dice coefficient over word bigrams.

Texts and templates are reduced to lower-cased words.  Bigrams that occur in a
template mark the places worth a look.  A stretch of text is compared with a
template only if their sizes allow the wanted coefficient at all, and the best
stretches that do not overlap are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence ids and the notices that are put above or below a work.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)
#: Licences by id and the names that short notices call them.
NAMES = (
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("MIT", "MIT License"),
    ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"), ("LGPL-3.0", "LGPLv3"), ("AGPL-3.0", "AGPLv3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("Apache-1.1", "Apache License, Version 1.1"), ("GPL-1.0", "GNU General Public License, version 1"),
    ("LGPL-2.0", "GNU Library General Public License, version 2"), ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"), ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"), ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    *(
        (f"CC-{code}-{version}", f"Creative Commons {words} {version} {scope} License")
        for code, words in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    ),
)
CC_NAMES = tuple((name, words) for name, words in NAMES if name.startswith("CC-"))
#: Ids in tagged source files, without the ones that NAMES spells out.
TAGS = ("0BSD", "CC0-1.0", "Unlicense", "Zlib", "WTFPL")
#: Headings of full licence texts.
TITLES = (
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
)
#: The header of programs under the GNU licences, by the licence's name and version.
GNU_HEADER = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_NAMES = " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
TEMPLATES += (
    *((name, f"under the {words}") for name, words in NAMES if not name.startswith("CC-")),
    *((name, f"under a {words}") for name, words in CC_NAMES),
    *((name, words.rsplit(" ", 2)[0]) for name, words in CC_NAMES),
    *((name, words.removeprefix("Creative Commons ").rsplit(" ", 2)[0]) for name, words in CC_NAMES),
    *((name, f"under {name.replace('-', ' ')}") for name, _ in CC_NAMES),
    *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys([*TAGS, *(name for name, _ in NAMES)])),
    *TITLES,
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    *((name, f"This work is licensed under {'a' if name.startswith('CC') else 'the'} {words}.") for name, words in NAMES),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in ("BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("BSD-2-Clause", BSD_START),
    ("BSD-3-Clause", BSD_START + BSD_NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
)
#: Words that, like version numbers, make another licence of a similar notice: names and restrictions.
DECIDING = frozenset(
    b"apache mit isc gnu bsd mozilla eclipse boost creative cc lesser library affero"
    b" gpl lgpl agpl gplv2 gplv3 lgplv3 agplv3 mpl epl noncommercial commercial sharealike alike noderivatives noderivs derivatives derivs nc sa nd neither endorse".split()
)
#: ASCII letters and digits, lower-cased; other ASCII characters part words.
#: Words that some notices write apart.
JOINED = ((b" non commercial ", b" noncommercial "), (b" share alike ", b" sharealike "), (b" no derivatives ", b" noderivatives "), (b" no derivs ", b" noderivatives "))
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def word_pairs(text: str | None) -> list[tuple[bytes, bytes]]:
    """Neighbouring words of the normalised text."""
    raw = (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
    if any(first in raw for first in (b"non ", b"no ", b"share ")):
        raw = b" " + b" ".join(raw.split()) + b" "
        for apart, joined in JOINED:
            raw = raw.replace(apart, joined)
    words = raw.split()
    return list(zip(words, words[1:]))


def terms(pairs: list[tuple[bytes, bytes]]) -> set[bytes]:
    """Version numbers, without zeros, and deciding words."""
    words = {word for pair in pairs for word in pair}
    return {word for word in words if word in DECIDING or (word.isdigit() and word.strip(b"0"))}


class TemplateMatcher:
    """Finds stretches of text that resemble a template."""

    def __init__(self, templates: list[tuple[str, str]], dice: float):
        self.dice = dice
        self.names = [name for name, _ in templates]
        self.pairs = [Counter(word_pairs(text)) for _, text in templates]
        self.terms = [terms(list(own)) for own in self.pairs]
        self.sizes = [sum(own.values()) for own in self.pairs]
        self.holders: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        for i, own in enumerate(self.pairs):
            for pair in own:
                self.holders[pair].append(i)

    def find(self, pairs: list[tuple[bytes, bytes]]) -> list[tuple[int, int, str, float]]:
        """``(first word, end word, licence, coefficient)`` in order, without overlaps."""
        holders, places = self.holders, defaultdict(list)
        for at in [i for i, pair in enumerate(pairs) if pair in holders]:
            for template in holders[pairs[at]]:
                places[template].append(at)
        ratio = self.dice / (2 - self.dice)
        found = []
        for template, own in places.items():
            size = self.sizes[template]
            # fewer common bigrams, or a longer stretch, cannot reach the coefficient
            if len(own) >= ratio * size:
                found += self._stretches(pairs, own, template, size / ratio)
        chosen: list[tuple[int, int, str, float]] = []
        end_of = -1
        for group in _overlapping(sorted(found)):
            for score, _, start, end, name in sorted(((s, e - a, a, e, n) for a, e, n, s in group), reverse=True):
                if all(end <= a or start >= e for a, e, _, _ in chosen if e > end_of):
                    chosen.append((start, end, name, score))
            end_of = max(e for _, e, _, _ in group)
        return sorted(chosen)

    def _stretches(self, pairs: list, own: list[int], template: int, longest: float) -> Iterator[tuple[int, int, str, float]]:
        wanted, size = self.pairs[template], self.sizes[template]
        for i, start in enumerate(own):
            common, seen, best = 0, Counter(), (0.0, 0)
            for at in own[i:]:
                length = at - start + 1
                if length > longest:
                    break
                seen[pairs[at]] += 1
                common += seen[pairs[at]] <= wanted[pairs[at]]
                score = 2 * common / (size + length)
                # a number right after the stretch is part of its version
                after = pairs[at + 1 : at + 2] if pairs[at][1].isdigit() and pairs[at + 1 : at + 2] and pairs[at + 1][1].isdigit() else []
                if score >= self.dice and (score, at) > best and terms(pairs[start : at + 1] + after) == self.terms[template]:
                    best = (score, at)
            if best[0] >= self.dice:
                yield start, best[1] + 2, self.names[template], best[0]


def _overlapping(found: list[tuple[int, int, str, float]]) -> Iterator[list[tuple[int, int, str, float]]]:
    group: list[tuple[int, int, str, float]] = []
    end = 0
    for span in found:
        if group and span[0] >= end:
            yield group
            group = []
        group.append(span)
        end = max(end, span[1])
    if group:
        yield group


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """Every licence notice in every text.

    Returns ``doc_id, license, dice, first_word, end_word`` with one row per
    notice; words are counted in the normalised text from 0, the end exclusive.
    A notice has the version numbers and deciding words of its template.
    Of overlapping notices the most similar one counts, then the longest.  Null
    and empty texts, and templates with fewer than two words, match nothing.
    Other columns are ignored.
    """
    known = [t for t in templates or TEMPLATES if word_pairs(t[1])]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TemplateMatcher(known, dice)
        for batch in batches:
            rows = [
                (doc_id, name, score, start, end)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for start, end, name, score in matcher.find(word_pairs(text.as_py()))
            ]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "dice", "first_word", "end_word"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(scanned, "doc_id long, license string, dice double, first_word long, end_word long")
