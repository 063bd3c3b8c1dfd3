"""License notices in documents, recognised by how well a known notice compresses them.

The words around each word that license notices use are candidates, whatever lines they stand
on; comment marks aren't words.  Each candidate is compressed with zstandard, once plainly and
once for each template that can fit, with the template as raw dictionary.  The more bytes a
template saves, the more of its wording the candidate has, so templates that save nothing are left
out, and of those that match the same words the one that saves most wins.  Compression is blind to
small words that matter, such as a version number, so templates are confirmed word by word.  That
also gives the places of all notices in the candidate.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

# The usual notices and opening sentences, by license. Headings count only where they have their line to themselves.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License.",
    "MIT": "Released under the MIT License.",
    "MIT heading": "MIT License",
    "MIT heading with article": "The MIT License",
    "MIT heading with short name": "The MIT License (MIT)",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GPL-2.0 header": GNU_HEADER.format("General Public License", "2"),
    "GPL-2.0 header without later versions": "This program is free software; you can redistribute it and/or modify it "
    "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "GPL-3.0 header": GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.0 header": GNU_HEADER.format("Library General Public License", "2"),
    "LGPL-2.1 header": GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0 header": GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0 header": GNU_HEADER.format("Affero General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "ISC heading": "ISC License",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0 short name": "GPLv2", "GPL-3.0 short name": "GPLv3", "LGPL-3.0 short name": "LGPLv3", "AGPL-3.0 short name": "AGPLv3",
    "Apache-2.0 as a choice": "or the Apache License, Version 2.0",
}
# Names that stand after a label, as in "SPDX-License-Identifier: MIT", and short names of licenses with their versions.
LABELLED = (
    "Apache-2.0 MIT BSD-2-Clause BSD-3-Clause ISC EPL-2.0 MPL-2.0 Unlicense GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only "
    "GPL-3.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0 AGPL-3.0-only "
    "AGPL-3.0-or-later CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0"
).split()
TEMPLATES |= {f"{name} {label}": f"{label}: {name}" for name in LABELLED for label in ("SPDX-License-Identifier", "License")}
CREATIVE_COMMONS = "BY BY-SA BY-NC BY-ND BY-NC-SA BY-NC-ND".split()
TEMPLATES |= {f"CC-{kind}-{version} short name": f"CC {kind} {version}" for kind in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0")}

# Words of which every template has one.
CUE = re.compile(r"licen[sc]e|permission|permitted|public\W+domain|\bCC\W+BY|\bA?L?GPLv\d", re.IGNORECASE)

# Bytes that a template must save to be compared word by word, as a share of what it saves of its own text.
LEAST_SAVED = 0.1

# Words that may be missing or changed, as a share of the template's.
MOST_DIFFERENT = 0.25

WORD = re.compile(r"\w[\w.-]*\w|\w")
# Words of which none may differ: they tell one license from the next.
TELLING = re.compile(r"\d|^(?:by|nc|nd|sa|by-.*|cc.*|gnu|lesser|library|affero|apache|mit|mozilla|eclipse|isc|redistribution|unlicense|spdx.*)$")

FOUND = "array<struct<license:string,start:int,end:int,saved:double,differences:array<string>>>"


class Wording:
    """One template: its words, and a compressor that knows them."""

    def __init__(self, name: str, text: str):
        self.license, self.heading = name.split()[0], " heading" in name
        self.words = WORD.findall(text.lower())
        self.limit = int(MOST_DIFFERENT * len(self.words))
        self.reach = len(self.words) + self.limit
        self.distinct = frozenset(self.words)
        self.telling = frozenset(w for w in self.words if TELLING.search(w))
        self.places: dict[str, list[int]] = {}
        self.told = [0]  # telling words among the first n
        for i, word in enumerate(self.words):
            self.places.setdefault(word, []).append(i)
            self.told.append(self.told[-1] + (word in self.telling))
        known = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.plain, self.primed = zstandard.ZstdCompressor(level=3), zstandard.ZstdCompressor(level=3, dict_data=known)
        self.least = LEAST_SAVED * self.saved(self.words)[0]

    def saved(self, words: list[str]) -> tuple[int, float]:
        """Bytes by which the template makes the words smaller, and their share."""
        data = " ".join(words).encode()
        alone = len(self.plain.compress(data))
        less = alone - len(self.primed.compress(data))
        return less, less / alone

    def can_fit(self, around: set[str]) -> bool:
        """Whether enough of the template's words, and all telling ones, are there in any order."""
        return self.telling <= around and len(self.distinct - around) <= self.limit

    def missing(self, start: int, end: int, errors: int) -> tuple[str, ...] | None:
        """The differences if these words of the template are missing; None if they may not be."""
        if self.told[end] > self.told[start] or errors + end - start > self.limit:
            return None
        return tuple("-" + w for w in self.words[start:end])

    def places_in(self, words: list[str]) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """(first word, end, differences) wherever the words have the template's wording, within the limit.

        ``states`` holds, by the number of template words read, the start with the fewest differences.
        """
        states: dict[int, tuple[int, tuple[str, ...]]] = {}
        for i, word in enumerate(words):
            following = {}
            if states and not TELLING.search(word):
                following = {k: (start, (*seen, "+" + word)) for k, (start, seen) in states.items() if len(seen) < self.limit}
            for j in self.places.get(word, ()):
                ways = [(i, skipped)] if (skipped := self.missing(0, j, 0)) is not None else []
                for k, (start, seen) in states.items():
                    if k <= j and (skipped := self.missing(k, j, len(seen))) is not None:
                        ways.append((start, seen + skipped))
                if not ways:
                    continue
                start, seen = min(ways, key=lambda way: len(way[1]))
                if j + 1 not in following or len(seen) <= len(following[j + 1][1]):
                    following[j + 1] = start, seen
                if (rest := self.missing(j + 1, len(self.words), len(seen))) is not None:
                    yield start, i + 1, seen + rest
            states = following


class Templates:
    """The wordings that texts are searched for."""

    def __init__(self, templates: dict[str, str]):
        self.wordings = [Wording(name, text) for name, text in templates.items()]
        self.reach = max(w.reach for w in self.wordings)

    def find(self, text: str) -> list[dict]:
        """All notices of a text in order; where several templates match the same words, the one that saves most."""
        cues = [m.start() for m in CUE.finditer(text)]
        if not cues:
            return []
        places = [m.span() for m in WORD.finditer(text)]
        words = [text[start:end].lower() for start, end in places]
        starts = [start for start, _ in places]
        ranges: dict[int, list[list[int]]] = {}  # of words to compare, by template
        for cue in sorted({bisect_right(starts, at) - 1 for at in cues}):
            around = set(words[max(0, cue - self.reach) : cue + self.reach + 1])
            for n, wording in enumerate(self.wordings):
                if not wording.can_fit(around):
                    continue
                first, end = max(0, cue - wording.reach), cue + wording.reach + 1
                if wording.saved(words[first:end])[0] < wording.least:
                    continue
                known = ranges.setdefault(n, [])
                if known and first <= known[-1][1]:
                    known[-1][1] = end
                else:
                    known.append([first, end])
        matches = []
        for n, parts in ranges.items():
            wording = self.wordings[n]
            for first, last in parts:
                for start, end, differences in wording.places_in(words[first:last]):
                    start, end = start + first, end + first
                    if wording.heading and not (
                        (start == 0 or "\n" in text[places[start - 1][1] : places[start][0]])
                        and (end == len(words) or "\n" in text[places[end - 1][1] : places[end][0]])
                    ):
                        continue
                    matches.append((-wording.saved(words[start:end])[0], len(differences), start, end, n, differences))
        taken, found = bytearray(len(words)), []
        for _, _, start, end, n, differences in sorted(matches):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                found.append({
                    "license": self.wordings[n].license, "start": places[start][0], "end": places[end - 1][1],
                    "saved": self.wordings[n].saved(words[start:end])[1], "differences": sorted(differences, key=lambda w: w[0] == "+"),
                })
        return sorted(found, key=lambda notice: notice["start"])


def with_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: for each notice its license, place in characters, share of bytes saved and differences.

    Differences are words of the template that are missing (``-``) and words put in between
    (``+``).  Notices may be wrapped over lines, and a line may hold several.  Null, empty and unlicensed texts have no
    notices.  Rows are kept as they are, repeated ones too; a column named ``licenses`` is replaced.
    """
    wordings = templates or TEMPLATES

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Templates(wordings)
        kind = pa.list_(pa.struct({
            "license": pa.string(), "start": pa.int32(), "end": pa.int32(), "saved": pa.float64(),
            "differences": pa.list_(pa.string()),
        }))
        for batch in batches:
            yield pa.array([known.find(text.as_py()) for text in batch], kind)

    return docs.withColumn("licenses", scan(F.coalesce(F.col(text).cast("string"), F.lit(""))))
