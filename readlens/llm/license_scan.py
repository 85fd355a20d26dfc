"""Finding licence texts by Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words. A passage matches a template when
twice the bigrams they share, over the bigrams of both, is at least ``THRESHOLD``. That
bounds a matching passage's size from both sides, and it must hold a certain share of the
template's bigrams, so a text is compared only with templates of which it has one of the
first words that no match can miss; passages outside the size bounds are never compared.

Defined cases: null, empty and one-word texts have no bigrams and match nothing; a text
that holds a notice several times yields each place; when several templates match words in
common, the one that explains most of them counts. A licence of a certain version matches only
passages that name this version, so an unlisted one is not taken for its neighbour. Texts of
any length are scanned whole, in time that grows with their length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

THRESHOLD = 0.75
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def by_version(name: str, versions: list[str], notices: list[str]) -> dict[str, list[str]]:
    """``notices`` for each version of a licence, and without the parts in brackets for none.

    ``#`` stands for the version's number, ``%`` for the number without a final ``.0``.
    """
    found = {name: [re.sub(r"\[.*?\]", "", notice) for notice in notices]}
    for version in versions:
        short = version.removesuffix(".0")
        found[f"{name}-{version}"] = [re.sub(r"[\[\]]", "", n).replace("#", version).replace("%", short) for n in notices]
    return {name: list(dict.fromkeys(texts)) for name, texts in found.items()}


def gnu(name: str, title: str, versions: list[str], work: str = "program") -> dict[str, list[str]]:
    return by_version(
        name,
        versions,
        [
            f"Licensed under the GNU {title}[, version %].",
            f"Licensed under the GNU {title}[, version #].",
            f"[This work is ]Licensed under the GNU {title}[, version %].",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
            "as published by the Free Software Foundation[, either version % of the License, or (at your option) any "
            "later version].",
        ],
    )


def creative_commons() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for versions, scope, no_changes in (
            (["1.0", "2.0", "2.5"], "Generic", "NoDerivs"),
            (["3.0"], "Unported", "NoDerivs"),
            (["4.0"], "International", "NoDerivatives"),
        ):
            parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": no_changes}
            title = "-".join(parts[part] for part in kind.split("-"))
            found |= by_version(
                f"CC-{kind}",
                versions,
                [
                    f"Licensed under CC {kind}[ #].",
                    f"Licensed under a Creative Commons {title}[ # {scope}] License.",
                    f"[This work is ]Licensed under a Creative Commons {title}[ # {scope}] License.",
                ],
            )
    return found


# Notices by SPDX identifier, as projects and pages print them. An identifier without its
# version stands for notices that name none, or one that is not listed.
TEMPLATES = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    **by_version("Apache", ["1.0", "1.1", "2.0"], ["Licensed under the Apache License[, Version #]."]),
    **by_version(
        "MPL",
        ["1.0", "1.1", "2.0"],
        [
            "Licensed under the Mozilla Public License[, version #].",
            "This Source Code Form is subject to the terms of the Mozilla Public License[, v. #].",
        ],
    ),
    **by_version("EPL", ["1.0", "2.0"], ["Licensed under the Eclipse Public License[, version #]."]),
    **gnu("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    **gnu("LGPL", "Lesser General Public License", ["2.0", "2.1", "3.0"], "library"),
    **gnu("AGPL", "Affero General Public License", ["1.0", "3.0"]),
    **gnu("GFDL", "Free Documentation License", ["1.1", "1.2", "1.3"], "document"),
    **creative_commons(),
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    **by_version(
        "CC0",
        ["1.0"],
        [
            "Released under CC0[ #].",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
            "this work[ under CC0 #].",
        ],
    ),
    **by_version("BSL", ["1.0"], ["Distributed under the Boost Software License[, Version #]."]),
    **by_version(
        "Artistic",
        ["1.0", "2.0"],
        ["Licensed under the Artistic License[, version #].", "Licensed under the Artistic License[ #]."],
    ),
    "Zlib": [
        "Released under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions:",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ],
}
TEMPLATES["Apache-2.0"] += [
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
    "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
    "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License.",
]
TEMPLATES["BSD-3-Clause"] = [
    f"{TEMPLATES['BSD-2-Clause'][0]} 3. Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission."
]

FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("license", pa.string()),
        ("dice", pa.float64()),
        ("first_word", pa.int64()),
        ("n_words", pa.int64()),
        ("passage", pa.string()),
    ]
)


class Templates:
    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        self.known = [(name, Counter(pairwise(words(text)))) for name, texts in templates.items() for text in texts]
        self.versions = [spellings_of_version(name) for name, _ in self.known]
        frequency = Counter(b for _, bigrams in self.known for b in bigrams)
        self.cues: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, bigrams) in enumerate(self.known):
            # A match shares at least this many; so it holds one of any other bigrams plus one.
            least = threshold / (2 - threshold) * bigrams.total()
            spare = bigrams.total() - least
            for bigram in sorted(bigrams, key=lambda b: (frequency[b], b)):
                self.cues[bigram].append(i)
                spare -= bigrams[bigram]
                if spare < 0:
                    break
        self.cue_words = {first for first, _ in self.cues}

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """``license, dice, first word, words`` of the passages found, without overlaps."""
        split = words(text)
        if self.cue_words.isdisjoint(split):
            return []
        bigrams = list(pairwise(split))
        places: dict[int, list[int]] = defaultdict(list)
        for at, bigram in enumerate(bigrams):
            if bigram[0] in self.cue_words:
                for i in self.cues.get(bigram, ()):
                    places[i].append(at)
        found = [m for i, cued in places.items() for m in self._near(i, cued, bigrams)]
        taken: list[tuple[str, float, int, int]] = []
        used: set[int] = set()
        for _, *match in sorted(found, key=lambda m: (-m[0], -m[2], m[3], m[1])):
            span = range(match[2], match[2] + match[3])
            if used.isdisjoint(span):
                taken.append(tuple(match))
                used.update(span)
        return sorted(taken, key=lambda m: m[2])

    def _near(self, i: int, cued: list[int], bigrams: list[tuple[str, str]]) -> Iterator[tuple[float, str, float, int, int]]:
        """The best passage around each cue of template ``i``, after how much it explains."""
        name, wanted = self.known[i]
        size = wanted.total()
        longest = int(size * (2 - self.threshold) / self.threshold)
        inside, common = Counter(), 0  # the template's bigrams in a window that slides from cue to cue
        first = last = 0
        done = -1
        for cue in cued:
            if cue <= done:
                continue
            low, high = max(0, cue - longest + 1), min(len(bigrams), cue + longest)
            if low >= last:
                inside.clear()
                common, first, last = 0, low, low
            for bigram in bigrams[last:high]:
                if bigram in wanted:
                    inside[bigram] += 1
                    common += inside[bigram] <= wanted[bigram]
            for bigram in bigrams[first:low]:
                if bigram in wanted:
                    common -= inside[bigram] <= wanted[bigram]
                    inside[bigram] -= 1
            first, last = low, high
            if 2 * common < self.threshold * (size + common) or not self._versioned(i, bigrams[low:high]):
                continue
            dice, start, end = best_passage(bigrams, wanted, cue, low, high, longest)
            if dice >= self.threshold and self._versioned(i, bigrams[start : end + 1]):
                done = end
                length = end - start + 1
                # The bigrams shared, less those of the passage and of the template that are not.
                yield (1.5 * dice - 1) * (size + length), name, dice, start, length + 1

    def _versioned(self, i: int, passage: list[tuple[str, str]]) -> bool:
        """Whether ``passage`` names the version of template ``i``, if that has one."""
        return not self.versions[i] or any(not self.versions[i].isdisjoint(bigram) for bigram in passage)


def best_passage(
    bigrams: list[tuple[str, str]], wanted: Counter, cue: int, low: int, high: int, longest: int
) -> tuple[float, int, int]:
    """Dice coefficient, start and end of the passage around ``cue`` that is most like ``wanted``; of equals the longest, then the first."""
    hits, full = [], []  # where ``wanted`` is met, and the last start from which that is once too often
    met: dict[tuple[str, str], list[int]] = defaultdict(list)
    for at in range(low, high):
        bigram = bigrams[at]
        if bigram in wanted:
            hits.append(at)
            full.append(met[bigram][-wanted[bigram]] if len(met[bigram]) >= wanted[bigram] else -1)
            met[bigram].append(at)
    ends = np.array(hits)
    starts = ends[ends <= cue, None]
    shared = ((ends >= starts) & (starts > np.array(full))).cumsum(axis=1)
    length = np.maximum(ends - starts + 1, 1)
    dice = np.where((ends >= cue) & (length <= longest), 2 * shared / (wanted.total() + length), 0)
    row, column = np.nonzero(dice == dice.max())
    best = np.lexsort((row, -length[row, column]))[0]
    return float(dice[row[best], column[best]]), int(starts[row[best], 0]), int(ends[column[best]])


def spellings_of_version(name: str) -> set[str]:
    """How texts write the version at the end of a licence's identifier."""
    version = re.search(r"-(\d+\.\d+)$", name)
    return {version[1], version[1].removesuffix(".0")} if version else set()


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per licence passage: its document, licence, Dice coefficient, place in words, and normalised text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, threshold)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                matches = known.matches(text)
                split = words(text) if matches else []
                for name, dice, first, n in matches:
                    rows.append((doc_id, name, dice, first, n, " ".join(split[first : first + n])))
            columns = list(zip(*rows, strict=True)) or [[]] * len(FOUND)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, FOUND, strict=True)], schema=FOUND)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(scan, from_arrow_schema(FOUND))
