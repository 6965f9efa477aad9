"""Finding licence notices by conditional compression.

A passage that repeats a template compresses far better when the compressor already knows the
template. Runs of three words that a text shares with a template show where a passage may lie,
anywhere in a line or over several. Each passage is compressed alone and with each such template
as a raw dictionary; the template with the largest reduction wins and is confirmed by comparing words.
The time grows with the text, also for very long texts full of licence phrases.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CC = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
#: Short notices of common licences. The whole wordings are in the folder ``licence_texts``.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": ["Released under the BSD License.", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC0-1.0": ["This work is licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Proprietary": ["All rights reserved."],
}
for _id, _gnu, _version in (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
):
    NOTICES[_id] = [
        f"This work is licensed under the GNU {_gnu} Public License, version {_version}.",
        f"Licensed under the GNU {_gnu} Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_gnu} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
    ]
for _short, _long in _CC.items():
    NOTICES[f"CC-BY{_short}-4.0"] = [
        f"This work is licensed under a Creative Commons Attribution{_long} 4.0 International License.",
        f"Creative Commons Attribution{_long} 4.0 International Public License",
        f"Licensed under CC BY{_short} 4.0.",
    ]


def licence_templates() -> dict[str, list[str]]:
    """The short notices and the whole wording of each licence."""
    whole = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    return {name: notices + ([whole[name]] if name in whole else []) for name, notices in NOTICES.items()}


#: A passage without any of these is no notice.
MARKERS = re.compile(r"licen[cs]e|copyright|permission is hereby|redistribut|free software|warrant|all rights reserved|public domain|mozilla", re.IGNORECASE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words that tell licences apart: a short notice must have its template's, and no others.
_TELLING = re.compile(r"\d|^(mit|apache|bsd|isc|gnu|lesser|library|affero|mozilla|boost|eclipse|attribution.*|by(-\w+)+|cc0)$")
#: Templates of fewer words are notices, found whole; of longer ones, a part of ``LEAST`` words is enough.
NOTICE, LEAST = 30, 8
#: Reductions that differ by less are told apart by wording.
CLOSE = 0.15
#: Words that may differ in a row, within a passage.
REACH = 24


def _words(text: str) -> list[str]:
    return [w.replace("licence", "license") for w in _WORD.findall(text.lower())]


class LicenceMatcher:
    """Finds the passages of a text that repeat a template, and the template that fits each best."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, text) for name, several in templates.items() for text in several]
        self.names = [name for name, _ in texts]
        self.words = [_words(text) for _, text in texts]
        #: Each run of three words, with the templates that have it and where, in ascending order.
        self._seeds: dict[tuple[str, ...], dict[int, list[int]]] = {}
        for t, words in enumerate(self.words):
            for at, seed in enumerate(zip(words, words[1:], words[2:])):
                self._seeds.setdefault(seed, {}).setdefault(t, []).append(at)
        self._plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self._with = [
            zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for _, text in texts
        ]

    def _chains(self, words: list[str], shared: list[dict[int, list[int]]], starts: list[int], t: int) -> Iterator[list[tuple[int, int, int]]]:
        """Stretches of ``words`` that follow template ``t``, as runs of common words: ``(at, at in the template, size)``.

        ``shared`` holds, for each three words of the text, where templates have them; ``starts`` are those in ``t``.

        A stretch starts at three common words, where the template goes on longest with the text. After a
        difference it goes on at the next three common words, at most ``REACH`` words ahead in both. It ends
        with the run after which differences outweigh common words. Every step looks at a bounded number of
        words, so the time grows with the text.
        """
        template = self.words[t]

        def run(a: int, b: int) -> tuple[int, int, int]:
            size = 3
            while a + size < len(words) and b + size < len(template) and words[a + size] == template[b + size]:
                size += 1
            return a, b, size

        past = 0
        for i in starts:
            if i < past:
                continue
            chain = [max((run(i, b) for b in shared[i][t]), key=lambda r: (r[2], -r[1]))]
            score = best = chain[0][2]
            end = 1
            while score > 0:
                a, b, size = chain[-1]
                a, b = a + size, b + size
                following = None
                for x in range(a, min(a + REACH, len(shared))):
                    places = shared[x].get(t, ())
                    k = bisect_left(places, b)
                    # The continuation with the fewest differing words.
                    if k < len(places) and places[k] - b < REACH and (following is None or x - a + places[k] - b < following[0]):
                        following = (x - a + places[k] - b, x, places[k])
                    if following and x - a >= following[0]:
                        break
                if following is None:
                    break
                cost, x, y = following
                chain.append(run(x, y))
                score += chain[-1][2] - cost
                if score > best:
                    best, end = score, len(chain)
            yield chain[:end]
            past = chain[end - 1][0] + chain[end - 1][2]

    def _alike(self, words: list[str], shared: list[dict[int, list[int]]], starts: list[int], t: int, max_changed: float) -> Iterator[tuple[int, int, int, list[str]]]:
        """Passages of ``words`` close to template ``t``: first word, one past the last, score and differing words."""
        template = self.words[t]
        for chain in self._chains(words, shared, starts, t):
            a, b = chain[0][0], chain[-1][0] + chain[-1][2]
            differing = []
            common = sum(size for _, _, size in chain)
            for (pa, pb, size), (qa, qb, _) in zip(chain, chain[1:]):
                # Fewer than three common words in a row may stand between two differences.
                wanted, given = template[pb + size : qb], words[pa + size : qa]
                for kind, i, j, x, y in SequenceMatcher(None, wanted, given, autojunk=False).get_opcodes():
                    if kind == "equal":
                        common += j - i
                    else:
                        differing += [f"-{w}" for w in wanted[i:j]] + [f"+{w}" for w in given[x:y]]
            if len(template) < NOTICE:
                missing = template[: chain[0][1]] + template[chain[-1][1] + chain[-1][2] :]
                fits = common >= (1 - max_changed) * len(template) and not any(_TELLING.search(w) for w in missing + [d[1:] for d in differing])
            else:
                fits = common >= LEAST
            if fits and len(differing) <= max_changed * (b - a):
                yield a, b, common - len(differing), differing

    def _winners(self, text: str, spans: list[tuple[int, int]], found: list[tuple]) -> list[tuple]:
        """The notices among passages that overlap: of each stretch, the template that shrinks it most.

        Every template with a passage there is tried as the dictionary for the whole stretch. Related
        licences compress alike, so the wording decides between those within ``CLOSE`` of the largest reduction.
        """
        out = []
        while found:
            a, b, *_ = max(found, key=lambda f: (f[3], -f[0], -f[2]))
            data = text[spans[a][0] : spans[b - 1][1]].encode()
            alone = len(self._plain.compress(data))
            rivals = [f for f in found if f[0] < b and a < f[1]]
            gains = {t: 1 - len(self._with[t].compress(data)) / alone for t in {f[2] for f in rivals}}
            leaders = [f for f in rivals if gains[f[2]] >= max(gains.values()) - CLOSE]
            a, b, t, _, differing = max(leaders, key=lambda f: (f[3], gains[f[2]], -f[2]))
            out.append((a, b, self.names[t], gains[t], differing))
            found = [f for f in found if f[1] <= a or b <= f[0]]
        return out

    def find(self, text: str, max_changed: float) -> list[tuple[int, str, float, list[str]]]:
        """The notices in ``text``: where each starts, its licence, the reduction and the differing words."""
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower().replace("licence", "license") for a, b in spans]
        shared = [self._seeds.get(seed, {}) for seed in zip(words, words[1:], words[2:])]
        starts = defaultdict(list)
        for i, templates in enumerate(shared):
            for t in templates:
                starts[t].append(i)
        found = [(a, b, t, score, differing) for t, at in starts.items() for a, b, score, differing in self._alike(words, shared, at, t, max_changed)]
        found = sorted(f for f in found if MARKERS.search(text, spans[f[0]][0], spans[f[1] - 1][1]))
        out, group, past = [], [], 0
        for f in found:
            if f[0] >= past:
                out += self._winners(text, spans, group)
                group = []
            group.append(f)
            past = max(past, f[1])
        out += self._winners(text, spans, group)
        # Rights are also reserved in the heading of a licence, which then tells more.
        out = [n for n in out if n[2] != "Proprietary" or not any(m[2] != n[2] and m[0] - n[1] < LEAST and n[0] - m[1] < LEAST for m in out)]
        return [(spans[a][0], name, gain, differing) for a, _, name, gain, differing in sorted(out)]


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: dict[str, list[str]] | None = None, max_changed: float = 0.25) -> DataFrame:
    """``id_column`` and ``notices`` for every row: the licence notices in its whole text.

    A notice has ``line`` (from 0; the one it starts in), ``licence``, ``reduction`` (the share by
    which the template shrinks the compressed passage) and ``differences`` (words missing from or
    added to the template's wording within the passage, at most ``max_changed`` of it). Null, empty
    and unmarked texts have none. Other columns are ignored.
    """
    chosen = templates or licence_templates()

    @F.pandas_udf("array<struct<line: int, licence: string, reduction: double, differences: array<string>>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = LicenceMatcher(chosen)
        for texts in batches:
            out = []
            for t in texts:
                found = matcher.find(t, max_changed) if t and MARKERS.search(t) else []
                out.append([{"line": t.count("\n", 0, at), "licence": name, "reduction": gain, "differences": d} for at, name, gain, d in found])
            yield pd.Series(out, dtype=object)

    return docs.select(id_column, scan(text_column).alias("notices"))
