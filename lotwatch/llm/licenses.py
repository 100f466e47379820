"""Find license notices in documents, also where words were changed.

A notice and a stretch of text are aligned by patience: words that occur once in both are
anchors, the longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way.  The share of the notice that finds a partner tells how much
of it is there.  Names, variants and versions must be there as they are.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows, words

# Share of a notice's words that a text must have in order.
COVERAGE = 0.8

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by "
    "the Free Software Foundation, either {version %s} of the License, or (at your option) any later version.")
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
_BSD_2 = _BSD_OPENING + (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. {Redistributions in binary form} must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} "
    "derived from this software without specific prior written permission.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so")

# Usual notices by SPDX identifier.  What stands in braces tells a license from others: a text
# must have these words as they are, without others between them.
TEXTS: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the {MIT License}",
        "Licensed under the {MIT License}",
        _MIT_GRANT + ", subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MIT-0": [_MIT_GRANT],
    "GPL-1.0": [_GNU_NOTICE % ("GNU General Public License", "1")],
    "GPL-2.0": ["licensed under the {GNU General Public License, version 2}", _GNU_NOTICE % ("GNU General Public License", "2")],
    "GPL-3.0": ["licensed under the {GNU General Public License, version 3}", _GNU_NOTICE % ("GNU General Public License", "3")],
    "LGPL-2.0": [_GNU_NOTICE % ("GNU Library General Public License", "2")],
    "LGPL-2.1": [_GNU_NOTICE % ("GNU Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU_NOTICE % ("GNU Lesser General Public License", "3")],
    "AGPL-3.0": [_GNU_NOTICE % ("GNU Affero General Public License", "3")],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not "
                "use this file except in compliance with the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "EPL-1.0": ["made available under the terms of the {Eclipse Public License v1.0} which accompanies this distribution"],
    "EPL-2.0": ["made available under the terms of the {Eclipse Public License 2.0} which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby granted."],
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [_BSD_2 + "3. " + _BSD_ENDORSEMENT],
    "BSD-4-Clause": [_BSD_2 + "3. All {advertising materials} mentioning features or use of this software must display the following "
                     "acknowledgement: This product includes software developed by the organization. 4. " + _BSD_ENDORSEMENT],
    # The opening alone does not tell which of them it is.
    "LicenseRef-BSD": [_BSD_OPENING],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}"],
    "Unlicense": ["This is free and unencumbered software {released into the public domain}. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software"],
    "CC0-1.0": ["To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work"],
}

# Ways to name a license in a sentence.
NAMES: dict[str, list[str]] = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2", "Apache 2.0"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License"],
    "LicenseRef-BSD": ["BSD License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, version 1.0"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License", "WTFPL"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "Common Development and Distribution License, version 1.0", "CDDL 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public Licence, version 1.2", "EUPL 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "ODbL-1.0": ["Open Database License", "ODbL"],
} | {
    f"{short}-{version if '.' in version else version + '.0'}": [
        f"{name}{link}{version}" for name in (f"GNU {kind}General Public License", f"GNU {short}", short) for link in (" version ", " v", " ")
    ] + [f"{short}v{version}"]
    for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1 3"), ("AGPL", "Affero ", "3"))
    for version in versions.split()
}

_CC_PARTS = {"BY": ["Attribution"], "SA": ["ShareAlike", "Share Alike"], "NC": ["NonCommercial", "Non Commercial"], "ND": ["NoDerivatives", "NoDerivs"]}
_CC_SCOPES = {"4.0": "International ", "3.0": "Unported "}

# How a tag in source code and a field of package metadata begin.  Both can hold several
# licenses, joined by ``OR`` or ``AND``.
SPDX, FIELD = "SPDX-License-Identifier:", "License:"


def _all_notices() -> dict[str, list[str]]:
    """``TEXTS``, and for every license the sentences, tags and metadata fields that name it."""
    notices = {name: list(TEXTS.get(name, [])) for name in [*TEXTS, *NAMES]}
    for name, ways in NAMES.items():
        notices[name] += [f"{before} {{{way}}}" for way in ways for before in ("under", "under the terms of the")]
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spelled = [" ".join(parts) for parts in itertools.product(*(_CC_PARTS[part] for part in kind.split("-")))]
            notices[f"CC-{kind}-{version}"] = [f"Licensed under {{CC {kind} {version}}}"] + [
                f"licensed under a Creative Commons {{{way} {version}}} {_CC_SCOPES.get(version, 'Generic ')}License" for way in spelled]
    for name in notices:
        ways = NAMES.get(name, [])
        if not name.startswith("LicenseRef-"):
            ways = [name, *ways]
            notices[name].append(f"{{{SPDX} {name}}}")
        notices[name] += [f"{{{FIELD} {way}}}" for way in ways] + [f"{{{way} licensed}}" for way in ways if not way.endswith("License")]
    return notices


NOTICES = _all_notices()


def longest_increasing(values: Sequence[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect.bisect_left(tops, value)
        below[i] = piles[at - 1] if at else -1
        tops[at:at + 1], piles[at:at + 1] = [value], [i]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(at)
        at = below[at]
    return chain[::-1]


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of equal words of ``a`` and ``b``, in order in both.

    A gap without anchors is aligned by its equal words at both ends and, failing those, by
    the first partner of each word.
    """
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {b[j]: j for j in range(b0, b1) if count_b[b[j]] == 1}
        anchors = [(i, where[a[i]]) for i in range(a0, a1) if count_a[a[i]] == 1 and a[i] in where]
        if not anchors:
            at = b0
            for i in range(a0, a1):
                partner = next((j for j in range(at, b1) if b[j] == a[i]), None) if count_b[a[i]] else None
                if partner is not None:
                    pairs.append((i, partner))
                    at = partner + 1
            continue
        kept = [anchors[k] for k in longest_increasing([j for _, j in anchors])]
        pairs += kept
        edges = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
        gaps += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:])]
    return sorted(pairs)


_SETS = re.compile(rb"^[^\w\n:=]*[:=]")


def _places(text: np.ndarray, phrase: Sequence[int]) -> np.ndarray:
    """Where the words of a phrase follow each other in a text."""
    at = np.flatnonzero(text[:len(text) - len(phrase) + 1] == phrase[0]) if len(text) >= len(phrase) else np.zeros(0, np.int64)
    for k, word in enumerate(phrase[1:], 1):
        at = at[text[at + k] == word]
    return at


class NoticeIndex:
    """The notices as numbered words."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        _, run = next(words.text_runs(pa.array([t for texts in notices.values() for t in texts], pa.string())))
        split = _split(run)
        self.vocabulary, number = np.unique(words.hash_words(split), return_inverse=True)
        self.notices = [n.tolist() for n in np.split(number, split.first[1:-1])]
        # How many words of each notice are a given word.
        self.uses = np.zeros((len(self.vocabulary), len(self.names)), np.float32)
        np.add.at(self.uses, (number, split.text_of), 1)
        self.sizes = self.uses.sum(axis=0, dtype=float)
        # Phrases in braces, and which words they need.
        self.phrases: list[list[list[int]]] = []
        self.needs = np.zeros_like(self.uses)
        for notice, text in enumerate(t for texts in notices.values() for t in texts):
            marked = pa.array(re.findall(r"\{(.+?)\}", text), pa.large_string())
            split = _split(marked)
            phrases = np.split(self.known(words.hash_words(split)), split.first[1:-1]) if len(marked) else []
            self.phrases.append([p.tolist() for p in phrases if len(p)])
            for phrase in self.phrases[-1]:
                self.needs[phrase, notice] = 1
        # Which notices are tags or fields, and the words that name a license in them.
        starts = [t.removeprefix("{") for texts in notices.values() for t in texts]
        self.fields = np.array([t.startswith(FIELD) for t in starts], bool)
        self.tags = self.fields | np.array([t.startswith(SPDX) for t in starts], bool)
        self.identifiers = {}
        for notice in np.flatnonzero(self.tags).tolist():
            before = 1 if self.fields[notice] else 3
            self.identifiers[tuple(self.notices[notice][before:])] = self.names[notice]
        said = _split(pa.array(["or and only later"], pa.large_string()))
        self.either, self.both, self.only, self.later = self.known(words.hash_words(said)).tolist()

    def known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def find(self, text: np.ndarray, notice: int, coverage: float) -> Iterator[tuple[int, int, int]]:
        """Stretches of a text (numbered words) that hold the notice: (matched, first, last word)."""
        wanted = self.notices[notice]
        size, count = len(wanted), Counter(text[text >= 0].tolist())
        if phrases := self.phrases[notice]:
            start = int(_places(np.array(wanted), phrases[0])[0])
            begins = [int(at) - start for at in _places(text, phrases[0])]
        else:
            # At most this many words may be missing, so one of a few more is always there.
            seeds, covered = [], 0
            for word in sorted(set(wanted), key=lambda w: (count[w], w)):
                seeds.append(word)
                covered += wanted.count(word)
                if covered > (1 - coverage) * size:
                    break
            begins = sorted({int(at) - place for word in seeds for at in np.flatnonzero(text == word)
                             for place, other in enumerate(wanted) if other == word})
        slack = size // 4 + 3
        done = -1
        for begin in begins:
            low = max(0, begin - slack, done + 1)
            part = text[low:begin + size + slack].tolist()
            pairs = align(wanted, part) if len(part) >= coverage * size else []
            if len(pairs) < coverage * size or pairs[-1][1] - pairs[0][1] >= size + slack:
                continue
            found = text[low + pairs[0][1]:low + pairs[-1][1] + 1]
            if all(len(_places(found, phrase)) for phrase in phrases):
                done = low + pairs[-1][1]
                yield len(pairs), low + pairs[0][1], done

    def others(self, text: np.ndarray, at: int) -> Iterator[tuple[str, int, int]]:
        """Further licenses of a tag whose first one ends before word ``at``: (license, first, last word)."""
        longest = max(map(len, self.identifiers), default=0)
        while at < len(text):
            following = text[at:at + longest + 3].tolist()
            if following[0] == self.only:
                at += 1
            elif following[:2] == [self.either, self.later]:
                at += 2
            elif following[0] in (self.either, self.both):
                size = next((n for n in range(min(longest, len(following) - 1), 0, -1) if tuple(following[1:n + 1]) in self.identifiers), 0)
                if not size:
                    return
                yield self.identifiers[tuple(following[1:size + 1])], at + 1, at + size
                at += size + 1
            else:
                return


def _split(run: pa.Array) -> words.Words:
    data, offsets = words.text_bytes(run)
    return words.split_words(words.lower_latin(data), offsets, words.ALPHANUMERIC)


def _scan(column: pa.Array, index: NoticeIndex, coverage: float) -> Iterator[list[dict]]:
    for _, run in words.text_runs(column):
        split = _split(run)
        number = index.known(words.hash_words(split))
        there = np.flatnonzero(number >= 0)
        present = np.zeros((len(run), len(index.vocabulary)), np.float32)
        present[split.text_of[there], number[there]] = 1
        likely = (present @ index.uses >= coverage * index.sizes) & (present @ index.needs == index.needs.sum(axis=0))
        found: list[list[dict]] = [[] for _ in range(len(run))]
        characters = words.characters_before(split.data)
        for text, notice in zip(*(x.tolist() for x in np.nonzero(likely))):
            first, last = split.first[text], split.first[text + 1]
            base = characters[split.offsets[text]]

            def add(name: str, coverage: float, matched: int, begin: int, end: int) -> None:
                found[text].append({"license": name, "coverage": coverage, "words": matched, "start": int(characters[split.start[first + begin]] - base),
                                    "end": int(characters[split.end[first + end]] - base)})

            for matched, begin, end in index.find(number[first:last], notice, coverage):
                # A field has its value after a colon or an equals sign.
                if index.fields[notice] and not _SETS.search(split.data[split.end[first + begin]:split.start[first + begin + 1]].tobytes()):
                    continue
                add(index.names[notice], matched / len(index.notices[notice]), matched, begin, end)
                if index.tags[notice]:
                    for name, begin, end in index.others(number[first:last], end + 1):
                        add(name, 1.0, end - begin + 1, begin, end)
        yield from (_best(f) for f in found)


def _best(found: list[dict]) -> list[dict]:
    """Of notices that overlap, the one with most words in common."""
    kept: list[dict] = []
    for new in sorted(found, key=lambda f: (-f["words"], -f["coverage"], f["start"], f["license"])):
        if all(new["end"] <= old["start"] or old["end"] <= new["start"] for old in kept):
            kept.append(new)
    return sorted(kept, key=lambda f: f["start"])


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = COVERAGE, text: str = "text") -> DataFrame:
    """Add to the carried rows the ``licenses`` that each text names, in order.

    Each has its identifier, coverage, number of words in common, and place in characters.
    A null or empty text has none; case and punctuation do not count.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))
    work = rows.carry(docs, text=F.col(f"`{text}`"))
    schema = rows.with_fields(work, "licenses array<struct<license:string,coverage:double,words:long,start:long,end:long>>")
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch[rows.ROW], pa.array(list(_scan(batch["text"], index.value, coverage)), kind)], names=[rows.ROW, "licenses"])

    return work.mapInArrow(scan, schema)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: the notice with most words, and all notices."""
    main = F.try_element_at(F.array_sort("licenses", lambda a, b: (b["words"] - a["words"]).cast("int")), F.lit(1))
    return find_licenses(docs.select("doc_id", "text")).select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), main["license"].alias("license"), main["coverage"].alias("coverage"),
        F.size("licenses").alias("n_notices"), "licenses")
