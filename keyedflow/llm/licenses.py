"""Find license notices in whole texts by patience alignment with templates.

A template's deciding words, its license's name and version, must stand in the text together and
unchanged.  Around them text and template are aligned: words that are unique on both sides are anchors,
the longest increasing run of anchors is kept, and the gaps between them are aligned in the same way.
The share of template words aligned is the coverage, so notices with changed, missing or inserted words
are still found.  Whole license texts are aligned in the same way, from any run of words they share with
a text.  Where templates claim the same deciding words, the one that fits best wins.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.tables import read_table

#: Wordings by which notices name a license, by SPDX identifier.
_NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2", "Apache 2.0", "Apache 2", "Apache Software License 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License", "two-clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "three-clause BSD"),
    "LicenseRef-BSD": ("BSD License", "BSD-style License", "BSD"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License v1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "LicenseRef-GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LicenseRef-LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "LicenseRef-AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
}
_GNU = {"GPL": ("General", "1 2 3"), "LGPL": ("Lesser General", "2.1 3"), "AGPL": ("Affero General", "3")}
_LATER = ("or later", "or any later version", "or (at your option) any later version", "or newer")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Sentences and headers that bring their own words.
_SENTENCES: tuple[tuple[str, str], ...] = (
    ("MIT", "Permission is [hereby granted], free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any [person obtaining] a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby [granted, provided that the above copyright notice and this] permission notice appear in all copies"),
    ("BSD-3-Clause", "[Redistribution and] use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following [conditions are] met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("LicenseRef-all-rights-reserved", "[All rights reserved]"),
)


def _under(name: str) -> Iterator[str]:
    """Notices that put a work under the license of this name."""
    if name.isalnum():  # a name such as MIT may mean something else than a license
        yield from (f"[{verb} under {the}{name}]" for verb in ("licensed", "released", "distributed", "available") for the in ("", "the "))
        yield f"[under the terms of the {name}]"
        return
    yield from (f"{verb} under the [{name}]" for verb in ("Licensed", "Released", "Distributed", "This work is licensed"))
    yield f"Licensed under [{name}]"
    yield f"[under {name}]"
    yield f"[under the {name}]"


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices of the GNU licenses: of one version only, or of that and later ones."""
    for short, (kind, versions) in _GNU.items():
        long = f"GNU {kind} Public License"
        for version in versions.split():
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            numbers = {version, spdx.split("-")[1]}
            names = [f"{name}{join}{n}" for name in (long, f"GNU {short}", short) for join in (" version ", " v", " ") for n in numbers]
            names += [f"{short}v{n}" for n in numbers] + [f"version {n} of the {long}" for n in numbers]
            for name in names:
                yield from ((f"{spdx}-only", notice) for notice in _under(name))
                yield from ((f"{spdx}-or-later", notice) for later in _LATER for notice in _under(f"{name} {later}"))
            header = f"under the terms of the [{long}] as published by the Free Software Foundation"
            yield f"{spdx}-only", f"{header}; [version {version}] of the License"
            yield f"{spdx}-or-later", f"{header}; either [version {version} of the License, or] (at your option) [any later version]"
            yield f"{spdx}-only", f"[{long} Version {version}]"
            yield from ((f"{spdx}-{which}", f"[SPDX-License-Identifier: {spdx}{end}]") for which, end in (("only", ""), ("only", "-only"), ("or-later", "-or-later")))


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{code}-{version}"
            yield spdx, f"Licensed under [CC {code} {version}]"
            yield spdx, f"[CC {code} {version}]"
            yield spdx, f"[creativecommons.org/licenses/{code}/{version}]"
            yield spdx, f"Licensed under a [Creative Commons {name} {version}]"
            yield spdx, f"[Creative Commons {name} {version}]"


#: Notices by SPDX identifier; several may stand for one license.  Deciding words are in brackets.
NOTICES: tuple[tuple[str, str], ...] = (
    *_SENTENCES,
    *((spdx, notice) for spdx, names in _NAMES.items() for name in names for notice in _under(name)),
    *((spdx, f"[SPDX-License-Identifier: {spdx}]") for spdx in _NAMES if not spdx.startswith("LicenseRef")),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

#: Words without which a text is another license of the same family.
_TEXT_MARKS = {
    "CC-BY-4.0": "Attribution 4.0 International",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "ISC": "the above copyright notice and this permission notice appear",
}
#: Whole texts are looked for where so many of their words stand in a row.
_RUN = 5


def license_texts() -> tuple[tuple[str, str], ...]:
    """Whole license texts by SPDX identifier."""
    return tuple((path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned positions ``(in text, in template)``, both increasing."""
    out: list[tuple[int, int]] = []
    open_parts = [(0, len(text), 0, len(template))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = _longest_increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        for i, j in anchors:
            out.append((i, j))
            open_parts.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            open_parts.append((a, b, c, d))
    return sorted(out)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in order, whose second parts increase."""
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        before.append(tops[pile - 1] if pile else -1)
        if pile == len(ends):
            ends.append(j)
            tops.append(k)
        else:
            ends[pile], tops[pile] = j, k
    out, k = [], tops[-1] if tops else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


@dataclass(frozen=True)
class Template:
    """Word hashes of a notice, and the ranges of its deciding words."""

    license: str
    words: list[int]
    deciding: list[tuple[int, int]]

    @property
    def slack(self) -> int:
        """Words by which a gap of the notice may be longer in a text."""
        return len(self.words) // 4 + 1

    def place(self, text: list[int], at: int) -> list[tuple[int, int]]:
        """Aligned positions with the first deciding words at ``at``; none where deciding words are missing or parted."""
        begin = self.deciding[0][0]
        low = max(0, at - begin - self.slack)
        before = align(text[low:at][::-1], self.words[:begin][::-1])
        out = [(at - 1 - i, begin - 1 - j) for i, j in reversed(before)]
        done, had = at, begin
        for first, last in self.deciding:
            size, reach = last - first, first - had + (self.slack if first > begin else 0)
            here = next((k for k in range(done, done + reach + 1) if text[k : k + size] == self.words[first:last]), None)
            if here is None:
                return []
            out += [(done + i, had + j) for i, j in align(text[done:here], self.words[had:first])]
            out += zip(range(here, here + size), range(first, last), strict=True)
            done, had = here + size, last
        rest = len(self.words) - had
        return out + [(done + i, had + j) for i, j in align(text[done : done + rest + self.slack if rest else done], self.words[had:])]


@dataclass(frozen=True)
class Match:
    """Where a template stands in a text, by the block's words; ``core`` is what no other match may claim."""

    license: str
    size: int
    aligned: int
    span: tuple[int, int]
    core: tuple[int, int]

    @property
    def fit(self) -> int:
        """Three for each aligned word, less one for each word of template or text without a partner."""
        return 5 * self.aligned - self.size - (self.span[1] - self.span[0] + 1)


def _best(matches: list[Match]) -> list[Match]:
    """The best of the matches that claim the same words, in order of place."""
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m.fit, m.span, m.license)):
        if all(match.core[1] < other.core[0] or match.core[0] > other.core[1] for other in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: (m.span, m.license))


def _hashes(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text."""
    if not texts:
        return []
    block = next(words.blocks(pa.array(texts, pa.string()), 1 << 62))
    found = words.split_words(block, words.ALPHANUMERIC, lower=True)
    return [found.hashes[a:b] for a, b in zip(found.first, found.last, strict=True)]


def _templates(notices: tuple[tuple[str, str], ...]) -> list[Template]:
    """Notices with their deciding words in brackets; without brackets all words of a notice decide."""
    split = [re.split(r"[\[\]]", notice if "[" in notice else f"[{notice}]") for _, notice in notices]
    hashed = iter(_hashes([part for parts in split for part in parts]))
    return [_template(name, notice, [next(hashed) for _ in parts]) for (name, notice), parts in zip(notices, split, strict=True)]


def _template(name: str, notice: str, parts: list[np.ndarray]) -> Template:
    """A template of hashed parts, every second of which decides."""
    ends = np.cumsum([len(part) for part in parts]).tolist()
    deciding = [(ends[i - 1], ends[i]) for i in range(1, len(parts), 2)]
    if any(b - a < 2 for a, b in deciding):
        raise ValueError(f"fewer than two deciding words stand together: {notice}")
    return Template(name, np.concatenate(parts).tolist(), deciding)


class NoticeFinder:
    """Hashed templates, and the search for them in blocks of texts."""

    def __init__(self, notices: tuple[tuple[str, str], ...], coverage: float, texts: tuple[tuple[str, str], ...] = (), text_coverage: float = 0.5):
        self.coverage, self.text_coverage = coverage, text_coverage
        self.texts = [(name, found, _hashes([_TEXT_MARKS.get(name, "")])[0].tolist()) for (name, _), found in zip(texts, _hashes([t for _, t in texts]), strict=True)]
        self.runs = [np.unique(words.grams(found, _RUN), return_index=True) for _, found, _ in self.texts]
        self.known_runs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(runs for runs, _ in self.runs)]))
        self.by_phrase: dict[tuple[int, ...], list[Template]] = {}
        self.lengths: dict[int, set[int]] = {}
        for template in _templates(notices):
            phrase = tuple(template.words[slice(*template.deciding[0])])
            self.by_phrase.setdefault(phrase, []).append(template)
            self.lengths.setdefault(int(words.grams(np.array(phrase[:2], np.uint64), 2)[0]), set()).add(len(phrase))
        self.heads = np.array(sorted(self.lengths), np.uint64)

    def _notices(self, found: words.Words) -> Iterator[tuple[int, Match]]:
        """Every template that stands in a text, with the text's number."""
        pairs = words.grams(found.hashes, 2)
        for at in _members(pairs, self.heads).tolist():
            owner = int(np.searchsorted(found.last, at, "right"))
            first, last = int(found.first[owner]), int(found.last[owner])
            here = found.hashes[at : min(last, at + max(self.lengths[int(pairs[at])]))].tolist()
            phrases = {tuple(here[:length]) for length in self.lengths[int(pairs[at])]}
            for template in itertools.chain.from_iterable(self.by_phrase.get(phrase, ()) for phrase in phrases):
                reach = len(template.words) + template.slack * (len(template.deciding) + 1)
                low = max(first, at - reach)
                placed = template.place(found.hashes[low : min(last, at + reach)].tolist(), at - low)
                if len(placed) < max(2, self.coverage * len(template.words)):
                    continue
                place = {j: low + i for i, j in placed}
                core = place[template.deciding[0][0]], place[template.deciding[-1][1] - 1]
                yield owner, Match(template.license, len(template.words), len(placed), (low + placed[0][0], low + placed[-1][0]), core)

    def _whole(self, found: words.Words) -> Iterator[tuple[int, Match]]:
        """Every license text of which enough stands in a text, with the text's number."""
        values = words.grams(found.hashes, _RUN)
        hits = _members(values, self.known_runs)
        for (name, template, mark), (runs, places) in zip(self.texts, self.runs, strict=True) if len(hits) else ():
            mine = hits[_members(values[hits], runs)]
            owner = np.searchsorted(found.last, mine, "right")
            begins = mine - places[np.searchsorted(runs, values[mine])]
            order = np.lexsort((begins, owner))
            owner, begins, size = owner[order], begins[order], len(template)
            apart = np.flatnonzero((np.diff(owner) != 0) | (np.diff(begins) > size // 4)) + 1
            for a, b in zip([0, *apart], [*apart, len(begins)], strict=True) if len(begins) else ():
                text = int(owner[a])
                low, high = max(int(found.first[text]), int(begins[a])), min(int(found.last[text]), int(begins[b - 1]) + size)
                piece = found.hashes[low:high].tolist()
                if len(piece) < self.text_coverage * size or not any(piece[k : k + len(mark)] == mark for k in range(len(piece))):
                    continue
                pairs = align(piece, template.tolist())
                if len(pairs) >= self.text_coverage * size:
                    span = low + pairs[0][0], low + pairs[-1][0]
                    yield text, Match(name, size, len(pairs), span, span)

    def find(self, block: words.Block) -> list[list[dict]]:
        """Per text its notices: license, coverage, and the code points from its first to its last word."""
        found = words.split_words(block, words.ALPHANUMERIC, lower=True)
        out: list[list[dict]] = [[] for _ in found.first]
        matches: dict[int, list[Match]] = {}
        for owner, match in itertools.chain(self._notices(found), self._whole(found)):
            matches.setdefault(owner, []).append(match)
        if not matches:
            return out
        heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        for owner, some in matches.items():
            base = heads[block.text_starts[owner]]
            for match in _best(some):
                start, end = int(heads[found.starts[match.span[0]]] - base), int(heads[found.ends[match.span[1]]] - base)
                name, after = match.license, int(found.ends[match.span[1]])
                if name.endswith("-only") and after < block.text_ends[owner] and block.data[after] == ord("+"):
                    name = name.replace("-only", "-or-later")
                out[owner].append({"license": name, "coverage": match.aligned / match.size, "start": start, "end": end})
        return out


def _members(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the values that are among the sorted ``known``."""
    if not len(known):
        return np.zeros(0, np.int64)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values)


def license_notices(
    docs: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    texts: tuple[tuple[str, str], ...] | None = None,
    text_coverage: float = 0.5,
) -> DataFrame:
    """Per row of ``docs``: id and ``notices``, in order of place.

    A notice counts when its deciding words (in brackets; without brackets all) stand together and at
    least ``coverage`` of its words are aligned within little more than its length.
    A whole license text (``texts``, by default :func:`license_texts`) counts from ``text_coverage`` of its
    words on, and ``coverage`` in the result tells how much of it is there.
    Words are compared without regard to case and punctuation.  Null and empty texts have none.
    """
    finder = docs.sparkSession.sparkContext.broadcast(NoticeFinder(notices, coverage, license_texts() if texts is None else texts, text_coverage))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for block in words.blocks(words.text_column(batch)):
                found = finder.value.find(block)
                yield pa.record_batch({"id": words.text_column(batch, "id").slice(block.first, len(found)), "notices": pa.array(found, kind)})

    slim = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, notices array<struct<license: string, coverage: double, start: int, end: int>>"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses named in it and where their notices stand."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("notices").alias("n_notices"), F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
