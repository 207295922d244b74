"""Find licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over word pairs and triples tells licence
families from each other and from ordinary text, the class ``unknown``.  It
learns from varied copies of the notices below and from paragraphs of the
corpus itself.  Its probabilities are calibrated on copies it hasn't seen.  A
predicted family counts only if the paragraph also holds most of one of that
family's notices, word pair by word pair.

A line is a paragraph by itself.  A notice may also be wrapped over lines, so
the end of a line is read on into the lines after it, up to a blank one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of common licences, as they stand in "released under the ...".
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache-2.0": ["Apache License", "Apache 2.0 license"],
    "BSD": ["BSD license", "2-clause BSD license", "3-clause BSD license", "BSD 2-clause license", "BSD 3-clause license"],
    "BSL-1.0": ["Boost Software License"],
    "EPL-2.0": ["Eclipse Public License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC license"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT license"],
    "MPL-2.0": ["Mozilla Public License"],
    "Unlicense": ["Unlicense"],
}
VERBS = ["licensed", "released", "distributed"]
# Creative Commons licences by what their names say.
COMMONS = {
    "CC-BY": "Attribution",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-SA": "Attribution-ShareAlike",
}
COMMONS_VERSIONS = ["4.0 International", "3.0 Unported", "3.0"]
# Tags in source files.
TAGS = {
    "AGPL-3.0": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "Apache-2.0": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "BSL-1.0": ["BSL-1.0"],
    "EPL-2.0": ["EPL-2.0"],
    "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MIT": ["MIT"],
    "MPL-2.0": ["MPL-2.0"],
    "Unlicense": ["Unlicense"],
}
# Sentences of customary headers and licence texts.
HEADERS = {
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache-2.0": ["you may not use this file except in compliance with the License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0": [
        "released under CC0 1.0",
        "licensed under CC0 1.0",
        "dedicated to the public domain under the Creative Commons CC0 waiver",
    ],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def _notices() -> dict[str, list[str]]:
    """The known notices of each family."""
    found = {family: list(HEADERS.get(family, [])) for family in sorted({*NAMES, *COMMONS, *HEADERS})}
    for family, names in NAMES.items():
        found[family] += [f"{verb} under the {name}" for name in names for verb in VERBS]
    for family, name in COMMONS.items():
        short = family.replace("-", " ", 1)
        for version in COMMONS_VERSIONS:
            found[family] += [f"licensed under a Creative Commons {name} {version} License", f"licensed under {short} {version[:3]}"]
        found[family].append(f"licensed under the {short}")
    for family, tags in TAGS.items():
        found[family] += [f"SPDX-License-Identifier: {tag}" for tag in tags]
    return found


NOTICES = _notices()
# Ordinary sentences about licences, which are no notices.
OTHERS = [
    "a driving license is needed for this job",
    "the license was revoked by the state",
    "read the license before you install the program",
    "all rights reserved",
    "the general public was not admitted to the meeting",
    "the institute released a statement under the new rules",
    "the university has applied for a license to sell food",
]
# Word pairs that turn a notice into its opposite.
DENIALS = {(no, verb) for no in (b"not", b"never", b"longer") for verb in (b"released", b"licensed", b"distributed")}
# A version by itself, as in v3, or within a name, as in gpl-3.0-only and 2-clause.
VERSION = re.compile(rb"(?P<name>[a-z-]*[-v])?(?P<number>\d(\.\d)?)(?P<rest>-[a-z-]+|\+)?")
# Words after which a lone digit is a version.
BEFORE_VERSION = {b"version", b"v", b"gpl", b"lgpl", b"agpl"}
AFTER_NOTICE = 4  # words after a notice that may name its version, as in "either version 3 of"
UNKNOWN = "unknown"
BACKGROUND_ROWS = 300  # documents whose paragraphs teach the class unknown
COPIES = 30  # varied copies of each notice
MIN_SIMILARITY = 0.8
SHORT_NOTICE = 8  # with fewer word pairs than this, a notice must be complete
# Signs become blanks, but those that hold names such as by-nc or 2.0 together stay.
SIGNS = bytes(32 if chr(b) in "!\"#$%&'()*,/:;<=>?@[\\]^_`{|}~" else b for b in range(256))
Gram = tuple[bytes, ...]


def words_of(paragraph: bytes) -> list[bytes]:
    return [w.strip(b".") for w in paragraph.lower().translate(SIGNS).split()]


def grams(words: list[bytes]) -> set[Gram]:
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


def version_in(words: list[bytes]) -> str | None:
    """The first version named in ``words``, such as 3.0 or 2-clause."""
    for before, word in zip([b"", *words], words):
        found = VERSION.fullmatch(word)
        if found and (found["name"] or found["rest"] or b"." in found["number"] or before in BEFORE_VERSION):
            number = found["number"].decode()
            if (found["rest"] or b"").endswith(b"-clause"):
                return f"{number}-clause"
            return number if "." in number else f"{number}.0"
    return None


@dataclass(frozen=True)
class LicenceModel:
    families: list[str]
    rows: dict[Gram, int]
    weights: np.ndarray
    heat: float
    pairs: dict[str, list[frozenset[Gram]]]
    reach: int  # words on each side of a line break that a wrapped notice may take
    versioned: frozenset[str]  # families that have versions

    def predict(self, words: list[bytes]) -> tuple[str, float]:
        known = [self.rows[g] for g in grams(words) if g in self.rows]
        logits = (self.weights[known].sum(axis=0) + self.weights[-1]) / self.heat
        shares = np.exp(logits - logits.max())
        best = int(shares.argmax())
        return self.families[best], float(shares[best] / shares.sum())

    def similarity(self, family: str, words: list[bytes]) -> float:
        """Largest share of the word pairs of one of the family's notices; short
        ones count only if they are complete."""
        found = set(zip(words, words[1:]))
        return max(len(p & found) / len(p) if len(p) >= SHORT_NOTICE or p <= found else 0.0 for p in self.pairs[family])

    def match(self, words: list[bytes]) -> tuple[str, float, float] | None:
        """Family, probability and similarity of the notice in ``words``."""
        # Without any pair of a notice, no notice can be similar.
        if not any(map(self.rows.__contains__, zip(words, words[1:]))) or not DENIALS.isdisjoint(zip(words, words[1:])):
            return None
        family, probability = self.predict(words)
        if family == UNKNOWN or (similarity := self.similarity(family, words)) < MIN_SIMILARITY:
            return None
        return family, probability, similarity

    def used(self, family: str, words: list[bytes]) -> int:
        """How many of ``words`` it takes to hold the family's notice."""
        ends = []
        for pairs in self.pairs[family]:
            missing, end = set(pairs), 0
            for i, pair in enumerate(zip(words, words[1:])):
                if pair in missing:
                    missing.remove(pair)
                    end = i + 2
            ends.append((len(missing) / len(pairs), end))
        return min(ends)[1]

    def wrapped(self, first: list[bytes], lines: list[list[bytes]], at: int) -> tuple[int, int, tuple[str, float, float]] | None:
        """The notice that begins in ``first`` and ends in one of ``lines`` from
        ``at`` on: that line, how many of its words belong to it, and the match."""
        first, after = first[-self.reach :], []
        # A notice that runs on holds the last words before the line break.
        edge = [*first[-2:], *(lines[at][:1] if at < len(lines) else [])]
        edge = self.rows.keys() & set(zip(edge, edge[1:])) if first else None
        if not edge:
            return None
        best = None
        while at < len(lines) and lines[at] and len(after) < self.reach:
            before = len(first) + len(after)
            after += lines[at][: self.reach - len(after)]
            found = self.match(first + after)
            if best and not (found and found[0] == best[2][0] and found[2] > best[2][2]):
                break  # the line adds nothing to the notice
            if found:
                # If the later lines hold it alone, it doesn't begin here.
                if not best and (self.similarity(found[0], after) >= MIN_SIMILARITY or not any(p & edge for p in self.pairs[found[0]])):
                    return None
                best = at, self.used(found[0], first + after) - before, found
            at += 1
        return best

    def version(self, family: str, words: list[bytes], after: list[list[bytes]]) -> str | None:
        """The version that a notice names, or the first words of the lines ``after`` it."""
        if family not in self.versioned:
            return None
        own = frozenset().union(*self.pairs[family])
        start = next(i for i, pair in enumerate(zip(words, words[1:])) if pair in own)
        return version_in([*words[start:], *[*chain(*after)][:AFTER_NOTICE]])

    def scan(self, text: str) -> Iterator[tuple[int, int, str, float, float, str | None]]:
        """Start and end, family, probability, similarity and version of each notice."""
        paragraphs = text.split("\n")
        lines = [words_of(paragraph.encode()) for paragraph in paragraphs]
        ends = [*accumulate(len(paragraph) + 1 for paragraph in paragraphs)]
        last, taken = -1, 0  # words at the beginning of line ``last`` that belong to a notice before
        for i, line in enumerate(lines):
            if i < last:
                continue
            start = ends[i] - 1 - len(paragraphs[i])
            words = line[taken:] if i == last else line
            if found := self.match(words):
                used = self.used(found[0], words)
                notice, words = words[:used], words[used:]
                yield start, ends[i] - 1, *found, self.version(found[0], notice, [words, *lines[i + 1 : i + 2]])
            if run_on := self.wrapped(words, lines, i + 1):
                last, taken, found = run_on
                notice = [*words[-self.reach :], *chain(*lines[i + 1 : last]), *lines[last][:taken]]
                after = [lines[last][taken:], *lines[last + 1 : last + 2]]
                yield start, ends[last] - 1, *found, self.version(found[0], notice, after)


def _varied(notice: list[bytes], fill: list[bytes], random: np.random.Generator) -> list[bytes]:
    """The notice with up to a tenth of its words lost, inside other words."""
    kept = [w for w in notice if random.random() > 0.1 * random.random()]
    before, after = (random.choice(len(fill), random.integers(0, 8)) if fill else [] for _ in range(2))
    return [*(fill[i] for i in before), *kept, *(fill[i] for i in after)]


def _features(rows: dict[Gram, int], texts: list[list[bytes]]) -> np.ndarray:
    x = np.zeros((len(texts), len(rows) + 1), np.float32)
    x[:, -1] = 1
    for i, words in enumerate(texts):
        x[i, [rows[g] for g in grams(words) if g in rows]] = 1
    return x


def _ordinary(lines: list[list[bytes]], notices: list[frozenset[Gram]]) -> Iterator[list[bytes]]:
    """The lines that are no part of a notice; as background, notices would
    teach that they are ordinary text."""
    known = frozenset().union(*notices)
    for i, words in enumerate(lines):
        own = known.intersection(zip(words, words[1:]))
        if own:
            around = [w for line in lines[max(i - 1, 0) : i + 2] for w in line]
            near = known.intersection(zip(around, around[1:]))
            if any(p & own and len(p & near) >= len(p) / 2 for p in notices):
                continue
        if words:
            yield words


def fit(background: list[str]) -> LicenceModel:
    """Learn from the notices and from the paragraphs of ``background``."""
    random = np.random.default_rng(0)
    families = [*NOTICES, UNKNOWN]
    notices = {family: [words_of(n.encode()) for n in texts] for family, texts in NOTICES.items()}
    pairs = {family: [frozenset(zip(n, n[1:])) for n in texts] for family, texts in notices.items()}
    every = [p for texts in pairs.values() for p in texts]
    plain = [words for text in background for words in _ordinary([words_of(p.encode()) for p in text.split("\n")], every)]
    fill = [w for words in plain[:500] for w in words]
    texts, labels = [], []
    for number, family in enumerate(NOTICES):
        for notice in notices[family]:
            texts += [_varied(notice, fill, random) for _ in range(COPIES)]
            labels += [number] * COPIES
    unknown = [*plain, *(words_of(o.encode()) for o in OTHERS for _ in range(COPIES // 2))]
    texts += unknown
    labels += [len(NOTICES)] * len(unknown)
    rows = {g: i for i, g in enumerate(sorted({g for own in notices.values() for n in own for g in grams(n)}))}
    x, y = _features(rows, texts), np.eye(len(families), dtype=np.float32)[labels]
    unseen = np.arange(len(x)) % 5 == 0
    # Notices weigh the same whatever their family, and ordinary text as much as an average family.
    ordinary = y[~unseen][:, -1:]
    balance = np.where(ordinary > 0, (1 - ordinary).sum() / len(NOTICES) / max(ordinary.sum(), 1), 1)

    def softmax(logits: np.ndarray) -> np.ndarray:
        raised = np.exp(logits - logits.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    weights = np.zeros((x.shape[1], len(families)), np.float32)
    for _ in range(300):
        slope = balance * (softmax(x[~unseen] @ weights) - y[~unseen]) / balance.sum()
        weights -= 2.0 * (x[~unseen].T @ slope + 1e-4 * weights)
    # The temperature under which unseen copies are the least surprising.
    logits = x[unseen] @ weights
    surprise = {h: -np.log((softmax(logits / h) * y[unseen]).sum(axis=1) + 1e-9).mean() for h in np.geomspace(0.1, 10, 41)}
    # Twice the longest notice, as line marks and a few other words may stand in between.
    reach = 2 * max(len(n) for own in notices.values() for n in own)
    versioned = frozenset(family for family, own in notices.items() if any(map(version_in, own)))
    return LicenceModel(families, rows, weights, min(surprise, key=surprise.get), pairs, reach, versioned)


def train(docs: DataFrame, background_rows: int = BACKGROUND_ROWS) -> LicenceModel:
    """Fit with the paragraphs of ``background_rows`` documents, picked by hash."""
    order = F.xxhash64("doc_id")
    ids = [r.doc_id for r in docs.select("doc_id").where("doc_id is not null").orderBy(order, "doc_id").limit(background_rows).collect()]
    texts = docs.where(F.col("doc_id").isin(ids) & F.col("text").isNotNull()).select("text").limit(background_rows).collect()
    return fit([row.text for row in texts])


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row for each notice in the whole texts of ``docs``: ``doc_id``,
    ``start`` and ``end`` (code points of the lines that hold it), ``licence``,
    ``probability``, ``similarity`` and ``version`` (null if the notice names none).

    Null and empty texts and texts without notices return no row; repeated rows
    return theirs again.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the notices, not the corpus

    @F.pandas_udf("array<struct<start: long, end: long, licence: string, probability: double, similarity: double, version: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([list(shared.value.scan(text)) if text else [] for text in texts], dtype=object)

    return docs.select("doc_id", F.explode(scan("text")).alias("notice")).select("doc_id", "notice.*")
