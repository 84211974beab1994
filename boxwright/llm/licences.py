"""Find licences by a positional index of their rarest words.

Each template contributes its words of highest IDF over the corpus, with their
places in the template.  Where a document has such words at the same distances
from each other, they point to one common start.  A start that gathers enough
weight counts once the template's key phrase stands where it has to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.textscan import Words, words_of
from boxwright.worker import provide_package

# Names that count wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label: key phrase, and the notice that contains it (opening sentences of the public licence texts).
# Files with a whole licence contain its opening sentence too.
TEMPLATES = {
    "mit": ("free of charge to any person",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    "apache": ("you may not use this file except in compliance",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    "gpl": ("redistribute it and or modify it under the terms",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    "bsd": ("with or without modification are permitted",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    "mpl": ("subject to the terms of the mozilla public license",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at"),
    "isc": ("for any purpose with or without fee",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
}
RARE_WORDS = 8
# Share of the rare words' weight that one start must gather.
ENOUGH = 0.5
NAMED_SCORE = 0.5

# Everything in ASCII but letters and digits separates words.
_BREAKS = np.zeros(256, bool)
_BREAKS[:128] = [not chr(b).isalnum() for b in range(128)]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def _hashes(words: list[str]) -> np.ndarray:
    return words_of(pa.array([" ".join(words)]), _BREAKS).hashes


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase starts in a row of words."""
    size = max(0, len(words) - len(phrase) + 1)
    hit = np.ones(size, bool)
    for i, word in enumerate(phrase):
        hit &= words[i:i + size] == word
    return np.flatnonzero(hit)


class Posting(NamedTuple):
    label: str
    place: int
    weight: float


class Index:
    """Postings of the rarest words, given each template word's IDF."""

    def __init__(self, idf: dict[str, float], templates: Mapping[str, tuple[str, str]] = TEMPLATES) -> None:
        self.postings: dict[int, list[Posting]] = {}
        self.keys = {}
        for label, (phrase, body) in templates.items():
            words = _words(body)
            found = _places(_hashes(words), _hashes(_words(phrase)))
            if not len(found) or not _words(phrase):
                raise ValueError(f"the notice of {label!r} does not contain its key phrase")
            rare = sorted(set(words), key=lambda w: (-idf[w], w))[:RARE_WORDS]
            total = sum(idf[w] for w in rare)
            places = {w: words.index(w) for w in rare}
            for word, name in zip(rare, _hashes(rare).tolist()):
                self.postings.setdefault(name, []).append(Posting(label, places[word], idf[word] / total))
            self.keys[label] = _hashes(_words(phrase)), int(found[0])
        self.names = np.sort(np.array(list(self.postings), np.uint64))

    def matches(self, words: np.ndarray, at: np.ndarray) -> dict[str, float]:
        """Verified labels with their score; ``at`` are the places of rare words."""
        votes: dict[tuple[str, int], float] = {}
        for place in at.tolist():
            for posting in self.postings[int(words[place])]:
                start = posting.label, place - posting.place
                votes[start] = votes.get(start, 0.0) + posting.weight
        found: dict[str, float] = {}
        for (label, start), weight in votes.items():
            if weight >= ENOUGH and weight > found.get(label, 0.0):
                key, offset = self.keys[label]
                if start + offset >= 0 and np.array_equal(words[start + offset:start + offset + len(key)], key):
                    found[label] = min(1.0, weight)
        return found


def _members(hashes: np.ndarray, names: np.ndarray) -> np.ndarray:
    return names[np.minimum(np.searchsorted(names, hashes), len(names) - 1)] == hashes


def word_idf(docs: DataFrame, text: str = "text",
             templates: Mapping[str, tuple[str, str]] = TEMPLATES) -> dict[str, float]:
    """IDF of every template word over all documents."""
    vocabulary = sorted({w for _, body in templates.values() for w in _words(body)})
    names = _hashes(vocabulary)
    order = np.argsort(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(0), _BREAKS)
            hit = np.flatnonzero(_members(words.hashes, names[order]))
            word = order[np.searchsorted(names[order], words.hashes[hit])]
            doc = np.searchsorted(words.first, hit, "right") - 1
            seen = np.unique(doc * len(names) + word) % len(names)
            yield pa.record_batch([pa.array(np.append(np.arange(len(names)), -1)),
                                   pa.array(np.append(np.bincount(seen, minlength=len(names)), len(batch)))],
                                  ["word", "docs"])

    counts = docs.select(text).mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs"))
    docs_with = {word: n for word, n in counts.collect()}  # one row per template word
    total = docs_with.get(-1, 0)
    return {w: float(np.log((total + 1) / (docs_with.get(i, 0) + 0.5))) for i, w in enumerate(vocabulary)}


def scan_licences(docs: DataFrame, text: str = "text", out: str = "licences",
                  templates: Mapping[str, tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add ``out``: struct ``n_words, n_named, first_word, last_word, named, labels, score``.

    ``named`` are labels whose name stands in the text (``n_named`` places, the
    first and last given by word number).  ``labels`` adds those whose notice
    was found; ``templates`` gives a key phrase and a notice of any length for each
    label.  Null and empty texts have no words and no labels; repeated rows
    get the same ones.  An empty table gives an empty result.
    """
    provide_package(docs.sparkSession)
    index = Index(word_idf(docs, text, templates), templates)
    phrases = [(label, _hashes(_words(phrase))) for phrase, label in PHRASES.items()]
    names, lists = ("n_words", "n_named", "first_word", "last_word"), ("named", "labels")

    def scan(column: pa.Array) -> pa.Array:
        words: Words = words_of(column, _BREAKS)
        bounds = words.first
        rare = np.flatnonzero(_members(words.hashes, index.names))
        places: dict[int, list[tuple[int, str]]] = {}
        for label, phrase in phrases:
            at = _places(words.hashes, phrase)
            doc = np.searchsorted(bounds, at, "right") - 1
            whole = at + len(phrase) <= bounds[doc + 1]
            for d, place in zip(doc[whole].tolist(), (at - bounds[doc])[whole].tolist()):
                places.setdefault(d, []).append((place, label))
        rare_of = np.searchsorted(rare, bounds)
        rows = []
        for d in range(len(column)):
            found = sorted(places.get(d, ()))
            own = rare[rare_of[d]:rare_of[d + 1]] - bounds[d]
            matched = index.matches(words.hashes[bounds[d]:bounds[d + 1]], own) if len(own) else {}
            named = sorted({label for _, label in found})
            rows.append({
                "n_words": int(bounds[d + 1] - bounds[d]), "n_named": len(found),
                "first_word": found[0][0] if found else None, "last_word": found[-1][0] if found else None,
                "named": named, "labels": sorted({*named, *matched}),
                "score": max([0.0, *matched.values(), *([NAMED_SCORE] if named else [])])})
        return pa.array(rows, pa.struct([*((n, pa.int64()) for n in names),
                                         *((n, pa.list_(pa.string())) for n in lists), ("score", pa.float64())]))

    kind = ", ".join([f"{n}: long" for n in names] + [f"{n}: array<string>" for n in lists] + ["score: double"])
    return docs.withColumn(out, F.arrow_udf(scan, f"struct<{kind}>")(F.col(text)))
