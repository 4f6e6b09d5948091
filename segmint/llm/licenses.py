"""License notices in texts: winnowed fingerprints, then alignment.

Templates are cut into word n-grams, winnowing keeps some of their hashes, and
an inverted index leads from a hash to its places in the templates. A hash
that a text shares puts a template beside it at some shift; hits with close
shifts are one candidate. A banded alignment of template and text then tells
how many of the template's words the text has in order, and from where to where.

Null, empty and blank texts have no match. A notice that occurs several times
is reported each time. A match has to hold the name and version that its template
states, as the notices of many licenses differ in nothing else. Where notices of two licenses overlap, the one with more
matched words stays, then the one first in alphabetical order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, column_values, free_name

#: How texts name the licenses of the GNU project and others in one line.
NAMED = {
    "AGPL-3.0": "GNU Affero General Public License, version 3", "GPL": "GNU General Public License",
    "GPL-2.0": "GNU General Public License, version 2", "GPL-3.0": "GNU General Public License, version 3",
    "LGPL": "GNU Lesser General Public License", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3", "Apache-2.0": "Apache License, Version 2.0",
    "BSD": "BSD License", "BSL-1.0": "Boost Software License, Version 1.0", "EPL-2.0": "Eclipse Public License, version 2.0",
    "ISC": "ISC License", "MIT": "MIT License", "MPL-2.0": "Mozilla Public License, version 2.0",
}
#: Program or library, license and version in the notice that the GNU project asks for.
GNU = [
    ("GPL-1.0", "program", "General", "1"), ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "library", "Lesser General", "3"), ("AGPL-3.0", "program", "Affero General", "3"),
]
#: Creative Commons terms in short and in full, and versions with the scope that their names state.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

#: Names and notices of common licenses, in the words that their publishers ask to use.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
    ("proprietary", "All rights reserved"),
    *((name, f"{start} under the {words}") for name, words in NAMED.items()
      for start in ("Licensed", "Released", "This work is licensed")),
    *((name, f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {words} Public "
             f"License as published by the Free Software Foundation, either version {version} of the License")
      for name, kind, words, version in GNU),
    *((f"CC-{short}-{version}", notice) for short, full in COMMONS.items() for version, scope in COMMONS_VERSIONS.items()
      for notice in (f"Licensed under CC {short} {version}",
                     f"Licensed under a Creative Commons {full if version == '4.0' else full.replace('NoDerivatives', 'NoDerivs')} "
                     f"{version} {scope} License")),
]

#: Words that name a license. With its version they tell a notice from one of another license in the same words.
NAMES = frozenset("apache affero boost bsd cc cc0 eclipse gnu isc lesser mit mozilla sil".split()) | {
    name.lower().replace("noderivatives", ending) for short, full in COMMONS.items() for name in (short, full)
    for ending in ("noderivatives", "noderivs")}
_VERSION = regex.compile(r"[0-9][0-9.]*")

#: Words of an n-gram, and n-grams of which winnowing keeps at least one.
GRAM_WORDS = 3
WINNOW = 2
#: Templates of fewer words are found by two-word n-grams.
SHORT_WORDS = 8
#: How far the words of a text may shift against a template, at most.
BAND = 4
#: Least share of a template's words that a match has.
LEAST_COVERAGE = 0.8

_WORD = regex.compile(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*")

MATCHES = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("matched_words", T.IntegerType()), T.StructField("span_start", T.LongType()),
    T.StructField("span_end", T.LongType())]))


@dataclass
class Match:
    """A notice found in the words ``first`` to ``last`` of a text."""

    license: str
    coverage: float
    matched_words: int
    first: int
    last: int


def winnow(hashes: list[int], window: int) -> dict[int, int]:
    """Place and hash of the smallest, rightmost hash of every ``window`` consecutive ones."""
    kept = {}
    for start in range(max(len(hashes) - window + 1, 1)):
        part = hashes[start : start + window]
        place = max(range(len(part)), key=lambda i: (-part[i], i))
        kept[start + place] = part[place]
    return kept


def template_grams(words: np.ndarray) -> tuple[int, dict[int, int]]:
    """Words of an n-gram, and place and hash of those that lead to a template.

    With as many words changed as a match may lack, the longest run of intact
    ones still holds one of these n-grams.
    """
    matched = int(np.ceil(LEAST_COVERAGE * len(words) - 1e-9))
    run = -(-matched // (len(words) - matched + 1))
    if len(words) < SHORT_WORDS or run < GRAM_WORDS:
        return 2, dict(enumerate(gram_hashes(words, 2).tolist()))
    hashes = gram_hashes(words, GRAM_WORDS).tolist()
    return GRAM_WORDS, winnow(hashes, WINNOW) if run >= GRAM_WORDS + WINNOW - 1 else dict(enumerate(hashes))


class LicenseIndex:
    """Templates as word ids, with an inverted index of their n-grams for each length of these."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.vocabulary: dict[str, int] = {}
        self.templates = [
            (name, np.array([self.vocabulary.setdefault(word.lower(), len(self.vocabulary) + 1)
                             for word in _WORD.findall(text)], np.int64))
            for name, text in templates]
        # names are written with a capital letter; "by" is none where it isn't
        self.named = [{self.vocabulary[word.lower()] for word in _WORD.findall(text)
                       if word.lower() in NAMES and not word.islower() or _VERSION.fullmatch(word)} for _, text in templates]
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = {2: defaultdict(list), GRAM_WORDS: defaultdict(list)}
        for number, (_, words) in enumerate(self.templates):
            size, grams = template_grams(words)
            for place, gram in grams.items():
                self.index[size][gram].append((number, place))
        self.known = {size: np.array(sorted(index), np.int64) for size, index in self.index.items()}

    def scan(self, text: str) -> list[Match]:
        """Matches in ``text``, in its order."""
        known = self.vocabulary.get
        words = np.array([known(word.lower(), 0) for word in _WORD.findall(text)], np.int64)
        shifts = defaultdict(list)
        for size, index in self.index.items():
            grams = gram_hashes(words, size)
            for place in np.flatnonzero(np.isin(grams, self.known[size])).tolist():
                for number, at in index[int(grams[place])]:
                    shifts[number].append(place - at)
        matches = [(number, self._align(number, words, shift)) for number, found in shifts.items()
                   for shift in _separate(found, self._band(number)) if self._may_match(number, words, shift)]
        return self._without_overlaps([
            match for number, match in matches if match.coverage >= LEAST_COVERAGE
            and self.named[number].issubset(words[match.first : match.last + 1].tolist())])

    def _band(self, number: int) -> int:
        """Words that the text may shift; few for a short notice, which may follow upon itself."""
        return min(BAND, len(self.templates[number][1]) // 2)

    def _may_match(self, number: int, words: np.ndarray, shift: int) -> bool:
        """Whether enough of a template's words stand beside it at all, in whatever order."""
        template, band = self.templates[number][1].tolist(), self._band(number)
        beside = set(words[max(shift - band, 0) : max(shift + len(template) + band, 0)].tolist())
        return sum(word in beside for word in template) / len(template) >= LEAST_COVERAGE

    def _align(self, number: int, words: np.ndarray, shift: int) -> Match:
        """Longest common subsequence of a template and the text beside it, within the band.

        A cell holds the words matched so far, the first of them and the last,
        negated, so that the largest cell is the longest and then tightest match.
        """
        (name, template), band = self.templates[number], self._band(number)
        nothing = (0, 0, 0)
        above = [nothing] * (2 * band + 2)
        for i, word in enumerate(template.tolist()):
            row = []
            for j in range(2 * band + 1):
                at = shift + i + j - band
                cell = max(above[j + 1], row[-1] if row else nothing)
                if 0 <= at < len(words) and words[at] == word:
                    count, first, _ = above[j]
                    cell = max(cell, (count + 1, first if count else at, -at))
                row.append(cell)
            above = [*row, nothing]
        count, first, last = max(above)
        return Match(name, count / len(template), count, first, -last)

    @staticmethod
    def _without_overlaps(matches: list[Match]) -> list[Match]:
        kept: list[Match] = []
        taken: set[int] = set()
        for match in sorted(matches, key=lambda m: (-m.matched_words, -m.coverage, m.license, m.first)):
            span = range(match.first, match.last + 1)
            if taken.isdisjoint(span):
                taken.update(span)
                kept.append(match)
        return sorted(kept, key=lambda m: m.first)


def gram_hashes(words: np.ndarray, gram_words: int) -> np.ndarray:
    """A hash of every n-gram of word ids; 0 where a word is in no template."""
    size = max(len(words) - gram_words + 1, 0)
    hashes, known = np.zeros(size, np.int64), np.ones(size, bool)
    for i in range(gram_words):
        hashes = hashes * 1_000_003 + words[i : i + size]
        known &= words[i : i + size] > 0
    return np.where(known, hashes * 0x1E3779B97F4A7C15, 0)


def _separate(shifts: list[int], band: int) -> list[int]:
    """One shift for each cluster of shifts that a band covers."""
    found: list[int] = []
    for shift in sorted(shifts):
        if not found or shift > found[-1] + band:
            found.append(shift)
    return found


def scan_licenses(df: DataFrame, text: str = "text", templates: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row for every notice in a text: the columns of ``df`` but the text, and what was found.

    ``span_start`` and ``span_end`` are its characters in the text, the end
    not included. Columns of ``df`` with the name of a new one are left out.
    """
    index = LicenseIndex(templates)

    def found(value: str | None) -> list[dict]:
        matches = index.scan(value or "")
        spans = [word.span() for word in _WORD.finditer(value)] if matches else []
        return [{"license": m.license, "coverage": m.coverage, "matched_words": m.matched_words,
                 "span_start": spans[m.first][0], "span_end": spans[m.last][1]} for m in matches]

    def task() -> Callable[[pa.Array], list[list]]:
        return lambda column: [[found(value) for value in column_values(column)]]

    name = free_name(df, "notices")
    carried = [c for c in df.columns if c != text and c.lower() not in MATCHES.elementType.names]
    rows = add_columns(df, text, [T.StructField(name, MATCHES)], task)
    return rows.select(*carried, F.inline(name))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
