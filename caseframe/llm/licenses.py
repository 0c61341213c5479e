"""Find licenses in texts, whole ones and short notices, also when they were slightly changed.

Templates are held in an inverted index of winnowed fingerprints: of each window of adjacent word
runs, hashed, only the least is kept.  The runs of a document that are in the index name candidates and
roughly where they begin.  A banded alignment there tells how much of the template is matched.
A license's name and version must be there word for word, so that relatives aren't confused.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole license texts, in the folder ``license_texts`` under their SPDX names, and the words that tell each by name.
WHOLE_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSD-2-Clause": "Redistribution and use in source and binary forms",
    "BSD-3-Clause": "Redistribution and use in source and binary forms",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "ISC": "this software for any purpose with or without fee",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "Permission is hereby granted, free of charge",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: Short standard notices.  Words in brackets tell the license from others.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("BSD", "[Redistribution and use] in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met."),
    ("BSD-2-Clause", "Released under the [BSD 2-Clause] License."),
    ("BSD-3-Clause", "Released under the [BSD 3-Clause] License."),
    ("ISC", "Released under the [ISC License]."),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "Licensed under the [MIT License]."),
    ("MIT", "[Permission is hereby granted], free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
]
for _short, _name, _versions in [("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                 ("AGPL", "Affero General", ("3.0",))]:
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NOTICES += [
            (f"{_short}-{_version}", f"This work is licensed under the [GNU {_name} Public License, version {_number}]."),
            (f"{_short}-{_version}", f"This program is free software: you can redistribute it and/or modify it under the terms of "
                                     f"the [GNU {_name} Public License] as published by the Free Software Foundation, either "
                                     f"[version {_number} of the License], or (at your option) any later version.")]
for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under [CC {_short} {_version}]."),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons [{_name} {_version}] International License.")]

#: Templates of fewer words are indexed by all pairs of words, longer ones by winnowed runs of four.
SHORT = 40
WINDOW = 8
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
MATCHES = ("doc_id long, license string, coverage double, matched_words long, start_word long, end_word long, "
           "start_byte long, end_byte long")


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` adjacent words."""
    count = max(0, len(hashes) - size + 1)
    return sum(hashes[i:i + count] * FACTORS[i] for i in range(size))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of each window."""
    if len(hashes) <= window:
        return np.arange(len(hashes)) if window == 1 else np.array([np.argmin(hashes)])
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1) + np.arange(len(hashes) - window + 1))


class Template(NamedTuple):
    license: str
    words: np.ndarray
    telling: list[bytes]  # phrases that must be there, each between blanks
    telling_words: frozenset[bytes]
    size: int  # words in a run
    prints: np.ndarray
    places: np.ndarray


def template(name: str, text: str, telling: Sequence[str]) -> Template:
    hashes = hash_words(words_of(text.encode()))
    size, window = (2, 1) if len(hashes) < SHORT else (4, WINDOW)
    hashed = runs(hashes, size)
    places = winnow(hashed, window)
    phrases = [words_of(phrase.encode()) for phrase in telling]
    return Template(name, hashes, [b" " + b" ".join(p) + b" " for p in phrases], frozenset(sum(phrases, [])), size,
                    hashed[places], places)


@cache
def standard_templates() -> list[Template]:
    folder = files("caseframe.llm") / "license_texts"
    return [template(name, (folder / f"{name}.txt").read_text("utf-8"), [telling]) for name, telling in WHOLE_TEXTS.items()] + \
        [template(name, text, re.findall(r"\[(.*?)\]", text)) for name, text in NOTICES]


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most words matched in order, with ``text`` position less template position within ``band`` of ``shift``.

    Returns their number, the first matched position, as late as it can be, and the position after the last one.
    """
    begin, width = shift - band, 2 * band + 1
    near = np.zeros(len(template) + width, np.uint64)  # 0 stands for no word
    low, high = max(0, begin), min(len(text), begin + len(near))
    if low >= high:
        return 0, 0, 0
    near[low - begin:high - begin] = text[low:high]
    one = 1 << 32  # a cell holds the number of matches in its upper half, and where they begin in its lower half
    cells = np.zeros(width, np.int64)
    best, end = 0, 0
    for i, word in enumerate(template):
        same = np.flatnonzero(near[i:i + width] == word)
        matched = np.where(cells[same] > 0, cells[same], same + i) + one
        cells = np.append(cells[1:], cells[-1])
        if len(same):
            cells[same] = np.maximum(cells[same], matched)
            cells = np.maximum.accumulate(cells)
            if cells[-1] >> 32 > best >> 32:
                at = int(np.searchsorted(cells, cells[-1] >> 32 << 32))
                best, end = int(cells[at]), i + at + 1
    return best >> 32, begin + (best & (one - 1)), begin + end


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """Every place where a document matches at least ``least_coverage`` of a license's or notice's words.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``notices`` are names and texts of at
    least two words, instead of the standard ones; words in brackets must be matched as they are.  Words are
    compared without case and punctuation.  Of templates that match the same place, the one with most matched
    words, less those it lacks, is reported.  Returns a row for each match: ``doc_id``, ``license``,
    ``coverage``, ``matched_words``, and the span as word numbers and UTF-8 byte positions (ends excluded).
    Null, empty and clean texts give no row, and nor does an empty table.  Repeated rows are reported each time.

    A template is aligned where at least a tenth of its fingerprints lie in about the right order.
    """
    templates = standard_templates() if notices is None else [
        template(name, text, re.findall(r"\[(.*?)\]", text)) for name, text in notices]
    index: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for number, t in enumerate(templates):
        for print_, at in zip(t.prints.tolist(), t.places.tolist()):
            index[t.size][print_].append((number, at))
    index = {size: dict(prints) for size, prints in index.items()}
    listed = {size: np.array(sorted(prints), np.uint64) for size, prints in index.items()}

    def candidates(hashes: np.ndarray, named: set[int]) -> Iterator[tuple[Template, int, int]]:
        """Templates with the place where each may begin, less its own start, and how far that may be off."""
        shifts = defaultdict(list)
        for size in {templates[number].size for number in named}:
            hashed = runs(hashes, size)
            for at in np.flatnonzero(np.isin(hashed, listed[size])).tolist():
                for number, place in index[size][int(hashed[at])]:
                    if number in named:
                        shifts[number].append(at - place)
        for number, found in shifts.items():
            t = templates[number]
            band = max(2, len(t.words) // 10)
            cells = np.array(found) // band
            # Each cell together with the next one, so that no place lies at a border of all.
            pairs, counts = np.unique(np.concatenate([cells, cells - 1]), return_counts=True)
            for cell in pairs[counts * 10 >= len(t.prints)].tolist():
                yield t, (cell + 1) * band, 2 * band

    def matches(text: bytes) -> list[tuple]:
        words = words_of(text)
        present = set(words)
        named = {number for number, t in enumerate(templates) if t.telling_words <= present}
        if not named:
            return []
        hashes = hash_words(words)
        found = set()
        for t, shift, band in candidates(hashes, named):
            matched, start, end = align(t.words, hashes, shift, band)
            if matched >= least_coverage * len(t.words):
                span = b" " + b" ".join(words[start:end]) + b" "
                if all(phrase in span for phrase in t.telling):
                    found.add((len(t.words) - 2 * matched, end - start, start, end, t.license, matched, matched / len(t.words)))
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        places: list[tuple] = []
        for _, _, start, end, name, matched, coverage in sorted(found):
            if all(end <= taken[3] or taken[4] <= start for taken in places):
                places.append((name, coverage, matched, start, end, spans[start][0], spans[end - 1][1]))
        return places

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in MATCHES.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.float64(), *[pa.int64()] * 5]
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for match in matches(text.as_buffer().to_pybytes())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(scan, MATCHES)
