"""License scans: fingerprints pick candidate templates, banded alignment measures the match.

Templates are cut into word n-grams, and winnowing keeps the smallest hash of every few as their
fingerprints, filed in an inverted index. Where a text holds a fingerprint, the template is laid
over that place and both are aligned, allowing for some missing, extra or changed words. The index
and templates are small and fixed; each text is read once, whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_texts import TEXTS
from tessera.llm.words import Words, chunks, span_hashes, split_words, word_hashes

NGRAM = 3
WINNOW = 4
BAND = 8

# Short notices and openings as their licenses or common practice word them; case and punctuation do not matter.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "MIT-notice": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
ALL_TEMPLATES = tuple(dict.fromkeys([*TEMPLATES.items(), *TEXTS]))


def _plain_words(texts: pa.Array) -> Words:
    """Words of letters and digits, lower-cased; everything else in ASCII only separates them."""
    lowered = pc.ascii_lower(texts.fill_null(""))
    return split_words(lowered, separators=b"".join(bytes([b]) for b in range(128) if not chr(b).isalnum()))


def fingerprint_index(words: list[np.ndarray]) -> dict[int, list[tuple[int, int]]]:
    """Winnowed n-gram hashes of each template, with the template and place they come from."""
    index: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for number, template in enumerate(words):
        first = np.arange(max(1, len(template) - NGRAM + 1))
        grams = span_hashes(template, first, np.minimum(first + NGRAM, len(template)))
        for at in range(max(1, len(grams) - WINNOW + 1)):
            place = at + int(np.argmin(grams[at : at + WINNOW]))
            index[int(grams[place])].add((number, place))
    return {gram: sorted(places) for gram, places in index.items()}


def align(template: np.ndarray, words: np.ndarray, offset: int) -> list[int]:
    """Places in ``words`` matched by the template in order, near the diagonal that starts at ``offset``.

    The longest common subsequence within `BAND` words of the diagonal; -1 marks a template word
    without a match.
    """
    size, width = len(template), 2 * BAND + 1
    score = np.zeros((size + 1, width + 2), np.int32)
    for i in range(size - 1, -1, -1):
        for d in range(width - 1, -1, -1):  # d - BAND is how far the text runs ahead of the template
            j = offset + i + d - BAND
            hit = 0 <= j < len(words) and words[j] == template[i]
            score[i, d] = max(score[i + 1, d] + hit, score[i + 1, d - 1] if d else 0, score[i, d + 1])
    matched, d, i = [-1] * size, 0, 0
    while i < size and d < width:
        j = offset + i + d - BAND
        hit = 0 <= j < len(words) and words[j] == template[i]
        if hit and score[i, d] == score[i + 1, d] + 1:
            matched[i], i = j, i + 1
        elif score[i, d] == score[i, d + 1]:
            d += 1
        elif d and score[i, d] == score[i + 1, d - 1]:
            d, i = d - 1, i + 1
        else:
            i += 1
    return matched


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = ALL_TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """Find license notices in whole texts.

    ``templates`` are pairs of a license and a text that stands for it; a license may have several.
    Takes ``doc_id`` and ``text``; returns one row per match: ``doc_id``, ``license``, ``coverage`` (share of
    the template's words found, in order), and the span it takes up in the text: ``first_word``,
    ``n_words`` (words of letters and digits), ``first_byte`` and ``n_bytes`` (UTF-8). Matches below
    ``least_coverage`` are left out. Of overlapping ones the one stays that matches most words after
    those unmatched on either side are taken off, so an extra word or another version decides. Texts
    without a notice, null texts included, have no row; repeated rows each have theirs. Other
    columns are ignored.
    """
    templates = sorted(templates)
    names = [name for name, _ in templates]
    parsed = [word_hashes(_plain_words(pa.array([text]))) for _, text in templates]
    index = fingerprint_index(parsed)
    grams = np.array(sorted(index), np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = _plain_words(part.column("text"))
                hashes, bounds = word_hashes(words), words.row_bounds()
                first = np.arange(max(0, len(hashes) - NGRAM + 1))
                found = span_hashes(hashes, first, first + NGRAM)
                hits = np.flatnonzero(np.isin(found, grams))
                places: dict[int, set[tuple[int, int]]] = defaultdict(set)
                for at in hits.tolist():
                    row = int(words.row[at])
                    for number, place in index[int(found[at])]:
                        places[row].add((number, at - int(bounds[row]) - place))
                rows = []
                for row, starts in places.items():
                    mine, matches, last = hashes[bounds[row] : bounds[row + 1]], [], (-1, 0, 0)
                    for number, offset in sorted(starts):
                        if last[0] == number and offset - last[1] <= BAND // 2 and offset < last[2]:
                            continue  # this start lies in the match of the last one
                        last = (number, offset, 0)
                        template = parsed[number]
                        exact = offset >= 0 and np.array_equal(mine[offset : offset + len(template)], template)
                        held = list(range(offset, offset + len(template))) if exact else [j for j in align(template, mine, offset) if j >= 0]
                        if len(held) >= least_coverage * len(template):
                            last = (number, offset, held[-1] + 1)
                            unmatched = len(template) + held[-1] + 1 - held[0] - 2 * len(held)
                            matches.append((len(held) - unmatched, len(held) / len(template), number, held[0], held[-1] + 1))
                    taken: list[tuple[int, int]] = []
                    for _, coverage, number, i, j in sorted(matches, key=lambda m: (-m[0], -m[1], m[3], m[2])):
                        if all(j <= a or i >= b for a, b in taken):
                            taken.append((i, j))
                            rows.append((row, names[number], coverage, i, j - i))
                rows.sort(key=lambda r: (r[0], r[3]))
                row, license_, coverage, start, size = zip(*rows) if rows else ([], [], [], [], [])
                row, start, size = (np.array(c, np.int64) for c in (row, start, size))
                text_start = np.concatenate([[0], np.cumsum(pc.binary_length(part.column("text")).fill_null(0).to_numpy(zero_copy_only=False))])
                begin, end = words.start[bounds[row] + start], words.end[bounds[row] + start + size - 1]
                columns = [
                    part.column("doc_id").take(pa.array(row)), pa.array(license_, pa.string()), pa.array(coverage, pa.float64()),
                    pa.array(start), pa.array(size), pa.array(begin - text_start[row].astype(np.int64)), pa.array(end - begin),
                ]
                yield pa.record_batch(columns, names=["doc_id", "license", "coverage", "first_word", "n_words", "first_byte", "n_bytes"])

    schema = "doc_id long, license string, coverage double, first_word long, n_words long, first_byte long, n_bytes long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
