"""License notices in documents, wherever they stand and however their lines are broken.

A notice may lack or add a small part of the words of a known wording.  A wording is
therefore cut into one piece more than words may differ: at least one piece stands
unchanged in every such notice.  The words around such a piece are a candidate block.
It is compressed once for every wording, with the wording as the compressor's
dictionary: the wording that makes it smallest is the likeliest one.  In that order the
wordings are compared with the block word by word, and the first that differs in few
enough words is reported, with exactly the words that the notice lacks or adds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.words import text_chunks

# Usual wordings of license notices.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

MAX_DIFFERENCE = 0.15      # words lacking or added, per word of the wording
WORD = re.compile(r"\w++(?:[.+-]++\w++)*+")    # never steps back, so long runs of dashes or dots cost nothing
VERSION = re.compile(r"\d")
LEVEL = 3                  # of compression

NOTICES = "array<struct<license string, line int, reduction double, lacking array<string>, added array<string>>>"
NOTICE = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("reduction", pa.float64()),
                             ("lacking", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))


def align(wording: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]]:
    """Where a wording stands among words with the fewest differences.

    Returns the first word, the word after the last, and what is lacking and added between.
    """
    row = [(0, at, None) for at in range(len(words) + 1)]    # differences, first word, steps
    for known in wording:
        above, row = row, [(row[0][0] + 1, 0, (row[0][2], 0, known))]
        for at, word in enumerate(words):
            if word == known:
                row.append(above[at])
            elif above[at + 1][0] <= row[at][0]:
                count, first, steps = above[at + 1]
                row.append((count + 1, first, (steps, 0, known)))
            else:
                count, first, steps = row[at]
                row.append((count + 1, first, (steps, 1, word)))
    end = min(range(len(row)), key=lambda at: row[at][0])
    _, first, steps = row[end]
    changed = [], []
    while steps:
        steps, kind, word = steps
        changed[kind].append(word)
    return first, end, changed[0][::-1], changed[1][::-1]


class Wording:
    """One wording of a license, the pieces that give it away, and a compressor primed with it."""

    def __init__(self, license_id: str, text: str):
        self.license_id, self.words = license_id, WORD.findall(text.lower())
        self.reach = int(MAX_DIFFERENCE * len(self.words))
        cuts = [len(self.words) * k // (self.reach + 1) for k in range(self.reach + 2)]
        self.pieces = [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        known = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        self.primed = zstandard.ZstdCompressor(level=LEVEL, dict_data=known)

    def places(self, joined: str) -> Iterator[int]:
        """Where the wording would begin, by each of its pieces among words joined by spaces."""
        for offset, piece in self.pieces:
            piece = f" {' '.join(piece)} "
            at, seen, number = joined.find(piece), 0, 0
            while at >= 0:
                number, seen = number + joined.count(" ", seen, at), at
                yield number - offset
                at = joined.find(piece, at + 1)


@dataclass
class Notice:
    """A confirmed notice: its words from ``first`` to before ``end``, and the bytes that knowing the wording saves."""

    first: int
    end: int
    license_id: str
    lacking: list[str]
    added: list[str]
    saved: int
    size: int

    @property
    def gain(self) -> int:
        """Bytes saved, less those it takes to tell the differences."""
        return self.saved - sum(len(word) + 1 for word in self.lacking + self.added)


class Scanner:
    """Finds the notices of all given wordings."""

    def __init__(self, wordings: dict[str, list[str]]):
        self.alone = zstandard.ZstdCompressor(level=LEVEL)
        self.known = [Wording(license_id, text) for license_id, texts in wordings.items() for text in texts]
        # the words of every piece, longest first: a text that lacks a word of each piece has no notice
        self.hints = sorted({tuple(sorted(set(piece), key=lambda w: (-len(w), w)))
                             for wording in self.known for _, piece in wording.pieces})

    def blocks(self, words: list[str]) -> set[tuple[int, int]]:
        """Candidate blocks: as many words as a wording has, and may add, around each of its pieces."""
        joined = f" {' '.join(words)} "
        return {(max(place - wording.reach, 0), min(place + len(wording.words) + wording.reach, len(words)))
                for wording in self.known for place in wording.places(joined)}

    def best(self, words: list[str], begin: int, end: int) -> Notice | None:
        """The notice in a block by the wording that reduces its size most and agrees with its words."""
        block = words[begin:end]
        data = " ".join(block).encode()
        for wording in sorted(self.known, key=lambda wording: len(wording.primed.compress(data))):
            if len(wording.words) - wording.reach > len(block):
                continue
            first, last, lacking, added = align(wording.words, block)
            if len(lacking) + len(added) <= wording.reach and not any(VERSION.search(w) for w in lacking + added):
                notice = " ".join(block[first:last]).encode()
                size = len(self.alone.compress(notice))
                return Notice(begin + first, begin + last, wording.license_id, lacking, added,
                              size - len(wording.primed.compress(notice)), size)
        return None

    def notices(self, text: str) -> list[dict]:
        """All notices of a text in order; of those that overlap, the one that its wording shortens most."""
        text = text.lower()
        if not any(all(word in text for word in piece) for piece in self.hints):
            return []
        words = WORD.findall(text)
        found = [notice for block in self.blocks(words) if (notice := self.best(words, *block))]
        taken, chosen = set(), []
        for notice in sorted(found, key=lambda n: (-n.gain, n.first, n.end, n.license_id)):
            if taken.isdisjoint(range(notice.first, notice.end)):
                taken.update(range(notice.first, notice.end))
                chosen.append(notice)
        if not chosen:
            return []
        starts = [m.start() for m in WORD.finditer(text)]
        line, seen, out = 1, 0, []
        for notice in sorted(chosen, key=lambda n: n.first):
            line, seen = line + text.count("\n", seen, starts[notice.first]), starts[notice.first]
            out.append({"license": notice.license_id, "line": line, "reduction": notice.saved / notice.size,
                        "lacking": notice.lacking, "added": notice.added})
        return out


def scan_licenses(documents: DataFrame, wordings: dict[str, list[str]] = WORDINGS) -> DataFrame:
    """License notices of every document.

    Reads ``doc_id`` and ``text``.  A notice may stand alone, inside a longer line or
    paragraph, or run over several lines.  Returns per row ``doc_id``, ``licenses``
    (distinct ids in order, empty if there is none) and ``notices``: license, line from 1
    on which it begins, size reduction by knowing the wording, and the words that it lacks
    or adds against the usual wording.  Another version number is another license.
    Null and empty texts have no notice; repeated rows are scanned and returned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings)
        for chunk in text_chunks(batches):
            notices = [scanner.notices(text or "") for text in chunk.column("text").to_pylist()]
            yield pa.record_batch([chunk.column("doc_id"), pa.array(notices, NOTICE)], ["doc_id", "notices"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, notices {NOTICES}")
    return found.select("doc_id", F.array_distinct("notices.license").alias("licenses"), "notices")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
