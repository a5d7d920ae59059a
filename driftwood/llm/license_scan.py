"""Finding the licence of every file in a tree.

A file's lines, stretches of a line as long as a notice, and for licence files the whole text are compared with
licence notices by the cosine of their TF-IDF vectors; so are runs of lines that a notice is spread over. A notice
whose version or family words ("Lesser", "ShareAlike") contradict the text's is out. Document frequencies are counted over all files. Tasks only
know those of the notices' words; what could reach the limit if all other words weighed least gets the
frequencies of its other words by a join. A file without a notice of its own takes the licence of the nearest folder above it that holds
a licence file, found by joining folders with their ancestors' paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import scratch_root

MIN_COSINE = 0.6

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_SHORT = "This work is licensed under the GNU {}, version {}."
_CC = "This work is licensed under a Creative Commons {} {} International License."
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"


def _gnu(name: str, version: str) -> Sequence[str]:
    return _GNU_SHORT.format(name, version), _GNU.format(name, version)


# Common short notices by SPDX identifier.
NOTICES: dict[str, Sequence[str]] = {
    "Apache-1.1": ("Licensed under the Apache Software License, Version 1.1.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "GPL-2.0": _gnu(_GPL, "2"),
    "GPL-3.0": _gnu(_GPL, "3"),
    "LGPL-2.1": _gnu(_LGPL, "2.1"),
    "LGPL-3.0": _gnu(_LGPL, "3"),
    "AGPL-3.0": _gnu(_AGPL, "3"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", _CC.format("Attribution", "4.0")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", _CC.format("Attribution-ShareAlike", "4.0")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", _CC.format("Attribution-NonCommercial", "4.0")),
}

# Words that tell the licences of a family apart: a notice fits a text only if both have the same of them.
FAMILY_WORDS = {
    "lesser": "lesser",
    "lgpl": "lesser",
    "affero": "affero",
    "agpl": "affero",
    "sharealike": "sa",
    "sa": "sa",
    "noncommercial": "nc",
    "nc": "nc",
    "noderivatives": "nd",
    "noderivs": "nd",
    "nd": "nd",
}
# A number is a version after one of these words, and before "clause".
BEFORE_VERSION = {"version", "v", "license", "licence", "by", "attribution", "gpl", "bsd", "apache", *FAMILY_WORDS}
# Words on both sides of a stretch that are searched for these signs as well.
AROUND = 3

_words = re.compile(r"[^\W_]+(?:\.[0-9]+)*").findall
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([-_.].*)?$"


def signs(words: Sequence[str]) -> tuple[set[str], set[str]]:
    """The family words and the versions that the words name."""
    versions = set()
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        number = re.fullmatch(r"([a-z]*v)?([0-9]+(?:\.[0-9]+)*)", word)
        if number and (number[1] or before in BEFORE_VERSION or after == "clause"):
            versions.add(re.sub(r"(\.0)+$", "", number[2]))
    return {FAMILY_WORDS[word] for word in words if word in FAMILY_WORDS}, versions


def document_frequencies(files: DataFrame) -> DataFrame:
    """``word`` and ``files``, the number of files that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(word for text in batch["text"] for word in set(_words((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "files"])

    return files.select("text").mapInArrow(count, "word string, files bigint").groupBy("word").agg(F.sum("files").alias("files"))


class NoticeMatcher:
    """Finds what may be similar to a notice, from the document frequencies of the notices' words."""

    def __init__(self, notices: Mapping[str, Sequence[str]], frequency: Mapping[str, int], total: int, min_cosine: float):
        self.least = min_cosine
        self.notices = []
        for name, texts in notices.items():
            for text in texts:
                words = Counter(_words(text.lower()))
                idf = {word: 1 + math.log((1 + total) / (1 + frequency.get(word, 0))) for word in words}
                norm = math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items()))
                weights = {word: n * idf[word] / norm for word, n in words.items()}
                self.notices.append((name, words.total(), weights, signs(_words(text.lower()))))
        known = {word for _, _, weights, _ in self.notices for word in weights}
        self.idf = {word: 1 + math.log((1 + total) / (1 + frequency.get(word, 0))) for word in known}

    def possible(self, found: list[str], lines: Sequence[list[str]] = (), after: int = 0) -> Iterator[dict]:
        """Notice, product and norm without other words, and those words, for a line and its stretches.

        A notice may also begin with the line and run on in ``lines`` from number ``after``, up to one without words.
        """
        known = self.idf.keys() & set(found)
        for name, length, weights, (family, versions) in self.notices if known else ():
            stretches = []
            # No stretch has a higher cosine than the share of the notice that the text's words make up.
            if sum(weights[word] ** 2 for word in known if word in weights) >= self.least**2 - 1e-9:
                stretches.append((found, found))
                if len(found) > length:
                    starts = [i for i, word in enumerate(found) if word in weights]
                    stretches += [(found[i : i + length], found[max(0, i - AROUND) : i + length + AROUND]) for i in starts]
            if len(found) < length and 2 * sum(word in weights for word in found) >= len(found):
                run = list(found)
                at = after
                while at < len(lines) and lines[at] and len(run) < length + AROUND:
                    run += lines[at][: length + AROUND - len(run)]
                    at += 1
                if len(run) > len(found):
                    stretches.append((run[:length], run))
            for stretch, around in stretches:
                words = Counter(stretch)
                product = sum(n * self.idf[word] * weights[word] for word, n in words.items() if word in weights)
                norm = sum((n * self.idf[word]) ** 2 for word, n in words.items() if word in self.idf)
                others = [{"word": word, "n": n} for word, n in words.items() if word not in self.idf]
                if product < (self.least - 1e-9) * math.sqrt(norm + sum(x["n"] ** 2 for x in others)):
                    continue
                own_family, own_versions = signs(around)
                if own_family == family and (not own_versions or not versions or own_versions & versions):
                    yield {"name": name, "product": product, "norm": norm, "others": others}


def detect_licenses(
    files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``path``, ``own_license`` and ``similarity`` of every file, from its ``path`` and ``text``.

    The most similar line or part of one decides, or the whole text of a licence file. Files without a notice,
    with NULL or empty text have a NULL licence and similarity 0. Repeated rows are judged one by one.
    """
    scratch_root(files.sparkSession)
    notices = dict(notices)
    license_file = re.compile(LICENSE_FILE)
    frequencies = document_frequencies(files).checkpoint()
    total = files.count()
    wanted = sorted({word for texts in notices.values() for text in texts for word in _words(text.lower())})
    frequency = {row["word"]: row["files"] for row in frequencies.where(F.col("word").isin(wanted)).collect()}
    others_kind = pa.list_(pa.struct({"word": pa.string(), "n": pa.int64()}))
    kind = pa.list_(pa.struct({"name": pa.string(), "product": pa.float64(), "norm": pa.float64(), "others": others_kind}))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices, frequency, total, min_cosine)
        for batch in batches:
            found = []
            for path, text in zip(batch["path"], batch["text"]):
                text = text.as_py() or ""
                lines = [_words(line.lower()) for line in text.split("\n")]
                possible = [x for i, line in enumerate(lines) for x in matcher.possible(line, lines, i + 1)]
                if license_file.match((path.as_py() or "").rpartition("/")[2]):
                    possible += matcher.possible([word for line in lines for word in line])
                found.append(possible)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(found, kind)], ["path", "possible"])

    schema = "path string, possible array<struct<name: string, product: double, norm: double, others: array<struct<word: string, n: bigint>>>>"
    rows = files.select("path", "text").mapInArrow(detect, schema).withColumn("file", F.monotonically_increasing_id()).checkpoint()
    parts = rows.select("file", F.posexplode("possible").alias("part", "x")).select("file", "part", "x.*")
    idf = 1 + F.log((1 + total) / (1 + F.col("files")))
    others = parts.select("file", "part", F.inline("others")).join(frequencies, "word")
    others = others.groupBy("file", "part").agg(F.sum((F.col("n") * idf) ** 2).alias("rest"))
    similarity = F.col("product") / F.sqrt(F.col("norm") + F.coalesce("rest", F.lit(0.0)))
    scored = parts.join(others, ["file", "part"], "left").select("file", "part", "name", similarity.alias("similarity"))
    best = scored.where(F.col("similarity") >= min_cosine).groupBy("file").agg(
        F.max_by("name", F.struct("similarity", -F.col("part"))).alias("own_license"), F.max("similarity").alias("similarity")
    )
    return rows.join(best, "file", "left").select("path", "own_license", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def scan_licenses(
    files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Per file: ``path``, ``license``, ``license_from`` (``file``, ``folder`` or NULL), ``licensed_folder``, ``similarity``.

    Of several licence files in a folder the most similar one counts, then the first by path. A NULL path
    has no folder.
    """
    scratch_root(files.sparkSession)
    found = detect_licenses(files, notices, min_cosine).withColumn("folder", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1))
    found = found.checkpoint()
    name = F.regexp_extract("path", r"(?s)([^/]*)$", 1)
    licensed = found.where(name.rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
    licensed = licensed.groupBy(F.col("folder").alias("above")).agg(
        F.min_by("own_license", F.struct(-F.col("similarity"), "path")).alias("folder_license")
    )
    folders = found.where("path IS NOT NULL").select("folder").distinct()
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        folders.withColumn("above", F.explode(ancestors))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "folder_license"), F.length("above")).alias("nearest"))
    )
    joined = found.join(nearest, "folder", "left")
    inherited = F.col("own_license").isNull() & F.col("nearest").isNotNull()
    return joined.select(
        "path",
        F.coalesce("own_license", "nearest.folder_license").alias("license"),
        F.when(inherited, "folder").when(F.col("own_license").isNotNull(), "file").alias("license_from"),
        F.when(inherited, F.col("nearest.above")).alias("licensed_folder"),
        "similarity",
    )
