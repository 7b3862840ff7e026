"""Which licence each file is under: its own notice, or its nearest folder's licence file.

Lines that speak of licensing are compared with short public licence notices by
the cosine of TF-IDF vectors.  A licence file's notice holds for its folder and
everything below that has no nearer one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.batches import add_columns
from gearwatch.session import ensure_checkpoint_dir

#: Usual notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
)
SIGNAL = re.compile(r"(?i)licen[sc]e|copyright|public domain|hereby granted|redistribution|spdx")
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.][a-z]+)?$"
LEAST_COSINE = 0.6


def terms(text: str) -> list[str]:
    """Words, numbers and pairs of neighbouring ones."""
    words = re.findall(r"[a-z]+|\d+(?:[.]\d+)*", text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class NoticeMatcher:
    """Sparse TF-IDF vectors of the notices."""

    def __init__(self, notices=NOTICES):
        self.names = [n for n, _ in notices]
        counts = [Counter(terms(t)) for _, t in notices]
        seen = Counter(t for c in counts for t in c)
        self.idf = {t: math.log((1 + len(counts)) / (1 + n)) + 1 for t, n in seen.items()}
        self.unseen = math.log(1 + len(counts)) + 1
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        for i, c in enumerate(counts):
            for t, w in self.vector(c).items():
                self.by_term.setdefault(t, []).append((i, w))

    def vector(self, counts: Counter) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.unseen) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / norm for t, w in weights.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The likeliest licence over all lines that speak of licensing, and its cosine."""
        top = (0.0, "")
        for line in {x for x in text.split("\n") if SIGNAL.search(x)} if SIGNAL.search(text) else ():
            cosines = [0.0] * len(self.names)
            for t, w in self.vector(Counter(terms(line))).items():
                for i, v in self.by_term.get(t, ()):
                    cosines[i] += w * v
            top = max([top, *zip(cosines, self.names)])
        return (top[1], min(1.0, top[0])) if top[0] >= LEAST_COSINE else (None, min(1.0, top[0]))


def own_licences(files: DataFrame) -> DataFrame:
    """Add ``own_licence`` (null: no notice) and ``similarity`` to files with a text."""

    def make():
        matcher = NoticeMatcher()
        return lambda texts: list(zip(*map(matcher.best, texts)))

    return add_columns(files, make, "own_licence string, similarity double")


def scan_licences(files: DataFrame) -> DataFrame:
    """Add ``licence`` and ``licence_from`` ('file', a folder's path, or null) to files with a path and a text.

    Of several licence files in a folder, the closest to its template counts.
    A null path is in no folder.  The text column is dropped.
    """
    ensure_checkpoint_dir(files.sparkSession)
    # Three joins read the result; without the checkpoint each would scan the texts again.
    found = own_licences(files).drop("text").withColumn("_folder", F.regexp_replace("path", r"/?[^/]*$", "")).checkpoint()
    given = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("own_licence").isNotNull()).groupBy(F.col("_folder").alias("_above")).agg(
        F.max(F.struct("similarity", "own_licence"))["own_licence"].alias("_given"))
    # One row per folder, so a folder with very many files is joined once.
    folders = found.where("_folder is not null").select("_folder").distinct()
    steps = F.split("_folder", "/")
    above = folders.select("_folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("_above")).distinct()
    nearest = above.join(given, "_above").groupBy("_folder").agg(F.max(F.struct(F.length("_above").alias("depth"), "_above", "_given")).alias("_near"))
    return found.join(nearest, "_folder", "left").withColumns({
        "licence": F.coalesce("own_licence", "_near._given"),
        "licence_from": F.when(F.col("own_licence").isNotNull(), F.lit("file")).otherwise(F.col("_near._above")),
    }).drop("_folder", "_near", "own_licence")
