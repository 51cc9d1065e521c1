"""Licences of files, by their own notices or by the nearest licence file above them.

A file's notice is what it says within a few words of any word on licences or copyright.
Notices and licence templates are sets of neighbouring word pairs, each weighed by how few
licences have it. The score is the cosine between a template and the part of it that the
notice holds, so names of holders, years and other words of the file never lower it, and a
file's licence doesn't depend on other files. A file without a recognised notice takes the
licence of the nearest directory above it that has a licence file, found by joining each
directory's ancestors with the directories of licence files.

Null paths count as the top directory, null and empty texts have no notice. Of equal
matches the longest template is taken, then the first licence by name; of several licence
files in a directory the first by name. Repeated rows are files of
their own. An empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, text_slices

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """Neither the name of

nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior
written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""

# Beginnings of licences that quote others.
_GNU_TEXT = """GNU {0} Version 3, {1} 2007

Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.

{2}"""

# What licensors ask to be put into files, short mentions, titles of long licences (whose texts
# also quote the notice to use) and the terms of short ones. Between paragraphs a file may have names,
# years or numbers.
TEMPLATES = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", f"{_BSD}\n\n{_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("ISC", "ISC License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""),
    ("MIT", "MIT License"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at"""),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("AGPL-3.0", _GNU_TEXT.format("Affero General Public License", "19 November", """Preamble The GNU Affero General Public License is
a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community""")),
    ("GPL-3.0", _GNU_TEXT.format("General Public License", "29 June", """Preamble The GNU General Public License is a free, copyleft
license for software and other kinds of works. The licenses for most software and other practical works""")),
    *((f"{short}-{version}", text)
      for short, name, version in (("AGPL", "Affero General Public License", "3.0"), ("GPL", "General Public License", "1.0"),
                                   ("GPL", "General Public License", "2.0"),
                                   ("GPL", "General Public License", "3.0"),
                                   ("LGPL", "Library General Public License", "2.0"), ("LGPL", "Lesser General Public License", "2.1"),
                                   ("LGPL", "Lesser General Public License", "3.0"))
      for text in (_GNU.format(name, version.removesuffix(".0")), f"GNU {name}, version {version.removesuffix('.0')}",
                   f"GNU {name} v{version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')} License", f"SPDX-License-Identifier: {short}-{version}-only",
                   f"SPDX-License-Identifier: {short}-{version}-or-later")),
)
NOTICE_WORD = r"licen[sc]e|copyright|spdx|hereby granted"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
# Words before and after a notice word that belong to the notice.
REACH = 80
_WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_NOTICE_PART = re.compile(r"license|copyright|spdx|hereby")


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower().replace("licence", "license"))


def _neighbours(words: list[str]) -> Iterator[tuple[str, str]]:
    return zip(words, words[1:], strict=False)


def _pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words of a text's notice."""
    words = _words(text)
    found: set[tuple[str, str]] = set()
    done = 0
    for at, word in enumerate(words):
        if _NOTICE_PART.search(word):
            found.update(_neighbours(words[max(done, at - REACH):at + REACH + 1]))
            done = at + REACH
    return found


@lru_cache(maxsize=1)
def _templates() -> list[tuple[str, dict[tuple[str, str], float]]]:
    """Licence and squared weights of each template's pairs, the longest template first."""
    names = sorted({name for name, _ in TEMPLATES})
    known = [(name, {pair for part in text.split("\n\n") for pair in _neighbours(_words(part))}) for name, text in (*TEMPLATES, *((n, f"SPDX-License-Identifier: {n}") for n in names))]
    licences = Counter(pair for name in names for pair in set().union(*(pairs for n, pairs in known if n == name)))
    known.sort(key=lambda k: (-len(k[1]), k[0]))
    return [(name, {pair: math.log(1 + len(names) / licences[pair]) ** 2 for pair in sorted(pairs)}) for name, pairs in known]


def best_match(text: str) -> tuple[str, float] | None:
    """The licence whose template a text's notice holds most of, and the cosine."""
    notice, best = _pairs(text), None
    for name, weights in _templates() if notice else ():
        share = sum(w for pair, w in weights.items() if pair in notice) / sum(weights.values())
        score = round(math.sqrt(share), 9)
        if score > (best[1] if best else 0):
            best = name, score
    return best


def notice_licence(text: str | Column, least: float = 0.9) -> Column:
    """``licence`` and ``score`` of every text, null if no template scores ``least``."""
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<licence:string,score:double>")
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [best_match(t) for texts in text_slices(batch) for t in texts]
            found = [f if f and f[1] >= least else (None, None) for f in found]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["licence", "score"])

    # Texts without a notice stay where they are.
    return matched(F.when(text.rlike(f"(?i){NOTICE_WORD}"), text))


def file_licences(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  least: float = 0.9) -> DataFrame:
    """One row per file: ``id``, ``path``, ``licence`` (null if none is found), ``score`` of
    the match it rests on, ``origin`` (own, inherited or none) and ``licence_path``."""
    parts = F.split(F.coalesce(F.col(path_col), F.lit("")), "/")
    placed = (files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.element_at(parts, -1).alias("name"),
                           F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("directory"),
                           notice_licence(text_col, least).alias("own"))
              .select("id", "path", "name", "directory", "own.licence", "own.score"))
    granted = F.min(F.struct("name", "path", "licence", "score")).alias("granted")
    sources = placed.filter(F.col("name").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("directory").agg(granted)

    # Directories, not files, look for the nearest licence above them.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    ancestors = placed.select("directory").distinct().select("directory", F.posexplode(above).alias("depth", "ancestor"))
    nearest = (ancestors.join(sources.withColumnRenamed("directory", "ancestor"), "ancestor")
               .groupBy("directory").agg(F.max_by("granted", "depth").alias("granted")))
    has_own = F.col("licence").isNotNull()
    # Stored apart from the grouping, so that the files of a very large directory can be split.
    return placed.join(stored(nearest), "directory", "left").select(
        "id", "path", F.coalesce("licence", "granted.licence").alias("licence"), F.coalesce("score", "granted.score").alias("score"),
        F.when(has_own, "own").when(F.col("granted").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(has_own, F.col("path")).otherwise(F.col("granted.path")).alias("licence_path"))
