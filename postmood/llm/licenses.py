"""Find the licence of every file of a source tree.

Runs of consecutive lines, as notices are often wrapped, are compared with licence
templates by the cosine of their sparse TF-IDF vectors. A file without a licence of its own takes that of the
licence file in the nearest directory above it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices, by SPDX identifier, and how the texts of the licences begin.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
            "Released under the MIT License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
                     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the "
                     "names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
                     "Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
                     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution.",
                     "Licensed under the BSD 2-Clause License."],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
                "This work is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991"],
    "LGPL-2.1": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
                 "This work is licensed under the GNU Lesser General Public License, version 2.1.", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                 "This work is licensed under the GNU Lesser General Public License, version 3.", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                 "This work is licensed under the GNU Affero General Public License, version 3.", "GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC-BY-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Released under CC0 1.0."],
}
#: Names of files that speak for their whole directory.
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying)(?:\.[a-z]+)?$"
MIN_COSINE = 0.75
#: Two licences are too close to call if the cosines differ by less than this, the
#: notice has the same words in common with both, and lacks one that only the
#: closer template has, such as the version.
MIN_LEAD = 0.05


def _terms(line: str) -> list[str]:
    """Lower-case words without comment marks; versions such as 2.0 and names
    such as by-nc stay whole."""
    return [t for t in (w.strip(".-,;:()\"'#*/%!<>=|") for w in line.lower().split()) if t]


class Templates:
    """TF-IDF vectors of the templates, given in how many lines of the corpus
    each of their words occurs. Other words weigh like the average of these, so
    that a word more in a notice counts the same in a corpus of any size."""

    def __init__(self, lines_with: dict[str, int], n_lines: int, templates: dict[str, list[str]]):
        self.idf = {t: math.log((n_lines + 2) / (lines_with.get(t, 0) + 1)) for t in vocabulary(templates)}
        self.other = sum(self.idf.values()) / max(len(self.idf), 1)
        self.names, self.words, self.having = [], [], {}
        for name, texts in templates.items():
            for terms in map(_terms, texts):
                for t, weight in self.vector(terms).items():
                    self.having.setdefault(t, []).append((len(self.names), weight))
                self.names.append(name)
                self.words.append(set(terms))
        self.longest = max((len(_terms(text)) for texts in templates.values() for text in texts), default=0) * 5 // 4

    def vector(self, terms: list[str]) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.other) for t, n in Counter(terms).items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / length for t, w in weights.items()}

    def telling(self, min_cosine: float = MIN_COSINE) -> set[str]:
        """Words of which every notice that reaches the cosine has at least one:
        without a template's rarest words the rest can't reach it."""
        found, weights = set(), [{} for _ in self.names]
        for term, having in self.having.items():
            for i, weight in having:
                weights[i][term] = weight
        for vector in weights:
            left = 1.0
            for term in sorted(vector, key=vector.get, reverse=True):
                if left < min_cosine ** 2 - 1e-9:
                    break
                found.add(term)
                left -= vector[term] ** 2
        return found

    def best(self, terms: list[str], min_cosine: float = 0.0) -> tuple[float, float, str]:
        """How much of the words the closest template explains, the cosine, and
        the licence, which is empty if two are too close to call."""
        counts = Counter(terms)
        length = math.sqrt(sum((n * self.idf.get(t, self.other)) ** 2 for t, n in counts.items())) or 1.0
        cosines = [0.0] * len(self.names)
        for t, n in counts.items():
            if t in self.having:
                weight = n * self.idf[t] / length
                for i, other in self.having[t]:
                    cosines[i] += weight * other
        cosine, name = max(zip(cosines, self.names))
        if cosine < min_cosine:
            return 0.0, 0.0, ""
        closest = self.words[cosines.index(cosine)]
        unclear = any(other != name and cosine - c < MIN_LEAD and not closest <= words and words.intersection(terms) == closest.intersection(terms)
                      for c, other, words in zip(cosines, self.names, self.words))
        return cosine * length, cosine, "" if unclear else name

    def best_run(self, lines: list[list[str]], telling: set[str], min_cosine: float = MIN_COSINE) -> tuple[float, float, str]:
        """The run of lines of which a template explains most, among those that
        reach the cosine: runs around a telling word, not much longer than the
        longest template. A single line may have any length."""
        best, tried = (0.0, 0.0, ""), set()
        for at in (i for i, terms in enumerate(lines) if not telling.isdisjoint(terms)):
            before, first = 0, at
            while first >= 0 and (first == at or before + len(lines[at]) <= self.longest):
                size, end = before + len(lines[at]), at + 1
                while (first, end) not in tried:
                    tried.add((first, end))
                    best = max(best, self.best([t for terms in lines[first:end] for t in terms], min_cosine))
                    size += len(lines[end]) if end < len(lines) else self.longest + 1
                    if size > self.longest:
                        break
                    end += 1
                first -= 1
                before += len(lines[first]) if first >= 0 else 0
        return best


def vocabulary(templates: dict[str, list[str]]) -> set[str]:
    return {t for texts in templates.values() for text in texts for t in _terms(text)}


def _lines(batch: pa.RecordBatch) -> Iterator[list[list[str]]]:
    """The words of each line that has any, for every text."""
    for text in batch.column("text"):
        yield [terms for terms in map(_terms, (text.as_py() or "").split("\n")) if terms]


def own_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine) of the files with a licence notice in any lines;
    of several notices the one that a template explains most of counts. A notice
    that fits two licences equally well gives none."""
    templates = templates or TEMPLATES
    known = vocabulary(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for lines in _lines(batch):
                seen[""] += len(lines)
                for terms in lines:
                    seen.update(known.intersection(terms))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    counts = {r.term: r.n for r in files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    model = Templates(counts, counts.pop("", 0), templates)
    telling = model.telling(min_cosine)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = {row: x for row, lines in enumerate(_lines(batch)) if (x := model.best_run(lines, telling, min_cosine))[2]}
            yield pa.RecordBatch.from_arrays([batch.column("path").take(pa.array(list(best), pa.int64())), pa.array([x[2] for x in best.values()], pa.string()),
                                              pa.array([x[1] for x in best.values()], pa.float64())], names=["path", "license", "cosine"])

    found = files.where("path is not null").select("path", "text").mapInArrow(scan, "path string, license string, cosine double")
    return found.groupBy("path").agg(F.max_by("license", F.struct("cosine", "license")).alias("license"), F.max("cosine").alias("cosine"))


def license_scan(files: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """(path, license, cosine, inherited_from) of every file.

    ``files`` has path (parts separated by "/") and text. A file keeps the
    licence found in it. Otherwise it inherits from the nearest directory,
    its own or one above, that has a licence file with a known licence; the
    cosine is then NULL. Without either, license is NULL. Files without a path
    are left out, repeated paths come back once, NULL texts have no notice.
    """
    own = own_licenses(files, templates)
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    granted = (own.where(F.element_at(parts, -1).rlike(LICENSE_FILE))
               .groupBy(folder.alias("folder")).agg(F.min(F.struct("path", "license")).alias("grant")))

    paths = files.where("path is not null").select("path").distinct().join(own, "path", "left")
    without = paths.where("license is null").select("path")
    above = without.select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth")).select(
        "path", "depth", F.when(F.col("depth") == 0, "").otherwise(F.array_join(F.slice(parts, 1, F.col("depth")), "/")).alias("folder"))
    nearest = above.join(granted, "folder").groupBy("path").agg(F.max_by("grant", "depth").alias("grant"))
    return paths.join(nearest, "path", "left").select(
        "path", F.coalesce("license", "grant.license").alias("license"), "cosine", F.when(F.col("license").isNull(), F.col("grant.path")).alias("inherited_from"))
