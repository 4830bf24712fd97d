"""Licences of files: from their own text, or from the nearest directory above.

Every line that may be a notice, the words around it where a notice over several
lines would lie, and a licence file's text as a whole are compared with the
templates by the cosine of sparse TF-IDF vectors.  A template only fits where its
numbers and the parts of the licence's name stand, so that no version or licence is
taken for another.  An SPDX identifier
names its licence itself.  Document
frequencies come from all files; only terms of the templates are counted, and a
term that no template has weighs as much as one that a single file has.  A file
without a notice of its own inherits from the licence file in the nearest
directory above it, found by joining the paths of its ancestors.

Defined results: null and empty texts have no notice; a null path inherits
nothing; of several licence files in a directory, and of equally close
templates, the best score counts; rows that repeat a
path are files of their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import stored
from roadlens.llm.license_notices import NOTICES, RESERVED, STRICTER

#: Standard short notices; ``NOTICES`` has more. Callers may pass others, or whole licence texts.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "Proprietary": "All rights reserved.",
}
LEAST_COSINE = 0.7
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.\w+)?$"
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)")
WORD = re.compile(r"[a-z0-9][a-z0-9.]*[a-z0-9]|[a-z0-9]")


def _terms(text: str) -> Counter:
    return Counter(WORD.findall(text.lower()))


def _matcher(templates: list[tuple[str, str]], weights: dict[str, float], rare: float, least: float):
    """Finds the best template of a text: by line, over several lines and as a whole."""
    names = [name for name, _ in templates]
    words = [WORD.findall(text.lower()) for _, text in templates]
    vectors = [{t: n * weights[t] for t, n in Counter(w).items()} for w in words]
    norms = [math.sqrt(sum(w * w for w in v.values())) or 1.0 for v in vectors]
    needed = [{t for t in v if any(c.isdigit() for c in t) or t in _terms(name)} for name, v in zip(names, vectors, strict=True)]
    having = defaultdict(list)
    for k, vector in enumerate(vectors):
        for term, weight in vector.items():
            having[term].append((k, weight))
    # each template's rarest words; a text without any of them can't reach the least cosine
    marks = defaultdict(list)
    for k, (vector, norm) in enumerate(zip(vectors, norms, strict=True)):
        rest = norm * norm
        for term in sorted(vector, key=lambda t: (-weights[t], t)):
            if rest < (least * norm) ** 2:
                break
            marks[term].append((k, words[k].index(term)))
            rest -= vector[term] ** 2
    # word characters around a mark are part of another word
    marked = re.compile(r"(?<![a-z0-9])(?:" + ("|".join(re.escape(m) for m in sorted(marks, key=lambda m: (-len(m), m))) or r"(?!)") + r")(?![a-z0-9])")
    longest = max((len(text) for _, text in templates), default=0) * 2

    def rank(found: tuple[float, str | None]) -> tuple[bool, float]:
        return found[0] >= least and found[1] != RESERVED, found[0]

    def norm_of(terms: Counter) -> float:
        return math.sqrt(sum((n * weights.get(t, rare)) ** 2 for t, n in terms.items())) or 1.0

    @lru_cache(10_000)
    def cosine(text: str) -> tuple[float, str | None]:
        terms, scores = _terms(text), defaultdict(float)
        for t, n in terms.items():
            for k, weight in having.get(t, ()):
                scores[k] += n * weights[t] * weight
        norm, best = norm_of(terms), (0.0, None)
        for k in sorted(scores):
            if needed[k] <= terms.keys():
                best = max(best, (round(scores[k] / norm / norms[k], 12), names[k]), key=rank)
        return best

    @lru_cache(10_000)
    def around(mark: str, before: str, after: str) -> tuple[float, str | None]:
        """Best template with ``mark``, laid over the words so that the marks meet."""
        left, right, best = WORD.findall(before), WORD.findall(after), (0.0, None)
        for k, at in marks[mark]:
            terms = Counter(left[max(len(left) - at, 0):] + right[:len(words[k]) - at])
            if needed[k] <= terms.keys():
                score = sum(n * weights[t] * vectors[k][t] for t, n in terms.items() if t in vectors[k]) / norm_of(terms) / norms[k]
                best = max(best, (round(score, 12), names[k]), key=rank)
        return best

    def match(text: str | None, whole: bool) -> tuple[float, str | None]:
        if not text:
            return 0.0, None
        if named := SPDX.search(text):
            return 1.0, re.sub(r"(-only|-or-later|\+)(?=\s|$)", "", named[1])
        best, done, low = cosine(text) if whole else (0.0, None), -1, text.lower()
        for found in marked.finditer(low):
            if found.start() >= done:
                start, done = low.rfind("\n", 0, found.start()) + 1, low.find("\n", found.start())
                done = len(low) if done < 0 else done
                line = cosine(low[start:done])
                best = max(best, line, key=rank)
            if line[0] < 1:
                best = max(best, around(found[0], low[max(found.start() - longest, 0):found.start()], low[found.start():found.start() + longest]), key=rank)
        if best[0] < least:
            return best[0], None
        return best[0], next((name for terms, name in STRICTER.get(best[1], ()) if re.search(terms, low)), best[1])

    return match


def find_licenses(files: DataFrame, path: str = "path", text: str = "text", keep: tuple[str, ...] = (),
                  templates: Mapping[str, str | tuple[str, ...]] | None = None, least: float = LEAST_COSINE) -> DataFrame:
    """(path, *keep, license, score, inherited_from) of every file."""
    given = NOTICES if templates is None else templates
    notices = [(name, t) for name in sorted(given) for t in ([given[name]] if isinstance(given[name], str) else given[name])]
    vocabulary = sorted(set().union(*(_terms(t) for _, t in notices)))
    place = {t: k for k, t in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for t in batch.column(0).to_pylist():
                if t:
                    found[[place[w] for w in place.keys() & set(WORD.findall(t.lower()))]] += 1
        yield pa.record_batch({"term": pa.array([-1, *range(len(vocabulary))], pa.int32()), "n": pa.array([rows, *found.tolist()], pa.int64())})

    counts = {r.term: r.n for r in files.select(F.col(text)).mapInArrow(count, "term int, n long").groupBy("term").agg(
        F.sum("n").alias("n")).collect()}  # one number for each word of the templates
    total = counts.get(-1, 0)
    weights = {t: math.log((1 + total) / (1 + counts.get(k, 0))) + 1 for t, k in place.items()}
    rare, made = math.log((1 + total) / 2) + 1, []

    @F.arrow_udf("struct<score:double,license:string>")
    def matched(texts: pa.Array, whole: pa.Array) -> pa.Array:
        if not made:  # once for each task, since caches can't be sent
            made.append(_matcher(notices, weights, rare, least))
        out = [made[0](t, bool(w)) for t, w in zip(texts.to_pylist(), whole.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in out], pa.float64()), pa.array([n for _, n in out], pa.string())],
                                          ["score", "license"])

    names = [f"_{k}" for k in range(len(keep))]
    is_license = F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False))
    own = stored(files.select(F.col(path).alias("_path"), *(F.col(c).alias(n) for c, n in zip(keep, names, strict=True)),
                              is_license.alias("_is"), matched(F.col(text), is_license).alias("_own")), "license_matches")

    parent = F.regexp_replace("_path", "/?[^/]*$", "")
    directories = own.where("_is and _own.license is not null").groupBy(parent.alias("directory")).agg(
        F.max_by("_own", F.struct("_own.score", "_own.license")).alias("given"))
    # a directory's files share their ancestors, so each directory looks upwards once
    asking = own.where("_own.license is null and _path is not null").select(parent.alias("from")).distinct()
    parts = F.split("from", "/")
    above = asking.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts)))).withColumn(
        "directory", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(directories, "directory").groupBy("from").agg(
        F.max_by(F.struct("given", "directory"), "depth").alias("near"))
    joined = own.join(nearest, (parent == F.col("from")) & F.col("_own.license").isNull(), "left")
    return joined.select(F.col("_path").alias("path"), *(F.col(n).alias(c) for c, n in zip(keep, names, strict=True)),
                         F.coalesce("_own.license", "near.given.license").alias("license"), F.col("_own.score").alias("score"),
                         F.col("near.directory").alias("inherited_from"))
