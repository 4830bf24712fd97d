"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its lower-cased words and the beginnings of words, so
that inflected and compound forms share evidence.  Besides a weight for each
term, the machine learns a vector, and the products of the vectors of two terms
present together add to the score: an insult that stands next to a mention of a
group can count for more than the two alone.

Only a bounded sample of labelled documents (``sample_rows``) is used for
learning.  The terms are counted and chosen by a distributed aggregation over
it; what reaches the driver is one short list of chosen terms per sampled
document.  Scoring reads every text whole and shuffles nothing.

Defined results: null and empty texts have no terms and get the score of the
bias; labels other than 0 and 1 are ignored; a document labelled more than once
counts as toxic if one of its labels says so; without labelled documents of both
kinds every score is the share of toxic labels (0 where there are none).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import stored

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are terms too.
BEGINNINGS = (4, 5, 6)
#: Words whose terms a worker remembers; beyond that it starts anew.
KEPT_WORDS = 300_000


def word_terms(word: str) -> list[int]:
    """Hashes of the terms that a lower-cased word adds."""
    return [zlib.crc32(word.encode()), *(zlib.crc32(f"{word[:n]}*".encode()) for n in BEGINNINGS if len(word) >= n)]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct term hashes of a text."""
    words = set(WORD.findall(text.lower())) if text else ()
    return np.unique(np.array([t for w in words for t in word_terms(w)], np.int64))


@dataclass
class FactorizationMachine:
    """Logistic regression with pairwise products, over columns of 0 and 1."""

    terms: np.ndarray
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def margin(self, present: np.ndarray) -> float:
        """Log-odds for one text, from the places of its terms in ``terms``."""
        if not len(present):
            return self.bias
        v = self.vectors[present]
        return self.bias + self.weights[present].sum() + 0.5 * float((v.sum(0) ** 2).sum() - (v ** 2).sum())

    def fit(self, x: np.ndarray, y: np.ndarray, factors: int, steps: int, rate: float, decay: float) -> None:
        """Full-batch Adam on the logistic loss, both classes weighted alike."""
        rng = np.random.default_rng(7)
        params = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
                  rng.normal(0, 0.05, (x.shape[1], factors)).astype(np.float32)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
        for step in range(1, steps + 1):
            bias, w, v = params
            xv = x @ v
            margin = bias[0] + x @ w + 0.5 * ((xv ** 2).sum(1) - x @ (v ** 2).sum(1))
            error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
            share = error @ x
            slopes = [np.array([error.sum()]), share + decay * w, x.T @ (error[:, None] * xv) - share[:, None] * v + decay * v]
            for p, g, (m1, m2) in zip(params, slopes, moments, strict=True):
                m1 += 0.1 * (g - m1)
                m2 += 0.01 * (g * g - m2)
                p -= rate * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.99 ** step)) + 1e-8)
        self.bias, self.weights, self.vectors = float(params[0][0]), params[1], params[2]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a task's texts: how many texts have it, and how many toxic ones."""
    for batch in batches:
        terms = [text_terms(t) for t in batch.column("text").to_pylist()]
        toxic = np.repeat(np.array(batch.column("toxic").to_pylist(), np.int64), [len(t) for t in terms])
        unique, place = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]), return_inverse=True)
        yield pa.record_batch({"term": unique, "n": np.bincount(place, minlength=len(unique)),
                               "n_toxic": np.bincount(place, toxic, len(unique)).astype(np.int64)})


def _chosen_terms(sample: DataFrame, n_toxic: int, n_clean: int, most: int, least_texts: int) -> np.ndarray:
    """The terms whose presence says most about the label (largest likelihood-ratio statistic)."""
    counts = sample.mapInArrow(_counted, "term long, n long, n_toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("t")).where(F.col("n") >= least_texts)
    total = n_toxic + n_clean
    cells = [("t", F.col("t"), n_toxic, F.col("n")), ("c", F.col("n") - F.col("t"), n_clean, F.col("n")),
             ("u", n_toxic - F.col("t"), n_toxic, total - F.col("n")), ("d", n_clean - F.col("n") + F.col("t"), n_clean, total - F.col("n"))]
    gain = sum((F.when(seen > 0, seen * F.log(seen * F.lit(float(total)) / (F.lit(float(row)) * column))).otherwise(0.0)
                for _, seen, row, column in cells), F.lit(0.0))
    best = counts.withColumn("gain", gain).where("gain > 5").orderBy(F.desc("gain"), "term").limit(most).select("term")
    return np.sort(np.array([r.term for r in best.collect()], np.int64))


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
        sample_rows: int = 20_000, most_terms: int = 1_000, least_texts: int = 8, factors: int = 8,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-5) -> FactorizationMachine:
    """Learns from at most ``sample_rows`` labelled documents, picked by a hash of their ids."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        F.max(label).cast("long").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    sample = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(
        F.broadcast(marked), "_id")  # bounded by sample_rows
    sample = stored(sample.select("text", "toxic"), "toxicity_sample")
    found = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = found.get(1, 0), found.get(0, 0)
    if not n_toxic or not n_clean:
        return FactorizationMachine(np.zeros(0, np.int64), bias=20.0 if n_toxic else -20.0)
    machine = FactorizationMachine(_chosen_terms(sample, n_toxic, n_clean, most_terms, least_texts))
    terms = machine.terms

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.isin(terms, text_terms(t))).tolist() for t in texts.to_pylist()], pa.list_(pa.int32()))

    rows = sample.select(places("text").alias("places"), "toxic").collect()
    x = np.zeros((len(rows), len(terms)), np.float32)
    for k, row in enumerate(rows):
        x[k, row.places] = 1
    machine.fit(x, np.array([r.toxic for r in rows], np.float32), factors, steps, rate, decay)
    return machine


def score(text: Column, machine: FactorizationMachine) -> Column:
    """Score between 0 and 1 of each whole text; higher means more likely toxic."""
    place_of = {int(t): k for k, t in enumerate(machine.terms)}
    known: dict[str, tuple[int, ...]] = {}

    def places(word: str) -> tuple[int, ...]:
        if word not in known:
            if len(known) > KEPT_WORDS:
                known.clear()
            known[word] = tuple(place_of[t] for t in word_terms(word) if t in place_of)
        return known[word]

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        margins = []
        for t in (text.as_py() for text in texts):  # not a copy of all texts at once
            found = {k for w in set(WORD.findall(t.lower())) for k in places(w)} if t else ()
            margins.append(machine.margin(np.array(sorted(found), np.int64)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))), pa.float64())

    return scored(text)
