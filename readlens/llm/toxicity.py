"""Toxicity grades by cumulative-link ordinal regression.

Texts have ordered severity grades: 0 for clean, then one grade after another. The model
has one weight for each text feature, shared by all grades, and one threshold between
neighbouring grades: P(grade > k) = sigmoid(weights . features - threshold k). The
expected severity is the sum of these probabilities.

Features are the distinct words of a text and their beginnings of four to seven letters,
which catch inflected and compound words. A sparse penalty leaves weight on the few that
tell; a text is scored by those alone, so length does not matter.

Labels that are mere flags get two grades: flagged texts are grade 2 when they hold more
telltale features than the median flagged text, else grade 1. The model is fitted on the
driver from the features of at most ``SAMPLE`` texts of either kind on average.

Defined cases: a null or empty text has no features and the lowest severity; without
labelled texts of both kinds nothing has any severity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 5_000
FEATURES = 2**20
PREFIXES = range(4, 8)
LEAST_TEXTS = 3  # with a feature, before it can tell anything
TELLTALE = 0.9  # share of flagged texts among those with the feature
PENALTY = 2e-4
STEPS = 400
CACHED_WORDS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")


def features_of(token: str) -> set[int]:
    """The hashed features of a run without white space."""
    words = LETTERS.findall(token)
    named = chain(words, (f"{w[:n]}*" for w in words for n in PREFIXES if len(w) >= n))
    return {zlib.crc32(name.encode()) % FEATURES for name in named}


def text_features(text: str | None) -> set[int]:
    return set().union(*map(features_of, set((text or "").lower().split())))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Severity:
    weights: dict[int, float]
    thresholds: np.ndarray

    def expected(self, features: set[int]) -> float:
        score = sum(self.weights[f] for f in features)
        return float(sigmoid(score - self.thresholds).sum())


def grade_flags(texts: list[np.ndarray], flagged: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from flags, by how many telltale features a flagged text holds."""
    seen = np.zeros(FEATURES)
    seen_flagged = np.zeros(FEATURES)
    for features, flag in zip(texts, flagged, strict=True):
        seen[features] += 1
        seen_flagged[features] += flag
    telltale = (seen >= LEAST_TEXTS) & (seen_flagged >= TELLTALE * seen)
    hits = np.array([telltale[features].sum() for features in texts])
    return np.where(flagged, 1 + (hits > np.median(hits[flagged])), 0)


def fit(texts: list[np.ndarray], grades: np.ndarray) -> Severity:
    """Fit weights and thresholds by proximal gradient steps with momentum."""
    top = int(grades.max(initial=0))
    if not top or not (grades == 0).any():
        return Severity({}, np.full(1, 30.0))
    # Only features more frequent in graded than in clean texts, beyond chance, can carry weight.
    graded = grades > 0
    bad, good = np.zeros(FEATURES), np.zeros(FEATURES)
    for features, grade in zip(texts, graded, strict=True):
        (bad if grade else good)[features] += 1
    share_bad, share_good = bad / graded.sum(), good / (~graded).sum()
    error = np.sqrt(share_bad / graded.sum() + share_good / (~graded).sum()) + 1e-12
    tells = (bad + good >= LEAST_TEXTS) & ((share_bad - share_good) / error > 1.5)
    names = np.flatnonzero(tells)
    telling = [np.searchsorted(names, features[tells[features]]) for features in texts]
    row, column = np.repeat(np.arange(len(texts)), [len(t) for t in telling]), np.concatenate(telling)
    widest = np.bincount(row, minlength=1).max(initial=1)
    weights, ahead = np.zeros(len(names)), np.zeros(len(names))
    thresholds = np.linspace(1, 2, top)
    step, momentum = 4.0 / widest, 1.0
    balance = np.where(graded, 0.5 / graded.sum(), 0.5 / (~graded).sum())
    for _ in range(STEPS):
        score = np.bincount(row, ahead[column], len(texts))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        likely = np.maximum(upper - lower, 1e-9)
        slope = balance * (upper + lower - 1)  # of the log likelihood, by score
        gained = ahead + step * np.bincount(column, slope[row], len(names))
        shrunk = np.maximum(gained - step * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = shrunk + (momentum - 1) / following * (shrunk - weights)
        weights, momentum = shrunk, following
        for k in range(top):
            pull = np.where(grades == k, upper * (1 - upper), 0) - np.where(grades == k + 1, lower * (1 - lower), 0)
            thresholds[k] += (balance * pull / likely).sum()
        thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
    kept = np.flatnonzero(weights > 0)
    return Severity(dict(zip(names[kept].tolist(), weights[kept].tolist(), strict=True)), thresholds)


def draw(labels: DataFrame, flag_col: str, id_col: str) -> DataFrame:
    """``_id, flagged`` of about ``SAMPLE`` labelled texts of either kind, drawn by the hash of their id."""
    flag = F.max(F.col(flag_col) == 1).alias("flagged")
    known = labels.where(F.col(flag_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(flag)
    counts = {r["flagged"]: r["count"] for r in known.groupBy("flagged").count().collect()}
    share = F.when(F.col("flagged"), SAMPLE / counts.get(True, 1)).otherwise(SAMPLE / counts.get(False, 1))
    return known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)


def learn(docs: DataFrame, labels: DataFrame, text_col: str = "text", flag_col: str = "toxic", id_col: str = "doc_id") -> Severity:
    """Fit on the texts of ``docs`` that ``labels`` flags with 1 (toxic) or 0 (clean).

    The sample is drawn from the labels alone, so it is small enough to go to every executor,
    and no text moves but those drawn. Of rows that repeat an id, one counts.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    drawn = texts.join(F.broadcast(draw(labels, flag_col, id_col)), "_id").dropDuplicates(["_id"]).select("text", "flagged")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.array(sorted(text_features(t)), "<i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"flagged": batch["flagged"], "features": found})

    rows = drawn.mapInPandas(listed, "flagged boolean, features binary").collect()
    texts_found = [np.frombuffer(r["features"], "<i4") for r in rows]
    flagged = np.array([r["flagged"] for r in rows], bool)
    return fit(texts_found, grade_flags(texts_found, flagged) if flagged.any() else np.zeros(len(rows), int))


def severity(model: Severity) -> Callable[[Column], Column]:
    """A column function from text to its expected severity, from 0 to the highest grade."""

    @F.pandas_udf("double")
    def expected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weighty: dict[str, frozenset[int]] = {}  # by token, the features that have weight
        for batch in batches:
            found = []
            for text in batch:
                features: set[int] = set()
                for token in set((text or "").lower().split()):
                    known = weighty.get(token)
                    if known is None:
                        if len(weighty) >= CACHED_WORDS:
                            weighty.clear()
                        known = weighty[token] = frozenset(features_of(token) & model.weights.keys())
                    if known:
                        features |= known
                found.append(model.expected(features))
            yield pd.Series(found, dtype=float)

    return expected
