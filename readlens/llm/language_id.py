"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one
vector: the product of its letters' vectors, each rotated by its place in the run. A
document bundles (adds) the vectors of all its runs, and a language's prototype bundles
the documents known to be in it. A text is in the language whose prototype has the
largest cosine with its own bundle.

Prototypes are learned from a sample of at most ``SAMPLE`` documents on average; whole
texts are read, in training and in prediction.

The cosine also grows with the number of different runs in a text, so a few words of any
language may be as far from its prototype as random letters are. Only a text of many
different runs can be told to be in none of the languages.

Defined cases: a text that is null or has no letter is ``und`` with score 0; letters
never seen in training have vectors like any other; ties go to the language that sorts
first; without training documents every text is ``und``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 512
RUN = 3
SAMPLE = 20_000
UNKNOWN = "und"
FAR = 0.2  # a cosine that random letters stay below, and texts of TELLING_RUNS in a known language do not
TELLING_RUNS = 64
SLICE = 4096  # runs bound at a time, so that long texts need no more memory

BUNDLES = "lang string, bundle array<double>"


@lru_cache(maxsize=1)
def letter_flags() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Letters:
    """Letter vectors, drawn when a letter is first met; row 0 stands for whatever parts words."""

    def __init__(self) -> None:
        self.row = np.full(0x110000, -1, np.int32)
        self.vectors = np.empty((0, WIDTH), np.int8)
        self.rotated: list[np.ndarray] = []
        self.add(np.array([0]))

    def add(self, codes: np.ndarray) -> None:
        bits = [np.frombuffer(hashlib.shake_128(int(c).to_bytes(4, "big")).digest(WIDTH // 8), np.uint8) for c in codes]
        self.row[codes] = np.arange(len(codes)) + len(self.vectors)
        self.vectors = np.concatenate([self.vectors, np.unpackbits(np.array(bits), axis=1).astype(np.int8) * 2 - 1])
        self.rotated = [np.roll(self.vectors, RUN - 1 - place, axis=1) for place in range(RUN)]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The sum of the text's run vectors; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letter_flags()[codes], codes, 0)
        if not codes.any():
            return None
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))].astype(np.int64)
        within = codes[1:-1] != 0  # a run may start or end with a word's edge, but not span it
        runs, counts = np.unique((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[within], return_counts=True)
        letters = np.stack([runs >> 42, runs >> 21 & 0x1FFFFF, runs & 0x1FFFFF])
        new = np.unique(letters[self.row[letters] < 0])
        if len(new):
            self.add(new)
        rows = self.row[letters]
        total = np.zeros(WIDTH, np.float32)
        for start in range(0, len(runs), SLICE):
            part = slice(start, start + SLICE)
            bound = self.rotated[0][rows[0, part]]
            for place in range(1, RUN):
                bound = bound * self.rotated[place][rows[place, part]]
            total += counts[part].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototypes by language from ``labelled``, at most about ``SAMPLE`` rows of it.

    Each task sums its documents; one vector for each language reaches the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, SAMPLE / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = Letters(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                bundle = letters.bundle(text)
                if bundle is not None:
                    totals[lang] = totals.get(lang, 0) + bundle / np.linalg.norm(bundle).clip(1e-9)
        bundles = pd.Series([t.astype(float) for t in totals.values()], dtype=object)
        yield pd.DataFrame({"lang": pd.Series(list(totals), dtype=object), "bundle": bundles})

    parts = drawn.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInPandas(sums, BUNDLES)
    added = parts.select("lang", F.posexplode("bundle").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, at, value in added.collect():
        prototypes.setdefault(lang, np.zeros(WIDTH))[at] = value
    return {lang: p / np.linalg.norm(p).clip(1e-9) for lang, p in sorted(prototypes.items())}


def detector(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A column function from text to ``struct<lang string, score double>``."""
    names = [*prototypes, UNKNOWN]
    matrix = np.array(list(prototypes.values())).reshape(-1, WIDTH)

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            found = []
            for text in batch:
                bundle = letters.bundle(text)
                if bundle is None or not len(matrix):
                    found.append((UNKNOWN, 0.0))
                    continue
                cosines = matrix @ bundle / np.linalg.norm(bundle).clip(1e-9)
                found.append((names[cosines.argmax()], float(cosines.max().clip(0, 1))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return detect


def is_language(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A column function from text to whether it has letters and may be in one of the languages.

    False only without letters, or when a text of at least ``TELLING_RUNS`` runs is far from every
    prototype. Runs count by their evenness, as a word repeated a thousand times tells no more than
    the word. Without prototypes every text with letters may be in a language.
    """
    matrix = np.array(list(prototypes.values())).reshape(-1, WIDTH)

    @F.pandas_udf("boolean")
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        letters = Letters()

        def may_be(text: str | None) -> bool:
            bundle = letters.bundle(text)
            if bundle is None or not len(matrix):
                return bundle is not None
            length = np.linalg.norm(bundle).clip(1e-9)
            if (matrix @ bundle).max() >= FAR * length:
                return True
            # Run vectors are nearly orthogonal, so this is (sum of counts)^2 / sum of squared counts.
            return WIDTH * (sum(map(str.isalpha, text.lower())) / length) ** 2 < TELLING_RUNS

        for batch in batches:
            yield pd.Series([may_be(text) for text in batch], dtype=bool)

    return check
