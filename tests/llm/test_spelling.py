"""Spelling variants against a comparison of all pairs of small made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from readlens.llm.spelling import letter_runs, spelling_variants


@pytest.fixture(scope="module")
def occurrences() -> list[str | None]:
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    counted = {w: rng.choice([1, 2, 3, 3, 4, 6, 8, 12, 16, 40]) for w in sorted(words)}
    return [w for w, n in counted.items() for _ in range(n)] + [None, "", "long" * 500, "long" * 500, "long" * 500]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_pairs(spark, occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    assert sum(forms.get(v) is not None for v in forms.values()) >= 10  # some forms have forms
    words = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, place string")
    found = {r["word"]: r for r in spelling_variants(words).collect()}
    assert found.keys() == counts.keys()
    for w, r in found.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (r["n"], r["form"], r["form_n"], r["root"], r["n_near"]) == (
            counts[w],
            forms.get(w),
            counts.get(forms.get(w)),
            root,
            len(near[w]),
        )


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Ünïted-KINGDOM d'été 3x\nß",), ("",), (None,)], "text string")
    found = [r["w"] for r in texts.select(letter_runs(F.col("text")).alias("w")).collect()]
    assert found == [["Ünïted", "kingdom", "d", "été", "x", "ß"], [], []]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
