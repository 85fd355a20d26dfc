"""Collocations against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from readlens.llm.collocations import collocations

SCHEMA = "text string, lang string, phrase string, n int"  # two columns clash with names the operator uses


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    common = ["the", "of", "new", "York", "a", "A", "b,", "c.", "#x", "été"]
    texts: list[tuple] = [(None, "en"), ("", None), (" \t\n", "en"), ("a a a a a a a a", "xx"), ("w " * 60_000, "long")]
    for lang in ("en", "de", None):
        for _ in range(120):
            words = [rng.choice(common) for _ in range(rng.randint(1, 60))]
            for _ in range(rng.randint(0, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(["New York City of lights", "at once", "rare" + str(rng.random())]))
            texts.append((rng.choice(["  ", " ", "\t"]).join(words), lang))
    return [(*t, "x", 1) for t in texts]


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if f[q[i:j]] <= a and j - i < len(q)}
        ranked = []
        for p, a in phrases.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (20, 7)])
def test_equal_to_plain_counting(spark, rows, least, top):
    wanted = expected(rows, least, top)
    assert len(wanted) > 20
    found = collocations(spark.createDataFrame(rows, SCHEMA), least=least, top=top)
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3_000_000_019
    exact = "1000 * CAST(a AS DECIMAL(20, 0)) * CAST(a * 7 AS DECIMAL(17, 0)) DIV (CAST(a AS DECIMAL(19, 0)) * CAST(3 AS DECIMAL(19, 0)))"
    assert spark.sql(f"SELECT {exact} FROM (SELECT {a}L AS a)").first()[0] == 1000 * a * a * 7 // (a * 3)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
