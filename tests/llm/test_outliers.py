"""Quality counts against plain loops, and outliers among made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from readlens.llm.outliers import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, m_0 double"  # two columns clash


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w + (".\n" if rng.random() < 0.1 else "") for w in words)


def counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {p + k for p, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    texts = [(prose(rng, rng.randint(60, 600)), "en", f"s{i % 2}") for i in range(300)]
    texts += [(re.sub(r" ", "### ", prose(rng, 200)), "en", "s0") for _ in range(20)]  # junk
    texts += [(prose(rng, 80), None, None) for _ in range(60)]
    texts += [(None, "en", "s0"), ("", None, "s0"), (" \n\t", "en", None), ("a b c a b c a b c a " * 20, "en", "s0")]
    texts += [("same line\n\nsame line\n same line\r\n" * 3 + "🎈 # <b>", "en", "s1"), (prose(rng, 40_000), "en", "s0")]
    texts += [("### " * 200 + prose(rng, 300), "xx", "alone")]
    return [(i, *t, "x", 1.0) for i, t in enumerate(texts)]


def test_counts_equal_plain_loops_and_junk_is_dropped(spark, rows):
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        r, expected = found[i], counts(text)
        assert tuple(r)[1:6] == expected
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert r["base_failed"] == failed
        assert r["kept"] == (not failed and not 300 <= i < 320), i


def test_repeated_rows_and_empty_tables(spark, rows):
    twice = spark.createDataFrame([rows[0], rows[0], (None, *rows[1][1:])], SCHEMA)
    assert [r["kept"] for r in judge_quality(twice).collect()] == [True] * 3
    assert judge_quality(twice.limit(0)).count() == 0
