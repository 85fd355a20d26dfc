"""Exact and near duplicates against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from readlens.llm.near_dedup import SETS, completion, drop_near_duplicates, list_sets, near_duplicates

SCHEMA = "doc_id long, text string, kept string, recipe int"  # two columns clash with names the operators use


def made_up_text(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " ", "\n\t", "one", "One", "one ", "a b c", "a  b\nc", "A b c d", "!!! ???"]
    for n in (5, 12, 40, 150, 400):
        words = made_up_text(rng, n)
        texts.append(" ".join(words))
        texts.append("\n".join(words))
        for _ in range(12):  # a family of edited copies, of which some are no longer similar enough
            edited = list(words)
            for at in rng.sample(range(n), max(1, n * rng.randint(1, 6) // 100)):
                edited[at] = "edit"
            texts.append(" ".join(edited))
    texts.append(". ".join(made_up_text(rng, 30_000)))
    texts.append(texts[-1])
    texts.append("x" * 40_000)
    return [(i, t, None, None) for i, t in enumerate(texts)]


def spaced(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def runs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(rows: list[tuple]) -> dict[int, int]:
    sets = {r[0]: runs(r[1]) for r in rows}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared, total = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if total and shared * 100 >= total * 75 and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if of == high else of for i, of in label.items()}
    return label


def test_exact_groups_equal_brute_force(spark, rows):
    found = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(spaced(text), []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i in ids:
            assert tuple(found[i]) == (i, min(ids), len(ids), i == min(ids), digest)


def test_exact_filter_keeps_columns_and_one_of_repeated_rows(spark, rows):
    docs = spark.createDataFrame([*rows, rows[20], (None, "only this has no id", None, None)], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len({spaced(r[1]) for r in rows}) + 1
    assert None in ids


def test_near_groups_equal_brute_force(spark, rows):
    found = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    label = components(rows)
    assert len(set(label.values())) < len(rows) - 30  # the families are there
    for i, text, *_ in rows:
        assert tuple(found[i])[:4] == (i, len(runs(text)), label[i], label[i] == i)


def test_near_duplicates_of_a_chain_meet(spark):
    """Neighbours in a chain are similar, its ends are not: no single star covers it."""
    words = made_up_text(random.Random(3), 260)
    chain = [(i, " ".join(words[i * 10 : i * 10 + 110]), None, None) for i in range(16)]
    found = near_duplicates(spark.createDataFrame(chain, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0}
    assert [r["doc_id"] for r in drop_near_duplicates(spark.createDataFrame(chain, SCHEMA)).collect()] == [0]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_of_equal_texts_stays_whatever_their_ids(spark, drop):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (1, "f g h i j"), (1, "f g h i j"), (2, "f g h i j"), (1, "k l m n o"), (3, "k l m n o")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert sorted(r["text"] for r in drop(docs).collect()) == ["a b c d e", "f g h i j", "k l m n o"]


def test_pages_on_one_template(spark):
    """Half of every page is the template, so all share buckets and none is a near copy but the planted ones."""
    rng = random.Random(9)
    template = made_up_text(rng, 100)
    pages = [template + made_up_text(rng, 50) for _ in range(300)]
    pages += [[*page[:-3], "changed", *page[-2:]] for page in pages[:40]]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(p), None, None) for i, p in enumerate(pages)], SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 300 for i in range(340)}


def test_copies_edited_too_much_are_hardly_compared(spark):
    """Any two of these copies share most of their runs, and only the last two enough of them."""
    rng = random.Random(5)
    words = made_up_text(rng, 450)
    texts = []
    for _ in range(60):
        edited = list(words)
        for at in rng.sample(range(0, 450, 5), 10):
            edited[at] = made_up_text(rng, 1)[0] + "-edited"
        texts.append(edited)
    texts.append([*texts[-1][:-1], "changed"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = docs.mapInArrow(list_sets, from_arrow_schema(SETS))
    members = sets.select("doc_id", F.size("shingles").alias("n_shingles"), F.col("doc_id").alias("component"), F.lit(-1).alias("largest"))
    compared = [tuple(r) for r in completion(members, sets).collect()]
    assert (60, 59) in compared
    assert len(compared) < 10 * len(texts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0
