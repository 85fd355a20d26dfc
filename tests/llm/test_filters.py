"""Language, toxicity, URL and licence filters and shards, over small made-up rows and held-out texts."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_unknown_language
from readlens.llm import language_id, toxicity
from readlens.llm.license_scan import TEMPLATES, Templates, best_passage, scan_licenses
from readlens.llm.queries import SITE_RULES, document_languages, document_toxicity
from readlens.llm.sharding import mixture_shards
from readlens.llm.url_filter import judge_urls


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def test_languages_of_held_out_documents(spark, tables):
    found = document_languages(spark, tables).where("held_out")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    rows = found.join(known, "doc_id").collect()
    assert len(rows) > 1000
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the rain falls on the town", "en"), ("der Regen fällt auf die Stadt", "de")], "text string, lang string")
    detect = language_id.detector(language_id.learn(labelled))
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("The town",), ("die Stadt " * 9000,)], "text string")
    found = [tuple(r["f"]) for r in texts.select(detect(F.col("text")).alias("f")).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert [f[0] for f in found[3:]] == ["en", "de"]
    untaught = language_id.detector(language_id.learn(labelled.limit(0)))
    assert texts.select(untaught(F.col("text")).alias("f")).where("f.lang = 'und'").count() == 5


def test_toxic_documents_of_the_other_half(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.learn(docs.withColumn("toxic", F.lit("clashes")), labels.where("doc_id % 2 = 0"))
    rows = docs.join(labels, "doc_id").where("doc_id % 2 = 1").select("toxic", toxicity.severity(model)(F.col("text")).alias("s")).collect()
    toxic, clean = ([r["s"] for r in rows if r["toxic"] == flag] for flag in (1, 0))
    assert sum(s >= 0.5 for s in toxic) >= 0.9 * len(toxic)
    assert sum(s >= 0.5 for s in clean) <= 0.05 * len(clean)


def test_toxicity_sample_is_bounded_when_one_text_or_id_is_most_of_the_table(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(toxicity, "SAMPLE", 200)
    monkeypatch.setattr(toxicity, "fit", lambda texts, grades: drawn.append(len(texts)))
    rows = spark.range(8000).selectExpr("greatest(id, 4000) AS doc_id", "'the same words' AS text", "0 AS toxic")
    toxicity.learn(rows, rows)
    assert 100 < drawn[0] < 300


def test_toxicity_without_labels_or_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(None,), ("",), ("some words",)], "text string")
    scores = [r[0] for r in texts.select(toxicity.severity(toxicity.learn(none, none))(F.col("text"))).collect()]
    assert max(scores) < 0.01


def test_toxicity_grades_cover_every_document(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = document_toxicity(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(0 <= r["severity"] <= 2 for r in rows)


# Made-up URLs and the host, path, rule and verdict that each must get.
URLS = [
    (None, "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("https://x.example.com/de/#top", "x.example.com", "/de/", "example.com/de/", "block"),
    ("https://any.org/fr/a.html", "any.org", "/fr/a.html", "org/fr/", "allow"),
    ("https://shop.org/cheap/pills?ref=1", "shop.org", "/cheap/pills", None, "block"),
    ("https://shop.org/cheap/books", "shop.org", "/cheap/books", None, "allow"),
    ("https://shop.org/pills", "shop.org", "/pills", None, "allow"),
]


def test_urls_by_site_and_mined_rules(spark):
    labelled = [(f"http://s{i}.com/cheap/pills/{i}", True) for i in range(30)]
    labelled += [(f"http://s{i}.com/{part}/{i}", False) for i in range(30) for part in ("cheap", "pills", "news")]
    labels = spark.createDataFrame([*labelled, (None, True), ("http://s1.com/", None)], "url string, bad boolean")
    rows = [(i, u[0], "x", "y") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame([*rows, rows[8]], "page_id long, url string, tokens string, host string")
    found = judge_urls(pages, labels, SITE_RULES, support=0.05).collect()
    assert len(found) == len(URLS) + 1
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == URLS[r["page_id"]][1:]
    unlabelled = judge_urls(pages, labels.limit(0), SITE_RULES)
    assert unlabelled.where("rule IS NULL AND verdict = 'block'").count() == 0


def test_a_few_bad_urls_make_no_rule(spark):
    pages = spark.createDataFrame([(1, "http://new.org/casino/9"), (2, "http://new.org/poker/9")], "page_id long, url string")
    labelled = [(f"http://s{i}.org/news/{i}", False) for i in range(60)]
    labelled += [(f"http://c{i}.org/casino/{i}", True) for i in range(5)] + [(f"http://p{i}.org/poker/{i}", True) for i in range(4)]
    labels = spark.createDataFrame(labelled, "url string, bad boolean")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, labels, {"example.net/": "block"}).collect()} == {1: "block", 2: "allow"}
    few = judge_urls(pages, labels.where("url LIKE '%poker%'"), {"example.net/": "block"})
    assert few.where("verdict = 'block'").count() == 0


def test_tokens_that_always_come_together_are_mined_as_one(spark):
    tracking = "&".join(f"utm{chr(97 + i)}=1" for i in range(24))  # a made-up tracking link
    labelled = [(f"http://s{i}.org/offer/{i}?{tracking}", True) for i in range(6)]
    labelled += [(f"http://n{i}.org/news/{i}", False) for i in range(60)]
    pages = ["http://new.org/x?utmc=4", f"http://new.org/y?{tracking}", "http://new.org/offer", "http://new.org/news", None]
    found = judge_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"),
        spark.createDataFrame(labelled, "url string, bad boolean"),
        {"example.net/": "block"},
    )
    assert [r["verdict"] for r in found.orderBy("page_id").collect()] == ["block"] * 3 + ["allow"] * 2
    assert found.limit(0).count() == 0


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(8)
    parts = ["casino", "poker", "news", "shop", "win"]
    urls = ["http://s.org/" + "/".join(sorted(rng.sample(parts, rng.randint(1, 4)))) for _ in range(300)]
    labelled = [(u, rng.random() < (0.9 if "casino" in u and "win" in u else 0.2)) for u in urls]
    tokens = {u: {"host:s", "host:org", *(f"path:{p}" for p in u.split("/")[3:])} for u in urls}
    surest: dict[str, float] = {}
    every = sorted(set().union(*tokens.values()))
    for needs in (set(c) for n in range(1, len(every) + 1) for c in combinations(every, n)):
        flags = [bad for u, bad in labelled if needs <= tokens[u]]
        if sum(flags) >= 5 and sum(flags) >= 0.6 * len(flags):
            for u in tokens:
                if needs <= tokens[u]:
                    surest[u] = max(surest.get(u, 0), sum(flags) / len(flags))
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(tokens)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), {"example.net/": "block"}).collect()
    assert {u: r["rule_confidence"] for r, u in ((r, list(tokens)[r["page_id"]]) for r in found)} == {
        u: pytest.approx(surest[u]) if u in surest else None for u in tokens
    }
    assert surest


def test_long_texts_of_licence_words_are_scanned_whole():
    known = Templates(TEMPLATES, 0.75)
    notice = TEMPLATES["MIT"][1]
    filler = "permission is hereby granted free of charge to any person " * 15_000
    started = time.monotonic()
    assert [m[0] for m in known.matches(filler + "x y z " + notice + " x y z " + filler)] == ["MIT"]
    assert time.monotonic() - started < 60


def test_the_best_passage_equals_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        wanted = Counter(rng.choices("abcdef", k=8))
        text = rng.choices("abcdefxy", k=30)
        cue = next((i for i, c in enumerate(text) if c in wanted), None)
        if cue is None:
            continue
        spans = [(s, e) for s in range(cue + 1) for e in range(cue, 30) if e - s < 13 and text[s] in wanted and text[e] in wanted]
        want = max(
            (2 * (Counter(text[s : e + 1]) & wanted).total() / (8 + e - s + 1), e - s, -s, e) for s, e in spans
        )
        assert best_passage(text, wanted, cue, 0, 30, 13) == (want[0], -want[2], want[3])


def test_no_documents_hold_no_licences(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_template_is_found_in_a_text(spark):
    texts = [(i, f"Some words before.\n{t}\nAnd after.", n) for i, (n, t) in enumerate((n, t) for n, ts in TEMPLATES.items() for t in ts)]
    texts += [(998, None, None), (999, "", None), (1000, "license", None), (1001, "we read the license of the apache tribe", None)]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string, license string")).collect()}
    assert {i: r["license"] for i, r in found.items()} == {i: n for i, _, n in texts if n}
    assert all(r["dice"] == 1.0 and r["first_word"] == 3 for r in found.values())


def test_license_passages_repeat_and_tolerate_edits():
    known = Templates(TEMPLATES, 0.75)
    notice = "Licensed under the Apache License, Version 2.0."
    assert [m[0] for m in known.matches(f"{notice} {notice} other words {notice}")] == ["Apache-2.0"] * 3
    changed = TEMPLATES["MIT"][1].replace("merge, publish", "publish").replace("Software", "Program", 1)
    (name, dice, *_), = known.matches(f"x y z {changed} x y z")
    assert name == "MIT" and 0.75 <= dice < 1


NOTICES = [
    ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.0.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 9.", "GPL"),
    ("Licensed under the GNU Lesser General Public License, version 2.1 or later.", "LGPL-2.1"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    (TEMPLATES["BSD-3-Clause"][0].replace("the copyright holder", "Example Press"), "BSD-3-Clause"),
    ("Released under CC0 1.0.", "CC0-1.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("Licensed under the Artistic License 2.0.", "Artistic-2.0"),
    ("Released under the ISC License.", "ISC"),
    ("This work is licensed under the house rules.", None),
]


@pytest.mark.parametrize(("notice", "license"), NOTICES)
def test_notices_are_told_from_their_neighbours(notice, license):
    found = [m[0] for m in Templates(TEMPLATES, 0.75).matches(f"Some words before.\n{notice}\nAnd after.")]
    assert found == ([license] if license else [])


def test_shards_match_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 250 + ["small"] * 48 + [None] * 5
    rows = [(i, "é" * (i % 5) if i % 7 else None, s, 1) for i, s in enumerate(sources)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, shard int")
    found = mixture_shards(docs, 24).collect()
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(24) for i in range(sizes[s])]
    for source, n in Counter([*sources, "big"]).items():
        in_shard = Counter(r["shard"] for r in found if r["source"] == source)
        assert all(abs(in_shard[s] - n / 24) <= 3 for s in range(24))
    for r in found:
        text = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    assert mixture_shards(docs.limit(0), 24).count() == 0
    assert {r["slot"] for r in mixture_shards(docs.limit(3), 24).collect()} == {0}


def test_short_documents_of_every_language_stay(spark):
    taught = {
        "de": "der Regen fällt auf die kleine Stadt und niemand geht heute durch die nassen Straßen nach Hause",
        "en": "the rain falls on the little town and nobody walks home through the wet streets this evening",
        "es": "la lluvia cae sobre la pequeña ciudad y nadie vuelve a casa por las calles mojadas esta tarde",
        "fr": "la pluie tombe sur la petite ville et personne ne rentre chez soi par les rues mouillées ce soir",
    }
    short = ["Avec.", "Oui.", "Sí, claro.", "Gracias.", "Jawohl!", "Guten Abend zusammen.", "Why?", "Quick brown fox.", "A.", "Yes " * 500]
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(200))  # made-up letters in no language
    rows = [(i, text, lang) for i, (lang, text) in enumerate(taught.items())]
    rows += [(10 + i, text, None) for i, text in enumerate(short)] + [(90, noise, None), (91, "12 !?", None), (92, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in drop_unknown_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows if r[0] < 90}
    unlabelled = drop_unknown_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert unlabelled.count() == len(rows) - 2
