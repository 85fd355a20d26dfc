"""Reading paths, scanner clicks, account names and reader summaries against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations, permutations

from pyspark.sql import functions as F

from readlens.catalog import JOBS
from readlens.operators.accounts import name_variants
from readlens.operators.engagement import reading_paths, scanner_clicks

NOON = dt.datetime(2024, 3, 5, 12)


def test_reading_paths_equal_a_count_of_all_orders(spark):
    rng = random.Random(4)
    rows = []
    for reader in range(60):
        for title in rng.sample("ABCDE", rng.randint(0, 5)):
            hour = rng.randint(0, 6)  # some titles are opened at the same moment
            rows += [("x", f"r{reader}", title, NOON + dt.timedelta(hours=hour + again)) for again in range(rng.randint(1, 2))]
    first: dict[str, dict[str, dt.datetime]] = {}
    for _, reader, title, at in rows:
        times = first.setdefault(reader, {})
        times[title] = min(at, times.get(title, at))
    followers = {
        path: sum(all(t in times for t in path) and all(times[a] < times[b] for a, b in zip(path, path[1:], strict=False)) for times in first.values())
        for size in range(1, 6)
        for path in permutations("ABCDE", size)
    }
    expected = {p: (n, n / followers[p[:-1]]) for p, n in followers.items() if len(p) > 1 and n >= 4}
    assert any(len(p) > 2 for p in expected)
    opened = spark.createDataFrame(rows, "export_id string, contact_email string, report_title string, opened_at timestamp_ntz")
    found = {tuple(r["path"]): (r["readers"], r["next_share"]) for r in reading_paths(opened, share=0.05, least=4).collect()}
    assert found == expected
    assert reading_paths(opened.limit(0)).count() == 0


def test_planted_scanner_clicks_are_found(spark):
    def click(email: str, seconds: float, title: str = "T", export: str = "x") -> tuple:
        return export, email, "click", title, NOON + dt.timedelta(seconds=seconds)

    rows = [
        *[click(f"Reader{i}@bank.example", i * 60) for i in range(3)],  # each exactly a minute after the one before
        click("reader2@BANK.example", 121, export="y"),  # reader 2 again, near nobody else's click but reader 1's
        click("late@bank.example", 7200 - 1), click("later@bank.example", 7200 + 58),  # across the border of an hour
        *[click("alone@solo.example", s) for s in range(5)],
        click("a@other.example", 10, "U"), click("b@other.example", 70.000001, "U"),  # just too far apart
        click("no address", 1), click("no address either", 1),
        ("x", "m@bank.example", "click", "M", dt.datetime(2024, 3, 5)), ("x", "n@bank.example", "click", "M", dt.datetime(2024, 3, 5)),
        *[("x", "o@bank.example", "initial_open", "T", NOON)] * 40,
    ]
    clean = spark.createDataFrame(rows, "export_id string, contact_email string, event_action string, report_title string, event_ts timestamp_ntz")
    found = {r["export_id"]: tuple(r)[1:] for r in scanner_clicks(clean, spark.createDataFrame([("x",), ("y",), ("z",)], "export_id string")).collect()}
    assert found == {"x": (16, 5, 40.0, 27.5), "y": (1, 0, 0.0, 0.0), "z": (0, 0, 0.0, 0.0)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_name_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    names = {"Crédit Bank", "Crédit  bank", "CREDIT BANK", "a", "b", "abc", "😀 Co", "Co"}
    for stem in ("Tanana Advisors", "Quill & Mark", "North"):
        for _ in range(40):
            letters = list(stem)
            for _ in range(rng.randint(0, 3)):
                letters[rng.randrange(len(letters))] = rng.choice(["", "x", "xy", "é"])
            names.add("".join(letters))
    uses = {n: rng.randint(1, 4) for n in sorted(names)}
    form = {n: " ".join(unicodedata.normalize("NFC", n).lower().split()) for n in names}
    expected = set()
    for pair in combinations(names, 2):
        a, b = sorted(pair, key=lambda n: (-uses[n], n))
        if (d := edit_distance(form[a], form[b])) <= 2:
            expected.add((a, b, d, uses[a], uses[b]))
    found = [tuple(r) for r in name_variants(spark.createDataFrame(list(uses.items()), "name string, uses long")).collect()]
    assert len(found) == len(expected) > 100
    assert set(found) == expected


def test_readers_of_any_period_are_within_the_stated_error(spark, sf001):
    opens = JOBS["clean_events"](spark, sf001).where("event_action = 'initial_open'").select("export_id", "month", "contact_name").distinct()
    periods = JOBS["period_readers"](spark, sf001)
    exact = (
        periods.alias("p")
        .join(opens.alias("o"), (F.col("o.export_id") == F.col("p.export_id")) & F.col("o.month").between(F.col("from_month"), F.col("to_month")), "left")
        .groupBy("p.export_id", "from_month", "to_month", "readers_est")
        .agg(F.count_distinct("contact_name").alias("exact"))
        .collect()
    )
    off = [abs(r["readers_est"] - r["exact"]) - max(1, 0.05 * r["exact"]) for r in exact]
    assert len(off) > 1000
    assert sum(o > 0 for o in off) <= 0.01 * len(off)


