"""Connected components and approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from readlens.catalog import JOBS
from readlens.operators.graphs import connected_components, with_least
from readlens.plans import jobs


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_connected_components_on_chains_and_stars(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("h", f"s{i}") for i in range(30)]
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    uf = UnionFind()
    for a, b in edges:
        uf.union(a, b)
    for n in nodes:
        uf.find(n)
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r["node"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {n: uf.find(n) for n in nodes}


def test_linked_exports_matches_union_find(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    pairs = clean.where(F.col("event_action") == "initial_open").select(
        "export_id", F.lower("contact_email").alias("e")
    ).distinct().collect()
    exports = [r[0] for r in jobs.valid_exports(spark, sf001).collect()]
    uf = UnionFind()
    for x in exports:
        uf.find(("0", x))
    for r in pairs:
        uf.union(("0", r[0]), ("1", r[1]))
    want = {x: uf.find(("0", x))[1] for x in exports}
    got = {r["export_id"]: r["cluster_id"] for r in JOBS["linked_exports"](spark, sf001).collect()}
    assert got == want


def test_reader_identity_clusters_match_union_find(spark, sf001):
    rows = jobs.cleaned(spark, sf001).select("export_id", "contact_name", F.lower("contact_email").alias("e")).distinct()
    uf = UnionFind()
    for r in rows.collect():
        uf.union((r[0], "0", r[2]), (r[0], "1", r[1]))
    got = JOBS["reader_identity_clusters"](spark, sf001).collect()
    assert len(got) == len(uf.parent)
    kind = {"email": "0", "name": "1"}
    for r in got:
        root = uf.find((r["export_id"], kind[r["kind"]], r["member"]))
        assert root[1] == "0" and root[2] == r["cluster_id"]


def _within(est, exact, rel, floor):
    return abs(est - exact) <= max(floor, rel * exact)


def test_approx_monthly_readers_error_bounds(spark, sf001):
    exact = JOBS["monthly_kpis"](spark, sf001).select("export_id", "month", "unique_readers")
    est = JOBS["approx_monthly_readers"](spark, sf001)
    rows = exact.join(est, ["export_id", "month"], "full_outer").collect()
    assert all(r["readers_est"] is not None and r["unique_readers"] is not None for r in rows)
    ok = [_within(r["readers_est"], r["unique_readers"], 0.05, 1) for r in rows]
    assert sum(ok) >= 0.99 * len(rows)
    assert all(_within(r["readers_est"], r["unique_readers"], 0.2, 2) for r in rows)
    assert all(r["readers_est"] == 0 for r in rows if r["unique_readers"] == 0)


def test_approx_report_readers_error_bounds(spark, sf001):
    exact = JOBS["report_reach"](spark, sf001).where("opens > 0").select("report_title", "distinct_readers")
    est = JOBS["approx_report_readers"](spark, sf001)
    rows = exact.join(est, "report_title", "full_outer").collect()
    assert all(_within(r["readers_est"], r["distinct_readers"], 0.1, 5) for r in rows)


def test_heavy_hitters_bounds(spark, sf001):
    opens = jobs.cleaned(spark, sf001).where("event_action = 'initial_open'")
    counts = {r[0]: r[1] for r in opens.groupBy("report_title").count().collect()}
    n = sum(counts.values())
    got = {r["report_title"]: r["opens_est"] for r in JOBS["approx_top_reports"](spark, sf001).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * n


def test_open_quantiles_positions(spark, sf001):
    totals = defaultdict(list)
    for r in JOBS["reader_list"](spark, sf001).select("export_id", "total").collect():
        totals[r[0]].append(r[1])
    got = {r["export_id"]: r for r in JOBS["approx_reader_open_quantiles"](spark, sf001).collect()}
    assert set(got) == set(totals)
    for export, values in totals.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            pos = math.ceil(q * n)
            window = values[max(0, pos - 1 - slack) : min(n, pos + slack)]
            assert got[export][col] in window, (export, col)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, partitions):
    base = sorted(map(tuple, JOBS["kpi_summary"](spark, sf0001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(map(tuple, JOBS["kpi_summary"](spark, sf0001).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_neighbours_of_a_hub_are_spread_over_tasks(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = spark.range(1, 100_001).selectExpr("0L AS src", "id AS dst")
        tasks = [r["count"] for r in with_least(star).where("m = 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 100_000
    assert max(tasks) < 40_000
