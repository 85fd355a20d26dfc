"""Header binding: aliases, exact names, missing and ambiguous layouts."""

from __future__ import annotations

from readlens.sources.headers import check_headers, ok_exports

CANON = ["Contact Name", "Contact Email", "EventSource", "EventAction", "EventDate", "Report Title", "Authors", "Leaf product"]


def check(spark, headers):
    rows = [(f"e{i}", h) for i, h in enumerate(headers)]
    df = spark.createDataFrame(rows, "export_id string, header array<string>")
    return {r["export_id"]: r for r in check_headers(df).collect()}


def test_alias_renames_and_exact_names(spark):
    got = check(
        spark,
        [
            CANON,
            [" name ", "Email", "source", "action", "date", "title", "author", "product", "client"],
            ["Contact Name", "name", *CANON[1:]],
            [c.upper() for c in CANON],
        ],
    )
    assert got["e0"]["status"] == "ok" and got["e0"]["renamed"] == []
    assert got["e1"]["status"] == "ok"
    assert got["e1"]["renamed"] == ["name", "Email", "source", "action", "date", "title", "author", "product", "client"]
    assert got["e2"]["status"] == "ok" and got["e2"]["renamed"] == []
    assert got["e3"]["status"] == "ok" and len(got["e3"]["renamed"]) == 8


def test_missing_and_ambiguous(spark):
    got = check(
        spark,
        [
            CANON[:6],
            [*CANON[:5], "title", "report", "Authors", "Leaf product"],
            [" Contact Name", *CANON],
            ["E-mail", *[c for c in CANON if c != "Contact Email"]],
        ],
    )
    assert got["e0"]["status"] == "missing" and got["e0"]["missing"] == ["Authors", "Leaf product"]
    assert got["e1"]["status"] == "ambiguous"
    assert got["e2"]["status"] == "ambiguous"
    assert got["e3"]["status"] == "missing" and got["e3"]["missing"] == ["Contact Email"]


def test_blank_workbook_cells_in_a_header(spark):
    got = check(spark, [[None, *CANON], ["name", None, *CANON[1:]], ["Contact Name", None, "EventDate"], [None]])
    assert got["e0"]["status"] == "ok" and got["e0"]["renamed"] == []
    assert got["e1"]["status"] == "ok" and got["e1"]["renamed"] == ["name"]
    assert got["e2"]["status"] == "missing" and len(got["e2"]["missing"]) == 6
    assert got["e3"]["status"] == "missing" and got["e3"]["missing"] == CANON


def test_a_filter_on_the_status_does_not_repeat_the_binding(spark):
    files = spark.createDataFrame([("e", CANON)], "export_id string, header array<string>")
    plan = ok_exports(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1
