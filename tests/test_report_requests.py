"""Report requests and report tables over small made-up exports, landed and uploaded."""

from __future__ import annotations

import datetime as dt

import pytest

from readlens.catalog import JOBS
from readlens.config import CANONICAL
from readlens.plans.runs import account_report_bundle_raw, cli_report_runs, web_report_runs
from readlens.plans.storage import read_by_export
from tests.xlsx import build_xlsx

EVENTS = (
    "export_id string, row_no bigint, contact_name string, contact_email string, event_source string, "
    "event_action string, event_date string, report_title string, authors string, leaf_product string, "
    "account_name string, loaded_at timestamp_ntz"
)
FILES = "export_id string, file_name string, file_format string, header array<string>"
UPLOADS = "upload_id bigint, export_id string, file_name string, content binary"
RUNS = (
    "run_id bigint, export_id string, entry_point string, account_input string, output_path string, "
    "requested_at timestamp_ntz"
)
NOW = dt.datetime(2024, 3, 1)


def record(**cells) -> list:
    """A made-up event in the order of the header."""
    base = dict.fromkeys(CANONICAL, "x") | {"EventSource": "email", "EventAction": "initial_open", "EventDate": "2024-01-05 10:00:00"}
    return [(base | cells)[c] for c in CANONICAL]


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("requests")
    header = list(CANONICAL)
    workbook = build_xlsx([header, record(), record(), record(EventDate="soon")])
    uploads = [
        (1, "up/Analytics_Made Up.xlsx", "Analytics_Made Up.xlsx", workbook),
        (2, "up/Analytics_Empty.xlsx", "Analytics_Empty.xlsx", build_xlsx([header])),
        (3, "up/Analytics_Short.xlsx", "Analytics_Short.xlsx", build_xlsx([header[:2], ["a", "b"]])),
        (4, "up/Analytics_Broken.xlsx", "Analytics_Broken.xlsx", b"not a workbook"),
    ]
    runs = [(10 * kind + u[0], u[1], entry, None, None, NOW) for kind, entry in ((1, "web"), (2, "cli")) for u in uploads]
    typed = [(i, t) for i, t in enumerate(["", "  ", "My Co"])]
    runs += [(100 * kind + i, up, entry, t, None, NOW) for kind, entry, up in ((1, "web", uploads[0][1]), (2, "cli", uploads[1][1])) for i, t in typed]
    runs.append((203, uploads[1][1], "cli", None, "out/a b=1.pdf", NOW))
    for name, rows, schema in (
        ("read_events", [], EVENTS),
        ("export_files", [], FILES),
        ("upload_files", uploads, UPLOADS),
        ("report_runs", [*runs, runs[0]], RUNS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_dashboard_requests_for_uploads(spark, base_dir, tmp_path):
    out = {r["run_id"]: r for r in web_report_runs(spark, base_dir, str(tmp_path / "web")).collect()}
    assert {i: r["status"] for i, r in out.items() if i < 100} == {11: "ok", 12: "ok", 13: "rejected", 14: "rejected"}
    assert (out[11]["total_opens"], out[12]["total_opens"], out[13]["total_opens"]) == (1, 0, None)
    assert out[12]["total_pages"] == 2
    notes = spark.read.parquet(str(tmp_path / "web" / "quality_notes")).collect()
    assert {(n["issue"], n["n"]) for n in notes} == {("bad_date", 1), ("duplicate", 1)}
    rejected = {r["run_id"]: r for r in spark.read.parquet(str(tmp_path / "web" / "rejected_runs")).collect()}
    assert rejected[13]["reason"] == "missing" and "EventDate" in rejected[13]["missing"]
    assert rejected[14]["reason"] == "unreadable"


def test_typed_account_names(spark, base_dir):
    """An empty name counts as none on the dashboard and as typed on the command line; a blank one counts as typed on both."""
    web, cli = ({r["run_id"] % 100: (r["account"], r[4]) for r in job(spark, base_dir).collect() if r["run_id"] >= 100} for job in (web_report_runs, cli_report_runs))
    assert web == {0: ("x", "x_Readership_Report"), 1: ("  ", "___Readership_Report"), 2: ("My Co", "My_Co_Readership_Report")}
    assert cli == {
        0: ("", "_Readership_Report.pdf"),
        1: ("  ", "___Readership_Report.pdf"),
        2: ("My Co", "My_Co_Readership_Report.pdf"),
        3: ("Empty", "out/a b=1.pdf"),
    }


def test_report_files_say_where_tables_lie_after_a_second_run(spark, base_dir, tmp_path):
    for _ in range(2):
        out = cli_report_runs(spark, base_dir, str(tmp_path)).where("status = 'ok'").collect()
        web_report_runs(spark, base_dir, str(tmp_path / "web"))
    files = {(r["report_path"], r["table_name"]): r["folder"] for r in spark.read.parquet(str(tmp_path / "report_files")).collect()}
    for run in out:
        kpis = spark.read.parquet(files[run["report_path"], "kpi_summary"]).collect()
        assert [k["export_id"] for k in kpis] == [run["export_id"]]
    shares = spark.read.parquet(str(tmp_path / "web" / "product_share"))
    assert shares.count() == spark.read.parquet(str(tmp_path / "web" / "top_products")).count()


def test_command_line_requests_for_uploads(spark, base_dir):
    out = {r["run_id"]: r for r in cli_report_runs(spark, base_dir).collect()}
    # One date that doesn't parse fails the whole workbook; an empty one is served.
    assert {i: r["status"] for i, r in out.items() if i < 100} == {21: "failed", 22: "ok", 23: "failed", 24: "failed"}
    assert (out[22]["total_opens"], out[22]["click_rate"], out[22]["date_min"]) == (0, 0.0, None)


def test_bundle_serves_empty_workbooks_and_lists_the_exports_left_out(spark, base_dir, tmp_path):
    folder = str(tmp_path / "bundle")
    out = account_report_bundle_raw(spark, base_dir, folder).collect()
    assert {(r["export_id"], r["report_name"], r["n_rows"]) for r in out} == {
        ("up/Analytics_Empty.xlsx", "Empty_Readership_Report", 0)
    }
    assert len(out) == 7
    left = {r["export_id"]: r["reason"] for r in spark.read.parquet(f"{folder}/left_out").collect()}
    assert left == {
        "up/Analytics_Made Up.xlsx": "bad_date",
        "up/Analytics_Short.xlsx": "missing",
        "up/Analytics_Broken.xlsx": "unreadable",
    }


def test_bundle_tables_equal_the_queries_of_landed_exports(spark, sf001, tmp_path):
    folder = str(tmp_path / "bundle")
    account_report_bundle_raw(spark, sf001, folder)
    landed = spark.read.parquet(f"{sf001}/export_files.parquet").select("export_id")
    for name in ("kpi_summary_raw", "monthly_opens", "product_share_raw", "top_readers_raw"):
        expected = JOBS[name](spark, sf001)
        back = read_by_export(spark, f"{folder}/{name}", expected.schema).join(landed, "export_id", "left_semi")
        rows = [sorted(map(str, df.select(*expected.columns).collect())) for df in (back, expected)]
        assert rows[0] == rows[1] and rows[0], name
