"""Jobs clean the landed rows as few times as their results need, and keep what they have found."""

from __future__ import annotations

from pyspark.sql import functions as F

from readlens.catalog import JOBS
from readlens.operators.cleaning import drop_counts, mark_duplicates, tag_rows
from readlens.plans import jobs, storage


def scans(df, capsys) -> int:
    """How often the plan of ``df`` reads the landed rows, told by their landing folder."""
    capsys.readouterr()
    df.explain()
    return sum("FileScan" in line and "read_events" in line for line in capsys.readouterr().out.splitlines())


def test_quality_notes_read_the_rows_once(spark, sf0001, capsys):
    assert scans(JOBS["quality_notes"](spark, sf0001), capsys) == 1


def test_report_funnel_reads_the_rows_once(spark, sf0001, capsys):
    assert scans(JOBS["report_funnel"](spark, sf0001), capsys) == 1


def test_events_are_cleaned_without_the_cells_that_nobody_wants(spark, sf0001, capsys):
    capsys.readouterr()
    jobs.cleaned(spark, sf0001).groupBy("export_id").agg(F.count_distinct("contact_name")).explain()
    (scan,) = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "read_events" in line]
    assert "report_title" in scan and not [c for c in ("authors", "leaf_product", "account_name") if c in scan]


def test_classified_rows_read_the_rows_twice(spark, sf0001, capsys):
    assert scans(jobs.classified(spark, sf0001), capsys) == 2


def test_counts_of_removed_rows_equal_the_marked_rows(spark, sf0001):
    tagged = tag_rows(jobs.landed(spark, sf0001))
    marked = mark_duplicates(tagged).where("drop_reason IS NOT NULL").groupBy("export_id", "drop_reason").count()
    assert sorted(map(tuple, drop_counts(tagged).collect())) == sorted(map(tuple, marked.collect()))


def test_report_names_need_no_folder_for_each_export(spark, sf0001, tmp_path, monkeypatch):
    served = JOBS["web_report_runs"](spark, sf0001).where("status = 'ok'").groupBy("report_name").agg(
        F.count_distinct("export_id").alias("n"), F.count_distinct("run_id").alias("runs")
    )
    want = {tuple(r) for r in served.where("n >= 2").collect()}
    monkeypatch.setattr(storage, "shared_dir", lambda spark: str(tmp_path))
    found = JOBS["report_name_collisions"](spark, sf0001).collect()
    assert {(r["report_name"], r["n_exports"], r["n_runs"]) for r in found} == want
    assert list(tmp_path.rglob("*.parquet")) and not list(tmp_path.rglob("export_id=*"))


def test_report_tables_start_from_rows_in_one_folder(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_dir", lambda spark: str(tmp_path))
    JOBS["web_report_runs"](spark, sf0001)
    assert list(tmp_path.rglob("classified_rows/*")) and not list(tmp_path.rglob("export_id=*"))


def test_raw_rows_of_a_bundle_stay_in_one_folder(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_dir", lambda spark: str(tmp_path))
    JOBS["account_report_bundle_raw"](spark, sf0001)
    folders = {f.parent.name for f in tmp_path.rglob("export_id=*")}
    assert "kpi_summary_raw" in folders and "raw_events" not in folders


def test_recommendations_start_from_the_titles_read(spark, sf0001):
    assert not [f for f in JOBS["report_recommendations"](spark, sf0001).inputFiles() if "read_events" in f]


def test_titles_of_related_reports_meet_as_numbers(spark, sf0001, capsys):
    related = JOBS["related_reports"](spark, sf0001)
    capsys.readouterr()
    related.explain()
    plan = capsys.readouterr().out
    assert "read_events" not in plan and "WindowGroupLimit [title#" in plan
