"""Batch jobs over the landed tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

A job wires the landed tables to the operators; all results are lazy, so
Catalyst sees one plan per job and prunes columns and pushes filters into the
Parquet scans. ``base_dir`` is the folder holding ``read_events.parquet``,
``export_files.parquet``, ``upload_files.parquet`` and ``report_runs.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readlens.config import DEFAULT
from readlens.operators import accounts as acc
from readlens.operators import audits, catalogue, engagement, identity, metrics, rankings, raw, sketches
from readlens.operators.cleaning import (
    CLEAN_COLUMNS,
    classify_rows,
    clean_events,
    dedup_first,
    drop_counts,
    restrict_to_ok,
    tag_rows,
)
from readlens.plans.storage import read_by_export, run_dir, stored, write_by_export
from readlens.sources import tables
from readlens.sources.headers import check_headers, header_layouts, ok_exports

CLEAN_SCHEMA = (
    "row_no bigint, contact_name string, contact_email string, event_source string, event_action string, "
    "event_ts timestamp_ntz, report_title string, authors string, leaf_product string, account_name string, "
    "month date, export_id string"
)


# --- shared building blocks -------------------------------------------------------------------


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_events(spark, base_dir)


def files(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.export_files(spark, base_dir)


def valid_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """``export_id`` of every landed export whose header validates."""
    return ok_exports(files(spark, base_dir))


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-profile events of the landed exports (lazy, not written)."""
    return clean_events(landed(spark, base_dir), files(spark, base_dir))


def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_rows(landed(spark, base_dir), files(spark, base_dir))


def accounts(spark: SparkSession, base_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = cleaned(spark, base_dir) if clean is None else clean
    return acc.detect_account(clean, valid_exports(spark, base_dir))


def raw_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.raw_events(landed(spark, base_dir), files(spark, base_dir))


# --- header and cleaning ---------------------------------------------------------------------


def export_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, renamed cells and missing names of each landed export's header."""
    return check_headers(files(spark, base_dir))


def header_layouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header layouts with their export counts and status."""
    return header_layouts(files(spark, base_dir))


def clean_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-profile events, written as a table partitioned by ``export_id`` and read back."""
    path = run_dir(spark, "clean_events")
    write_by_export(cleaned(spark, base_dir), path)
    return read_by_export(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def rejected_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: every landed row not kept, with its original cells, written and returned."""
    cls = classified(spark, base_dir)
    quarantine = cls.where(F.col("drop_reason").isNotNull()).select(
        "export_id",
        "row_no",
        *[F.col(c).alias(c[len("orig_"):]) for c in cls.columns if c.startswith("orig_")],
        F.col("drop_reason").alias("reason"),
        "kept_row_no",
    )
    return stored(quarantine, "rejected_rows").select("export_id", "row_no", "reason", "kept_row_no")


def quality_notes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = tag_rows(restrict_to_ok(landed(spark, base_dir), files(spark, base_dir)))
    return audits.notes_on_counts(drop_counts(tagged), check_headers(files(spark, base_dir)))


def cross_channel_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.cross_channel_duplicates(classified(spark, base_dir))


def unknown_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = tag_rows(restrict_to_ok(landed(spark, base_dir), files(spark, base_dir)))
    return audits.unknown_vocabulary(tagged)


def date_format_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.date_format_profile(landed(spark, base_dir))


def export_freshness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.export_freshness(landed(spark, base_dir), cleaned(spark, base_dir))


def late_landing_rows_job(spark: SparkSession, base_dir: str, lag_days: int = 7) -> DataFrame:
    tagged = tag_rows(restrict_to_ok(landed(spark, base_dir), files(spark, base_dir)))
    return audits.late_landing_rows(dedup_first(tagged), lag_days)


def namesake_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.namesake_readers(cleaned(spark, base_dir))


def email_case_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.email_case_variants(cleaned(spark, base_dir))


# --- headline report -------------------------------------------------------------------------


def kpi_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of every valid export, zeros for exports with nothing left."""
    return metrics.kpi_summary(cleaned(spark, base_dir), valid_exports(spark, base_dir))


def kpi_cards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from readlens.plans.report import kpi_cards

    return kpi_cards(kpi_summary_job(spark, base_dir))


def channel_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.channel_activity(cleaned(spark, base_dir), valid_exports(spark, base_dir))


def monthly_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.monthly_kpis(cleaned(spark, base_dir))


def monthly_opens_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.monthly_opens_change(monthly_kpis_job(spark, base_dir))


def channel_monthly_opens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.channel_monthly_opens(cleaned(spark, base_dir))


def hourly_open_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.hourly_open_pattern(cleaned(spark, base_dir))


def report_click_through_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.report_click_through(cleaned(spark, base_dir))


def reader_activity_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.reader_activity_profile(cleaned(spark, base_dir))


def top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_products(cleaned(spark, base_dir))


def top_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_reports(cleaned(spark, base_dir))


def top_authors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_authors(cleaned(spark, base_dir))


def product_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.product_share(rankings.top_products(cleaned(spark, base_dir)))


def reader_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.reader_list(cleaned(spark, base_dir))


def top_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.top_readers(cleaned(spark, base_dir))


def reader_page_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    readers = rankings.reader_breakdown(cleaned(spark, base_dir))
    return rankings.reader_page_count(readers, valid_exports(spark, base_dir))


def display_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return rankings.display_labels(
        {
            "top_reports": rankings.top_reports(clean),
            "top_authors": rankings.top_authors(clean),
            "top_readers": rankings.top_readers(clean),
            "reader_list": rankings.reader_list(clean),
            "top_products_raw": raw.top_products_raw(raw_profile(spark, base_dir)),
        }
    )


# --- accounts --------------------------------------------------------------------------------


def detect_account_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts(spark, base_dir)


def account_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return acc.account_mismatch(clean, accounts(spark, base_dir, clean))


def account_portfolio_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return acc.account_portfolio_kpis(clean, accounts(spark, base_dir, clean))


def account_channel_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return acc.account_channel_mix(clean, accounts(spark, base_dir, clean))


def account_top_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return acc.account_top_reports(clean, accounts(spark, base_dir, clean), DEFAULT, DEFAULT.top_reports_k)


# --- engagement ------------------------------------------------------------------------------


def new_vs_returning_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.new_vs_returning_readers(cleaned(spark, base_dir))


def reader_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.reader_cohort_retention(cleaned(spark, base_dir))


def dormant_readers_job(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    clean = cleaned(spark, base_dir)
    kpis = metrics.kpi_summary(clean, valid_exports(spark, base_dir))
    return engagement.dormant_readers(clean, kpis, days)


def time_to_click_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.time_to_click(cleaned(spark, base_dir))


def report_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.report_funnel(cleaned(spark, base_dir))


def report_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.report_reach(cleaned(spark, base_dir))


def analyst_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.analyst_reach(cleaned(spark, base_dir))


def product_monthly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.product_monthly_trend(cleaned(spark, base_dir))


def related_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.related_reports(engagement.titles_opened(cleaned(spark, base_dir), tables.portal_reads(spark, base_dir)))


def report_catalogue_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Authors and product line of every report; the events filled from it are written to ``out_dir/clean_events``."""
    folder = out_dir or run_dir(spark, "report_catalogue")
    clean = stored(cleaned(spark, base_dir), "catalogued_events")
    reports = stored(catalogue.report_catalogue(clean), "catalogue")
    write_by_export(catalogue.fill_from_catalogue(clean, reports), f"{folder}/clean_events")
    return reports


def reading_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders in which at least 1% of all readers open reports one after another."""
    return engagement.reading_paths(engagement.titles_opened(cleaned(spark, base_dir), tables.portal_reads(spark, base_dir)))


def reading_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.reading_sessions(cleaned(spark, base_dir))


def scanner_clicks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return engagement.scanner_clicks(stored(cleaned(spark, base_dir), "scanned_events"), valid_exports(spark, base_dir))


def kpi_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs by account, product line and month, with every subtotal and the grand total."""
    clean = cleaned(spark, base_dir)
    return metrics.kpi_totals(clean, accounts(spark, base_dir, clean))


def unusual_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.unusual_months(monthly_opens_change_job(spark, base_dir))


def period_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct readers over every range of months, from one stored summary per export and month."""
    return sketches.period_readers(stored(sketches.monthly_reader_sketches(cleaned(spark, base_dir)), "reader_sketches"))


def account_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account names that differ by case, white space or at most two edits."""
    known = files(spark, base_dir).select("export_id").unionByName(tables.upload_files(spark, base_dir).select("export_id"))
    return acc.name_variants(acc.account_uses(cleaned(spark, base_dir), tables.report_runs(spark, base_dir), known))


# --- raw profile -----------------------------------------------------------------------------


def raw_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_profile(spark, base_dir)


def kpi_summary_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.kpi_summary_raw(raw_profile(spark, base_dir))


def monthly_opens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.monthly_opens(raw_profile(spark, base_dir))


def top_products_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.top_products_raw(raw_profile(spark, base_dir))


def product_share_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workbook export's ranked products with their share of those products' opens."""
    return rankings.product_share(raw.top_products_raw(raw_profile(spark, base_dir)))


def top_reports_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.top_reports_raw(raw_profile(spark, base_dir))


def top_authors_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.top_authors_raw(raw_profile(spark, base_dir))


def top_readers_raw_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.top_readers_raw(raw_profile(spark, base_dir))


def profile_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and raw headline numbers side by side for exports both profiles accept."""
    clean = cleaned(spark, base_dir)
    rawe = raw_profile(spark, base_dir)
    ck = metrics.kpi_summary(clean, valid_exports(spark, base_dir))
    rk = raw.kpi_summary_raw(rawe)
    kept_clean = clean.groupBy("export_id").agg(F.count(F.lit(1)).cast("bigint").alias("kept_clean"))
    kept_raw = rawe.groupBy("export_id").agg(F.count(F.lit(1)).cast("bigint").alias("kept_raw"))
    c = ck.select(
        "export_id",
        F.col("total_opens").alias("opens_clean"),
        F.col("unique_readers").alias("readers_clean"),
        F.col("total_clicks").alias("clicks_clean"),
        F.col("total_downloads").alias("downloads_clean"),
    )
    r = rk.select(
        "export_id",
        F.col("total_opens").alias("opens_raw"),
        F.col("unique_readers").alias("readers_raw"),
        F.col("total_clicks").alias("clicks_raw"),
        F.col("total_downloads").alias("downloads_raw"),
    )
    out = (
        c.join(r, "export_id")
        .join(kept_clean, "export_id", "left")
        .join(kept_raw, "export_id", "left")
        .fillna(0, subset=["kept_clean", "kept_raw"])
    )
    return out.select(
        "export_id",
        "opens_clean",
        "opens_raw",
        "readers_clean",
        "readers_raw",
        "clicks_clean",
        "clicks_raw",
        "downloads_clean",
        "downloads_raw",
        "kept_clean",
        "kept_raw",
    )


# --- approximate and graph views -------------------------------------------------------------


def approx_monthly_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_monthly_readers(cleaned(spark, base_dir))


def approx_account_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned(spark, base_dir)
    return sketches.approx_account_readers(clean, accounts(spark, base_dir, clean))


def approx_report_readers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_report_readers(cleaned(spark, base_dir))


def approx_reader_open_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_reader_open_quantiles(rankings.reader_breakdown(cleaned(spark, base_dir)))


def approx_top_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_report_titles(cleaned(spark, base_dir))


def linked_exports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.linked_exports(cleaned(spark, base_dir), valid_exports(spark, base_dir))


def reader_identity_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.reader_identity_clusters(cleaned(spark, base_dir))


def report_table_writes_job(
    spark: SparkSession, base_dir: str, folder: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the clean-profile report tables of every valid export, all but the product shares; return rows written."""
    from readlens.plans.report import account_report, write_report_tables

    folder = folder or run_dir(spark, "report_tables")
    clean = stored(cleaned(spark, base_dir), "report_clean_events")
    fls = files(spark, base_dir)
    report = account_report(clean, classified(spark, base_dir), check_headers(fls), ok_exports(fls))
    del report["product_share"]  # follows from top_products
    return write_report_tables(report, folder, fmt)
