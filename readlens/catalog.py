"""Every job by name, for the command line and for tests.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the landed
tables (``read_events``, ``export_files``, ``upload_files``, ``report_runs``)
and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from readlens.plans import ingest, jobs, learning, revisions, runs
from readlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "export_header_check": jobs.export_header_check,
    "header_layouts": jobs.header_layouts_job,
    "clean_events": jobs.clean_events_job,
    "rejected_rows": jobs.rejected_rows_job,
    "quality_notes": jobs.quality_notes_job,
    "cross_channel_duplicates": jobs.cross_channel_duplicates_job,
    "unknown_vocabulary": jobs.unknown_vocabulary_job,
    "date_format_profile": jobs.date_format_profile_job,
    "export_freshness": jobs.export_freshness_job,
    "late_landing_rows": jobs.late_landing_rows_job,
    "namesake_readers": jobs.namesake_readers_job,
    "email_case_variants": jobs.email_case_variants_job,
    "kpi_summary": jobs.kpi_summary_job,
    "kpi_cards": jobs.kpi_cards_job,
    "channel_activity": jobs.channel_activity_job,
    "monthly_kpis": jobs.monthly_kpis_job,
    "monthly_opens_change": jobs.monthly_opens_change_job,
    "channel_monthly_opens": jobs.channel_monthly_opens_job,
    "hourly_open_pattern": jobs.hourly_open_pattern_job,
    "report_click_through": jobs.report_click_through_job,
    "reader_activity_profile": jobs.reader_activity_profile_job,
    "top_products": jobs.top_products_job,
    "top_reports": jobs.top_reports_job,
    "top_authors": jobs.top_authors_job,
    "product_share": jobs.product_share_job,
    "reader_list": jobs.reader_list_job,
    "top_readers": jobs.top_readers_job,
    "reader_page_count": jobs.reader_page_count_job,
    "display_labels": jobs.display_labels_job,
    "detect_account": jobs.detect_account_job,
    "account_mismatch": jobs.account_mismatch_job,
    "account_portfolio_kpis": jobs.account_portfolio_kpis_job,
    "account_channel_mix": jobs.account_channel_mix_job,
    "account_top_reports": jobs.account_top_reports_job,
    "new_vs_returning_readers": jobs.new_vs_returning_readers_job,
    "reader_cohort_retention": jobs.reader_cohort_retention_job,
    "dormant_readers": jobs.dormant_readers_job,
    "time_to_click": jobs.time_to_click_job,
    "report_funnel": jobs.report_funnel_job,
    "report_reach": jobs.report_reach_job,
    "analyst_reach": jobs.analyst_reach_job,
    "product_monthly_trend": jobs.product_monthly_trend_job,
    "raw_events": jobs.raw_events_job,
    "kpi_summary_raw": jobs.kpi_summary_raw_job,
    "monthly_opens": jobs.monthly_opens_job,
    "top_products_raw": jobs.top_products_raw_job,
    "product_share_raw": jobs.product_share_raw_job,
    "top_reports_raw": jobs.top_reports_raw_job,
    "top_authors_raw": jobs.top_authors_raw_job,
    "top_readers_raw": jobs.top_readers_raw_job,
    "profile_reconciliation": jobs.profile_reconciliation_job,
    "approx_monthly_readers": jobs.approx_monthly_readers_job,
    "approx_account_readers": jobs.approx_account_readers_job,
    "approx_report_readers": jobs.approx_report_readers_job,
    "approx_reader_open_quantiles": jobs.approx_reader_open_quantiles_job,
    "approx_top_reports": jobs.approx_top_reports_job,
    "linked_exports": jobs.linked_exports_job,
    "reader_identity_clusters": jobs.reader_identity_clusters_job,
    "report_table_writes": jobs.report_table_writes_job,
    "ingest_uploads": ingest.ingest_uploads_job,
    "upload_rejects": ingest.upload_rejects_job,
    "all_clean_events": ingest.all_clean_events_job,
    "latest_run_per_export": runs.latest_run_per_export_job,
    "web_report_runs": runs.web_report_runs_job,
    "cli_report_runs": runs.cli_report_runs_job,
    "report_name_collisions": runs.report_name_collisions_job,
    "clean_events_incremental": streaming.clean_events_incremental,
    "monthly_kpis_incremental": streaming.monthly_kpis_incremental,
    "streaming_kpi_summary": streaming.streaming_kpi_summary,
    "streaming_reject_monitor": streaming.streaming_reject_monitor,
    "streaming_daily_opens": streaming.streaming_daily_opens,
    "streaming_inactivity_alerts": streaming.streaming_inactivity_alerts,
    "streaming_upload_ingest": streaming.streaming_upload_ingest,
    "reader_lapse_prediction": learning.reader_lapse_prediction,
    "report_recommendations": learning.report_recommendations,
    "related_reports": jobs.related_reports_job,
    "report_catalogue": jobs.report_catalogue_job,
    "reading_paths": jobs.reading_paths_job,
    "reading_sessions": jobs.reading_sessions_job,
    "scanner_clicks": jobs.scanner_clicks_job,
    "kpi_totals": jobs.kpi_totals_job,
    "unusual_months": jobs.unusual_months_job,
    "period_readers": jobs.period_readers_job,
    "account_name_variants": jobs.account_name_variants_job,
    "upload_quality_notes": ingest.upload_quality_notes_job,
    "account_report_bundle_raw": runs.account_report_bundle_raw,
    "report_reissue_check": revisions.report_reissue_check,
    "kpi_history": revisions.kpi_history,
    "corrected_exports": revisions.corrected_exports,
}
