"""The raw profile: the command-line report's rules.

Only workbook exports with the exact canonical headers are eligible. Cells are
used as written (no trimming, token scrubbing or case folding); a date that
does not parse fails the whole export; duplicates are removed on the values as
read; logins and blank rows stay. Actions match exactly, so ``INITIAL_OPEN``
counts nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readlens.config import RAW, RawConfig
from readlens.functions.dates import parse_event_time
from readlens.functions.labels import month_label
from readlens.functions.numbers import click_rate, count_if
from readlens.functions.text import ws_trim
from readlens.operators.cleaning import CLEAN_COLUMNS
from readlens.operators.rankings import top_values

RAW_DEDUP_KEY = ("export_id", "contact_email", "event_action", "report_title", "event_ts")


def check_exports(files: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """``export_id, reason``: why the raw profile leaves an export out, null if it takes it.

    It takes workbooks whose header holds every required name exactly as written.
    """
    has_all = F.lit(True)
    for name in cfg.required_headers:
        has_all = has_all & F.array_contains("header", name)
    reason = F.when(~F.col("file_format").isin(*cfg.eligible_formats), F.lit("not_workbook")).when(
        ~F.coalesce(has_all, F.lit(False)), F.lit("missing")
    )
    return files.select("export_id", reason.alias("reason"))


def eligible_exports(files: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """``export_id`` of every export that the raw profile takes."""
    return check_exports(files, cfg).where(F.col("reason").isNull()).select("export_id")


def parsed_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``event_ts`` parsed from the date text as written, and a ``bad_date`` flag."""
    ts = parse_event_time("event_date")
    return rows.withColumn("event_ts", ts).withColumn(
        "_bad", F.col("event_date").isNotNull() & F.col("event_ts").isNull()
    )


def failed_exports(parsed: DataFrame) -> DataFrame:
    """Exports holding at least one non-null date that does not parse.

    A per-export ``max`` combines map-side to one row per export and task, so
    a very large export does not concentrate rows in one reducer.
    """
    return parsed.groupBy("export_id").agg(F.max("_bad").alias("_failed")).where(F.col("_failed")).select("export_id")


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Parsed rows of the exports that did not fail, duplicates included."""
    parsed = parsed_rows(rows)
    return parsed.join(failed_exports(parsed), "export_id", "left_anti")


def raw_rows(rows: DataFrame) -> DataFrame:
    """Dedup and month over the rows of exports that did not fail."""
    good = accepted_rows(rows)
    w = Window.partitionBy(*RAW_DEDUP_KEY).orderBy("row_no")
    kept = good.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.withColumn("month", F.trunc("event_ts", "month")).select(*CLEAN_COLUMNS)


def raw_events(events: DataFrame, files: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Raw-profile events of every eligible export that parses."""
    return raw_rows(events.join(eligible_exports(files, cfg), "export_id", "left_semi"))


def _action(name: str) -> Column:
    return F.col("event_action") == name


def kpi_summary_raw(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Headline KPIs per raw export: readers are any non-null name as written."""
    agg = raw.groupBy("export_id").agg(
        F.min("event_ts").alias("date_min"),
        F.max("event_ts").alias("date_max"),
        count_if(_action(cfg.open_action)).alias("total_opens"),
        F.count_distinct("contact_name").cast("bigint").alias("unique_readers"),
        count_if(_action(cfg.click_action)).alias("total_clicks"),
        count_if(_action(cfg.download_action)).alias("total_downloads"),
    )
    return agg.select(
        "export_id",
        "date_min",
        "date_max",
        "total_opens",
        "unique_readers",
        "total_clicks",
        click_rate(F.col("total_clicks"), F.col("total_opens")).alias("click_rate"),
        "total_downloads",
    )


def raw_opens(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    return raw.where(_action(cfg.open_action))


def monthly_opens(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Opens per calendar month and export, with a three-letter month label."""
    return (
        raw_opens(raw, cfg)
        .where(F.col("event_ts").isNotNull())
        .groupBy("export_id", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("opens"))
        .select("export_id", "month", month_label(F.col("month")).alias("label"), "opens")
    )


def top_products_raw(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Trimmed product lines by all opens; 6 per export."""
    return top_values(raw_opens(raw, cfg), ws_trim("leaf_product"), cfg.top_products_k)


def top_reports_raw(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Trimmed titles by all opens; 5 per export."""
    return top_values(raw_opens(raw, cfg), ws_trim("report_title"), cfg.top_reports_k)


def top_authors_raw(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Trimmed whole author cells by all opens; 5 per export."""
    return top_values(raw_opens(raw, cfg), ws_trim("authors"), cfg.top_authors_k)


def top_readers_raw(raw: DataFrame, cfg: RawConfig = RAW) -> DataFrame:
    """Untrimmed names by all opens, no channel split; 10 per export."""
    return top_values(raw_opens(raw, cfg), F.col("contact_name"), cfg.top_readers_k)
