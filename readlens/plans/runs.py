"""Serving report requests: the dashboard (clean profile) and the command line (raw profile).

A request names an export, landed or uploaded. All requests of one kind are
served by one job: the exports' events are cleaned once, KPIs are computed per
export, and the request log is joined to them by ``export_id``. A failed
request is a row with its status, never an exception that stops the others.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from readlens.config import CANONICAL, COLUMN_OF, READER_NULL_TOKENS, REPORT_NAME_SUFFIX
from readlens.functions.labels import filename_account, report_name
from readlens.operators import accounts as acc
from readlens.operators import metrics, rankings, raw
from readlens.operators.cleaning import CLEAN_COLUMNS, classify_rows, clean_events, clean_rows
from readlens.plans import ingest, jobs
from readlens.plans.report import account_report, write_report_tables
from readlens.plans.storage import run_dir, stored, write_grouped
from readlens.sources import tables
from readlens.sources.decode import UNREADABLE
from readlens.sources.headers import check_headers, ok_exports
from readlens.sources.uploads import bind_records, upload_headers

RUN_KPIS = ("date_min", "date_max", "total_opens", "unique_readers", "total_clicks", "click_rate", "total_downloads")


def distinct_runs(runs: DataFrame, entry_point: str) -> DataFrame:
    """One row per ``run_id`` of one entry point (a retried request is logged as a copy)."""
    return runs.where(F.col("entry_point") == entry_point).dropDuplicates(["run_id"])


def latest_run_per_export(runs: DataFrame) -> DataFrame:
    """Per export and entry point: distinct requests and the latest one's inputs."""
    latest = F.max_by(
        F.struct("run_id", "requested_at", "account_input", "output_path"),
        F.struct("requested_at", "run_id"),
    )
    agg = runs.groupBy("export_id", "entry_point").agg(
        F.count_distinct("run_id").cast("bigint").alias("n_requests"), latest.alias("_l")
    )
    return agg.select(
        "export_id",
        "entry_point",
        "n_requests",
        F.col("_l.run_id").alias("latest_run_id"),
        F.col("_l.requested_at").alias("latest_requested_at"),
        F.col("_l.account_input").alias("account_input"),
        F.col("_l.output_path").alias("output_path"),
    )


def latest_run_per_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_run_per_export(tables.report_runs(spark, base_dir))


# --- dashboard requests ----------------------------------------------------------------------


def _classified_exports(spark: SparkSession, base_dir: str, exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The classified rows of landed and uploaded ``exports``, and the check of their headers."""
    files = jobs.files(spark, base_dir).join(exports, "export_id", "left_semi")
    landed = classify_rows(jobs.landed(spark, base_dir).join(exports, "export_id", "left_semi"), files)
    decoded = ingest.decoded_uploads(spark, base_dir, exports)
    headers = upload_headers(decoded)
    uploaded = ingest.classified_uploads(decoded, headers)
    columns = [*CLEAN_COLUMNS, "drop_reason"]
    checked = check_headers(files)
    return (
        landed.select(*columns).unionByName(uploaded.select(*columns)),
        checked.unionByName(headers.select(*checked.columns)),
    )


def with_report_names(runs: DataFrame) -> DataFrame:
    """``runs`` with their ``account``, typed in, detected (``detected_account``) or taken from the file name, and ``report_name``."""
    typed = F.when(F.col("account_input") != "", F.col("account_input"))
    account = F.coalesce(typed, F.col("detected_account"), filename_account(F.col("export_id")))
    return runs.withColumn("account", account).withColumn("report_name", report_name(F.col("account")))


def served_web_runs(spark: SparkSession, base_dir: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every dashboard request answered, with the requested exports' classified rows and header checks.

    All three are written, the first and the last under ``folder``, so that report tables start from there.
    """
    runs = distinct_runs(tables.report_runs(spark, base_dir), "web")
    classified, checked = _classified_exports(spark, base_dir, runs.select("export_id").distinct())
    # Every report table starts from these rows of all exports, so they aren't split into a folder for each.
    classified = stored(classified, "classified_rows")
    checked.write.mode("overwrite").parquet(os.path.join(folder, "header_checks"))
    checked = spark.read.schema(checked.schema).parquet(os.path.join(folder, "header_checks"))
    clean = classified.where(F.col("drop_reason").isNull())
    valid = checked.where(F.col("status") == "ok").select("export_id")
    pages = rankings.reader_page_count(rankings.reader_breakdown(clean), valid)
    detected = acc.detect_account(clean, valid).select("export_id", "detected_account")
    kpis = metrics.kpi_summary(clean, valid).join(pages, "export_id").join(detected, "export_id", "left")
    # Requests that are rejected have no detected account.
    joined = with_report_names(runs.join(kpis.withColumn("_ok", F.lit(True)), "export_id", "left"))
    served = joined.select(
        "run_id",
        "export_id",
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "account",
        "report_name",
        *RUN_KPIS,
        "n_readers",
        "total_pages",
    )
    served.write.mode("overwrite").parquet(os.path.join(folder, "runs"))
    return spark.read.schema(served.schema).parquet(os.path.join(folder, "runs")), classified, checked


def web_report_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every dashboard request: account, report name, KPIs and page count.

    Report tables of every served export are written under
    ``out_dir/<table>/report_name=<name>/`` (a fresh folder when not given), and
    rejected requests with their reason and missing columns under ``rejected_runs``.
    """
    folder = out_dir or run_dir(spark, "web_report_runs")
    served, classified, checked = served_web_runs(spark, base_dir, folder)
    names = served.where(F.col("status") == "ok").select("export_id", "report_name").distinct()
    clean = classified.where(F.col("drop_reason").isNull())
    valid = checked.where(F.col("status") == "ok").select("export_id")
    for name, df in account_report(clean, classified, checked, valid).items():
        write_grouped(df.join(names, "export_id"), os.path.join(folder, name), ["report_name"])
    reasons = checked.select("export_id", F.col("status").alias("reason"), "missing")
    rejected = served.where(F.col("status") != "ok").select("run_id", "export_id", "status")
    rejected.join(reasons, "export_id", "left").write.mode("overwrite").parquet(os.path.join(folder, "rejected_runs"))
    return served


def web_report_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return web_report_runs(spark, base_dir)


def named_web_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dashboard request that can be served, with the name of its report.

    Only exports requested without an account name are cleaned, since theirs must be detected.
    """
    runs = distinct_runs(tables.report_runs(spark, base_dir), "web")
    requested = runs.select("export_id").distinct()
    untyped = runs.where(F.coalesce("account_input", F.lit("")) == "").select("export_id").distinct()
    files = jobs.files(spark, base_dir).join(requested, "export_id", "left_semi")
    decoded = ingest.decoded_uploads(spark, base_dir, requested)
    headers = upload_headers(decoded)
    valid = ok_exports(files).unionByName(headers.where(F.col("status") == "ok").select("export_id"))
    landed = clean_events(jobs.landed(spark, base_dir).join(untyped, "export_id", "left_semi"), files)
    uploaded = clean_rows(bind_records(decoded, headers).join(untyped, "export_id", "left_semi"))
    detected = acc.detect_account(landed.unionByName(uploaded), valid).select("export_id", "detected_account")
    return with_report_names(runs.join(detected, "export_id"))


def report_name_collisions(served: DataFrame) -> DataFrame:
    """Report names that dashboard requests of different exports, all ``served``, would share."""
    return (
        served.groupBy("report_name")
        .agg(
            F.count_distinct("export_id").cast("bigint").alias("n_exports"),
            F.array_sort(F.collect_set("export_id")).alias("export_ids"),
            F.count_distinct("run_id").cast("bigint").alias("n_runs"),
        )
        .where(F.col("n_exports") >= 2)
    )


def report_name_collisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_name_collisions(named_web_runs(spark, base_dir))


# --- command-line requests -------------------------------------------------------------------


def _workbook_rows(
    spark: SparkSession, base_dir: str, exports: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The raw profile's rows as read, and ``export_id, reason`` with why an export is left out (else null).

    Covers landed and uploaded exports, only those of ``exports`` if given.
    """
    files = jobs.files(spark, base_dir)
    if exports is not None:
        files = files.join(exports, "export_id", "left_semi")
    checked = raw.check_exports(files)
    decoded = ingest.decoded_uploads(spark, base_dir, exports)
    names = tables.upload_files(spark, base_dir).select("upload_id", "file_name")
    headers = upload_headers(decoded).join(names, "upload_id")
    is_csv = F.lower("file_name").endswith(".csv")
    workbooks = headers.withColumn("file_format", F.when(is_csv, "csv").otherwise("xlsx"))
    readable = raw.check_exports(workbooks.where(F.col("status") != UNREADABLE))
    unreadable = headers.where(F.col("status") == UNREADABLE).select("export_id", F.col("status").alias("reason"))
    taken = readable.where(F.col("reason").isNull())
    uploaded = headers.join(taken, "export_id", "left_semi").select("upload_id", "header")
    records = decoded.where(F.col("record_no") > 0).join(uploaded, "upload_id")

    def cell(canonical: str):
        pos = F.array_position("header", F.lit(canonical))
        value = F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))
        return F.when(~value.isin(*READER_NULL_TOKENS), value)

    rows = records.select(
        "export_id",
        F.col("record_no").alias("row_no"),
        *[cell(c).alias(COLUMN_OF[c]) for c in CANONICAL],
    )
    eligible = checked.where(F.col("reason").isNull())
    landed = jobs.landed(spark, base_dir).join(eligible, "export_id", "left_semi").select(*rows.columns)
    as_read = landed.unionByName(rows)
    every = checked.unionByName(readable).unionByName(unreadable)
    failed = raw.failed_exports(raw.parsed_rows(as_read)).select("export_id", F.lit("bad_date").alias("_failed"))
    every = every.join(failed, "export_id", "left").select("export_id", F.coalesce("reason", "_failed").alias("reason"))
    return as_read, every


def cli_report_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every command-line request with the raw profile, or mark it failed.

    Report tables are written under ``out_dir/<table>/report_path=<path>/`` (a fresh folder when not
    given). ``out_dir/report_files`` says for every ``report_path`` in which folder each of its tables lies. A workbook that may be read and holds no rows is served, with counts of zero.
    """
    runs = distinct_runs(tables.report_runs(spark, base_dir), "cli")
    folder = out_dir or run_dir(spark, "cli_report_runs")
    # Every report table reads the requested exports' raw rows: build them once.
    as_read, checked = _workbook_rows(spark, base_dir, runs.select("export_id").distinct())
    rows = stored(raw.raw_rows(as_read), "raw_events")
    valid = checked.where(F.col("reason").isNull()).select("export_id")
    kpis = metrics.finish_kpis(valid.join(raw.kpi_summary_raw(rows), "export_id", "left"), "export_id")
    joined = runs.join(kpis.withColumn("_ok", F.lit(True)), "export_id", "left")
    ok = F.col("_ok").isNotNull()
    account = F.coalesce(F.col("account_input"), filename_account(F.col("export_id")))
    default_path = F.concat(F.replace(account, F.lit(" "), F.lit("_")), F.lit(REPORT_NAME_SUFFIX + ".pdf"))
    out = joined.select(
        "run_id",
        "export_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        account.alias("account"),
        F.coalesce(F.col("output_path"), default_path).alias("report_path"),
        *[F.when(ok, F.col(c)).alias(c) for c in RUN_KPIS],
    )
    out.write.mode("overwrite").parquet(os.path.join(folder, "runs"))
    out = spark.read.parquet(os.path.join(folder, "runs"))
    paths = out.where(F.col("status") == "ok").select("export_id", "report_path").distinct()
    report = {
        "kpi_summary": out.where(F.col("status") == "ok").select("export_id", *RUN_KPIS).distinct(),
        "monthly_opens": raw.monthly_opens(rows),
        "top_products": raw.top_products_raw(rows),
        "top_reports": raw.top_reports_raw(rows),
        "top_authors": raw.top_authors_raw(rows),
        "top_readers": raw.top_readers_raw(rows),
    }
    for name, df in report.items():
        write_grouped(df.join(paths, "export_id"), os.path.join(folder, name), ["report_path"])
    written = reduce(DataFrame.unionByName, [_table_folders(spark, folder, name, df) for name, df in report.items()])
    written.join(paths.select("report_path").distinct(), "report_path").write.mode("overwrite").parquet(f"{folder}/report_files")
    return out


def _table_folders(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """``report_path, table_name, folder`` of the reports that have rows in a table."""
    schema = StructType([*df.schema.fields, StructField("report_path", StringType())])
    # The file's path comes as a URL, in which a plus sign stands for itself.
    place = F.url_decode(F.replace(F.regexp_extract(F.col("_metadata.file_path"), "^(.*)/[^/]*$", 1), F.lit("+"), F.lit("%2B")))
    held = spark.read.schema(schema).parquet(os.path.join(folder, name))
    return held.select("report_path", F.lit(name).alias("table_name"), place.alias("folder")).distinct()


def account_report_bundle_raw(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The command-line report's tables of every export that it can serve, requested or not.

    Each table is written under ``out_dir/<table>/export_id=<id>/`` (a fresh folder when not
    given), so exports that share a report name stay apart, and the exports left out, with
    the reason, under ``out_dir/left_out``.
    """
    folder = out_dir or run_dir(spark, "account_report_bundle_raw")
    as_read, checked = _workbook_rows(spark, base_dir)
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{folder}/checked")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/left_out")
    rows = stored(raw.raw_rows(as_read), "raw_events")
    products = raw.top_products_raw(rows)
    report = {
        "kpi_summary_raw": raw.kpi_summary_raw(rows),
        "monthly_opens": raw.monthly_opens(rows),
        "top_products_raw": products,
        "product_share_raw": rankings.product_share(products),
        "top_reports_raw": raw.top_reports_raw(rows),
        "top_authors_raw": raw.top_authors_raw(rows),
        "top_readers_raw": raw.top_readers_raw(rows),
    }
    served = checked.where(F.col("reason").isNull()).select("export_id")
    written = write_report_tables(report, folder, exports=served)
    account = filename_account(F.col("export_id"))
    return written.select(
        "export_id", "table_name", account.alias("account"), report_name(account).alias("report_name"), "n_rows"
    )


def cli_report_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cli_report_runs(spark, base_dir)
