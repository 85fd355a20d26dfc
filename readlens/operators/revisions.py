"""Headline figures of an export in two versions of its rows, compared in one pass.

Rows are marked ``old`` and ``new`` by the versions that hold them. Duplicates are decided
within each version: an aggregate per event, combined before the shuffle, finds whether
each version holds the event and the name on its first row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlens.config import CleanConfig, RawConfig
from readlens.functions.numbers import count_if

EVENT = ("contact_email", "event_action", "report_title", "event_ts")


def compare_versions(rows: DataFrame, by: list[str], reads: Column, cfg: CleanConfig | RawConfig) -> DataFrame:
    """Per ``by`` group, each headline count with the suffixes ``_old`` and ``_new``, and events ``added`` and ``removed``.

    ``reads`` says which events make their contact a reader.
    """
    versions = ("old", "new")
    events = rows.groupBy(*by, *EVENT).agg(
        *[F.max(v).alias(v) for v in versions],
        *[F.min_by("contact_name", F.when(F.col(v), F.col("row_no"))).alias(f"name_{v}") for v in versions],
    )
    action = F.col("event_action")
    figures = []
    for v in versions:
        figures += [
            count_if(F.col(v) & (action == cfg.open_action)).alias(f"total_opens_{v}"),
            F.count_distinct(F.when(F.col(v) & reads, F.col(f"name_{v}"))).cast("bigint").alias(f"unique_readers_{v}"),
            count_if(F.col(v) & (action == cfg.click_action)).alias(f"total_clicks_{v}"),
            count_if(F.col(v) & (action == cfg.download_action)).alias(f"total_downloads_{v}"),
        ]
    return events.groupBy(*by).agg(
        *figures,
        count_if(F.col("new") & ~F.col("old")).alias("added"),
        count_if(F.col("old") & ~F.col("new")).alias("removed"),
    )


def check_deliveries(deliveries: DataFrame, lines: DataFrame, valid: DataFrame) -> DataFrame:
    """``delivery_id, export_id, unused``: why a corrected file is not used, null for the one that is.

    A file counts once all its lines have landed; of an export's complete files the latest is used.
    """
    landed = lines.groupBy("delivery_id").agg(F.count_distinct("row_no").alias("n_landed"))
    known = deliveries.join(landed, "delivery_id", "left").join(valid.withColumn("_ok", F.lit(True)), "export_id", "left")
    reason = F.when(F.col("_ok").isNull(), F.lit("rejected_export")).when(
        F.coalesce("n_landed", F.lit(0)) != F.col("n_rows"), F.lit("incomplete")
    )
    checked = known.withColumn("unused", reason)
    latest = (
        checked.where(F.col("unused").isNull())
        .groupBy("export_id")
        .agg(F.max_by("delivery_id", F.struct("delivered_at", "delivery_id")).alias("_latest"))
    )
    superseded = F.when(F.col("delivery_id") != F.col("_latest"), F.lit("superseded"))
    return checked.join(latest, "export_id", "left").select(
        "delivery_id", "export_id", F.coalesce("unused", superseded).alias("unused")
    )
