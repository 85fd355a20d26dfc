"""Access to the landed tables.

Every job takes the folder holding the tables as an argument; nothing here
names a fixed location. Tables are Parquet files or folders named
``<table>.parquet``, read lazily so that Catalyst pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READ_EVENTS = "read_events"
EXPORT_FILES = "export_files"
UPLOAD_FILES = "upload_files"
REPORT_RUNS = "report_runs"
REDELIVERIES = "redeliveries"
REDELIVERED_EVENTS = "redelivered_events"
PORTAL_READS = "portal_reads"

SCAN_PARTITIONS = "spark.readlens.scanPartitions"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one landed table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed rows, as many partitions as the scan gives.

    The session setting ``spark.readlens.scanPartitions`` deals them to that many tasks
    instead, which helps where a file has fewer row groups than there are cores.
    """
    events = read_table(spark, base_dir, READ_EVENTS)
    parts = spark.conf.get(SCAN_PARTITIONS, None)
    return events.repartition(int(parts), "export_id", "row_no") if parts else events


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPORT_FILES)


def upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, UPLOAD_FILES)


def report_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REPORT_RUNS)


def redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REDELIVERIES)


def redelivered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REDELIVERED_EVENTS)


def portal_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PORTAL_READS)
