"""Jobs for the learned views: lapse prediction and report recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readlens.operators import learning
from readlens.plans.jobs import cleaned


def reader_lapse_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader's chance of opening nothing next month, as of the export's latest month."""
    return learning.reader_lapse_prediction(cleaned(spark, base_dir))


def report_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five titles each reader is likeliest to open next, learned from all exports."""
    return learning.report_recommendations(cleaned(spark, base_dir))
