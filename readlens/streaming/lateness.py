"""Daily opens with a lateness bound, exact whatever the micro-batch boundaries.

A row's watermark is the greatest event time among eligible rows that landed
strictly earlier, minus the bound (seven days by default); a row whose event
time is below its watermark is late and counted apart.

Within a micro-batch the running maximum over landing times is a prefix scan
done in two levels, so no task ever holds more than one hour of landing
times: first the maximum per distinct ``loaded_at``, then per landing hour,
a running maximum across hours (one row per hour), and a running maximum
inside each hour. Across micro-batches a one-row state carries the maximum
event time before and at the last landing time seen; each batch's state and
counts are stored under its ``batch_id``, so a re-run batch rewrites the same
rows and a restart resumes from the last stored state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.operators.cleaning import tag_rows
from readlens.operators.metrics import is_open
from readlens.plans.storage import path_exists, replace_partitions

STATE_SCHEMA = "last_loaded_at timestamp_ntz, max_before timestamp_ntz, max_at timestamp_ntz, batch_id bigint"
COUNT_SCHEMA = "export_id string, day date, opens bigint, late_opens bigint, batch_id bigint"


def _before(rows: DataFrame, column: str) -> DataFrame:
    """For each distinct ``column`` value: the max ``m`` over strictly smaller values (bucketed scan)."""
    bucket = F.date_trunc("hour", F.col(column))
    with_bucket = rows.withColumn("_bucket", bucket)
    per_bucket = with_bucket.groupBy("_bucket").agg(F.max("m").alias("_bm"))
    across = per_bucket.withColumn(
        "_prior", F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    )
    inside = with_bucket.withColumn(
        "_within",
        F.max("m").over(Window.partitionBy("_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)),
    )
    return inside.join(across.select("_bucket", "_prior"), "_bucket").select(
        column, "m", F.greatest("_prior", "_within").alias("before")
    )


class DailyOpens:
    """The lateness-bounded daily-opens tables of one landing stream, under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, ok_exports: DataFrame, days: int = 7, cfg: CleanConfig = DEFAULT
    ) -> None:
        self.spark = spark
        self.root = root
        self.ok_exports = ok_exports
        self.days = days
        self.cfg = cfg

    def _read(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.root, name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _prior_state(self, batch_id: int):
        state = self._read("state", STATE_SCHEMA).where(F.col("batch_id") < batch_id)
        return state.orderBy(F.desc("batch_id")).limit(1).collect()

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(self.ok_exports, "export_id", "left_semi")
        eligible = tag_rows(rows, self.cfg).where(F.col("drop_reason").isNull() & is_open(self.cfg))
        eligible = eligible.select("export_id", "event_ts", "loaded_at").persist()
        prior = self._prior_state(batch_id)
        last, before, at = (prior[0][0], prior[0][1], prior[0][2]) if prior else (None, None, None)

        per_time = eligible.groupBy("loaded_at").agg(F.max("event_ts").alias("m"))
        scanned = _before(per_time, "loaded_at")
        if last is not None:
            carried = F.when(F.col("loaded_at") > F.lit(last), F.lit(_max(before, at))).otherwise(F.lit(before))
            carried = carried.cast("timestamp_ntz")
            scanned = scanned.withColumn("before", F.greatest("before", carried))
        watermark = F.col("before") - F.expr(f"INTERVAL {int(self.days)} DAYS")
        marks = scanned.select("loaded_at", watermark.alias("watermark"))
        late = F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
        counts = (
            eligible.join(marks, "loaded_at")
            .groupBy("export_id", F.to_date("event_ts").alias("day"))
            .agg(
                F.count(F.when(~late, 1)).cast("bigint").alias("opens"),
                F.count(F.when(late, 1)).cast("bigint").alias("late_opens"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        staging = os.path.join(self.root, "_staging")
        replace_partitions(counts, os.path.join(self.root, "counts"), ["batch_id"], staging, reads_target=False)

        summary = per_time.agg(F.max("loaded_at").alias("l")).collect()[0]
        new_last = summary["l"]
        if new_last is None:
            new_state = (last, before, at)
        else:
            agg = per_time.agg(
                F.max(F.when(F.col("loaded_at") < F.lit(new_last), F.col("m"))).alias("b"),
                F.max(F.when(F.col("loaded_at") == F.lit(new_last), F.col("m"))).alias("a"),
            ).collect()[0]
            b, a = agg["b"], agg["a"]
            if last is not None and last == new_last:
                b = _max(b, before)
                a = _max(a, at)
            elif last is not None:
                b = _max(b, _max(before, at))
            new_state = (new_last, b, a)
        state = self.spark.createDataFrame([(*new_state, batch_id)], STATE_SCHEMA)
        replace_partitions(state, os.path.join(self.root, "state"), ["batch_id"], staging, reads_target=False)
        eligible.unpersist()

    def result(self) -> DataFrame:
        """``export_id, day, opens, late_opens`` summed over all processed batches."""
        return (
            self._read("counts", COUNT_SCHEMA)
            .groupBy("export_id", "day")
            .agg(F.sum("opens").cast("bigint").alias("opens"), F.sum("late_opens").cast("bigint").alias("late_opens"))
        )


def _max(x, y):
    if x is None:
        return y
    if y is None:
        return x
    return max(x, y)
