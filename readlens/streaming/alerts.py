"""Alerts about readers who have stopped opening reports, raised while rows land.

The clock is the latest landing time of any row. An alert is due when a reader's last open is
``days`` old (or when that open lands, if it lands later), unless a newer open has landed by
then. An open that lands after a newer one never matters, so what is kept for each reader
is one row: the newest open so far, when it landed, and the clock at which it was last judged.

Every batch judges all readers, also those without new rows. It reads the state that the
batch before it left and writes its own beside it, and its alerts are stored under its number;
so a batch that runs again after a stop writes the same rows. Rows that land at the same
time belong to one batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readlens.config import DEFAULT, CleanConfig
from readlens.operators.cleaning import tag_rows
from readlens.operators.metrics import is_open
from readlens.plans.storage import path_exists, replace_partitions, stored

READER = ["export_id", "contact_name"]
STATE_SCHEMA = (
    "export_id string, contact_name string, last_open timestamp_ntz, landed timestamp_ntz, clock timestamp_ntz, slot int"
)
ALERT_SCHEMA = "export_id string, contact_name string, last_open timestamp_ntz, alert_at timestamp_ntz, batch_id bigint"


class InactivityAlerts:
    """The alerts of one landing stream and the state behind them, under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, ok_exports: DataFrame, days: int = 90, cfg: CleanConfig = DEFAULT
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

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot = batch_id % 2
        state = self._read("state", STATE_SCHEMA).where(F.col("slot") != slot).drop("slot")
        clocks = state.select("clock").unionByName(batch.select(F.col("loaded_at").alias("clock")))
        clock = F.lit(clocks.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")

        rows = tag_rows(batch.join(self.ok_exports, "export_id", "left_semi"), self.cfg)
        opens = rows.where(F.col("drop_reason").isNull() & is_open(self.cfg))
        newest = opens.groupBy(*READER, F.col("loaded_at").alias("landed")).agg(F.max("event_ts").alias("last_open"))
        known = state.unionByName(newest, allowMissingColumns=True)
        landing = Window.partitionBy(*READER).orderBy("landed", "last_open")
        before = F.max("last_open").over(landing.rowsBetween(Window.unboundedPreceding, -1))
        newer = known.withColumn("before", before).where("before IS NULL OR last_open > before").drop("before")
        due = F.greatest(F.col("last_open") + F.expr(f"INTERVAL {int(self.days)} DAYS"), F.col("landed"))
        judged = newer.withColumns({"next": F.lead("landed").over(landing), "alert_at": due})
        judged = stored(judged, "inactivity-alerts")

        open_until_now = F.col("clock").isNull() | (F.col("alert_at") > F.col("clock"))
        unanswered = F.col("next").isNull() | (F.col("next") > F.col("alert_at"))
        alerts = judged.where(open_until_now & unanswered & (F.col("alert_at") <= clock))
        alerts = alerts.select(*READER, "last_open", "alert_at", F.lit(batch_id).cast("bigint").alias("batch_id"))
        kept = judged.where("next IS NULL").select(
            *READER, "last_open", "landed", clock.alias("clock"), F.lit(slot).alias("slot")
        )
        staging = os.path.join(self.root, "_staging")
        replace_partitions(alerts, os.path.join(self.root, "alerts"), ["batch_id"], staging, reads_target=False)
        replace_partitions(kept, os.path.join(self.root, "state"), ["slot"], staging, reads_target=False)

    def result(self) -> DataFrame:
        """``export_id, contact_name, last_open, alert_at`` of all alerts so far."""
        return self._read("alerts", ALERT_SCHEMA).drop("batch_id")
