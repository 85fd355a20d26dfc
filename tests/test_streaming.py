"""Landing-stream jobs end equal to their batch counterparts, whatever the batch boundaries."""

from __future__ import annotations

import os
from itertools import pairwise

import pytest
from readlens.plans import jobs
from readlens.plans.storage import run_dir
from readlens.sources.headers import ok_exports
from readlens.streaming.alerts import InactivityAlerts


def same(a, b):
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inactivity_alerts_do_not_depend_on_batches_and_restarts(spark):
    files = spark.createDataFrame([("x",)], "export_id string")
    # Made-up opens: reader, day of the open, day on which it landed (from 1 January 2024).
    opens = [
        ("back", 0, 1), ("back", 95, 96), ("back", 100, 101),  # stops, comes back, stops again
        ("old", 50, 51), ("old", 10, 120),  # an old open lands late and cancels nothing
        ("late", 0, 130),  # due as soon as it lands
        ("just", 0, 1), ("just", 89, 90),  # answers on the last day
        ("busy", 150, 151), ("busy", 150, 152), ("clock", 250, 251),
    ]
    rows = spark.createDataFrame(opens, "contact_name string, day int, landed int").selectExpr(
        "'x' AS export_id", "row_number() OVER (ORDER BY landed, contact_name) AS row_no", "contact_name",
        "contact_name || '@bank.example' AS contact_email", "'email' AS event_source", "'initial_open' AS event_action",
        "CAST(date_add(DATE'2024-01-01', day) AS string) AS event_date", "'A report' AS report_title", "'A' AS authors",
        "'P' AS leaf_product", "'C' AS account_name", "CAST(date_add(DATE'2024-01-01', landed) AS timestamp_ntz) AS loaded_at",
    )

    def alerts(edges: list[int]) -> list[tuple]:
        found = InactivityAlerts(spark, run_dir(spark, "alerts_test"), files)
        for batch_id, (low, high) in enumerate(pairwise(edges)):
            batch = rows.where(f"datediff(loaded_at, DATE'2024-01-01') BETWEEN {low} AND {high - 1}")
            found.merge_batch(batch, batch_id)
            if batch_id % 2:
                found.merge_batch(batch, batch_id)  # stopped before the batch was noted as done
        days = found.result().selectExpr("contact_name", *(f"datediff({c}, DATE'2024-01-01')" for c in ("last_open", "alert_at")))
        return sorted(map(tuple, days.collect()))

    want = [("back", 0, 90), ("back", 100, 190), ("busy", 150, 240), ("just", 89, 179), ("late", 0, 130), ("old", 50, 140)]
    assert alerts([0, 300]) == want
    assert alerts([0, 52, 97, 121, 152, 200, 300]) == want
