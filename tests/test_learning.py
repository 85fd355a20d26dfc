"""Learned views judged on held-out data: later months for lapse, each reader's latest open for recommendations."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from readlens.operators import learning
from readlens.plans import jobs


def test_lapse_model_ranks_held_out_months(spark, sf001):
    panel = learning.reader_month_panel(jobs.cleaned(spark, sf001)).where("lapsed IS NOT NULL").persist()
    months = sorted(r[0] for r in panel.select("month").distinct().collect())
    cutoff = months[int(len(months) * 0.7)]
    model = learning.lapse_model(panel.where(F.col("month") < cutoff))
    scored = learning.lapse_probability(model, panel.where(F.col("month") >= cutoff))
    auc = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="lapsed").evaluate(scored)
    assert auc > 0.6


def test_lapse_prediction_covers_every_reader(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    readers = clean.where("event_action = 'initial_open'").select("export_id", "contact_name").distinct()
    got = learning.reader_lapse_prediction(clean)
    assert got.count() == readers.count()
    assert got.where("lapse_probability < 0 OR lapse_probability > 1").count() == 0


def test_recommendations_find_held_out_next_open(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    opens = clean.where("event_action = 'initial_open'").select(
        "export_id", F.lower("contact_email").alias("contact_email"), "report_title", "event_ts"
    )
    w = Window.partitionBy("export_id", "contact_email").orderBy(F.desc("event_ts"), "report_title")
    held = (
        opens.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("export_id", "contact_email", F.col("report_title").alias("held"))
    )
    history = (
        opens.join(held, ["export_id", "contact_email"])
        .where(F.col("report_title") != F.col("held"))
        .select("export_id", "contact_email", "report_title", F.lit("initial_open").alias("event_action"))
    )
    recs = learning.report_recommendations(history, k=5)
    scored = held.join(recs, ["export_id", "contact_email"])
    n = scored.select("export_id", "contact_email").distinct().count()
    hits = scored.where(F.col("report_title") == F.col("held")).select("export_id", "contact_email").distinct().count()

    popular = [r[0] for r in history.groupBy("report_title").count().orderBy(F.desc("count"), "report_title").collect()]
    seen = history.groupBy("export_id", "contact_email").agg(F.collect_set("report_title").alias("s"))
    truth = {(r[0], r[1]): r[2] for r in held.collect()}
    base = 0
    readers = seen.collect()
    for r in readers:
        top = [t for t in popular if t not in set(r["s"])][:5]
        base += truth[(r[0], r[1])] in top
    assert n > 0
    assert hits / n >= 0.95 * base / len(readers)
    assert recs.groupBy("export_id", "contact_email").count().where("count > 5").count() == 0


def test_recommendations_fill_up_with_titles_of_other_exports(spark):
    rows = [("a", "X@x", t) for t in "pq"] + [("a", "y@x", "p")] + [("b", f"{i}@x", t) for i in range(3) for t in "prs"]
    opens = spark.createDataFrame(rows, "export_id string, contact_email string, report_title string")
    recs = learning.report_recommendations(opens.withColumn("event_action", F.lit("initial_open")), k=2).collect()
    got = {}
    for r in sorted(recs, key=lambda r: r["rank"]):
        got.setdefault((r["export_id"], r["contact_email"]), []).append(r["report_title"])
    assert got == {("a", "x@x"): ["r", "s"], ("a", "y@x"): ["r", "s"]} | {("b", f"{i}@x"): ["q"] for i in range(3)}
